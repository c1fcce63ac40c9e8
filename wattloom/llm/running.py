"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.llm.staging import get_shuffle_partitions, store

_RANGES_PER_PARTITION = 8
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_NUMBER_BITS = 33


def get_range_count(spark: SparkSession) -> int:
    """Return the number of sort key ranges needed for an even distribution over the shuffle partitions."""
    return _RANGES_PER_PARTITION * get_shuffle_partitions(spark)


def hash_to_range_id(spark: SparkSession, hash_col: Column | str) -> Column:
    """Map a uniform 64-bit hash to a range id. The mapping is monotonic, so the range count does not affect order."""
    return F.shiftright(hash_col, 64 - get_range_count(spark).bit_length())


def with_row_number(df: DataFrame, order_by: Column, output_col: str) -> DataFrame:
    """Add a zero-based row number. ``order_by`` must have no ties. Each task sorts one range of the data."""
    sorted_df = store(
        df.orderBy(order_by).withColumn("_place", F.monotonically_increasing_id()),
        "ordered",
    )
    partition_id = F.shiftright("_place", _ROW_NUMBER_BITS)
    return with_exclusive_running_total(
        sorted_df, [], partition_id, ["_place"], F.lit(1), output_col
    ).drop("_place")


def with_exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    range_id: Column,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, ordered by ``range_id`` and then ``order_cols``.

    Rows are sorted only within a range, and only the per-range totals are summed across a whole group. ``df`` is read
    twice, so it must be deterministic. Its group columns must not be null.
    """
    ranged = df.withColumns({"_range": range_id, "_amount": amount.cast("long")})
    keys = [*group_cols, "_range"]

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    totals = ranged.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    offsets = store(
        totals.select(*keys, sum_preceding(group_cols, ["_range"]).alias("_offset")),
        "offsets",
    )
    summed = ranged.join(offsets, keys).withColumn(
        output_col, F.col("_offset") + sum_preceding(keys, order_cols)
    )
    return summed.select(*df.columns, output_col)
