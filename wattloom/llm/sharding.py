"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.llm.corpus import flatten_row_struct
from wattloom.llm.running import hash_to_range_id, with_exclusive_running_total
from wattloom.llm.staging import store
from wattloom.operators.joins import lookup_join

COPIES_PER_RANGE = 10_000


def assign_shard(key: str, weights: int | Sequence[float]) -> Column:
    """Return the shard with the highest weighted hash score for the key column, cast to string.

    An integer ``weights`` means that many equally weighted shards. A score depends only on the key and the shard, so
    adding a shard or raising its weight moves records only into that shard, and retiring one with weight 0 moves only
    its own records. Shard sizes are proportional to the weights. Null is treated like any other key.
    """
    weights = [1.0] * weights if isinstance(weights, int) else list(weights)
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("shard weights must be finite, not negative, and not all zero")

    def build_score_expr(shard: int) -> str:
        hashed = f"xxhash64(xxhash64(CAST({sql.quote(key)} AS STRING)), {shard})"
        uniform = f"(shiftrightunsigned({hashed}, 12) + 0.5D) / {1 << 52}"
        return f"named_struct('draw', {sql.number(-weights[shard])} / ln({uniform}), 'shard', {shard})"

    return F.expr(
        f"array_max(array({', '.join(build_score_expr(shard) for shard, w in enumerate(weights) if w)})).shard"
    )


def assign_shards(
    df: DataFrame,
    weights: int | Sequence[float] = 16,
    key: str = "doc_id",
    spread_over: int = COPIES_PER_RANGE,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based position in the shard in pseudorandom order.

    Slots are assigned within ranges of a full-record hash, so no task sorts a whole shard, hot keys and texts spread
    over all ranges, and results are deterministic. Records with more than ``spread_over`` identical rows are salted by
    input position; only then do slots depend on the input layout.

    All rows and columns are preserved, except that ``shard`` and ``slot`` are overwritten. Rows with the same key,
    including null, share a shard and get distinct slots. Text is optional and passed through at any length. Empty input
    produces empty output.
    """
    rows = df.select(
        F.struct("*").alias("row"), assign_shard(key, weights).alias("shard")
    )
    rows = rows.withColumns(
        {
            "draw": F.xxhash64(F.col("row").cast("string")),
            "place": F.monotonically_increasing_id(),
        }
    )
    rows = store(rows, "records")
    skewed = store(
        rows.groupBy("draw").count().where(F.col("count") > spread_over), "crowds"
    )
    sort_key = F.when(F.col("count").isNull(), F.col("draw")).otherwise(
        F.xxhash64("place")
    )
    salted = lookup_join(rows, skewed, ["draw"], "left", counted_in="count").select(
        "row", "shard", sort_key.alias("draw")
    )
    numbered = with_exclusive_running_total(
        salted,
        ["shard"],
        hash_to_range_id(df.sparkSession, "draw"),
        ["draw"],
        F.lit(1),
        "slot",
    )
    return flatten_row_struct(numbered, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded records to a new Parquet directory, partitioned by ``shard`` with each file sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
