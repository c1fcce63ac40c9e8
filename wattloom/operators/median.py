"""Exact medians for groups of any size.

Spark's ``median`` holds all of a group's distinct values in one task's memory. This module first bounds a large
group's median with mergeable quantile sketches. Clamping the values to those bounds preserves the median and leaves
few enough distinct values to count map-side and then rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.operators.joins import SHORT_LIST_BYTES, lookup_join
from wattloom.sources.scratch import materialize

MAX_RANKED_VALUES = 50_000

# A sketch gives 1,001 evenly spaced quantiles, each accurate to a tenth of a step. The new bounds extend two steps
# to either side of the middle ranks, so they contain under 1% of the values within the previous bounds.
_QUANTILE_STEPS = 1_000
_PERCENTILE_ACCURACY = 10 * _QUANTILE_STEPS
_MARGIN_STEPS = 2
_NARROWING_FACTOR = 100


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    output_column: str = "median",
    partition_by: Sequence[str] | None = None,
    max_values: int = MAX_RANKED_VALUES,
) -> DataFrame:
    """Compute the median of each group that has non-null values, averaging the middle two for an even count.

    No task ranks more than about ``max_values`` values per group. If no group is larger, this takes one counting
    pass and one shuffle; each further factor of 100 in the largest group's size adds a pass. Set ``partition_by`` to
    shuffle on a subset of the keys so that a downstream aggregation can reuse the partitioning.
    """
    quoted_keys = [sql.quote(key) for key in keys]
    keys_sql = ", ".join(quoted_keys)
    values_df = df.selectExpr(
        *quoted_keys, f"struct({keys_sql}) AS _group", f"double({value_expr}) AS _value"
    )
    counts_df = _compress_value_counts(
        values_df.where("_value IS NOT NULL"), keys, max_values
    )
    shuffled_df = counts_df.repartition(*map(sql.quote, partition_by or keys))
    window_prefix = f"sum(_count) OVER (PARTITION BY {keys_sql} ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    ranked_df = shuffled_df.selectExpr(
        "*",
        f"{window_prefix} CURRENT ROW) AS _rank",
        f"{window_prefix} UNBOUNDED FOLLOWING) AS _n",
    )
    return aggregate(
        ranked_df.where("2 * _rank >= _n AND 2 * (_rank - _count) <= _n"),
        keys,
        **{output_column: "avg(_value)"},
    )


def _compress_value_counts(
    values_df: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    """Reduce each group to a limited number of (keys, ``_value``, ``_count``) rows while preserving its median."""
    quoted_keys = [sql.quote(key) for key in keys]
    sizes_df = aggregate(values_df, keys, _n="count(*)").where(f"_n > {max_values}")
    large_groups_df = materialize(
        sizes_df.selectExpr(f"struct({', '.join(quoted_keys)}) AS _group", "_n"),
        "large_groups",
    )
    n_remaining = large_groups_df.selectExpr("max(_n)").first()[0]
    if n_remaining is None:
        return values_df.selectExpr(*quoted_keys, "_value", "1L AS _count")

    def join_groups(groups_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(values_df, groups_df, ["_group"], how, SHORT_LIST_BYTES)

    bounds_df = large_groups_df.selectExpr(
        "_group", "double(NULL) AS _low", "double(NULL) AS _high"
    )
    while n_remaining > max_values:
        bounds_df = materialize(
            _narrow_median_bounds(join_groups(bounds_df, "inner")), "median_brackets"
        )
        n_remaining /= _NARROWING_FACTOR
    with_bounds_df = join_groups(bounds_df, "inner")
    clamped_df = with_bounds_df.selectExpr(
        *quoted_keys, "least(greatest(_value, _low), _high) AS _value"
    )
    small_groups_df = join_groups(large_groups_df, "left_anti").selectExpr(
        *quoted_keys, "_value", "1L AS _count"
    )
    return small_groups_df.unionByName(
        aggregate(clamped_df, [*keys, "_value"], _count="count(*)")
    )


def _narrow_median_bounds(with_bounds_df: DataFrame) -> DataFrame:
    """Tighten ``_low`` and ``_high`` around each group's middle values. Null means unbounded."""
    in_bounds = "(_low IS NULL OR _value > _low) AND (_high IS NULL OR _value < _high)"
    probabilities = ", ".join(
        sql.number(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1)
    )
    quantiles_df = aggregate(
        with_bounds_df,
        ["_group", "_low", "_high"],
        _n="count(*)",
        _below="count_if(_value <= _low)",
        _inside=f"count_if({in_bounds})",
        _quantiles=f"approx_percentile(IF({in_bounds}, _value, NULL), array({probabilities}), {_PERCENTILE_ACCURACY})",
    )
    # Quantile indices just outside the middle ranks. An index beyond the sketch leaves that bound unchanged.
    low_index = f"floor(try_divide((_n + 1) DIV 2 - 1 - _below, _inside) * {_QUANTILE_STEPS}) - {_MARGIN_STEPS}"
    high_index = f"ceil(try_divide(_n DIV 2 + 2 - _below, _inside) * {_QUANTILE_STEPS}) + {_MARGIN_STEPS}"
    return quantiles_df.selectExpr(
        "_group",
        f"IF({low_index} >= 0, _quantiles[int(least({low_index}, {_QUANTILE_STEPS}))], _low) AS _low",
        f"IF({high_index} <= {_QUANTILE_STEPS}, _quantiles[int(greatest({high_index}, 0))], _high) AS _high",
    )
