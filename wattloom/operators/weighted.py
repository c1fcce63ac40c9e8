"""Sample-weighted means.

A row without a valid reading still adds its weight to the denominator, because its samples were taken. Rows with a
null weight are ignored. The mean is null if the weights sum to zero or no row has both a valid reading and a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.operators.joins import salted_join
from wattloom.sources.scratch import materialize


def weighted_sum(value_expr: str, weight_expr: str) -> str:
    """Build the aggregate expression for the numerator. Unlike the mean, it is additive across loads."""
    return f"sum({weight_expr} * {sql.finite_or_null(value_expr)})"


def weighted_mean(value_expr: str, weight_expr: str) -> str:
    """Build the aggregate expression for the weighted mean."""
    return f"try_divide({weighted_sum(value_expr, weight_expr)}, sum({weight_expr}))"


def compute_total_weights(
    df: DataFrame, keys: Sequence[str], weight_expr: str
) -> DataFrame:
    """Compute each group's ``total_weight`` and row count (``group_rows``)."""
    return aggregate(
        df, keys, total_weight=f"sum({weight_expr})", group_rows="count(*)"
    )


def with_weighted_contributions(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    weight_expr: str,
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Add the group's ``total_weight`` and each row's ``contribution`` to the group's weighted mean.

    Totals are aggregated and joined back because a window would send an entire group to one task. Rows with a null
    key are dropped, as are groups missing from ``totals_df`` when it is provided.
    """
    if totals_df is None:
        totals_df = compute_total_weights(df, keys, weight_expr)
    contribution_expr = f"try_divide({weight_expr} * {sql.finite_or_null(value_expr)}, total_weight) AS contribution"
    joined_df = salted_join(
        df, materialize(totals_df, "totals"), keys, "inner", counted_in="group_rows"
    )
    return joined_df.selectExpr("* EXCEPT (group_rows)", contribution_expr)
