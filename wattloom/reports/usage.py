"""Reports on device usage and feature drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.operators.frames import aggregate, get_numeric_columns, stack
from wattloom.operators.scaling import (
    CONSTANT_TOLERANCE,
    SUMMARY_AGGREGATES,
    compute_column_statistics,
)
from wattloom.plans import devices
from wattloom.plans.extracts import Extracts
from wattloom.plans.panel import Usage
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import materialize


def usage_share_by_persona(usage: Usage, sysinfo: DataFrame) -> DataFrame:
    """Compute each cohort category's share of ``app`` and ``web`` time per persona, including unused categories."""

    def sum_duration_by_category(extracts: Extracts) -> DataFrame:
        app_df = usage.events("app", extracts).selectExpr(
            *DEVICE_DAY_KEYS,
            "'app' AS usage_kind",
            "sw_category AS category",
            "frgnd_proc_duration_ms AS duration_ms",
        )
        visits = extracts["web_usage"].where(
            "coalesce(web_parent_category, web_sub_category) IS NOT NULL"
        )
        web_df = visits.selectExpr(
            *DEVICE_DAY_KEYS,
            "'web' AS usage_kind",
            "web_parent_category AS category",
            "duration_ms",
        )
        events = stack([app_df, web_df]).where("dt IS NOT NULL")
        daily_df = aggregate(
            events,
            [*DEVICE_DAY_KEYS, "usage_kind", "category"],
            spent="coalesce(sum(duration_ms), 0)",
        )
        return aggregate(
            daily_df,
            ["guid", "usage_kind", "category"],
            spent="sum(spent)",
            used="max(spent) > 0",
        )

    personas = devices.clean_records(sysinfo).selectExpr(
        "guid", f"coalesce(persona, '{devices.UNKNOWN}') AS persona"
    )
    # Left join to keep devices without attributes (null persona), since a category may appear only on those devices.
    enriched_df = usage.extracts.per_device(sum_duration_by_category).join(
        personas, "guid", "left"
    )
    group_keys = ["usage_kind", "persona", "category"]
    category_totals = aggregate(
        enriched_df, group_keys, spent="sum(spent)", users="count_if(used)"
    )
    category_totals, _ = run_concurrently(
        usage.spark, lambda: materialize(category_totals, "usage_mix"), usage.check
    )

    total_expr = "sum(spent) FILTER (WHERE category IS NOT NULL)"
    persona_totals = aggregate(
        category_totals.where("persona IS NOT NULL"),
        ["usage_kind", "persona"],
        total=total_expr,
    )
    categories = (
        category_totals.where("category IS NOT NULL")
        .selectExpr("usage_kind", "category")
        .distinct()
    )
    return (
        persona_totals.join(categories, "usage_kind")
        .join(category_totals, group_keys, "left")
        .selectExpr(
            *group_keys,
            "coalesce(spent, 0) AS duration_ms",
            "coalesce(users, 0) AS n_devices",
            "try_divide(coalesce(spent, 0), total) AS time_share",
        )
    )


def feature_drift(panel: DataFrame) -> DataFrame:
    """Compute each feature's monthly mean and its month-over-month ``shift`` in panel-wide standard deviations.

    The panel is scanned once: the overall standard deviation is derived from the monthly statistics.
    """
    monthly_stats = compute_column_statistics(
        panel.selectExpr("*", f"{sql.month_start('dt')} AS month_start"),
        get_numeric_columns(panel, DEVICE_DAY_KEYS),
        ["month_start"],
        n_days="count(*)",
        **SUMMARY_AGGREGATES,
    )
    feature_window = "OVER (PARTITION BY feature)"
    lag_window = "OVER (PARTITION BY feature ORDER BY month_start)"
    pooled_stats = monthly_stats.selectExpr(
        "*",
        f"try_divide(n_values, sum(n_values) {feature_window}) AS share",
        f"mean - try_divide(sum(n_values * mean) {feature_window}, sum(n_values) {feature_window}) AS gap",
        f"max(high) {feature_window} - min(low) {feature_window} <= {CONSTANT_TOLERANCE} * abs(max(high) {feature_window}) AS constant",
        f"IF(lag(month_start) {lag_window} = add_months(month_start, -1), mean - lag(mean) {lag_window}, NULL) AS change",
    )
    scale_expr = (
        f"IF(constant, 1, sqrt(sum(share * (variance + gap * gap)) {feature_window}))"
    )
    return pooled_stats.selectExpr(
        "month_start",
        "feature",
        "n_days",
        "n_values",
        "mean AS month_mean",
        f"try_divide(change, {scale_expr}) AS shift",
    )
