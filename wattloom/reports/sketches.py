"""Fleet-wide profiles of the raw telemetry. Each task pre-aggregates its rows into small mergeable summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.joins import merge_join
from wattloom.plans import devices, telemetry
from wattloom.sources.warehouse import Warehouse

TEXT_COLUMNS = {
    "app_usage": ["event_name", "frgnd_proc_name"],
    "web_visits": ["browser", "parent_category", "sub_category"],
    "hw_metrics": ["event_name", "metric_name", "attribute_metric_level1"],
    "cpu_states": ["cpu_id"],
}

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_HLL_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.08% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_000


def _hll_sketch_expr(column: str) -> str:
    """Build a HyperLogLog aggregate for a text column. Values are hashed first because it would skip empty strings."""
    return (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS})"
    )


def level_counts(
    warehouse: Warehouse,
    columns: Mapping[str, Sequence[str]] = TEXT_COLUMNS,
    max_levels: int = 10_000,
) -> DataFrame:
    """Estimate the cardinality of each text column and flag those with too many distinct values to pivot on."""
    per_table = []
    for table, column_names in columns.items():
        profile_structs = ", ".join(
            f"named_struct('column_name', '{name}', 'n_rows', count(*), 'n_null', count(*) - count({name}), "
            f"'approx_levels', hll_sketch_estimate({_hll_sketch_expr(name)}))"
            for name in column_names
        )
        profile_df = aggregate(
            warehouse[table], [], profiles=f"array({profile_structs})"
        )
        per_table.append(
            profile_df.selectExpr(f"'{table}' AS source_table", "inline(profiles)")
        )
    return stack(per_table).selectExpr(
        "*", f"approx_levels > {max_levels:d} AS too_wide"
    )


def estimate_active_devices(
    warehouse: Warehouse, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active devices per app category and day over each trailing window in ``window_days``.

    The rows are scanned once to build daily sketches, which are then merged for each window.
    """
    events = telemetry.app_events(warehouse["app_usage"]).where(
        "guid IS NOT NULL AND dt IS NOT NULL"
    )
    categorized_df = telemetry.with_app_category(events, warehouse["app_categories"])
    daily_sketches = aggregate(
        categorized_df,
        ["sw_category", "dt"],
        n_rows="count(*)",
        devices=_hll_sketch_expr("guid"),
    )
    estimate_exprs = []
    for days in window_days:
        window = f"PARTITION BY sw_category ORDER BY unix_date(dt) RANGE BETWEEN {days - 1:d} PRECEDING AND CURRENT ROW"
        sketch_expr = (
            "devices" if days == 1 else f"hll_union_agg(devices) OVER ({window})"
        )
        estimate_exprs.append(
            f"hll_sketch_estimate({sketch_expr}) AS devices_{days:d}d"
        )
    return daily_sketches.selectExpr("sw_category", "dt", "n_rows", *estimate_exprs)


def estimate_reading_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the raw power, temperature and CPU readings per CPU family.

    Readings are aggregated map-side into per-device sketches, and only the sketches are joined to device attributes.
    """
    sources = {
        "power": (warehouse["package_power"], "mean"),
        "temperature": (
            warehouse["hw_metrics"].where(telemetry.IS_TEMPERATURE),
            "avg_val",
        ),
        "cpu": (warehouse["cpu_states"].where(telemetry.IS_MACHINE_TOTAL), "average"),
    }
    readings = stack(
        df.selectExpr(
            "guid",
            f"'{kind}' AS reading_kind",
            f"{sql.finite_or_null(column)} AS reading",
        )
        for kind, (df, column) in sources.items()
    ).where("reading IS NOT NULL")
    cpu_families = devices.clean_records(warehouse["sysinfo"]).selectExpr(
        "guid", "cpu_family"
    )
    sketch_expr = f"kll_sketch_agg_double(reading, {_QUANTILE_SKETCH_SIZE})"
    per_device = aggregate(
        readings, ["guid", "reading_kind"], n_readings="count(*)", sketch=sketch_expr
    )
    per_family = aggregate(
        merge_join(per_device, cpu_families, ["guid"], "left").fillna(
            {"cpu_family": devices.UNKNOWN}
        ),
        ["reading_kind", "cpu_family"],
        n_readings="sum(n_readings)",
        sketch=f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    quantile_exprs = [
        f"kll_sketch_get_quantile_double(sketch, {sql.number(p / 100)}) AS p{p:d}"
        for p in percentiles
    ]
    return per_family.selectExpr("* EXCEPT (sketch)", *quantile_exprs)


def find_frequent_processes(
    app_usage: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return, for each month, the processes that account for at least ``min_share`` of foreground events.

    Counts are partially aggregated before the shuffle, which is as cheap as a frequency sketch here and
    makes ``approx_rows`` exact.
    """
    events = app_usage.where(
        "frgnd_proc_dt IS NOT NULL AND frgnd_proc_name IS NOT NULL"
    )
    events_with_month = events.selectExpr(
        f"{sql.month_start('frgnd_proc_dt')} AS month_start", "frgnd_proc_name"
    )
    counts = aggregate(
        events_with_month, ["month_start", "frgnd_proc_name"], approx_rows="count(*)"
    )
    # Safe to broadcast: one row per calendar month, bounded by the range of the date type.
    monthly_totals = aggregate(
        counts, ["month_start"], month_rows="sum(approx_rows)"
    ).hint("broadcast")
    return counts.join(monthly_totals, "month_start").where(
        f"approx_rows / month_rows >= {sql.number(min_share)}"
    )
