"""Projections and daily aggregations for the telemetry tables.

Duplicate rows, negative counts and implausible readings are kept as is. NaN and infinite readings are treated as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.operators.joins import SHORT_LIST_BYTES, lookup_join
from wattloom.operators.weighted import weighted_mean, weighted_sum
from wattloom.sources.schemas import DEVICE_DAY_KEYS

IS_TEMPERATURE = "contains(metric_name, 'TEMPERATURE')"
IS_MACHINE_TOTAL = "cpu_id = '_TOTAL'"
IS_CORE = sql.is_digits("cpu_id")
UNCATEGORIZED = "Other"

# Numeric sort key that orders core IDs lexicographically ('9' after '15'), so max() avoids a sort-based aggregation.
# The key is the ID right-padded to nine digits, followed by its length.
CORE_TEXT_RANK = (
    f"IF({IS_CORE}, bigint(rpad(cpu_id, 9, '0')) * 10 + length(cpu_id), NULL)"
)
CORE_NUMBER = f"IF({IS_CORE}, int(cpu_id), NULL)"


def core_id_from_rank(rank: str) -> str:
    """Return a SQL expression that decodes a ``CORE_TEXT_RANK`` value to its core ID string."""
    return f"substr(lpad(string({rank} DIV 10), 9, '0'), 1, int({rank} % 10))"


def cores_from_rank(rank: str) -> str:
    """Return a SQL expression for the core count: the ID decoded from the maximum ``CORE_TEXT_RANK``, plus 1."""
    return f"int({core_id_from_rank(rank)}) + 1"


def app_events(app_usage: DataFrame) -> DataFrame:
    """Select foreground application events."""
    return app_usage.selectExpr(
        "guid",
        "event_name AS sw_event_name",
        "frgnd_proc_dt AS dt",
        "frgnd_proc_name",
        "frgnd_proc_duration_ms",
    )


def web_events(web_visits: DataFrame) -> DataFrame:
    """Select browsing events with their site categories and durations."""
    category_exprs = [
        f"{name} AS web_{name}" for name in ("parent_category", "sub_category")
    ]
    return web_visits.selectExpr(
        "guid", "dt", "browser", *category_exprs, "duration_ms"
    )


def temperature_readings(hw_metrics: DataFrame) -> DataFrame:
    """Filter the hardware metrics to temperature readings."""
    return hw_metrics.where(IS_TEMPERATURE).selectExpr(
        "guid",
        "dt",
        "event_name AS temp_event_name",
        "duration_ms",
        "metric_name",
        "attribute_metric_level1 AS temp_attribute_metric_level1",
        "nrs",
        f"{sql.finite_or_null('avg_val')} AS avg_val",
    )


def daily_power(package_power: DataFrame) -> DataFrame:
    """Compute sample-weighted ``mean`` watts and sample count ``nrs_sum`` per device-day. Null dates form their own group."""
    return aggregate(
        package_power,
        DEVICE_DAY_KEYS,
        mean=weighted_mean("mean", "nrs"),
        nrs_sum="sum(nrs)",
    )


def daily_temperature(readings_df: DataFrame) -> DataFrame:
    """Compute sample-weighted ``temp_avg`` across all sensors per device-day, defaulting to 0 when undefined."""
    valid_df = readings_df.where("guid IS NOT NULL AND dt IS NOT NULL")
    return aggregate(
        valid_df,
        DEVICE_DAY_KEYS,
        temp_avg=f"coalesce({weighted_mean('avg_val', 'nrs')}, 0D)",
    )


def daily_cpu_usage(cpu_states: DataFrame) -> DataFrame:
    """Compute the sample-weighted machine-wide CPU ``usage`` percentage and sample count ``nrs`` per device-day."""
    totals_df = cpu_states.where(IS_MACHINE_TOTAL)
    return aggregate(
        totals_df,
        DEVICE_DAY_KEYS,
        usage=weighted_mean("average", "sample_count"),
        nrs="sum(sample_count)",
    )


def core_counts(cpu_states: DataFrame) -> DataFrame:
    """Compute each device's maximum core ID plus 1, lexicographically (``cores``) and numerically (``numeric_cores``)."""
    return aggregate(
        cpu_states.where(IS_CORE),
        ["guid"],
        cores=cores_from_rank(f"max({CORE_TEXT_RANK})"),
        numeric_cores=f"max({CORE_NUMBER}) + 1",
    )


def cpu_sums(cpu_states: DataFrame, core_sort_key: str = CORE_TEXT_RANK) -> DataFrame:
    """Aggregate CPU rows by device-day in one scan, summing machine-wide rows and taking the maximum core sort key."""
    cpu_df = cpu_states.selectExpr(
        *DEVICE_DAY_KEYS,
        f"{IS_MACHINE_TOTAL} AS is_total",
        f"IF({IS_MACHINE_TOTAL}, sample_count, NULL) AS samples",
        "average",
        f"IF({IS_MACHINE_TOTAL}, NULL, {core_sort_key}) AS core",
    )
    return aggregate(
        cpu_df,
        DEVICE_DAY_KEYS,
        total_rows="count_if(is_total)",
        usage_sum=weighted_sum("average", "samples"),
        nrs="sum(samples)",
        top_core="max(core)",
    )


def cpu_normalized(cpu_states: DataFrame, numeric_core_ids: bool = False) -> DataFrame:
    """Compute daily CPU usage multiplied by the device's core count (``norm_usage``), with the sample count ``nrs``.

    A device must have machine-wide rows on that day and a per-core row on any day. Core IDs are compared
    lexicographically, so IDs 0 to 15 count as 10 cores; set ``numeric_core_ids`` to compare them numerically.
    """
    max_core = "max(top_core) OVER (PARTITION BY guid)"
    sort_key, core_count = (
        (CORE_NUMBER, f"{max_core} + 1")
        if numeric_core_ids
        else (CORE_TEXT_RANK, cores_from_rank(max_core))
    )
    daily_df = cpu_sums(cpu_states, sort_key).selectExpr("*", f"{core_count} AS cores")
    valid_df = daily_df.where("total_rows > 0 AND cores IS NOT NULL")
    return valid_df.selectExpr(
        *DEVICE_DAY_KEYS, "cores * try_divide(usage_sum, nrs) AS norm_usage", "nrs"
    )


def validate_category_lookup(app_categories: DataFrame) -> None:
    """Raise ``ValueError`` if the lookup has duplicate process names, which would double-count their usage time."""
    counts_df = aggregate(
        app_categories.where("frgnd_proc_name IS NOT NULL"),
        ["frgnd_proc_name"],
        n_rows="count(*)",
    )
    duplicate = counts_df.where("n_rows > 1").first()
    if duplicate:
        raise ValueError(
            f"the category lookup lists {duplicate.frgnd_proc_name!r} {duplicate.n_rows} times"
        )


def with_app_category(events_df: DataFrame, app_categories: DataFrame) -> DataFrame:
    """Add ``sw_category`` by exact match on process name, defaulting to ``Other`` if no category is found."""
    lookup_df = app_categories.selectExpr("frgnd_proc_name", "sw_category")
    joined_df = lookup_join(
        events_df, lookup_df, ["frgnd_proc_name"], "left", SHORT_LIST_BYTES
    )
    return joined_df.selectExpr(
        *events_df.columns, f"coalesce(sw_category, '{UNCATEGORIZED}') AS sw_category"
    )
