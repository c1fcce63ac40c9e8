"""Data quality reports on the completeness, timeliness and representativeness of the telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.median import grouped_median
from wattloom.operators.weighted import (
    compute_total_weights,
    with_weighted_contributions,
)
from wattloom.plans import devices, telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.extracts import Extracts
from wattloom.sources.schemas import DEVICE_DAY_KEYS, TELEMETRY_DATE_COLUMNS
from wattloom.sources.scratch import materialize
from wattloom.sources.warehouse import Warehouse

# Presence flags by source table, each with the row predicate that sets it for a device-day.
_PRESENCE_CONDITIONS = {
    "app_usage": {"app": "true"},
    "web_visits": {
        "web": "true",
        "web_category": "coalesce(parent_category, sub_category) IS NOT NULL",
    },
    "hw_metrics": {"temp": telemetry.IS_TEMPERATURE},
    "cpu_states": {"cpu": telemetry.IS_MACHINE_TOTAL, "cores": telemetry.IS_CORE},
    "package_power": {"power": "true"},
}
_PRESENCE_BITS = {
    name: 1 << index
    for index, name in enumerate(
        name for conditions in _PRESENCE_CONDITIONS.values() for name in conditions
    )
}

# The joins that build the feature matrix, in order, each with the condition a device-day must meet to pass it.
_JOIN_STAGE_CONDITIONS = {
    "app": "has_app AND dt IS NOT NULL",
    "temperature": "has_temp",
    "cpu": "has_cpu AND device_has_cores",
    "power": "has_power",
    "device": "is_encoded",
}


def compute_daily_presence(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """Return ``has_*`` presence flags per device and date (including null), using one shuffle for all sources."""

    def aggregate_presence(scope: Cohort) -> DataFrame:
        sources = []
        for table, conditions in _PRESENCE_CONDITIONS.items():
            bitmask_expr = " + ".join(
                f"IF({condition}, {_PRESENCE_BITS[name]}, 0)"
                for name, condition in conditions.items()
            )
            sources.append(
                warehouse[table].selectExpr(
                    "guid",
                    f"{TELEMETRY_DATE_COLUMNS[table]} AS dt",
                    f"{bitmask_expr} AS seen",
                )
            )
        return aggregate(
            scope.rows_of(stack(sources)), DEVICE_DAY_KEYS, seen="bit_or(seen)"
        )

    flag_exprs = [
        f"seen & {bit} > 0 AS has_{name}" for name, bit in _PRESENCE_BITS.items()
    ]
    return cohort.per_device(aggregate_presence).selectExpr(
        *DEVICE_DAY_KEYS, *flag_exprs
    )


def count_stages_reached(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """Extend :func:`compute_daily_presence` with ``reached``, the number of feature matrix joins each row passes."""
    encoded_devices = devices.accepted(warehouse["sysinfo"]).selectExpr(
        "guid", "true AS is_encoded"
    )
    has_cores_expr = "max(has_cores) OVER (PARTITION BY guid) AS device_has_cores"
    presence_df = compute_daily_presence(warehouse, cohort).selectExpr(
        "*", has_cores_expr
    )
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {index}"
        for index, condition in enumerate(_JOIN_STAGE_CONDITIONS.values())
    )
    return presence_df.join(encoded_devices, "guid", "left").selectExpr(
        "*", f"CASE {when_clauses} ELSE {len(_JOIN_STAGE_CONDITIONS)} END AS reached"
    )


def get_matrix_device_days(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """Return the device-day keys of the feature matrix without computing any features."""
    return (
        count_stages_reached(warehouse, cohort)
        .where(f"reached = {len(_JOIN_STAGE_CONDITIONS)}")
        .selectExpr(*DEVICE_DAY_KEYS)
    )


def join_attrition(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """Count the device-days and devices left after each join, and how many of those days lack categorized browsing."""
    stages_df = count_stages_reached(warehouse, cohort)
    device_aggs, total_aggs, stage_rows = {}, {}, []
    for stage_no, stage in enumerate(_JOIN_STAGE_CONDITIONS, start=1):
        days_col = f"days{stage_no}"
        without_web_col = f"without_web{stage_no}"
        devices_col = f"devices{stage_no}"
        device_aggs[days_col] = f"count_if(reached >= {stage_no})"
        device_aggs[without_web_col] = (
            f"count_if(reached >= {stage_no} AND NOT has_web_category)"
        )
        total_aggs[devices_col] = f"count_if({days_col} > 0)"
        stage_rows.append(
            f"{stage_no}, '{stage}', {days_col}, {devices_col}, days{max(stage_no - 1, 1)} - {days_col}, {without_web_col}"
        )
    total_aggs.update({column: f"coalesce(sum({column}), 0)" for column in device_aggs})
    return aggregate(
        aggregate(stages_df, ["guid"], **device_aggs), [], **total_aggs
    ).selectExpr(
        f"stack({len(stage_rows)}, {', '.join(stage_rows)}) AS (stage_no, stage, n_days, n_devices, n_lost, n_without_web)"
    )


def device_coverage(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """For each cohort device, count the days covered by each source and find the longest gap between complete days."""
    complete_day_expr = "IF(has_app AND has_temp AND has_cpu AND has_power, dt, NULL)"
    preceding_window = (
        "PARTITION BY guid ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    gap_expr = f"datediff({complete_day_expr}, max({complete_day_expr}) OVER ({preceding_window})) - 1 AS gap"
    count_aggs = {
        f"{name}_days": f"count(IF(has_{name}, dt, NULL))"
        for name in ("app", "web", "temp", "cpu", "power")
    }
    count_aggs["complete_days"] = f"count({complete_day_expr})"
    presence_df = compute_daily_presence(warehouse, cohort).selectExpr("*", gap_expr)
    coverage = aggregate(
        presence_df,
        ["guid"],
        **count_aggs,
        longest_gap="max(gap)",
        has_cores="max(has_cores)",
    )
    cohort_coverage = (
        coverage if cohort.is_fleet else cohort.devices.join(coverage, "guid", "left")
    )
    return cohort_coverage.join(
        warehouse["sysinfo"].selectExpr("guid", "true AS in_sysinfo"), "guid", "left"
    ).selectExpr(
        "guid",
        *[f"coalesce({name}, 0) AS {name}" for name in count_aggs],
        "longest_gap",
        *[f"coalesce({name}, false) AS {name}" for name in ("has_cores", "in_sysinfo")],
    )


def compare_core_counts(warehouse: Warehouse, cohort: Cohort) -> DataFrame:
    """Compare the core count used to scale CPU usage with the actual highest core number and the declared count."""
    counts = cohort.per_device(
        lambda scope: telemetry.core_counts(scope.rows_of(warehouse["cpu_states"]))
    )
    declared_counts = warehouse["sysinfo"].selectExpr(
        "guid",
        f"IF({sql.is_digits('num_cores')}, int(num_cores), NULL) AS declared_cores",
    )
    return counts.selectExpr("*", "cores < numeric_cores AS undercounted").join(
        declared_counts, "guid", "left"
    )


def temperature_contributions(extracts: Extracts) -> DataFrame:
    """Return each dated reading's weighted contribution to ``temp_avg``, with the daily sample count ``day_nrs``."""
    total_weights = extracts.per_device(
        lambda scoped: compute_total_weights(scoped["temp"], DEVICE_DAY_KEYS, "nrs")
    )
    readings = extracts.prefiltered()["temp"].selectExpr(
        *DEVICE_DAY_KEYS, "metric_name", "nrs", "avg_val"
    )
    contributions = with_weighted_contributions(
        readings, DEVICE_DAY_KEYS, "avg_val", "nrs", total_weights
    )
    return contributions.withColumnRenamed("total_weight", "day_nrs")


def uncategorized_processes(
    warehouse: Warehouse, cohort: Cohort, top_n: int = 200
) -> DataFrame:
    """Return the ``top_n`` uncategorized processes by foreground time, breaking ties by name in ascending order."""

    def aggregate_by_process(scope: Cohort) -> DataFrame:
        events = scope.rows_of(warehouse["app_usage"]).where(
            "frgnd_proc_name IS NOT NULL"
        )
        return aggregate(
            events,
            ["guid", "frgnd_proc_name"],
            duration_ms="sum(frgnd_proc_duration_ms)",
            n_rows="count(*)",
        )

    totals = aggregate(
        cohort.per_device(aggregate_by_process),
        ["frgnd_proc_name"],
        duration_ms="coalesce(sum(duration_ms), 0)",
        n_rows="sum(n_rows)",
        n_devices="count(*)",
    )
    categorized_df = warehouse["app_categories"].where("sw_category IS NOT NULL")
    uncategorized_df = totals.join(categorized_df, "frgnd_proc_name", "left_anti")
    top_processes = uncategorized_df.orderBy(
        F.desc("duration_ms"), "frgnd_proc_name"
    ).limit(top_n)
    # The unpartitioned window is safe because its input is limited to top_n rows.
    rank_expr = (
        "row_number() OVER (ORDER BY duration_ms DESC, frgnd_proc_name) AS time_rank"
    )
    return top_processes.selectExpr(
        "frgnd_proc_name", rank_expr, "duration_ms", "n_rows", "n_devices"
    )


def arrival_delay(warehouse: Warehouse) -> DataFrame:
    """Count each table's rows by ingestion delay in days, with the cumulative share loaded within that delay."""
    delays = stack(
        warehouse[table]
        .where(f"{date_col} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS source_table",
            f"datediff({sql.utc_date('load_ts')}, {date_col}) AS delay_days",
        )
        for table, date_col in TELEMETRY_DATE_COLUMNS.items()
    )
    running_total_expr = (
        "sum(n_rows) OVER (PARTITION BY source_table ORDER BY delay_days)"
    )
    counts = aggregate(delays, ["source_table", "delay_days"], n_rows="count(*)")
    return counts.selectExpr(
        "*",
        f"{running_total_expr} / sum(n_rows) OVER (PARTITION BY source_table) AS share_arrived",
    )


def count_duplicate_rows(warehouse: Warehouse) -> DataFrame:
    """Count each table's duplicate rows (ignoring ``load_ts``) and the distinct rows with multiple load timestamps.

    Features are built without deduplication, so ``repeated_share`` approximates how much they overstate durations and
    sample counts. Only a 128-bit hash of each row is shuffled.
    """
    per_table = []
    for table in TELEMETRY_DATE_COLUMNS:
        hash_inputs = ", ".join(
            f"{name} IS NULL, {name}"
            for name in warehouse[table].columns
            if name != "load_ts"
        )
        hash_exprs = [
            f"xxhash64('{hash_col}', {hash_inputs}) AS {hash_col}"
            for hash_col in ("high", "low")
        ]
        hashed_df = warehouse[table].selectExpr(*hash_exprs, "load_ts")
        hash_counts = aggregate(
            hashed_df,
            ["high", "low"],
            rows="count(*)",
            resent="min(load_ts) < max(load_ts)",
        )
        per_table.append(
            hash_counts.selectExpr(f"'{table}' AS source_table", "rows", "resent")
        )
    return aggregate(
        stack(per_table),
        ["source_table"],
        n_rows="sum(rows)",
        n_repeats="sum(rows - 1)",
        n_resent="count_if(resent)",
        repeated_share="1 - count(*) / sum(rows)",
    )


def find_high_volume_devices(warehouse: Warehouse, factor: float = 20.0) -> DataFrame:
    """Return devices whose row count in a table exceeds ``factor`` times that table's per-device median."""
    telemetry_df = stack(
        warehouse[table].selectExpr(f"'{table}' AS source_table", "guid")
        for table in TELEMETRY_DATE_COLUMNS
    )
    counts = materialize(
        aggregate(
            telemetry_df.where("guid IS NOT NULL"),
            ["source_table", "guid"],
            n_rows="count(*)",
        ),
        "senders",
    )
    totals = aggregate(counts, ["source_table"], table_rows="sum(n_rows)")
    table_stats = grouped_median(
        counts, ["source_table"], "n_rows", "median_rows"
    ).join(totals, "source_table")
    # Safe to broadcast: there is only one row per telemetry table.
    high_volume_df = counts.join(F.broadcast(table_stats), "source_table").where(
        f"n_rows > {sql.number(factor)} * median_rows"
    )
    return high_volume_df.selectExpr(
        "source_table",
        "guid",
        "n_rows",
        "median_rows",
        "n_rows / table_rows AS row_share",
    )


def compare_cohort_to_fleet(warehouse: Warehouse) -> DataFrame:
    """Return each attribute level's share in each study and in the fleet, with its post-stratification ``weight``."""
    fleet = devices.clean_records(warehouse["sysinfo"])
    level_keys = ["attribute", "level_name"]
    cohort_devices = warehouse["cohort"].distinct().join(fleet, "guid")
    fleet_counts = aggregate(
        devices.unpivot_attributes(fleet, []), level_keys, fleet_devices="count(*)"
    )
    study_counts = aggregate(
        devices.unpivot_attributes(cohort_devices, ["study"]),
        ["study", *level_keys],
        study_devices="count(*)",
    )
    fleet_sizes = aggregate(
        fleet_counts, ["attribute"], fleet_size="sum(fleet_devices)"
    )
    study_sizes = aggregate(
        study_counts, ["study", "attribute"], study_size="sum(study_devices)"
    )
    all_levels = fleet_counts.join(
        study_sizes.join(fleet_sizes, "attribute"), "attribute"
    )
    comparison_df = all_levels.join(study_counts, ["study", *level_keys], "left")
    return comparison_df.selectExpr(
        "study",
        *level_keys,
        "coalesce(study_devices, 0) AS study_devices",
        "fleet_devices",
        "coalesce(study_devices, 0) / study_size AS study_share",
        "fleet_devices / fleet_size AS fleet_share",
        "(fleet_devices / fleet_size) / (study_devices / study_size) AS weight",
    )
