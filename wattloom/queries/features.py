"""Jobs for pivots, the daily panel and the feature matrix. Wide results are unpivoted to one row per key and feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name, feature_name
from wattloom.operators.frames import create_local_df, stack, to_long
from wattloom.operators.pivot import outer_join_pivots
from wattloom.operators.scaling import Scaling, Standardizer, compute_column_statistics
from wattloom.plans import investigation
from wattloom.plans.cohort import Cohort
from wattloom.plans.device_store import DeviceStore
from wattloom.plans.extracts import Extracts
from wattloom.plans.panel import PIVOTS, Usage
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import create_scratch_folder, scratch_scope, materialize
from wattloom.sources.warehouse import ParquetWarehouse

_COLUMNS_PER_BATCH = 70
_PROFILE_AGGREGATES = {
    "n_rows": "count(*)",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "sum_squares": "sum(value * value)",
}


def _load_usage(spark: SparkSession, data_dir: str) -> Usage:
    return Usage.of(ParquetWarehouse(spark, data_dir))


def _profile_columns(df: DataFrame) -> DataFrame:
    """Compute statistics for a stored matrix's columns, in batches small enough for whole-stage code generation."""
    batches = [
        df.columns[start : start + _COLUMNS_PER_BATCH]
        for start in range(0, len(df.columns), _COLUMNS_PER_BATCH)
    ]
    return stack(
        compute_column_statistics(df, columns, **_PROFILE_AGGREGATES)
        for columns in batches
    )


def app_usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily foreground time by app category and by the event that ended the foreground session."""
    return to_long(
        _load_usage(spark, data_dir).pivot("app"),
        DEVICE_DAY_KEYS,
        "duration_ms",
        "bigint",
    )


def web_usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily browsing time by parent category and by sub-category."""
    return to_long(
        _load_usage(spark, data_dir).pivot("web"),
        DEVICE_DAY_KEYS,
        "duration_ms",
        "bigint",
    )


def pivot_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily browsing time by browser."""
    wide_df = Extracts.of(ParquetWarehouse(spark, data_dir)).pivot(
        "web_usage", "duration_ms", ["browser"]
    )
    return to_long(wide_df, DEVICE_DAY_KEYS, "duration_ms", "bigint")


def pivot_mixed_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily temperature into the mean by sensor, maximum by power state, and reading count by zone."""
    columns = ["metric_name", "temp_event_name", "temp_attribute_metric_level1"]
    wide_df = Extracts.of(ParquetWarehouse(spark, data_dir)).pivot(
        "temp", "avg_val", columns, ["mean", "max", "count"]
    )
    return to_long(wide_df, DEVICE_DAY_KEYS)


def pivot_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the exact daily median visit duration by all remaining columns: browser, category and sub-category."""
    wide_df = Extracts.of(ParquetWarehouse(spark, data_dir)).pivot(
        "web_usage", "duration_ms", aggregates="median"
    )
    return to_long(wide_df, DEVICE_DAY_KEYS)


def align_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the app and web pivots with a full outer join on device-day, filling missing values with 0."""
    usage = _load_usage(spark, data_dir)
    levels = usage.levels()
    wide_df = outer_join_pivots(
        [usage.pivot(name, levels) for name in PIVOTS], DEVICE_DAY_KEYS
    )
    return to_long(wide_df, DEVICE_DAY_KEYS, "duration_ms", "bigint")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled panel, with each group of pivot features summed into one column."""
    usage = _load_usage(spark, data_dir)
    levels = usage.levels()

    def get_pivot_columns(pivot_name: str, column: str) -> list[str]:
        return [
            column_name(feature)
            for feature in PIVOTS[pivot_name].with_levels(levels).features(column)
        ]

    parent_columns = get_pivot_columns("web", "web_parent_category")
    sub_columns = get_pivot_columns("web", "web_sub_category")
    # If a web feature group has no levels, derive its total from the other group: 0 on days with browsing, else null.
    default_web_total = (
        f"0 * {(parent_columns + sub_columns)[0]}"
        if parent_columns or sub_columns
        else "bigint(NULL)"
    )
    return usage.panel(levels).selectExpr(
        *DEVICE_DAY_KEYS,
        f"{sql.total(get_pivot_columns('app', 'sw_category'), '0L')} AS app_ms",
        f"{sql.total(get_pivot_columns('app', 'sw_event_name'), '0L')} AS event_ms",
        "temp_avg",
        f"{sql.total(parent_columns, default_web_total)} AS web_parent_ms",
        f"{sql.total(sub_columns, default_web_total)} AS web_sub_ms",
        "cpu_norm_usage",
        "nrs",
    )


def panel_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and standard deviation of each panel feature, then reload and return them."""
    folder = create_scratch_folder(spark, "scaler")
    Standardizer(keys=DEVICE_DAY_KEYS).fit(_load_usage(spark, data_dir).panel()).store(
        folder
    )
    rows = [
        (feature, stats.n_values, stats.centre, stats.deviation, stats.divisor)
        for feature, stats in Scaling.restore(folder).spreads.items()
    ]
    schema = "feature string, n_values bigint, feature_mean double, deviation double, divisor double"
    return create_local_df(spark, rows, schema)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and CPU usage z-scores for all panel days, metered or not, filling missing values with 0."""
    panel_df = materialize(_load_usage(spark, data_dir).panel(levels={}), "panel")
    return (
        Standardizer(keys=DEVICE_DAY_KEYS, fill=0.0).fit(panel_df).transform(panel_df)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts and the matrix built from them, and return it in long format without zero-valued indicators."""
    warehouse = ParquetWarehouse(spark, data_dir)
    shared_folder = create_scratch_folder(spark, "shared")
    folder = create_scratch_folder(spark, "investigation")
    matrix_df = investigation.generate_features(
        warehouse, Cohort.of_studies(warehouse), shared_folder, folder, keep_keys=True
    )
    return investigation.Investigation(spark, folder).feature_fit().cells(matrix_df)


def generate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a matrix from the source tables, write it without key columns, and profile each column."""
    warehouse = ParquetWarehouse(spark, data_dir)
    shared_folder = create_scratch_folder(spark, "shared")
    folder = create_scratch_folder(spark, "investigation")
    matrix_df = investigation.generate_features(
        warehouse, Cohort.of_studies(warehouse), shared_folder, folder
    )
    index_expr = f"int(array_position({sql.text_array(map(feature_name, matrix_df.columns))}, feature) - 1)"
    return _profile_columns(matrix_df).selectExpr(
        "feature", f"{index_expr} AS column_index", *_PROFILE_AGGREGATES
    )


@scratch_scope()
def refresh_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert device records, refit the encoding, rebuild the matrix from the same extracts, and compare both versions."""
    warehouse = ParquetWarehouse(spark, data_dir)
    shared_folder = create_scratch_folder(spark, "shared")
    folder = create_scratch_folder(spark, "investigation")

    def collect_matrix_stats(
        matrix_df: DataFrame,
    ) -> tuple[int, dict[str, float | None]]:
        rows = _profile_columns(matrix_df).collect()
        sum_squares = dict.fromkeys(map(feature_name, matrix_df.columns)) | {
            row.feature: row.sum_squares for row in rows
        }
        return (rows[0].n_rows if rows else 0), sum_squares

    old_df = investigation.generate_features(
        warehouse, Cohort.of_studies(warehouse), shared_folder, folder
    )
    (old_count, old_sum_squares), _ = run_concurrently(
        spark,
        lambda: collect_matrix_stats(old_df),
        lambda: DeviceStore(shared_folder).upsert(warehouse["sysinfo_updates"]),
    )
    new_df = investigation.build_matrix(
        warehouse["app_categories"], shared_folder, folder, refresh_devices=True
    )
    new_count, new_sum_squares = collect_matrix_stats(new_df)
    rows = []
    for feature in old_sum_squares | new_sum_squares:
        outcome = (
            "added"
            if feature not in old_sum_squares
            else "kept" if feature in new_sum_squares else "dropped"
        )
        rows.append(
            (
                feature,
                outcome,
                old_count,
                new_count,
                old_sum_squares.get(feature),
                new_sum_squares.get(feature),
            )
        )
    schema = (
        "feature string, outcome string, old_rows bigint, new_rows bigint, "
        "old_sum_squares double, new_sum_squares double"
    )
    return create_local_df(spark, rows, schema)


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature matrix for each study in a single run, and profile each matrix's columns."""
    shared_folder = create_scratch_folder(spark, "shared")
    folder = create_scratch_folder(spark, "studies")
    studies = investigation.generate_study_features(
        ParquetWarehouse(spark, data_dir), shared_folder, folder
    )
    schema = "study string, feature string, n_rows bigint, min_value double, max_value double, sum_squares double"
    profile_dfs = [
        _profile_columns(study.matrix.read()).selectExpr(
            f"{sql.text(name)} AS study", "*"
        )
        for name, study in studies.items()
    ]
    return stack(profile_dfs) if profile_dfs else create_local_df(spark, [], schema)
