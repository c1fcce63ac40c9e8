"""Jobs that extract the cohort's telemetry and aggregate it by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions import sql
from wattloom.operators.frames import create_local_df
from wattloom.plans import telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.extracts import Extracts, ExtractStore
from wattloom.plans.panel import Usage
from wattloom.reports import quality
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import create_scratch_folder, scratch_scope
from wattloom.sources.warehouse import ParquetWarehouse

TIME_BY_POWER_STATE = """
SELECT guid, event_name, count(*) AS n_rows, count(DISTINCT dt) AS n_days, sum(duration_ms) AS duration_ms
FROM hw_metrics
WHERE event_name IS NOT NULL
GROUP BY guid, event_name
HAVING guid IN (SELECT guid FROM cohort GROUP BY guid)
"""


def _load_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts.of(ParquetWarehouse(spark, data_dir))


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw power readings to cohort devices. These rows are the input to the daily target."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return Cohort.of_studies(warehouse).rows_of(
        warehouse["package_power"].drop("load_ts")
    )


def extract_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the foreground application history of cohort devices."""
    return _load_extracts(spark, data_dir)["sw_usage"]


def extract_web_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the browsing history of cohort devices."""
    return _load_extracts(spark, data_dir)["web_usage"]


def extract_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the temperature readings of cohort devices from the hardware metrics table."""
    return _load_extracts(spark, data_dir)["temp"]


def cpu_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort device's daily sample-weighted CPU usage, multiplied by its core count."""
    return _load_extracts(spark, data_dir)["cpu_util"]


def daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort device's daily sample-weighted mean power, the models' target variable."""
    return _load_extracts(spark, data_dir)["power"]


def daily_cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort device's daily CPU usage percentage, including devices with no per-core rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    cpu_df = warehouse["cpu_states"]
    return Cohort.of_studies(warehouse).per_device(
        lambda scope: telemetry.daily_cpu_usage(scope.rows_of(cpu_df))
    )


def daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort device's daily sample-weighted mean temperature."""
    return _load_extracts(spark, data_dir).per_device(
        lambda extracts: telemetry.daily_temperature(extracts["temp"])
    )


def temperature_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's contribution to the daily mean temperature, to trace anomalies back to a sensor."""
    return quality.temperature_contributions(_load_extracts(spark, data_dir))


def app_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cohort's application history with each process's category."""
    usage = Usage.of(ParquetWarehouse(spark, data_dir))
    usage.check()
    return usage.events("app", usage.extracts)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of week and month for each cohort device-day with power readings."""
    power_df = _load_extracts(spark, data_dir)["power"].where("dt IS NOT NULL")
    return power_df.selectExpr(*DEVICE_DAY_KEYS, *sql.calendar_features("dt"))


def query_source(
    spark: SparkSession, data_dir: str, statement: str = TIME_BY_POWER_STATE
) -> DataFrame:
    """Run a SQL query on the source tables and store the result as an extract. Defaults to time by power state."""
    return ExtractStore(create_scratch_folder(spark, "raw")).store_query(
        ParquetWarehouse(spark, data_dir), "query", statement
    )


def extract_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort's five extracts, then read them back and summarize each one."""
    warehouse = ParquetWarehouse(spark, data_dir)
    extract_store = ExtractStore(create_scratch_folder(spark, "raw"))
    extract_store.update(warehouse, Cohort.of_studies(warehouse))
    return extract_store.describe()


@scratch_scope()
def cohort_switch(
    spark: SparkSession,
    data_dir: str,
    old_study: str = "baseline",
    new_study: str = "portables",
) -> DataFrame:
    """Extract ``old_study``, update the extracts to ``new_study``, and count the rows deleted and added per dataset."""
    warehouse = ParquetWarehouse(spark, data_dir)
    extract_store = ExtractStore(create_scratch_folder(spark, "raw"))
    extract_store.update(warehouse, Cohort.of_studies(warehouse, old_study))
    rows = []
    for name, change in extract_store.update(
        warehouse, Cohort.of_studies(warehouse, new_study)
    ).items():
        old_count = change.rows_before
        retained_count = change.rows_kept
        new_count = change.rows_after
        if change.outcome == "kept":
            old_count = retained_count = new_count = (
                extract_store.dataset(name).read().count()
            )
        rows.append(
            (
                name,
                old_count,
                old_count - retained_count,
                new_count - retained_count,
                new_count,
            )
        )
    schema = "dataset string, rows_before bigint, rows_deleted bigint, rows_added bigint, rows_after bigint"
    return create_local_df(spark, rows, schema)
