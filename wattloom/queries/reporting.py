"""Reports on data quality, usage, power and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans.cohort import Cohort
from wattloom.plans.extracts import Extracts
from wattloom.plans.panel import Usage
from wattloom.plans.validation import ValidatedTelemetry
from wattloom.reports import energy, footprint, power, quality, sketches, usage
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.warehouse import ParquetWarehouse, Warehouse


def _load_warehouse_and_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Cohort]:
    warehouse = ParquetWarehouse(spark, data_dir)
    return warehouse, Cohort.of_studies(warehouse)


def telemetry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all telemetry as accepted or quarantined and count rows by table and validation result."""
    return (
        ValidatedTelemetry(create_scratch_folder(spark, "validated"))
        .validate(ParquetWarehouse(spark, data_dir))
        .summary()
    )


def join_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device-days and devices dropped by each join used to build the feature matrix."""
    return quality.join_attrition(*_load_warehouse_and_cohort(spark, data_dir))


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days of coverage per source and cohort device to identify devices that cannot be modelled."""
    return quality.device_coverage(*_load_warehouse_and_cohort(spark, data_dir))


def core_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the core count used to scale CPU usage with the actual highest core number and the declared count."""
    return quality.compare_core_counts(*_load_warehouse_and_cohort(spark, data_dir))


def uncategorized_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 uncategorized process names by foreground time to prioritise labelling."""
    return quality.uncategorized_processes(*_load_warehouse_and_cohort(spark, data_dir))


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay per source to determine when a day is complete enough to extract."""
    return quality.arrival_delay(ParquetWarehouse(spark, data_dir))


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and re-sent rows per source, since features are computed without deduplication."""
    return quality.count_duplicate_rows(ParquetWarehouse(spark, data_dir))


def flooding_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with abnormally high row counts to detect faulty agents."""
    return quality.find_high_volume_devices(ParquetWarehouse(spark, data_dir))


def cohort_vs_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's device attribute distributions with the fleet's to assess representativeness."""
    return quality.compare_cohort_to_fleet(ParquetWarehouse(spark, data_dir))


def power_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily power by country, vendor, operating system, processor, age and persona."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return power.summarize_by_attribute(Extracts.of(warehouse), warehouse["sysinfo"])


def power_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily power by weekday and month for portable and non-portable devices."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return power.summarize_by_calendar(Extracts.of(warehouse), warehouse["sysinfo"])


def power_by_load_and_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily power by CPU usage and temperature to show where the relationship becomes nonlinear."""
    return power.summarize_by_cpu_and_temperature(
        Extracts.of(ParquetWarehouse(spark, data_dir))
    )


def fleet_weighted_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet mean power from each study, reweighted to match the fleet's hardware distribution."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return power.fleet_weighted_mean(
        Extracts.of(warehouse), warehouse["cohort"], warehouse["sysinfo"]
    )


def power_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a device's power is an outlier relative to its own baseline."""
    return power.find_outlier_days(Extracts.of(ParquetWarehouse(spark, data_dir)))


def device_power_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on CPU usage per device to estimate idle power (intercept) and load sensitivity (slope)."""
    return power.fit_device_regressions(Extracts.of(ParquetWarehouse(spark, data_dir)))


def usage_mix_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of app time and browsing time per persona."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return usage.usage_share_by_persona(Usage.of(warehouse), warehouse["sysinfo"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift of each panel feature to detect when the scaler and model need refitting."""
    return usage.feature_drift(Usage.of(ParquetWarehouse(spark, data_dir)).panel())


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cohort's measured energy by country, portability and month."""
    return energy.monthly_energy(*_load_warehouse_and_cohort(spark, data_dir))


def energy_by_app_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the cohort's measured energy to app categories."""
    return energy.energy_by_app_category(*_load_warehouse_and_cohort(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's daily measured energy along with an estimate for its unmetered uptime."""
    warehouse = ParquetWarehouse(spark, data_dir)
    daily_df = footprint.daily_energy(
        warehouse, footprint.predict_unmetered_watts(warehouse)
    )
    return (
        StoredDataset(create_scratch_folder(spark, "energy"), "daily_energy")
        .write(daily_df)
        .read()
    )


def fleet_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measured and estimated fleet energy by country and month, with emissions from grid carbon intensity."""
    return footprint.emissions_by_country(
        daily_energy(spark, data_dir), ParquetWarehouse(spark, data_dir)
    )


def app_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each process's share of fleet energy and emissions."""
    return footprint.footprint_by_process(
        daily_energy(spark, data_dir), ParquetWarehouse(spark, data_dir)
    )


def extrapolated_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet energy and emissions by country without uptime data, extrapolating to non-reporting devices."""
    return energy.extrapolated_emissions(ParquetWarehouse(spark, data_dir))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to check how many columns a pivot would produce."""
    return sketches.level_counts(ParquetWarehouse(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices per app category for each day and its trailing 7-day and 28-day windows."""
    return sketches.estimate_active_devices(ParquetWarehouse(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of raw power, temperature and CPU readings per processor family."""
    return sketches.estimate_reading_quantiles(ParquetWarehouse(spark, data_dir))


def approx_heavy_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent foreground processes in each month."""
    return sketches.find_frequent_processes(
        ParquetWarehouse(spark, data_dir)["app_usage"]
    )
