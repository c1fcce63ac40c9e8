"""Incremental batch loads for stored tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions import sql
from wattloom.operators.frames import to_long
from wattloom.plans.cohort import Cohort
from wattloom.plans.incremental import (
    AppTimeTable,
    DailyPowerTable,
    IncrementalFeatureMatrix,
    loads,
)
from wattloom.plans.panel import Usage
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.warehouse import ParquetWarehouse

# Arrival timestamps (UTC) that separate consecutive loads, and the exclusive end date of the historical period.
LOAD_BOUNDARIES = (datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1))
CUTOFF_DATE = datetime.date(2024, 2, 1)


def daily_power_merge(
    spark: SparkSession, data_dir: str, boundaries: tuple = LOAD_BOUNDARIES
) -> DataFrame:
    """Incrementally merge power readings into a stored daily table, updating days affected by late-arriving rows."""
    warehouse = ParquetWarehouse(spark, data_dir)
    table = DailyPowerTable(create_scratch_folder(spark, "daily_power"))
    cohort = Cohort.of_studies(warehouse)
    for load_id, load in loads(warehouse, boundaries):
        table.apply(load["package_power"], cohort, load_id)
    return table.read().drop("n_rows")


def app_pivot_merge(
    spark: SparkSession, data_dir: str, boundaries: tuple = LOAD_BOUNDARIES
) -> DataFrame:
    """Incrementally merge app usage into a stored wide table and report which load added each feature."""
    warehouse = ParquetWarehouse(spark, data_dir)
    table = AppTimeTable(create_scratch_folder(spark, "app_time"))
    cohort = Cohort.of_studies(warehouse)
    for load_id, load in loads(warehouse, boundaries):
        table.apply(Usage.of(load, cohort), load_id)
    first_load_expr = sql.lookup(
        "feature",
        {feature: str(load) for feature, load in table.since_load().items()},
        "int",
    )
    return to_long(table.read(), DEVICE_DAY_KEYS, "duration_ms", "bigint").selectExpr(
        "*", f"{first_load_expr} AS since_load"
    )


def append_new_days(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Write the feature matrix for days before ``cutoff``, then append the remaining days without refitting.

    Return the appended days in long format.
    """
    warehouse = ParquetWarehouse(spark, data_dir)
    matrix = IncrementalFeatureMatrix(
        create_scratch_folder(spark, "matrix"), Cohort.of_studies(warehouse)
    )
    matrix.store_history(warehouse, cutoff)
    matrix.append(warehouse)
    return matrix.fit().cells(matrix.new_days())
