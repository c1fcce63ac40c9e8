"""Streaming jobs that update stored tables. Each job runs until it has processed all available input."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions import sql
from wattloom.models.linear import PREDICTION_COLUMN
from wattloom.models.training import InsufficientDataError, train_on_all_rows
from wattloom.operators.frames import aggregate, create_local_df, stack
from wattloom.plans import devices
from wattloom.plans.cohort import Cohort
from wattloom.plans.matrix import Features
from wattloom.queries.upkeep import CUTOFF_DATE
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.warehouse import ParquetWarehouse
from wattloom.streaming.devices import DeviceStateStream
from wattloom.streaming.job import MergeStreamJob
from wattloom.streaming.monitoring import ModelErrorStream
from wattloom.streaming.readings import (
    CpuUsageStream,
    DailyPowerStream,
    HeatAndPowerStream,
)
from wattloom.streaming.usage import AppTimeStream, ExtractStreams, WebTotalsStream


def _run_stream_job(
    job: type[MergeStreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    warehouse = ParquetWarehouse(spark, data_dir)
    return (
        job(
            warehouse,
            Cohort.of_studies(warehouse),
            create_scratch_folder(spark, "stream"),
        )
        .run()
        .result()
    )


def stream_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cohort's app, web and temperature rows into their datasets and return daily totals."""
    warehouse = ParquetWarehouse(spark, data_dir)
    job = ExtractStreams(
        warehouse, Cohort.of_studies(warehouse), create_scratch_folder(spark, "stream")
    ).run()
    duration_cols = {
        "sw_usage": "frgnd_proc_duration_ms",
        "web_usage": "duration_ms",
        "temp": "duration_ms",
    }
    extracts_df = stack(
        job.dataset(name).selectExpr(
            f"'{name}' AS dataset", *DEVICE_DAY_KEYS, f"{duration_col} AS spent"
        )
        for name, duration_col in duration_cols.items()
    )
    return aggregate(
        extracts_df,
        ["dataset", "dt"],
        n_rows="count(*)",
        n_devices="count(DISTINCT guid)",
        duration_ms="sum(spent)",
    )


def stream_daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cohort device's daily mean power from a stream."""
    return _run_stream_job(DailyPowerStream, spark, data_dir)


def stream_app_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily foreground time and active device counts per app category from a stream."""
    return _run_stream_job(AppTimeStream, spark, data_dir)


def stream_cpu_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update core-normalised daily CPU usage from a stream, recomputing it when a device's core count changes."""
    return _run_stream_job(CpuUsageStream, spark, data_dir)


def stream_heat_and_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mean temperature and power per device-day from two streams."""
    return _run_stream_job(HeatAndPowerStream, spark, data_dir)


def stream_web_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily browsing totals from a stream, deduplicating re-sent rows and separating out late arrivals."""
    return _run_stream_job(WebTotalsStream, spark, data_dir)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each updated device's latest encoded attributes and count of unseen categories from a stream."""
    warehouse = ParquetWarehouse(spark, data_dir)
    encoding = devices.DeviceEncoder().fit(warehouse["sysinfo"])
    job = DeviceStateStream(warehouse, encoding, create_scratch_folder(spark, "stream"))
    numeric_cols = [devices.AGE_ENCODER.column, *devices.NUMERIC_ATTRIBUTES]
    return (
        job.run()
        .result()
        .selectExpr(
            "guid", "update_id", "n_updates", "portable", *numeric_cols, "n_unseen"
        )
    )


def stream_model_error(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Train on days before ``cutoff``, predict the remaining days and track daily model error from a stream."""
    warehouse = ParquetWarehouse(spark, data_dir)
    folder = create_scratch_folder(spark, "stream")
    matrix_df = Features.build(warehouse, before=cutoff).matrix()
    is_history = f"dt < {sql.date_literal(cutoff)}"
    try:
        model = train_on_all_rows(matrix_df.where(is_history))
    except InsufficientDataError:
        return create_local_df(
            spark,
            [],
            "dt date, n_devices bigint, mean_power double, mean_predicted double, mse double",
        )
    scored_df = model.transform(matrix_df.where(f"NOT {is_history}")).selectExpr(
        *DEVICE_DAY_KEYS, PREDICTION_COLUMN
    )
    predictions = StoredDataset(folder, "predictions").write(scored_df)
    return ModelErrorStream(warehouse, predictions, folder).run().result()
