"""Tests that streaming output is unaffected by arrival order, micro-batch boundaries and mid-batch failures."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, connect_duckdb
from tests.helpers import assert_same_rows, frame, rows_of
from wattloom import FLEET, Cohort, ParquetWarehouse
from wattloom.plans.devices import DeviceEncoder, get_rejected_records
from wattloom.plans.extracts import EVENT_DATASETS, extract
from wattloom.queries.definitions import build_sql_definition
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.schemas import SCHEMAS
from wattloom.streaming.devices import DeviceStateStream
from wattloom.streaming.monitoring import ModelErrorStream
from wattloom.streaming.readings import (
    CpuUsageStream,
    DailyPowerStream,
    HeatAndPowerStream,
)
from wattloom.streaming.usage import AppTimeStream, ExtractStreams, WebTotalsStream


class MicroBatchFeeder:
    """Writes each source table to the stream input directory as two batches of shuffled rows."""

    def __init__(self, source: Path, target: Path):
        self.source, self.target = source, target

    def deliver(self, batch_index: int) -> None:
        for name in SCHEMAS:
            table = pq.read_table(self.source / f"{name}.parquet")
            row_indices = np.random.default_rng(4).permutation(table.num_rows)
            batches = (
                [row_indices, row_indices[:0]]
                if name == "app_categories"
                else np.array_split(row_indices, 2)
            )
            (self.target / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(batches[batch_index]),
                self.target / f"{name}.parquet" / f"{batch_index}.parquet",
            )

    def run_with_a_stop(self, job_factory):
        """Process the first batch, fail the second right after one table commits, then restart the job."""
        original_publish = Location.publish_json

        def publish_then_fail(location, value):
            original_publish(location, value)
            raise OSError("stopped")

        self.deliver(0)
        job_factory().run()
        self.deliver(1)
        with mock.patch.object(
            Location, "publish_json", publish_then_fail
        ), pytest.raises(StreamingQueryException):
            job_factory().run()
        return job_factory().run()


@pytest.fixture
def feed(odd_dir, tmp_path):
    return MicroBatchFeeder(odd_dir, tmp_path / "arriving")


def assert_matches_definition(result_df, definition_name, odd_dir):
    expected = (
        connect_duckdb(odd_dir)
        .sql(build_sql_definition(definition_name))
        .to_arrow_table()
    )
    assert_same_table(result_df.toArrow().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "stream, name",
    [
        (DailyPowerStream, "stream_daily_power"),
        (AppTimeStream, "stream_app_time"),
        (CpuUsageStream, "stream_cpu_normalized"),
        (HeatAndPowerStream, "stream_heat_and_power"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, warehouse, feed, folder, odd_dir, stream, name
):
    stream_source = ParquetWarehouse(spark, feed.target)
    cohort = Cohort.of_studies(warehouse)
    job = feed.run_with_a_stop(lambda: stream(stream_source, cohort, folder))
    assert_matches_definition(job.result(), name, odd_dir)


def test_late_web_rows_are_counted_and_stored_exactly_once(
    spark, warehouse, feed, folder, odd_dir
):
    stream_source = ParquetWarehouse(spark, feed.target)
    cohort = Cohort.of_studies(warehouse)
    job = feed.run_with_a_stop(lambda: WebTotalsStream(stream_source, cohort, folder))
    assert_matches_definition(job.result(), "stream_web_late_rows", odd_dir)
    assert (
        job.late_rows().count() == job.result().selectExpr("sum(n_late)").first()[0] > 0
    )


def test_device_state_keeps_latest_record_and_quarantines_exactly_once(
    spark, warehouse, feed, folder, odd_dir
):
    stream_source = ParquetWarehouse(spark, feed.target)
    encoding = DeviceEncoder().fit(warehouse["sysinfo"])
    job = feed.run_with_a_stop(
        lambda: DeviceStateStream(stream_source, encoding, folder)
    )
    assert_matches_definition(job.result(), "stream_device_state", odd_dir)
    assert_same_rows(
        job.quarantine.read(),
        get_rejected_records(warehouse["sysinfo_updates"]).distinct(),
    )


def test_late_readings_update_daily_model_error(
    spark, warehouse, feed, folder, odd_dir
):
    daily_power_df = extract(warehouse, "power", Cohort.of_studies(warehouse))
    predictions = StoredDataset(folder, "predictions").write(
        daily_power_df.selectExpr("guid", "dt", "10D AS predicted_power")
    )
    stream_source = ParquetWarehouse(spark, feed.target)
    job = feed.run_with_a_stop(
        lambda: ModelErrorStream(stream_source, predictions, folder)
    )
    expected_sql = f"""
        SELECT dt, count(*) AS n_devices, avg(power_mean) AS mean_power, 10::DOUBLE AS mean_predicted,
               avg((power_mean - 10) ** 2) AS mse
        FROM ({build_sql_definition("measured_days")}) GROUP BY dt
    """
    assert_same_table(
        job.result().toArrow(),
        connect_duckdb(odd_dir).sql(expected_sql).to_arrow_table(),
    )


def test_large_cohort_extracts_ingest_each_row_exactly_once(
    unbroadcast, warehouse, feed, folder, odd_dir
):
    cohort = Cohort.of_studies(ParquetWarehouse(unbroadcast, odd_dir))
    for batch_index in (0, 1):
        feed.deliver(batch_index)
        job = ExtractStreams(
            ParquetWarehouse(unbroadcast, feed.target), cohort, folder
        ).run()
    for name in EVENT_DATASETS:
        assert_same_rows(
            job.dataset(name), extract(warehouse, name, Cohort.of_studies(warehouse))
        )


def test_core_row_alone_updates_past_days_and_can_lower_core_count(
    spark, warehouse, folder
):
    job = CpuUsageStream(warehouse, FLEET, folder)
    snapshots = []
    for batch_id, (day, cpu_id) in enumerate(
        [("2023-11-05", "_TOTAL"), ("2024-02-05", "15"), ("2024-02-06", "9")]
    ):
        batch_df = frame(
            spark,
            "guid string, cpu_id string, sample_count bigint, average double",
            ("a", cpu_id, 1, 2),
        )
        job.apply(batch_df.selectExpr("*", f"DATE'{day}' AS dt"), batch_id)
        snapshots.append(rows_of(job.result().select("cores", "norm_usage")))
    assert snapshots == [[], [(16, 32)], [(10, 20)]]
