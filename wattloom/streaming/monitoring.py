"""Streaming job that monitors a deployed power model's prediction error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.models.linear import PREDICTION_COLUMN
from wattloom.operators.frames import aggregate
from wattloom.operators.weighted import weighted_sum
from wattloom.plans.incremental import on_days_of
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import PathLike
from wattloom.sources.merge_tables import (
    MergeTable,
    latest_by_aggregates,
    sum_aggregates,
)
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import scratch_scope, materialize
from wattloom.sources.warehouse import ParquetWarehouse
from wattloom.streaming.job import MergeStreamJob


class ModelErrorStream(MergeStreamJob):
    """Maintains daily error metrics for stored predictions against the power readings received so far.

    Late readings update the metrics for their event date.
    """

    def __init__(
        self, warehouse: ParquetWarehouse, predictions: StoredDataset, folder: PathLike
    ):
        super().__init__(warehouse, folder)
        self.predictions = predictions
        self.readings = MergeTable(self.folder / "readings")
        self.errors = MergeTable(self.folder / "daily_errors")

    def rows(self) -> DataFrame:
        return self.warehouse.stream("package_power")

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sums_df = materialize(
            aggregate(
                batch_df,
                DEVICE_DAY_KEYS,
                watt_sum=weighted_sum("mean", "nrs"),
                nrs="sum(nrs)",
            ),
            "readings",
        )
        self.readings.merge(
            sums_df, DEVICE_DAY_KEYS, sum_aggregates("watt_sum", "nrs"), batch_id
        )
        predictions_df = self.predictions.read().selectExpr(
            *DEVICE_DAY_KEYS, PREDICTION_COLUMN
        )
        errors_df = _compute_daily_errors(
            self.readings.read()
            .join(predictions_df, DEVICE_DAY_KEYS)
            .where(on_days_of(sums_df))
        )
        measures = latest_by_aggregates("batch", *errors_df.columns[1:])
        self.errors.merge(
            errors_df.selectExpr("*", f"{batch_id:d}L AS batch"),
            ["dt"],
            measures,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.errors.read().drop("batch")


def _compute_daily_errors(readings_df: DataFrame) -> DataFrame:
    daily_df = readings_df.selectExpr(
        "dt", PREDICTION_COLUMN, "try_divide(watt_sum, nrs) AS actual"
    ).where("actual IS NOT NULL")
    return aggregate(
        daily_df,
        ["dt"],
        n_devices="count(*)",
        mean_power="avg(actual)",
        mean_predicted=f"avg({PREDICTION_COLUMN})",
        mse=f"avg(pow(actual - {PREDICTION_COLUMN}, 2))",
    )
