"""A power model bundled with its fitted feature pipeline, for inference on raw telemetry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.models.linear import PREDICTION_COLUMN, LinearModel
from wattloom.operators.fitted import Fitted
from wattloom.plans.matrix import FittedFeaturePipeline
from wattloom.plans.panel import Usage
from wattloom.sources.schemas import DEVICE_DAY_KEYS


@dataclass
class PowerPredictor(Fitted):
    """Outputs ``predicted_power`` alongside measured power for each unscaled panel row of an encoded device."""

    features: FittedFeaturePipeline
    model: LinearModel

    def predict(self, usage: Usage, device_records: DataFrame) -> DataFrame:
        """Predict daily power from the telemetry of any cohort or period, without refitting."""
        usage.check()
        return self.transform(self.features.panel(usage, device_records))

    def predict_unmetered(self, panel: DataFrame) -> DataFrame:
        """Predict power for device-days with a null ``power_mean``.

        ``reason`` is ``no_rows`` if the day has no power readings, or ``no_mean`` if it has readings but no mean.
        """
        scored_df = self.transform(panel.where("power_mean IS NULL"))
        return scored_df.selectExpr(
            *DEVICE_DAY_KEYS,
            "IF(metered, 'no_mean', 'no_rows') AS reason",
            PREDICTION_COLUMN,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(self.features.transform(dataset))
        return scored_df.selectExpr(
            *DEVICE_DAY_KEYS, "metered", "power_mean", PREDICTION_COLUMN
        )
