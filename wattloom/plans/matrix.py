"""Build the numeric feature matrix from the scaled panel, the power target, and device and calendar features.

The panel is computed and materialized once, along with daily power and compact device codes. Scaling, splitting,
fitting and prediction then scan the materialized rows without further joins or shuffles.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import to_long
from wattloom.operators.levels import Levels
from wattloom.operators.scaling import Scaling, Standardizer
from wattloom.plans.cohort import Cohort
from wattloom.plans.devices import (
    ENCODED_ATTRIBUTES,
    IS_ENCODED,
    DeviceEncoding,
    EncodedDevices,
)
from wattloom.plans.panel import Usage, get_panel_columns, get_panel_feature_groups
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import materialize
from wattloom.sources.warehouse import Warehouse

CALENDAR_FEATURES = ["day_of_week", "month_of_year"]

# Filter predicate for the panel rows included in the matrix, and the expression for their target value.
IN_MATRIX = f"metered AND {IS_ENCODED}"
TARGET_EXPR = f"coalesce({sql.finite_or_null('power_mean')}, 0D)"


@dataclass
class FittedFeaturePipeline(Fitted):
    """Fitted state needed to build the feature matrix: pivot levels, panel scaling and device encoding.

    Transforms the output of :meth:`panel` into features. Missing panel values are imputed with 0, the feature's mean
    after scaling, so a day without browsing is treated as an average day.
    """

    levels: dict[str, list[str]]
    scaling: Scaling
    encoding: DeviceEncoding

    def panel(self, usage: Usage, sysinfo_df: DataFrame) -> DataFrame:
        """Build the unscaled panel for any cohort or period using the fitted levels and device encoding."""
        return usage.panel(
            self.levels, usage.metered_readings(self.encoding.codes(sysinfo_df))
        )

    def matrix(self, rows: DataFrame) -> DataFrame:
        """Return one row per panel day with power data and an encoded device, filling missing ``power_mean`` with 0."""
        return self._expand(rows.where(IN_MATRIX), [f"{TARGET_EXPR} AS power_mean"])

    def groups(self) -> dict[str, list[str]]:
        """Return the matrix's feature names by feature group."""
        return {
            **get_panel_feature_groups(self.levels),
            "device": self.encoding.features(),
            "calendar": CALENDAR_FEATURES,
        }

    def cells(self, matrix_df: DataFrame) -> DataFrame:
        """Unpivot a keyed matrix to one row per device-day and feature, omitting zero-valued device indicators."""
        return to_long(
            matrix_df, DEVICE_DAY_KEYS, sparse=self.encoding.indicators.features()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Compute features for all panel days of encoded devices, with ``metered`` and a nullable ``power_mean``."""
        return self._expand(dataset.where(IS_ENCODED), ["power_mean", "metered"])

    def _expand(self, rows: DataFrame, power_exprs: list[str]) -> DataFrame:
        panel_columns = map(column_name, self.scaling.spreads)
        selected_df = rows.selectExpr(
            *DEVICE_DAY_KEYS,
            *panel_columns,
            *power_exprs,
            *ENCODED_ATTRIBUTES,
            *sql.calendar_features("dt"),
        )
        return self.encoding.indicators.from_slots(self.scaling.transform(selected_df))


class Features:
    """A materialized panel and its feature pipeline. Scaling is fitted lazily so other passes can run concurrently."""

    def __init__(
        self, rows: DataFrame, pipeline_factory: Callable[[], FittedFeaturePipeline]
    ):
        self.rows = rows
        self._find_fit = pipeline_factory

    @classmethod
    def build(
        cls,
        warehouse: Warehouse,
        cohort: Cohort | None = None,
        before: datetime.date | None = None,
    ) -> Features:
        """Build features from the source tables without persisting extracts. The device encoding is fitted fleet-wide."""
        return cls.of(
            Usage.of(warehouse, cohort),
            lambda: EncodedDevices.fit(warehouse["sysinfo"]),
            before,
        )

    @classmethod
    def of(
        cls,
        usage: Usage,
        encode_devices: Callable[[], EncodedDevices],
        before: datetime.date | None = None,
    ) -> Features:
        """Build features, fitting levels and scaling on all days or only on those earlier than ``before``.

        Scaling statistics include panel days that have no power readings or device attributes.
        """
        date_filter = "true" if before is None else f"dt < {sql.date_literal(before)}"
        panel_df, levels, encoding = stage_panel(
            usage,
            encode_devices,
            levels_from=usage.on_days(date_filter) if before else usage,
        )
        standardizer = Standardizer(get_panel_columns(levels), fill=0.0)
        return cls(
            panel_df,
            lambda: FittedFeaturePipeline(
                levels, standardizer.fit(panel_df.where(date_filter)), encoding
            ),
        )

    @cached_property
    def fit(self) -> FittedFeaturePipeline:
        return self._find_fit()

    def matrix(self, keep_keys: bool = True) -> DataFrame:
        """Return the feature matrix; see :meth:`FittedFeaturePipeline.matrix`."""
        matrix_df = self.fit.matrix(self.rows)
        return matrix_df if keep_keys else matrix_df.drop(*DEVICE_DAY_KEYS)

    def matrix_keys(self) -> DataFrame:
        """Return the device-day keys of the matrix rows."""
        return self.rows.where(IN_MATRIX).selectExpr(*DEVICE_DAY_KEYS)


def stage_panel(
    usage: Usage,
    encode_devices: Callable[[], EncodedDevices],
    *device_tables: DataFrame,
    levels_from: Usage,
) -> tuple[DataFrame, Levels, DeviceEncoding]:
    """Materialize the panel with power and device codes, and return it with its pivot levels and device encoding."""

    def build_encoded_readings() -> tuple[DeviceEncoding, DataFrame]:
        devices = encode_devices()
        return devices.encoding, usage.metered_readings(devices.codes, *device_tables)

    levels, (encoding, readings_df) = run_concurrently(
        usage.spark, levels_from.levels, build_encoded_readings
    )
    return materialize(usage.panel(levels, readings_df), "panel"), levels, encoding
