"""Build the daily panel: unscaled app time, temperature, browsing and CPU usage, with one row per device and day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently, run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name
from wattloom.operators.frames import stack
from wattloom.operators.joins import merge_join
from wattloom.operators.levels import Levels, collect_levels
from wattloom.operators.pivot import Pivot
from wattloom.plans import telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.extracts import Extracts
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.warehouse import Warehouse

PIVOTS = {
    "app": Pivot(
        DEVICE_DAY_KEYS, "frgnd_proc_duration_ms", ["sw_category", "sw_event_name"]
    ),
    "web": Pivot(
        DEVICE_DAY_KEYS, "duration_ms", ["web_parent_category", "web_sub_category"]
    ),
}


def get_panel_feature_groups(levels: Levels) -> dict[str, list[str]]:
    """Return the panel's feature names in column order, grouped by telemetry source."""
    return {
        "app": PIVOTS["app"].with_levels(levels).features(),
        "temperature": ["temp_avg"],
        "web": PIVOTS["web"].with_levels(levels).features(),
        "cpu": ["cpu_norm_usage", "nrs"],
    }


def panel_features(levels: Levels) -> list[str]:
    """Return the panel's feature names in column order."""
    return [
        feature
        for features in get_panel_feature_groups(levels).values()
        for feature in features
    ]


def get_panel_columns(levels: Levels) -> list[str]:
    """Return the column names of the panel's features."""
    return [column_name(feature) for feature in panel_features(levels)]


class Usage:
    """A cohort's extracts and the process-to-category lookup table."""

    def __init__(self, extracts: Extracts, app_categories: DataFrame):
        self.spark = app_categories.sparkSession
        self.extracts = extracts
        self.app_categories = app_categories

    @classmethod
    def of(cls, warehouse: Warehouse, cohort: Cohort | None = None) -> Usage:
        """Read usage data directly from the source tables. The cohort defaults to the devices in all studies."""
        return cls(Extracts.of(warehouse, cohort), warehouse["app_categories"])

    def on_days(self, condition: str) -> Usage:
        """Filter the usage data by a SQL condition on ``dt``."""
        return Usage(self.extracts.on_days(condition), self.app_categories)

    def check(self) -> None:
        telemetry.validate_category_lookup(self.app_categories)

    def levels(self, pivot_names: Sequence[str] = tuple(PIVOTS)) -> Levels:
        """Validate the lookup table and collect the pivot levels from the extracts, before the panel joins."""
        return run_concurrently(
            self.spark, lambda: collect_levels(self.level_rows(pivot_names)), self.check
        )[0]

    def level_rows(
        self,
        pivot_names: Sequence[str] = tuple(PIVOTS),
        by: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the pivot levels as rows, optionally grouped by named expressions over ``dt``."""
        level_dfs = map_concurrently(
            self.spark,
            lambda name: self.extracts.level_rows(
                PIVOTS[name], partial(self.events, name), by
            ),
            pivot_names,
        )
        return stack(level_dfs.values())

    def devices_with(self, levels: Levels) -> DataFrame:
        """Return the devices that have each given level (at least one). May include devices outside a large cohort."""
        device_level_dfs = []
        for name, pivot in PIVOTS.items():
            if predicates := [
                sql.is_one_of(column, levels[column])
                for column in pivot.columns
                if levels.get(column)
            ]:
                events_df = self.events(name, self.extracts.prefiltered()).where(
                    " OR ".join(predicates)
                )
                device_level_dfs.append(
                    pivot.level_rows(
                        pivot.combinations(events_df).drop("dt").distinct()
                    )
                )
        return stack(device_level_dfs)

    def events(self, pivot_name: str, extracts: Extracts) -> DataFrame:
        """Return the input rows for the ``app`` or ``web`` pivot."""
        if pivot_name == "app":
            return telemetry.with_app_category(
                extracts["sw_usage"], self.app_categories
            )
        return extracts["web_usage"]

    def pivot(self, pivot_name: str, levels: Levels | None = None) -> DataFrame:
        """Pivot ``app`` or ``web`` time in milliseconds to one row per device-day and one column per level."""
        model = PIVOTS[pivot_name].with_levels(
            self.levels([pivot_name]) if levels is None else levels
        )
        return self.extracts.per_device(
            lambda extracts: model.transform(self.events(pivot_name, extracts))
        )

    def readings(self, *device_tables: DataFrame) -> DataFrame:
        """Inner-join daily temperature and CPU usage, and add the columns of any tables with one row per device.

        The CPU data is narrow and already partitioned by device to count cores. All joins on ``guid``, including the
        join with a large cohort, are applied to it so that wide rows are never shuffled twice.
        """
        cpu_df = self.extracts["cpu_util"].withColumnRenamed(
            "norm_usage", "cpu_norm_usage"
        )
        for device_df in device_tables:
            cpu_df = merge_join(cpu_df, device_df, ["guid"], "left")
        return merge_join(
            telemetry.daily_temperature(self.extracts.prefiltered()["temp"]),
            cpu_df,
            DEVICE_DAY_KEYS,
        )

    def metered_readings(self, *device_tables: DataFrame) -> DataFrame:
        """Return the readings with ``power_mean`` and a ``metered`` flag for days that have any power rows."""
        power_df = self.extracts.prefiltered()["power"].selectExpr(
            *DEVICE_DAY_KEYS, "mean AS power_mean", "true AS metered"
        )
        joined_df = merge_join(
            self.readings(*device_tables), power_df, DEVICE_DAY_KEYS, "left"
        )
        return joined_df.withColumn("metered", F.expr("metered IS NOT NULL"))

    def panel(
        self, levels: Levels | None = None, readings_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the panel of device-days with both app time and readings. Web features are null on days without browsing.

        Each input is first aggregated by device-day, so the joins share the same partitioning and avoid key skew.
        """
        if levels is None:
            levels = self.levels()
        if readings_df is None:
            readings_df = self.readings()
        extracts = self.extracts.prefiltered()
        app_df, web_df = (
            PIVOTS[name].with_levels(levels).transform(self.events(name, extracts))
            for name in PIVOTS
        )
        joined_df = merge_join(
            merge_join(app_df, readings_df, DEVICE_DAY_KEYS),
            web_df,
            DEVICE_DAY_KEYS,
            "left",
        )
        return joined_df.selectExpr(
            *dict.fromkeys(
                [*DEVICE_DAY_KEYS, *get_panel_columns(levels), *readings_df.columns]
            )
        )
