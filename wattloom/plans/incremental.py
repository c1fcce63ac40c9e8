"""Tables that are updated incrementally with each load, without reprocessing earlier loads."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.levels import merge_levels
from wattloom.operators.weighted import weighted_mean, weighted_sum
from wattloom.plans import telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.devices import EncodedDevices
from wattloom.plans.matrix import FittedFeaturePipeline, Features
from wattloom.plans.panel import PIVOTS, Usage, panel_features
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.merge_tables import (
    MergeTable,
    latest_by_aggregates,
    sum_aggregates,
)
from wattloom.sources.schemas import DEVICE_DAY_KEYS, TELEMETRY_DATE_COLUMNS
from wattloom.sources.scratch import scratch_scope, materialize
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CORE_AGGREGATES = {
    "top_core": "max(top_core)",
    "days": "array_distinct(flatten(collect_list(days)))",
}


def loads(
    warehouse: Warehouse, boundaries: Sequence[datetime.datetime]
) -> Iterator[tuple[int, Warehouse]]:
    """Split the warehouse's telemetry at the given ingestion timestamps into loads numbered from 1."""
    for load_id, (start, end) in enumerate(
        zip([None, *boundaries], [*boundaries, None]), start=1
    ):
        yield load_id, warehouse.loaded_between(start, end)


def on_days_of(rows: DataFrame) -> Column:
    """Build a pushdown predicate matching the ``dt`` values in ``rows``. Its size is bounded by the number of dates."""
    return F.col("dt").isin(
        [day for (day,) in rows.select("dt").dropna().distinct().collect()]
    )


class DailyPowerTable:
    """Daily mean power per device. The underlying sums are also stored, so late-arriving rows can update the mean."""

    _MEASURES = {
        "mean": "try_divide(sum(watt_sum), sum(nrs_sum))",
        **sum_aggregates("nrs_sum", "watt_sum", "n_rows"),
        "first_load": "min(first_load)",
        "last_load": "max(last_load)",
    }

    def __init__(self, location: Location):
        self.table = MergeTable(location)

    def apply(self, package_power_df: DataFrame, cohort: Cohort, load_id: int) -> bool:
        """Merge a load's readings unless the load was already applied. Return whether they were merged."""

        def aggregate_daily_power(scope: Cohort) -> DataFrame:
            return aggregate(
                scope.rows_of(package_power_df),
                DEVICE_DAY_KEYS,
                mean=weighted_mean("mean", "nrs"),
                nrs_sum="sum(nrs)",
                watt_sum=weighted_sum("mean", "nrs"),
                n_rows="count(*)",
                first_load=f"{load_id:d}",
                last_load=f"{load_id:d}",
            )

        return self.table.merge(
            cohort.per_device(aggregate_daily_power),
            DEVICE_DAY_KEYS,
            self._MEASURES,
            load_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("watt_sum")


class AppTimeTable:
    """Daily app usage time in wide format. The schema evolves, adding a column for each new level in a load."""

    def __init__(self, location: Location):
        self.table = MergeTable(location)

    def apply(self, usage: Usage, load_id: int) -> bool:
        """Merge a load's app usage unless the load was already applied. Return whether it was merged."""
        current_version = self.table.current()
        if current_version.contains(load_id):
            return False
        levels = merge_levels(
            current_version.notes.get("levels", {}), usage.levels(["app"])
        )
        features = PIVOTS["app"].with_levels(levels).features()
        first_load_ids = dict.fromkeys(features, load_id) | current_version.notes.get(
            "since_load", {}
        )
        metadata = {"levels": levels, "since_load": first_load_ids}
        measures = sum_aggregates(*map(column_name, features))
        return self.table.merge(
            usage.pivot("app", levels), DEVICE_DAY_KEYS, measures, load_id, metadata
        )

    def read(self) -> DataFrame:
        """Read the table, filling in 0 for columns added after a day's files were written."""
        return self.table.read().fillna(0)

    def since_load(self) -> dict[str, int]:
        """Return the ID of the load that added each feature column."""
        return self.table.current().notes.get("since_load", {})


class IncrementalFeatureMatrix:
    """A cohort's feature matrix, fitted once on historical data and extended with later dates without refitting."""

    def __init__(self, location: Location, cohort: Cohort):
        self.location = location
        self.cohort = cohort
        self.history = StoredDataset(location, "history")

    def store_history(self, warehouse: Warehouse, cutoff: datetime.date) -> None:
        """Rebuild the matrix from scratch for dates before ``cutoff`` and store it with its fitted pipeline."""
        usage = Usage.of(warehouse, self.cohort).on_days(
            f"dt < {sql.date_literal(cutoff)}"
        )
        features = Features.of(usage, lambda: EncodedDevices.fit(warehouse["sysinfo"]))
        self.history.write(
            features.matrix(), {"cutoff": str(cutoff)}, attach=features.fit.store
        )

    @scratch_scope()
    def append(self, warehouse: Warehouse) -> list[str]:
        """Upsert the changed dates on or after the cutoff and return their unseen levels, which have no column.

        A date has changed if telemetry for it has arrived since the last call, or if a device that reported CPU usage
        on it has a new core count. No other dates are read.
        """
        new_days_table = self._table("new_days")
        cores_table = self._table("cores", "guid")
        pipeline = self.fit()
        watermarks = cores_table.current().notes.get("arrived_until", {})
        incremental_dfs = {
            table: warehouse[table].where(
                f"load_ts >= timestamp_micros({watermarks[table]})"
                if table in watermarks
                else "true"
            )
            for table in TELEMETRY_DATE_COLUMNS
        }
        arrivals, (top_cores_df, stale_days) = run_concurrently(
            warehouse.spark,
            lambda: _collect_latest_arrivals(incremental_dfs),
            lambda: _detect_core_changes(cores_table, incremental_dfs["cpu_states"]),
        )
        cutoff = datetime.date.fromisoformat(self.history.receipt().inputs["cutoff"])
        changed_days = sorted(
            day
            for day in {*stale_days, *(row.dt for row in arrivals)}
            if day and day >= cutoff
        )

        changed_dfs = {
            table: warehouse[table].where(F.col(date_column).isin(changed_days))
            for table, date_column in TELEMETRY_DATE_COLUMNS.items()
        }
        # Add one synthetic row per device to carry over its core count from the dates that are not read.
        all_cores_df = (
            stack([top_cores_df, cores_table.read()])
            if cores_table.exists()
            else top_cores_df
        )
        core_ids_df = all_cores_df.selectExpr(
            "guid", f"{telemetry.core_id_from_rank('top_core')} AS cpu_id"
        )
        changed_dfs["cpu_states"] = stack([changed_dfs["cpu_states"], core_ids_df])
        usage = Usage.of(warehouse.with_tables(**changed_dfs), self.cohort)
        unseen_levels = sorted(
            set(panel_features(usage.levels())) - set(panel_features(pipeline.levels))
        )

        matrix_df = pipeline.matrix(pipeline.panel(usage, warehouse["sysinfo"]))
        measures = latest_by_aggregates(
            "build", *matrix_df.columns[len(DEVICE_DAY_KEYS) :]
        )
        metadata = {
            "arrived_until": watermarks
            | {
                row.source: row.until
                for row in sorted(arrivals, key=lambda row: row.until)
            }
        }
        # Commit the watermarks last, so a retry after a failure picks up the same rows and rebuilds the same dates.
        new_days_table.merge(
            matrix_df.withColumn("build", F.lit(new_days_table.current().number)),
            DEVICE_DAY_KEYS,
            measures,
        )
        cores_table.merge(top_cores_df, ["guid"], _CORE_AGGREGATES, notes=metadata)
        if unseen_levels:
            log.warning(
                "these levels appeared after the fit and have no column: %s",
                unseen_levels,
            )
        return unseen_levels

    def read(self) -> DataFrame:
        return self.history.read().unionByName(self.new_days())

    def new_days(self) -> DataFrame:
        new_days_table = self._table("new_days")
        return (
            new_days_table.read().drop("build")
            if new_days_table.exists()
            else self.history.read().where("false")
        )

    def fit(self) -> FittedFeaturePipeline:
        return FittedFeaturePipeline.restore(self.history.attachment())

    def _table(self, name: str, clustered_by: str = "dt") -> MergeTable:
        """Return a merge table scoped to the current history build."""
        receipt = self.history.receipt()
        if receipt is None:
            raise FileNotFoundError(f"no history is stored at {self.location}")
        return MergeTable(self.location / name / receipt.id, clustered_by)


def _collect_latest_arrivals(incremental_dfs: dict[str, DataFrame]) -> list[Row]:
    """Collect the latest ingestion timestamp, in microseconds, for each source and date with new rows."""
    arrivals_df = stack(
        df.selectExpr(
            f"'{table}' AS source", f"{TELEMETRY_DATE_COLUMNS[table]} AS dt", "load_ts"
        )
        for table, df in incremental_dfs.items()
    )
    return aggregate(
        arrivals_df, ["source", "dt"], until="unix_micros(max(load_ts))"
    ).collect()


def _detect_core_changes(
    cores_table: MergeTable, cpu_states_df: DataFrame
) -> tuple[DataFrame, list[datetime.date]]:
    """Return each device's highest core and usage dates in the new rows, plus the stored dates that are now stale.

    A device's stored dates become stale when its highest core increases.
    """
    daily_cpu_df = telemetry.cpu_sums(cpu_states_df.where("guid IS NOT NULL"))
    top_cores_df = aggregate(
        daily_cpu_df,
        ["guid"],
        top_core="max(top_core)",
        days="collect_set(IF(total_rows > 0, dt, NULL))",
    )
    top_cores_df = materialize(top_cores_df, "cores")
    if not cores_table.exists():
        return top_cores_df, []
    joined_df = cores_table.read().join(
        top_cores_df.selectExpr("guid", "top_core AS new_top"), "guid"
    )
    stale_days_df = (
        joined_df.where("new_top > coalesce(top_core, 0)")
        .selectExpr("explode(days)")
        .distinct()
    )
    return top_cores_df, [day for (day,) in stale_days_df.collect()]
