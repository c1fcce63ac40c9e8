"""Streaming jobs for app and web usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.plans import telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.extracts import EVENT_DATASETS
from wattloom.plans.incremental import on_days_of
from wattloom.sources.locations import PathLike
from wattloom.sources.merge_tables import MergeTable, sum_aggregates
from wattloom.sources.schemas import DEVICE_DAY_KEYS, SCHEMAS
from wattloom.sources.warehouse import ParquetWarehouse
from wattloom.streaming.job import MergeStreamJob, StreamJob
from wattloom.streaming.ledger import SeenKeyStore

GRACE_DAYS = 3


class ExtractStreams(StreamJob):
    """Appends the cohort's app, web and temperature rows to their datasets."""

    def __init__(self, warehouse: ParquetWarehouse, cohort: Cohort, folder: PathLike):
        super().__init__(warehouse, folder)
        self.cohort = cohort

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            name: self._appending(
                self.cohort.rows_of(transform(self.warehouse.stream(table))), name
            )
            for name, (table, transform) in EVENT_DATASETS.items()
        }

    def dataset(self, name: str) -> DataFrame:
        """Read the rows written to the named dataset so far."""
        table, transform = EVENT_DATASETS[name]
        return self.spark.read.schema(transform(self.warehouse[table]).schema).parquet(
            (self.folder / name).path
        )


class AppTimeStream(MergeStreamJob):
    """Maintains foreground time and an exact count of active devices per day and app category."""

    _KEYS = [*DEVICE_DAY_KEYS, "sw_category"]

    def __init__(self, warehouse: ParquetWarehouse, cohort: Cohort, folder: PathLike):
        super().__init__(warehouse, folder)
        telemetry.validate_category_lookup(warehouse["app_categories"])
        self.cohort = cohort
        self.active = SeenKeyStore(
            MergeTable(self.folder / "active"), self._KEYS, on_days_of
        )
        self.totals = MergeTable(self.folder / "totals")

    def rows(self) -> DataFrame:
        return telemetry.app_events(self.warehouse.stream("app_usage")).where(
            "dt IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_device_usage(cohort: Cohort) -> DataFrame:
            events_df = telemetry.with_app_category(
                cohort.rows_of(batch_df), self.warehouse["app_categories"]
            )
            duration_expr = "coalesce(sum(frgnd_proc_duration_ms), 0)"
            return aggregate(
                events_df, self._KEYS, n_rows="count(*)", duration_ms=duration_expr
            )

        def merge_totals(usage_df: DataFrame) -> None:
            keys = ["dt", "sw_category"]
            measures = sum_aggregates("n_rows", "n_devices", "duration_ms")
            totals_df = aggregate(
                usage_df.selectExpr("*", "int(is_new) AS n_devices"), keys, **measures
            )
            self.totals.merge(totals_df, keys, measures, batch_id)

        self.active.record(
            self.cohort.per_device(aggregate_device_usage), batch_id, merge_totals
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class WebTotalsStream(MergeStreamJob):
    """Maintains deduplicated daily browsing totals and writes late rows to a separate dataset.

    A row is late if its ``load_ts`` is more than ``grace_days`` after its event date. This is independent of
    processing time, so a replay or backfill applies the same daily cutoff as the live stream.
    """

    _VISIT = ["browser", "parent_category", "sub_category", "duration_ms"]
    _KEYS = [*DEVICE_DAY_KEYS, "late", *_VISIT]

    def __init__(
        self,
        warehouse: ParquetWarehouse,
        cohort: Cohort,
        folder: PathLike,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(warehouse, folder)
        self.cohort = cohort
        self.visits = SeenKeyStore(
            MergeTable(self.folder / "visits"), self._KEYS, on_days_of
        )
        self.totals = MergeTable(self.folder / "totals")
        self._is_late = f"datediff({sql.utc_date('load_ts')}, dt) > {grace_days:d}"

    def rows(self) -> DataFrame:
        return self.warehouse.stream("web_visits").where("dt IS NOT NULL")

    def writers(self) -> dict[str, DataStreamWriter]:
        late_df = self.cohort.rows_of(self.rows().where(self._is_late))
        return {**super().writers(), "late": self._appending(late_df, "late")}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def deduplicate_visits(cohort: Cohort) -> DataFrame:
            # Late rows are only counted, so null out their visit columns to collapse them into one row per device-day.
            visit_exprs = [
                f"IF({self._is_late}, NULL, {column}) AS {column}"
                for column in self._VISIT
            ]
            visits_df = cohort.rows_of(batch_df).selectExpr(
                *DEVICE_DAY_KEYS, f"{self._is_late} AS late", *visit_exprs
            )
            return aggregate(visits_df, self._KEYS, n_rows="count(*)")

        def merge_totals(visits_df: DataFrame) -> None:
            agg_exprs = {
                "duration_ms": "coalesce(sum(IF(is_new, duration_ms, 0)), 0)",
                "n_kept": "count_if(is_new AND NOT late)",
                "n_repeats": "sum(IF(late, 0, n_rows - int(is_new)))",
                "n_late": "sum(IF(late, n_rows, 0))",
            }
            self.totals.merge(
                aggregate(visits_df, DEVICE_DAY_KEYS, **agg_exprs),
                DEVICE_DAY_KEYS,
                sum_aggregates(*agg_exprs),
                batch_id,
            )

        self.visits.record(
            self.cohort.per_device(deduplicate_visits), batch_id, merge_totals
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def late_rows(self) -> DataFrame:
        """Read the unmodified late-arriving rows."""
        return self.spark.read.schema(SCHEMAS["web_visits"]).parquet(
            (self.folder / "late").path
        )
