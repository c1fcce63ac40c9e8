"""A cohort's five telemetry datasets, computed from the warehouse or stored in an investigation's raw directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import map_concurrently, run_concurrently
from wattloom.operators.frames import aggregate, create_local_df, stack
from wattloom.operators.levels import collect_levels
from wattloom.operators.pivot import Aggregate, Pivot
from wattloom.plans import telemetry
from wattloom.plans.at_source import SqlSource
from wattloom.plans.cohort import FLEET, Cohort
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.warehouse import Warehouse

# Maps each dataset to its source table and transformation. The grain is one row per event or per device and day.
EVENT_DATASETS = {
    "sw_usage": ("app_usage", telemetry.app_events),
    "web_usage": ("web_visits", telemetry.web_events),
    "temp": ("hw_metrics", telemetry.temperature_readings),
}
DAILY_DATASETS = {
    "cpu_util": ("cpu_states", telemetry.cpu_normalized),
    "power": ("package_power", telemetry.daily_power),
}
DATASETS = (*EVENT_DATASETS, *DAILY_DATASETS)

_FLEET_MARKER = "fleet"
_MEASURES = {
    "sw_usage": "frgnd_proc_duration_ms",
    "web_usage": "duration_ms",
    "temp": "avg_val",
    "cpu_util": "norm_usage",
    "power": "mean",
}


def extract(
    warehouse: Warehouse, dataset: str, cohort: Cohort, sift: bool = False
) -> DataFrame:
    """Extract a cohort's dataset from the source tables. If ``sift`` is set, filter events with :meth:`Cohort.sift`."""
    if dataset in EVENT_DATASETS:
        table, transform_fn = EVENT_DATASETS[dataset]
        events_df = transform_fn(warehouse[table])
        return cohort.sift(events_df) if sift else cohort.rows_of(events_df)
    table, aggregate_fn = DAILY_DATASETS[dataset]
    return cohort.per_device(
        lambda scope: aggregate_fn(scope.rows_of(warehouse[table]))
    )


class Extracts:
    """A cohort's five datasets as lazy DataFrames, keyed by name."""

    def __init__(
        self, read_fn: Callable[[str, Cohort], DataFrame], cohort: Cohort = FLEET
    ):
        self._read = cache(read_fn)
        self._cohort = cohort

    @classmethod
    def of(cls, warehouse: Warehouse, cohort: Cohort | None = None) -> Extracts:
        """Create extracts that read directly from the source tables. The default cohort covers all studies."""
        return cls(partial(extract, warehouse), cohort or Cohort.of_studies(warehouse))

    def __getitem__(self, dataset: str) -> DataFrame:
        return self._read(dataset, self._cohort)

    def per_device(self, aggregate_fn: Callable[[Extracts], DataFrame]) -> DataFrame:
        """Compute ``aggregate_fn(self)``, filtering by cohort where it is cheapest; see :meth:`Cohort.per_device`."""
        return self._cohort.per_device(
            lambda scope: aggregate_fn(Extracts(self._read, scope))
        )

    def on_days(self, condition: str) -> Extracts:
        """Filter the datasets by a condition on ``dt``. Core counts are still computed over all dates."""
        return Extracts(
            lambda dataset, scope: self._read(dataset, scope).where(condition),
            self._cohort,
        )

    def prefiltered(self) -> Extracts:
        """Apply the cohort filter only if it needs no shuffle. The result may include devices outside the cohort."""
        return Extracts(self._read, self._cohort.scan_filter)

    def level_rows(
        self,
        pivot: Pivot,
        select_fn: Callable[[Extracts], DataFrame],
        by: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the pivot levels in ``select_fn(self)``, optionally grouped by named expressions over ``dt``."""
        group_columns = {
            name: F.expr(expression) for name, expression in (by or {}).items()
        }
        combinations_df = (
            pivot.combinations(select_fn(self.prefiltered()))
            .withColumns(group_columns)
            .drop("dt")
        )
        if self._cohort.is_large:
            return self._cohort.values_among(pivot.level_rows(combinations_df))
        return pivot.level_rows(combinations_df.drop("guid").distinct())

    def pivot(
        self,
        dataset: str,
        measure: str,
        columns: list[str] | None = None,
        aggregates: Aggregate | list[Aggregate] = "sum",
    ) -> DataFrame:
        """Pivot a dataset to one wide row per device and day; see :mod:`wattloom.operators.pivot`."""
        pivot = Pivot.of(
            self.prefiltered()[dataset], DEVICE_DAY_KEYS, measure, columns, aggregates
        )
        model = pivot.with_levels(
            collect_levels(self.level_rows(pivot, lambda extracts: extracts[dataset]))
        )
        return self.per_device(lambda extracts: model.transform(extracts[dataset]))


@dataclass(frozen=True)
class DatasetChange:
    """The result of a dataset update: ``kept``, ``built`` or ``switched``. Row counts are set only for ``switched``."""

    outcome: str
    rows_before: int | None = None
    rows_kept: int | None = None
    rows_after: int | None = None


class ExtractStore:
    """Persisted extracts. Each records the cohort snapshot it was built for, so cohort changes can be detected."""

    def __init__(self, location: Location):
        self.location = location

    def dataset(self, name: str) -> StoredDataset:
        return StoredDataset(self.location, name)

    def extracts(self) -> Extracts:
        return Extracts(lambda dataset, _: self.dataset(dataset).read())

    def build_ids(self) -> dict[str, str]:
        """Return the build ID of each dataset. Raises if any dataset is missing or incomplete."""
        receipts = {name: self.dataset(name).receipt() for name in DATASETS}
        if missing := [name for name, receipt in receipts.items() if receipt is None]:
            raise FileNotFoundError(f"{self.location} lacks the extracts {missing}")
        return {name: receipt.id for name, receipt in receipts.items()}

    def describe(self) -> DataFrame:
        """Summarize each dataset's row count, device count, date range and measure total."""
        dataset_dfs = [
            self.dataset(name)
            .read()
            .selectExpr(
                f"'{name}' AS dataset",
                *DEVICE_DAY_KEYS,
                f"double({measure}) AS measure",
            )
            for name, measure in _MEASURES.items()
        ]
        # Placeholder rows keep empty datasets in the report. Stored rows always have a guid, so count(guid) is exact.
        placeholders_df = create_local_df(
            self.location.spark, [(name,) for name in _MEASURES], "dataset string"
        )
        return aggregate(
            stack([*dataset_dfs, placeholders_df]),
            ["dataset"],
            n_rows="count(guid)",
            n_devices="count(DISTINCT guid)",
            first_dt="min(dt)",
            last_dt="max(dt)",
            measure_total="sum(measure)",
        )

    def update(
        self,
        warehouse: Warehouse,
        cohort: Cohort,
        refresh: bool = False,
        datasets: Sequence[str] = DATASETS,
    ) -> dict[str, DatasetChange]:
        """Synchronize the stored datasets with a cohort.

        A complete dataset for the same cohort is reused without reading its source. If the cohort changed, rows are
        deleted for removed devices and extracted for added ones. Incomplete datasets are rebuilt, as are all
        datasets when ``refresh`` is set.
        """
        receipts = {name: self.dataset(name).receipt() for name in DATASETS}
        cohort_ids = {
            name: receipt.inputs.get("cohort")
            for name, receipt in receipts.items()
            if receipt
        }
        target_id = self._store_cohort(
            cohort, known=sorted(set(cohort_ids.values()) - {None})
        )
        target_cohort = self._cohort(target_id)

        def update_dataset(name: str) -> DatasetChange:
            current_id = None if refresh else cohort_ids.get(name)
            if current_id == target_id:
                return DatasetChange("kept")
            if current_id and _FLEET_MARKER not in (current_id, target_id):
                return self._switch(warehouse, name, current_id, target_id)
            self.dataset(name).write(
                extract(warehouse, name, target_cohort, sift=warehouse.repeatable),
                {"cohort": target_id},
            )
            return DatasetChange("built")

        return map_concurrently(warehouse.spark, update_dataset, datasets)

    def update_at_source(
        self, source: SqlSource, cohort_table: str, refresh: bool = False
    ) -> dict[str, str]:
        """Run one pushdown query per dataset for a warehouse cohort table, store the results and return the queries.

        A complete dataset built from the same query is reused unless ``refresh`` is set.
        """
        queries = source.extract_queries(cohort_table)

        def update_dataset(name: str) -> None:
            receipt = self.dataset(name).receipt()
            inputs = {"query": queries[name]}
            if refresh or not receipt or receipt.inputs != inputs:
                self.dataset(name).write(source.run(queries[name]), inputs)

        map_concurrently(self.location.spark, update_dataset, queries)
        return queries

    def store_query(self, warehouse: Warehouse, name: str, query: str) -> DataFrame:
        """Store the result of a SQL query over the source tables as a custom extract, and read it back."""
        if name in DATASETS:
            raise ValueError(f"{name!r} is reserved for the standard extracts")
        return self.dataset(name).write(warehouse.query(query), {"query": query}).read()

    def _switch(
        self, warehouse: Warehouse, name: str, current_id: str, target_id: str
    ) -> DatasetChange:
        dataset = self.dataset(name)
        target_cohort = self._cohort(target_id)
        existing_df = dataset.read()
        added_cohort = Cohort(
            target_cohort.devices.join(
                self._cohort(current_id).devices, "guid", "left_anti"
            )
        )
        retained_df = target_cohort.sift(existing_df)
        updated_df = retained_df.unionByName(
            extract(warehouse, name, added_cohort, sift=warehouse.repeatable)
        )
        counts = run_concurrently(warehouse.spark, existing_df.count, retained_df.count)
        return DatasetChange(
            "switched",
            *counts,
            dataset.write(updated_df, {"cohort": target_id}).read().count(),
        )

    def _store_cohort(self, cohort: Cohort, known: Sequence[str]) -> str:
        """Return the ID of the ``known`` snapshot with exactly this cohort's devices, writing a new one if needed."""
        if cohort.is_fleet:
            return _FLEET_MARKER
        for cohort_id in known:
            if cohort_id != _FLEET_MARKER and _has_same_devices(
                cohort, self._cohort(cohort_id)
            ):
                return cohort_id
        cohort_id = uuid.uuid4().hex
        StoredDataset(self.location / "cohorts", cohort_id).write(cohort.devices)
        return cohort_id

    def _cohort(self, cohort_id: str) -> Cohort:
        if cohort_id == _FLEET_MARKER:
            return FLEET
        return Cohort(StoredDataset(self.location / "cohorts", cohort_id).read())


def _has_same_devices(left: Cohort, right: Cohort) -> bool:
    membership_counts_df = aggregate(
        stack([left.devices, right.devices]), ["guid"], n_lists="count(*)"
    )
    return membership_counts_df.where("n_lists = 1").isEmpty()
