"""Main entry points for building a persisted feature matrix and training a model from a cohort and the source tables.

An investigation's folder stores its extracts in ``raw`` and its feature matrix in ``out``. Device data is stored in a
folder shared by all investigations. Every job is safe to rerun after an interruption: complete outputs are reused, and
partially written outputs are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import map_concurrently, run_concurrently
from wattloom.functions import sql
from wattloom.models.training import Experiment, TrainedModel, train
from wattloom.plans.cohort import Cohort
from wattloom.plans.device_store import DeviceStore
from wattloom.plans.extracts import ExtractStore
from wattloom.plans.matrix import FittedFeaturePipeline, Features
from wattloom.plans.panel import Usage
from wattloom.plans.populations import build_features_by_population
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location, PathLike, folder_name
from wattloom.sources.warehouse import Warehouse

# Each study gets its own folder and Spark job, so a `study` column with much higher cardinality indicates bad input.
MAX_STUDIES = 10_000


class Investigation:
    """Storage for a single study's extracts and feature matrix."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.location = Location(spark, folder)
        self.raw = ExtractStore(self.location / "raw")
        self.out = self.location / "out"
        self.matrix = StoredDataset(self.out, "feat")

    def feature_fit(self) -> FittedFeaturePipeline:
        """Load the fitted pipeline (pivot levels, scaling and device encoding) used to build the stored matrix."""
        return FittedFeaturePipeline.restore(self.matrix.attachment())

    def write_matrix(
        self, features: Features, keep_keys: bool, inputs: dict | None = None
    ) -> None:
        """Overwrite the matrix and its fitted pipeline. If keys are dropped, file names record the train/test split."""
        matrix_df = (
            features.matrix()
            if keep_keys
            else Experiment.of(features).sides_without_keys()
        )
        self.matrix.write(matrix_df, inputs, attach=features.fit.store)


def build_matrix(
    app_categories: DataFrame,
    shared_folder: PathLike,
    folder: PathLike,
    keep_keys: bool = False,
    refresh_devices: bool = False,
) -> DataFrame:
    """Build the feature matrix from an investigation's stored extracts, write it, and read it back.

    The shared device snapshot is encoded only if no encoding exists or ``refresh_devices`` is set. An existing matrix
    is overwritten unless it was built with the same extracts, categories, device features and ``keep_keys`` setting.
    """
    spark = app_categories.sparkSession
    device_store = DeviceStore(Location(spark, shared_folder))
    study_store = Investigation(spark, folder)
    device_store.encode(refresh_devices)
    inputs = {
        **study_store.raw.build_ids(),
        "devices": device_store.encoding_id(),
        "categories": _compute_lookup_fingerprint(app_categories),
        "keep_keys": keep_keys,
    }
    stored_metadata = study_store.matrix.receipt()
    if not stored_metadata or stored_metadata.inputs != inputs:
        usage = Usage(study_store.raw.extracts(), app_categories)
        study_store.write_matrix(
            Features.of(usage, device_store.devices), keep_keys, inputs
        )
    return study_store.matrix.read()


def generate_features(
    warehouse: Warehouse,
    cohort: Cohort,
    shared_folder: PathLike,
    folder: PathLike,
    keep_keys: bool = False,
    refresh_extracts: bool = False,
    refresh_devices: bool = False,
) -> DataFrame:
    """Snapshot and encode the devices, extract the cohort's telemetry, write its feature matrix, and read it back.

    ``keep_keys`` keeps ``guid`` and ``dt`` in the matrix. ``refresh_extracts`` re-extracts the telemetry, and
    ``refresh_devices`` re-encodes the stored snapshot.
    """
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: Investigation(spark, folder).raw.update(
            warehouse, cohort, refresh_extracts
        ),
        lambda: DeviceStore(Location(spark, shared_folder)).prepare(
            warehouse, refresh_devices
        ),
    )
    return build_matrix(warehouse["app_categories"], shared_folder, folder, keep_keys)


def run_investigation(
    warehouse: Warehouse,
    study: str,
    shared_folder: PathLike,
    folder: PathLike,
    model_type: str = "lstsq",
) -> TrainedModel:
    """Train a study's model on its stored matrix. Telemetry is read only if there is no complete matrix yet."""
    matrix_dataset = Investigation(warehouse.spark, folder).matrix
    if not matrix_dataset.is_complete():
        generate_features(
            warehouse,
            Cohort.of_studies(warehouse, study),
            shared_folder,
            folder,
            keep_keys=True,
        )
    return train(matrix_dataset.read(), model_type)


def generate_study_features(
    warehouse: Warehouse,
    shared_folder: PathLike,
    folder: PathLike,
    keep_keys: bool = False,
    refresh: bool = False,
) -> dict[str, Investigation]:
    """Write a feature matrix for each study in the ``cohort`` table to its own subfolder of ``folder``.

    Pivot levels and scaling are fitted per study, but all studies share a single telemetry read and device
    encoding. Studies with a complete matrix are skipped unless ``refresh`` is set.
    """
    spark = warehouse.spark
    device_store = DeviceStore(Location(spark, shared_folder))
    root = Location(spark, folder)
    studies = {
        name: Investigation(spark, root / folder_name(name))
        for name in _list_study_names(warehouse)
    }
    pending = [
        name
        for name, study in studies.items()
        if refresh or not study.matrix.is_complete()
    ]
    if pending:
        cohort_df = warehouse["cohort"].where(sql.is_one_of("study", pending))
        members_df = cohort_df.selectExpr("guid", "study AS population")
        usage = Usage.of(warehouse, Cohort(cohort_df))
        features = build_features_by_population(
            usage,
            lambda: device_store.prepare(warehouse).devices(),
            members_df,
            pending,
        )
        map_concurrently(
            spark,
            lambda name: studies[name].write_matrix(features[name], keep_keys),
            pending,
        )
    return studies


def _compute_lookup_fingerprint(app_categories: DataFrame) -> str:
    """Return a content hash of the category lookup that is independent of row order."""
    return str(
        app_categories.selectExpr(
            "bit_xor(xxhash64(frgnd_proc_name, sw_category))"
        ).first()[0]
    )


def _list_study_names(warehouse: Warehouse) -> list[str]:
    studies_df = (
        warehouse["cohort"].selectExpr("study").where("study IS NOT NULL").distinct()
    )
    rows = studies_df.limit(MAX_STUDIES + 1).collect()
    if len(rows) > MAX_STUDIES:
        raise ValueError(f"the cohort table names more than {MAX_STUDIES} studies")
    return sorted(row.study for row in rows)
