"""Scratch folders under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import threading
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.locations import Location, ManagedFolder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_run_folders: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def get_shared_directory(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new, empty folder accessible to all executors. It is deleted when the scope or application exits."""
    with _lock:
        directory = get_shared_directory(spark)
        folders = _run_folders.setdefault(spark.sparkContext, {})
        if directory not in folders:
            run_folder = ManagedFolder(Location(spark, directory), "wattloom")
            run_folder.create_until_exit()
            folders[directory] = run_folder.path
    folder = ManagedFolder(Location(spark, folders[directory]), label)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Fitted models and datasets written elsewhere remain valid. Lazy DataFrames backed by scratch data do not.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame for reuse and truncate its lineage.

    The data is written as Parquet to the shared directory, so it survives executor loss, supports column pruning
    and gives the optimizer accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    # Intermediate numeric values have high cardinality, so dictionary encoding is not worth the overhead.
    df.write.option("parquet.enable.dictionary", "false").parquet(
        folder.path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
