"""Stage a corpus job's intermediate results in the shared checkpoint folder and delete them when no longer needed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.session import tuned
from wattloom.sources.locations import Location
from wattloom.sources.scratch import create_scratch_folder, scratch_scope

# Applied during a write: delete shuffle files as soon as it completes, and send texts to Python in small Arrow batches.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# Rows can be megabytes in size, so check the writer's buffers from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.statistics.truncate.length": "64",
}


def store(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a table that survives executor loss, and clean up its upstream shuffle files."""
    return reserve_writer(frame.sparkSession, label)(frame)


def reserve_writer(spark: SparkSession, label: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that will :func:`store` one DataFrame until the current phase ends."""
    return partial(write_table, create_scratch_folder(spark, label))


@contextmanager
def phase(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a writer for the phase's single result. Everything else stored within the context is deleted on exit."""
    write_result = reserve_writer(spark, label)
    with scratch_scope():
        yield write_result


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, total_size: float, target_size: float
) -> int:
    """Return a workload's partition count. Partitions may shrink to 1/16 of ``target_size`` to keep every task busy."""
    size_ratio = total_size / target_size
    return max(
        1,
        math.ceil(size_ratio),
        min(get_shuffle_partitions(spark), math.ceil(16 * size_ratio)),
    )


def write_table(folder: Location, frame: DataFrame) -> DataFrame:
    """Write a DataFrame with potentially large rows to a new folder, clean up its shuffle files, and read it back."""
    spark = frame.sparkSession
    with tuned(spark, _WRITE_SETTINGS):
        frame.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return spark.read.schema(frame.schema).parquet(folder.path)
