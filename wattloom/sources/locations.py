"""Hadoop file system paths and helpers for the JSON metadata files stored alongside data."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import Any, Union

from pyspark.sql import SparkSession

PathLike = Union[str, os.PathLike, "Location"]

_SAFE_FOLDER_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]{0,63}")


def folder_name(label: str) -> str:
    """Convert a label to a safe folder name, avoiding collisions even on case-insensitive file systems."""
    if _SAFE_FOLDER_NAME_PATTERN.fullmatch(label):
        return label
    slug = re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")[:40] or "unnamed"
    return f"{slug}-{hashlib.sha256(label.encode()).hexdigest()[:16]}"


class Location:
    """A file or folder accessed through the session's Hadoop configuration (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, name: str) -> Location:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name an entry of {self}")
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(self._entry_names()) if self.exists() else []

    def last_entry(self, pattern: str) -> Location | None:
        """Return the last entry by name that matches a glob pattern, or None if there is no match."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish_json(self, value: Any) -> None:
        """Atomically write a new JSON file. Fails if another writer has already created it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(json.dumps(value).encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move the file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} was written by another job")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"{self} could not be moved to {target}")

    def parquet_columns(self) -> set[str]:
        """Return the column names from the first Parquet file's footer and partition path.

        Unlike schema inference, this does not trigger a Spark job.
        """
        if not self.is_folder():
            file = self._java(
                "org.apache.parquet.hadoop.util.HadoopInputFile"
            ).fromPath(self._hadoop_path, self._conf)
            with closing(
                self._java("org.apache.parquet.hadoop.ParquetFileReader").open(file)
            ) as reader:
                schema = reader.getFileMetaData().getSchema()
            return {
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            }
        for name in self._entry_names():
            if not name.startswith(("_", ".")) and (
                columns := (self / name).parquet_columns()
            ):
                partition_column, is_partition, _ = name.partition("=")
                return columns | {partition_column} if is_partition else columns
        return set()

    def _entry_names(self) -> Iterator[str]:
        return (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _conf(self) -> Any:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self._conf)


class ManagedFolder(Location):
    """A new, uniquely named folder. Only managed folders can be deleted, since they hold just this run's output."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent / self.name)

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the folder, or only ``entry`` if given."""
        self._file_system.delete(
            (self if entry is None else self / entry)._hadoop_path, True
        )

    def create_until_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
