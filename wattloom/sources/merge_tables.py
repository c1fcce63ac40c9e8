"""Merge-on-read Parquet tables. Each load is an atomic, idempotent upsert that writes only its own rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.operators.frames import aggregate
from wattloom.sources.locations import Location
from wattloom.sources.versions import VersionStore

# Compaction needs at least this many parts, and starts at a part only if newer parts total this multiple of its rows.
_PARTS_PER_COMPACTION = 8
_COMPACTION_SIZE_RATIO = 3


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: row counts per part (oldest first), merge rules and applied load ID ranges."""

    number: int = 0
    schema: dict[str, Any] | None = None
    keys: list[str] = field(default_factory=list)
    measures: dict[str, str] = field(default_factory=dict)
    parts: dict[str, int] = field(default_factory=dict)
    loads: list[list[int]] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def contains(self, load: int | None) -> bool:
        return load is not None and any(
            first <= load <= last for first, last in self.loads
        )

    def loads_with(self, load: int | None) -> list[list[int]]:
        if load is None:
            return self.loads
        if self.loads and self.loads[-1][1] == load - 1:
            return [*self.loads[:-1], [self.loads[-1][0], load]]
        return [*self.loads, [load, load]]


class MergeTable:
    """A single-writer, merge-on-read table whose files are clustered by an expression to enable data skipping.

    Each load is written as a separate part, without reading or rewriting the dates it updates. Reads merge the
    parts by key. Recent parts are compacted periodically, so both the part count and write amplification grow
    logarithmically with the number of loads. The storage layout does not depend on table size.
    """

    def __init__(self, location: Location, clustered_by: str = "dt"):
        self.location = location
        self.clustered_by = clustered_by
        self._versions = VersionStore(location)

    def current(self) -> Commit:
        return Commit(**self._versions.latest() or {})

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key. Filters on key columns are pushed down to the scan."""
        return self._read(self.current())

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, str],
        load: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> bool:
        """Upsert rows with unique keys and return whether they were applied. Already committed loads are skipped.

        ``measures`` maps each non-key column to an aggregate that merges rows with equal keys, including null keys.
        If it is empty, all keys must be new. ``df`` may add columns, which are null for previously stored rows.
        """
        previous_commit = self.current()
        if previous_commit.contains(load):
            return False
        new_commit = Commit(
            number=previous_commit.number + 1,
            schema=df.schema.jsonValue(),
            keys=list(keys),
            measures=dict(measures),
            parts=previous_commit.parts | self._write(df),
            loads=previous_commit.loads_with(load),
            notes={**previous_commit.notes, **(notes or {})},
        )
        sizes = list(new_commit.parts.values())
        start_indices = range(len(sizes) - _PARTS_PER_COMPACTION + 1)
        compaction_starts = [
            i
            for i in start_indices
            if _COMPACTION_SIZE_RATIO * sizes[i] <= sum(sizes[i + 1 :])
        ]
        self._publish(
            previous_commit,
            (
                self._compacted(new_commit, compaction_starts[0])
                if compaction_starts
                else new_commit
            ),
        )
        return True

    def compact(self) -> Location:
        """Compact all parts into one and return its location, a plain Parquet folder that other tools can read."""
        commit = self.current()
        if len(commit.parts) != 1:
            self._publish(
                commit, self._compacted(replace(commit, number=commit.number + 1), 0)
            )
        (name,) = self.current().parts
        return self.location / name

    def unused_folders(self) -> list[Location]:
        """List folders not referenced by the current commit. Those from earlier runs are left for a retention job."""
        parts = self.current().parts
        return [
            self.location / name
            for name in self._versions.folder_names()
            if name not in parts
        ]

    def _compacted(self, commit: Commit, start: int) -> Commit:
        parts = list(commit.parts.items())
        merged_df = self._read(replace(commit, parts=dict(parts[start:])))
        return replace(commit, parts=dict(parts[:start]) | self._write(merged_df))

    def _read(self, commit: Commit) -> DataFrame:
        if not commit.parts:
            raise FileNotFoundError(f"there is no table at {self.location}")
        reader = self.location.spark.read.schema(StructType.fromJson(commit.schema))
        df = reader.parquet(*[(self.location / name).path for name in commit.parts])
        if len(commit.parts) == 1 or not commit.measures:
            return df
        return aggregate(df, commit.keys, **commit.measures).selectExpr(*df.columns)

    def _write(self, df: DataFrame) -> dict[str, int]:
        # Rebalance for evenly sized files. Spark splits skewed partitions as needed.
        clustered_df = df.withColumn("_cluster", F.expr(self.clustered_by)).hint(
            "rebalance", "_cluster"
        )
        with self._versions.new_folder() as folder:
            clustered_df.sortWithinPartitions("_cluster").drop(
                "_cluster"
            ).write.parquet(folder.path)
        return {
            folder.name: df.sparkSession.read.schema(df.schema)
            .parquet(folder.path)
            .count()
        }

    def _publish(self, previous_commit: Commit, new_commit: Commit) -> None:
        """Publish a commit and delete obsolete parts written by this instance.

        The previous commit's parts are retained for running queries.
        """
        self._versions.publish(asdict(new_commit))
        owned_folders = self._versions.own_folders
        for name in owned_folders.keys() - {*previous_commit.parts, *new_commit.parts}:
            owned_folders.pop(name).remove()


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build merge aggregates that sum each column."""
    return {column: f"sum({column})" for column in columns}


def latest_by_aggregates(order_by: str, *columns: str) -> dict[str, str]:
    """Build merge aggregates that keep the row with the highest value in the ``order_by`` column."""
    return {column: f"max_by({column}, {order_by})" for column in columns} | {
        order_by: f"max({order_by})"
    }
