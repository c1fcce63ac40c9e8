"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.sources.locations import Location, PathLike
from wattloom.sources.warehouse import ParquetWarehouse

Job = TypeVar("Job", bound="StreamJob")

_POLL_INTERVAL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one folder and resumes from it on restart."""

    def __init__(self, warehouse: ParquetWarehouse, folder: PathLike):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = Location(warehouse.spark, folder)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, each configured with its sink."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=(self.folder / "checkpoints" / name).path
            )
            for name, writer in self.writers().items()
        ]

    def run(self: Job, interval: str | None = None) -> Job:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        queries = self.start(interval)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a file sink writer that appends each row exactly once to a dataset in the job's folder."""
        return df.writeStream.format("parquet").option(
            "path", (self.folder / name).path
        )


class MergeStreamJob(StreamJob):
    """A streaming job that aggregates each micro-batch and merges it into stored tables.

    Arbitrarily late data is accepted, so state cannot be evicted by a watermark. Running totals are therefore kept
    in tables instead of the state store, and each batch only adds its partial sums, regardless of event date. Each
    table commits the batch ID with its data, which makes replaying a batch after a failure idempotent.
    """

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the input streaming DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, since the batch may be replayed after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"merge": self.rows().writeStream.foreachBatch(self.apply)}
