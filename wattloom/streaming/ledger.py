"""Deduplication across micro-batches, so that distinct counts can be summed incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.sources.merge_tables import MergeTable
from wattloom.sources.scratch import scratch_scope, materialize


class SeenKeyStore:
    """Tracks the keys seen in earlier batches.

    ``pruning_filter(df)`` returns a predicate that limits the scan to files that may contain the keys in ``df``.
    """

    def __init__(
        self,
        table: MergeTable,
        keys: Sequence[str],
        pruning_filter: Callable[[DataFrame], Column],
    ):
        self.table = table
        self.keys = list(keys)
        self.near = pruning_filter

    def record(
        self, df: DataFrame, batch_id: int, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Add an ``is_new`` flag to ``df``, pass it to ``process_batch``, then commit the new keys.

        Committing last ensures that a batch replayed after a failure flags the same rows as new. Keys must be unique
        within ``df`` and are compared with null-safe equality.
        """
        if self.table.current().contains(batch_id):
            return
        with scratch_scope():
            flagged_df = self._flagged(materialize(df, "batch"))
            process_batch(flagged_df)
            self.table.merge(
                flagged_df.where("is_new").selectExpr(*self.keys),
                self.keys,
                {},
                batch_id,
            )

    def _flagged(self, df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return df.selectExpr("*", "true AS is_new")
        seen_keys_df = (
            self.table.read()
            .where(self.near(df))
            .select(F.struct(*self.keys).alias("known"))
        )
        joined_df = df.join(
            seen_keys_df, F.struct(*self.keys) == F.col("known"), "left"
        )
        return materialize(
            joined_df.selectExpr(*df.columns, "known IS NULL AS is_new"), "batch"
        )
