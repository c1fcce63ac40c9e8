"""Device cohorts and the join strategies used to filter telemetry by them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.operators import joins
from wattloom.operators.frames import aggregate, stack
from wattloom.sources.scratch import materialize
from wattloom.sources.warehouse import Warehouse

WITNESSES = 100_000

# Per-executor memory budget for a broadcast cohort (about a million devices), unless the session disables broadcasts.
BROADCAST_BYTES = 96 << 20
_BYTES_PER_MEMBERSHIP_ROW = 64


class Cohort:
    """A set of devices defined by a DataFrame with a ``guid`` column; ``None`` selects the whole fleet.

    Guids are matched exactly. Nulls never match, and duplicate guids count once.
    """

    def __init__(self, members_df: DataFrame | None):
        self._listed = (
            None
            if members_df is None
            else members_df.selectExpr("guid").where("guid IS NOT NULL")
        )

    @classmethod
    def of_studies(cls, warehouse: Warehouse, *studies: str) -> Cohort:
        """Create a cohort from the ``cohort`` table for the given studies, or for all studies if none are given."""
        members_df = warehouse["cohort"]
        return cls(
            members_df.where(sql.is_one_of("study", studies)) if studies else members_df
        )

    @property
    def is_fleet(self) -> bool:
        return self._listed is None

    @property
    def devices(self) -> DataFrame:
        """The distinct guids in the cohort."""
        if self.is_fleet:
            raise ValueError("the whole fleet has no list of devices")
        return self._listed.distinct()

    def rows_of(self, facts_df: DataFrame, once_per_listing: bool = False) -> DataFrame:
        """Filter a fact table to this cohort. ``once_per_listing`` emits each row once per matching membership row.

        The fact table is scanned once. For large cohorts, a Bloom filter drops most non-matches before a salted join.
        """
        if self.is_fleet:
            return facts_df.where("guid IS NOT NULL")
        join_type = "inner" if once_per_listing else "left_semi"
        if not self.is_large:
            return facts_df.join(F.broadcast(self._listed), "guid", join_type)
        if self._size.listings <= joins.MAX_BLOOM_FILTER_KEYS:
            facts_df = joins.apply_bloom_filter(
                facts_df, self._listed, "guid", self._size.listings
            )
        return joins.salted_join(
            facts_df,
            self._listed if once_per_listing else self.devices,
            ["guid"],
            join_type,
        )

    def sift(self, facts_df: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`rows_of`, provided reads of both the fact table and the cohort are repeatable.

        For large cohorts, the fact table's guids are scanned eagerly to avoid shuffling its rows;
        see :func:`joins.filter_by_lookup_keys`.
        """
        if self.is_large and self._size.listings <= joins.MAX_BLOOM_FILTER_KEYS:
            return joins.filter_by_lookup_keys(
                facts_df, self._listed, "guid", self._size.listings
            )
        return self.rows_of(facts_df)

    def per_device(self, aggregate_fn: Callable[[Cohort], DataFrame]) -> DataFrame:
        """Compute ``aggregate_fn(self)``, which must reduce each device independently to a few rows.

        A broadcastable cohort is applied at scan time. A larger one is applied after aggregating the whole fleet,
        so raw telemetry is never shuffled and skewed devices are reduced before the join.
        """
        aggregated_df = aggregate_fn(self.scan_filter)
        return (
            aggregated_df.join(self.devices, "guid", "left_semi")
            if self.is_large
            else aggregated_df
        )

    def values_among(
        self, fleet_df: DataFrame, sample_size: int = WITNESSES
    ) -> DataFrame:
        """Return the exact distinct non-null values in this cohort's rows, excluding ``guid``. Assumes low cardinality.

        Joining all rows to a large cohort would shuffle them. Nearly every value also occurs in a broadcast sample of
        ``sample_size`` devices, so only rows with the remaining values are checked against the full cohort.
        """
        columns = [column for column in fleet_df.columns if column != "guid"]
        sample_df = (
            self._listed.limit(sample_size)
            .distinct()
            .selectExpr("guid", "true AS _witness")
        )
        flagged_df = fleet_df.join(F.broadcast(sample_df), "guid", "left")
        values_df = materialize(
            aggregate(flagged_df, columns, _certain="count(_witness) > 0"),
            "fleet_values",
        )
        unconfirmed_df = values_df.where("NOT _certain")
        candidates_df = joins.lookup_join(
            fleet_df, unconfirmed_df, columns, "left_semi", joins.SHORT_LIST_BYTES
        )
        matched_df = candidates_df.distinct().join(self.devices, "guid", "left_semi")
        return (
            stack([values_df.where("_certain"), matched_df])
            .selectExpr(*columns)
            .distinct()
        )

    @property
    def scan_filter(self) -> Cohort:
        """This cohort if it can filter a scan without a shuffle, otherwise the whole fleet."""
        return FLEET if self.is_large else self

    @cached_property
    def is_large(self) -> bool:
        """Whether the cohort is too large to broadcast. Runs a job to measure it unless its files are small."""
        if self.is_fleet or joins.can_broadcast(self._listed):
            return False
        threshold = joins.get_broadcast_threshold(self._listed.sparkSession)
        return threshold < 0 or self._size.bytes > max(threshold, BROADCAST_BYTES)

    @cached_property
    def _size(self) -> Row:
        size_expr = (
            f"coalesce(sum(octet_length(guid) + {_BYTES_PER_MEMBERSHIP_ROW}), 0)"
        )
        return aggregate(self._listed, [], listings="count(*)", bytes=size_expr).first()


FLEET = Cohort(None)
