"""Per-group means and covariances of many columns, computed in one distributed pass.

These are mergeable sufficient statistics for a linear model, so every fold, ablation or penalty in a study is fitted
and scored from the same pass. The data collected to the driver grows with the column count, not the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.session import tuned

# At this many columns, one triangle of the covariance matrix just fits Spark's 2 GB limit for a single value. The
# default limits on pivot levels and device levels together stay below it.
MAX_COLUMNS = 23_000

# Partial moments are shuffled into a few merge buckets per group, which bounds the collected size regardless of the
# number of tasks. Wider matrices use fewer buckets, down to one.
_NUM_MERGE_BUCKETS = 8
_MERGED_CELLS = 1 << 24

# Limit Arrow batches by row count only; checking their byte size after every wide row costs as much as writing it.
_LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
_SERIALIZED_MOMENTS_SCHEMA = "group array<bigint>, merger int, moments binary"

# Yields one or more weightings for a batch. Each gives every row a class (appended to its group key) and a weight.
WeightFunction = Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]
GroupKey = tuple[int, ...]

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Moments:
    """Row count, total weight, column means and ranges, and scatter matrix of one or more rows."""

    n_rows: int
    weight: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        weights = np.ones(len(values)) if weights is None else weights
        low, high = values.min(axis=0), values.max(axis=0)
        # Clipping makes a constant column's mean exact, so all of its cross-products are exactly 0.
        mean = np.clip(weights @ values / weights.sum(), low, high)
        centred = (values - mean) * np.sqrt(weights)[:, None]
        return cls(
            len(values), float(weights.sum()), mean, low, high, centred.T @ centred
        )

    def __add__(self, other: Moments) -> Moments:
        other_fraction = other.weight / (self.weight + other.weight)
        delta = other.mean - self.mean
        return Moments(
            n_rows=self.n_rows + other.n_rows,
            weight=self.weight + other.weight,
            mean=self.mean + other_fraction * delta,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
            scatter=self.scatter
            + other.scatter
            + self.weight * other_fraction * np.outer(delta, delta),
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.weight

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return self.high > self.low

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for constant columns."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)

    def select(self, positions: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given positions."""
        indices = np.asarray(positions, dtype=int)
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            self.n_rows,
            self.weight,
            self.mean[indices],
            self.low[indices],
            self.high[indices],
            scatter,
        )

    def project(self, matrix: np.ndarray) -> Moments:
        """Return the moments of linear combinations of columns, one per ``matrix`` row. Ranges become outer bounds."""
        positive = np.maximum(matrix, 0)
        negative = np.minimum(matrix, 0)
        low = positive @ self.low + negative @ self.high
        high = positive @ self.high + negative @ self.low
        return Moments(
            self.n_rows,
            self.weight,
            matrix @ self.mean,
            low,
            high,
            matrix @ self.scatter @ matrix.T,
        )

    def reweighted(self, factor: float) -> Moments:
        """Return the moments with every row's weight multiplied by ``factor``."""
        return replace(self, weight=self.weight * factor, scatter=self.scatter * factor)

    def to_bytes(self) -> bytes:
        header = [len(self.mean), self.n_rows, self.weight]
        triangle = self.scatter[np.tri(len(self.mean), dtype=bool)]
        return np.concatenate(
            [header, self.mean, self.low, self.high, triangle]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Moments:
        values = np.frombuffer(data)
        n_columns = int(values[0])
        mean, low, high, triangle = np.split(
            values[3:], [n_columns, 2 * n_columns, 3 * n_columns]
        )
        scatter = np.empty((n_columns, n_columns))
        lower_mask = np.tri(n_columns, dtype=bool)
        scatter[lower_mask] = scatter.T[lower_mask] = triangle
        return cls(int(values[1]), float(values[2]), mean, low, high, scatter)


def pool_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, returning None if there are none."""
    partials = list(partials)
    return reduce(add, partials) if partials else None


def leave_one_out(
    groups: Mapping[GroupKey, Moments],
) -> Iterator[tuple[GroupKey, Moments, Moments]]:
    """Yield each group's key, the pooled moments of all other groups, and its own. A single group yields nothing."""
    for group, held_out in groups.items():
        if pooled := pool_moments(
            moments for other_group, moments in groups.items() if other_group != group
        ):
            yield group, pooled, held_out


def compute_grouped_moments(
    df: DataFrame,
    value_exprs: Sequence[str],
    by: Sequence[str] = (),
    weigh: WeightFunction | None = None,
) -> dict[GroupKey, Moments]:
    """Compute the moments of ``value_exprs``, grouped by the ``by`` expressions.

    Grouping expressions must be non-null, low-cardinality integers or booleans, such as a fold ID. Each task
    pre-aggregates its own rows, so skewed group sizes do not matter.
    """
    with tuned(df.sparkSession, _LARGE_ARROW_BATCH_CONF):
        rows = sorted(
            _aggregate_partial_moments(df, value_exprs, by, weigh).collect(),
            key=lambda row: (row.group, row.merger),
        )
    return _sum_moments_by_key(
        (tuple(row.group), Moments.from_bytes(row.moments)) for row in rows
    )


def iter_grouped_moments(
    df: DataFrame, value_exprs: Sequence[str], group_expr: str, n_groups: int
) -> Iterator[tuple[int, Moments]]:
    """Yield each zero-based ``group_expr`` index with its moments, merged on executors and fetched one at a time."""
    partials_df = _aggregate_partial_moments(
        df, value_exprs, [group_expr], None
    ).withColumn("merger", F.lit(0))
    merged_df = partials_df.repartitionById(
        max(n_groups, 1), F.expr("int(group[0])")
    ).mapInArrow(_merge, _SERIALIZED_MOMENTS_SCHEMA)
    for row in merged_df.toLocalIterator():
        yield row.group[0], Moments.from_bytes(row.moments)


def _aggregate_partial_moments(
    df: DataFrame,
    value_exprs: Sequence[str],
    by: Sequence[str],
    weigh: WeightFunction | None,
) -> DataFrame:
    if len(value_exprs) > MAX_COLUMNS:
        raise ValueError(
            f"{len(value_exprs)} columns are too many for a covariance matrix; the limit is {MAX_COLUMNS}"
        )
    n_buckets = min(
        _NUM_MERGE_BUCKETS, 1 + _MERGED_CELLS // (1 + len(value_exprs) ** 2)
    )
    key_exprs = [
        f"bigint({expr})" for expr in [*by, f"spark_partition_id() % {n_buckets}"]
    ]
    input_df = df.selectExpr(
        *[
            f"{expr} AS _{index}"
            for index, expr in enumerate([*key_exprs, *value_exprs])
        ]
    )
    partials_df = input_df.mapInArrow(
        partial(_summarize_partition, n_labels=len(key_exprs), weigh=weigh),
        _SERIALIZED_MOMENTS_SCHEMA,
    )
    return partials_df.repartition("group", "merger").mapInArrow(
        _merge, _SERIALIZED_MOMENTS_SCHEMA
    )


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], n_labels: int, weigh: WeightFunction | None
) -> Iterator[pa.RecordBatch]:
    return _serialize_moments(
        _sum_moments_by_key(
            pair
            for batch in batches
            for pair in _compute_batch_moments(batch, n_labels, weigh)
        )
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _serialize_moments(
        _sum_moments_by_key(
            ((tuple(row["group"]), row["merger"]), Moments.from_bytes(row["moments"]))
            for row in rows
        )
    )


def _compute_batch_moments(
    batch: pa.RecordBatch, n_labels: int, weigh: WeightFunction | None
) -> Iterator[tuple[tuple, Moments]]:
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    *group_columns, merge_bucket = columns[:n_labels]
    values = np.array(columns[n_labels:], dtype=float).T
    if not np.isfinite(values).all():
        raise ValueError("the rows hold null, NaN or infinite values; fill them first")
    weightings = (
        [([classes], weights) for classes, weights in weigh(values)]
        if weigh
        else [([], np.ones(len(values)))]
    )
    for classes, weights in weightings:
        keys, key_indices = np.unique(
            np.column_stack([*group_columns, *classes, merge_bucket]),
            axis=0,
            return_inverse=True,
        )
        for index, key in enumerate(keys.tolist()):
            mask = key_indices.ravel() == index
            yield (tuple(key[:-1]), key[-1]), Moments.of(values[mask], weights[mask])


def _sum_moments_by_key(
    partials: Iterable[tuple[tuple, Moments]],
) -> dict[tuple, Moments]:
    totals = {}
    for key, moments in partials:
        totals[key] = totals[key] + moments if key in totals else moments
    return totals


def _serialize_moments(totals: dict[tuple, Moments]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"group": pa.list_(pa.int64()), "merger": pa.int32(), "moments": pa.binary()}
    )
    for (group, merge_bucket), moments in totals.items():
        yield pa.record_batch(
            [[list(group)], [merge_bucket], [moments.to_bytes()]], schema=schema
        )
