"""Column statistics and z-scores using the population standard deviation. Null and non-finite values are ignored."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from wattloom.functions import sql
from wattloom.functions.names import feature_name, find_columns
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import aggregate, get_numeric_columns

# Relative tolerance within which differences between values are treated as floating-point error.
CONSTANT_TOLERANCE = 1e-15

SUMMARY_AGGREGATES = {
    "n_values": "count(value)",
    "mean": "avg(value)",
    "variance": "var_pop(value)",
    "low": "min(value)",
    "high": "max(value)",
}


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Apply the same aggregates over ``value`` to each column, returning one row per group and ``feature``.

    Columns are unpivoted before aggregation, so the generated code does not grow with the column count.
    """
    group_columns = [sql.quote(name) for name in by]
    array_expr = sql.array(map(sql.quote, columns), "double")
    unpivoted_df = df.selectExpr(
        *group_columns, f"posexplode({array_expr}) AS (_position, _cell)"
    )
    values_df = unpivoted_df.selectExpr(
        *group_columns, "_position", f"{sql.finite_or_null('_cell')} AS value"
    )
    feature_expr = (
        f"get({sql.text_array(map(feature_name, columns))}, _position) AS feature"
    )
    return aggregate(values_df, [*by, "_position"], **measures).selectExpr(
        *group_columns, feature_expr, *measures
    )


@dataclass(frozen=True)
class SummaryStats:
    """The count, mean, population variance and range of one feature. Partial statistics can be merged with ``+``."""

    n_values: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def deviation(self) -> float | None:
        """The population standard deviation: exactly 0 for a constant feature, and None if there are no values."""
        if not self.n_values:
            return None
        is_constant = self.high - self.low <= CONSTANT_TOLERANCE * abs(self.high)
        return 0.0 if is_constant else math.sqrt(self.variance)

    @property
    def divisor(self) -> float | None:
        """The standard deviation, or 1 if it is 0."""
        return 1.0 if self.deviation == 0 else self.deviation

    @property
    def centre(self) -> float | None:
        """The mean, clamped to the range so that a constant feature scales to exactly 0."""
        return min(max(self.mean, self.low), self.high) if self.n_values else None

    def __add__(self, other: SummaryStats) -> SummaryStats:
        if not self.n_values or not other.n_values:
            return self if self.n_values else other
        other_fraction = other.n_values / (self.n_values + other.n_values)
        delta = other.mean - self.mean
        return SummaryStats(
            n_values=self.n_values + other.n_values,
            mean=self.mean + other_fraction * delta,
            variance=(1 - other_fraction) * self.variance
            + other_fraction * other.variance
            + other_fraction * (1 - other_fraction) * delta * delta,
            low=min(self.low, other.low),
            high=max(self.high, other.high),
        )


def collect_summary_stats_by(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[Any, dict[str, SummaryStats]]:
    """Collect summary statistics by feature name for each value of a low-cardinality expression."""
    with_group_df = df.selectExpr("*", f"{group_expr} AS _group")
    stats_by_group = defaultdict(dict)
    for group, feature, *stats in compute_column_statistics(
        with_group_df, columns, ["_group"], **SUMMARY_AGGREGATES
    ).collect():
        stats_by_group[group][feature] = SummaryStats(*stats)
    return dict(stats_by_group)


class Standardizer(Estimator):
    """Fits z-score scaling in one pass. ``columns`` defaults to every numeric column except the ``keys``."""

    def __init__(
        self,
        columns: Sequence[str] | None = None,
        keys: Sequence[str] = (),
        fill: float | None = None,
    ):
        super().__init__()
        self.columns = columns
        self.keys = keys
        self.fill = fill

    def _fit(self, dataset: DataFrame) -> Scaling:
        columns = (
            get_numeric_columns(dataset, self.keys)
            if self.columns is None
            else self.columns
        )
        rows = compute_column_statistics(
            dataset, columns, **SUMMARY_AGGREGATES
        ).collect()
        stats_by_feature = {feature: SummaryStats(*stats) for feature, *stats in rows}
        return Scaling.of(
            [feature_name(column) for column in columns], stats_by_feature, self.fill
        )


@dataclass
class Scaling(Fitted):
    """Replaces each fitted column with ``(value - mean) / divisor``, using ``fill`` for missing results."""

    spreads: dict[str, SummaryStats]
    fill: float | None = None

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        stats_by_feature: dict[str, SummaryStats],
        fill: float | None = None,
    ) -> Scaling:
        """Build a model for exactly these features. A feature without statistics is treated as having no values."""
        return cls(
            {
                feature: stats_by_feature.get(feature, SummaryStats())
                for feature in features
            },
            fill,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        select_exprs = {column: sql.quote(column) for column in dataset.columns}
        for column, stats in zip(
            find_columns(self.spreads, dataset.columns), self.spreads.values()
        ):
            name = sql.quote(column)
            fill = sql.number(self.fill)
            value_expr = (
                name
                if isinstance(dataset.schema[column].dataType, IntegralType)
                else sql.finite_or_null(name)
            )
            z_score_expr = f"({value_expr} - {sql.number(stats.centre)}) / {sql.number(stats.divisor)}"
            select_exprs[column] = f"coalesce({z_score_expr}, {fill}) AS {name}"
        return dataset.selectExpr(*select_exprs.values())
