"""Pivot one measure by several categorical columns independently, producing a single wide table.

A *cell* is a key paired with a non-null level of one column. Any row populates a cell for ``sum``, ``count`` and
``nunique``; the other aggregates need non-null readings. Each level with a populated cell becomes a feature
``{column}_{level}``, each key with a populated cell becomes a row, and empty cells are filled with 0. Rows with a
null key are dropped, and NaN is treated as missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Union

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wattloom.functions import sql
from wattloom.functions.names import column_name, one_hot_feature_name
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import melt, stack
from wattloom.operators.levels import Levels, collect_levels
from wattloom.operators.median import grouped_median

Aggregate = Union[str, Callable[[Column], Column]]


class _SimpleAggregate(NamedTuple):
    """An aggregate with a small buffer: a per-row expression (nulls are ignored) and the function that combines it."""

    addend: str
    combine: str


_SIMPLE_AGGREGATES = {
    "sum": _SimpleAggregate("coalesce(_measure, 0)", "sum"),
    "count": _SimpleAggregate("int(_measure IS NOT NULL)", "sum"),
    "size": _SimpleAggregate("1", "sum"),
    "mean": _SimpleAggregate("_measure", "avg"),
    "min": _SimpleAggregate("_measure", "min"),
    "max": _SimpleAggregate("_measure", "max"),
}
_PER_CELL_AGGREGATES = {
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
}
AGGREGATE_NAMES = (*_SIMPLE_AGGREGATES, *_PER_CELL_AGGREGATES, "median")

# Maps expensive aggregates to simple ones that populate exactly the same cells.
_PROXY_AGGREGATES = {"median": "max", "nunique": "size"}

# Conditional aggregation tests every row against every level, which is efficient only with whole-stage codegen.
_MAX_CONDITIONAL_CELLS = 100


class Pivot(Estimator):
    """Estimator that finds the levels to pivot on.

    ``aggregates`` is a single aggregate or a list with one per column. Each is a name in ``AGGREGATE_NAMES`` or a
    function mapping the measure to an aggregate ``Column``; a model that uses such a function cannot be saved.
    """

    def __init__(
        self,
        keys: Sequence[str],
        measure: str,
        columns: list[str],
        aggregates: Aggregate | list[Aggregate] = "sum",
    ):
        super().__init__()
        if not isinstance(columns, list):
            raise TypeError(f"columns must be a list of column names, not {columns!r}")
        if not columns or len(set(columns)) < len(columns):
            raise ValueError(
                f"a pivot needs one or more different columns, not {columns}"
            )
        if not isinstance(aggregates, list):
            aggregates = [aggregates] * len(columns)
        if len(aggregates) != len(columns):
            raise ValueError(
                f"{len(aggregates)} aggregates were given for {len(columns)} columns"
            )
        unknown = [
            name
            for name in aggregates
            if not callable(name) and name not in AGGREGATE_NAMES
        ]
        if unknown:
            raise ValueError(
                f"unknown aggregates {unknown}; choose from {AGGREGATE_NAMES}"
            )
        self.keys = list(keys)
        self.measure = measure
        self.columns = columns
        self.aggregates = aggregates

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        measure: str,
        columns: list[str] | None = None,
        aggregates: Aggregate | list[Aggregate] = "sum",
    ) -> Pivot:
        """Create a pivot for ``df``. ``columns`` defaults to every column except the keys and the measure."""
        if columns is None or columns == []:
            columns = [
                column
                for column in df.columns
                if column != measure and column not in keys
            ]
        return cls(keys, measure, columns, aggregates)

    def combinations(self, df: DataFrame) -> DataFrame:
        """Return each row's keys and the levels of the cells it populates. The distinct rows cover all levels."""
        proxy_aggregates = [
            _PROXY_AGGREGATES.get(agg_func, agg_func) for agg_func in self.aggregates
        ]
        inputs_df = Pivot(
            self.keys, self.measure, self.columns, proxy_aggregates
        ).cell_inputs(df)
        level_exprs = [
            f"IF(_value{index} IS NULL, NULL, _level{index}) AS _level{index}"
            for index in range(len(self.columns))
        ]
        return inputs_df.selectExpr(*map(sql.quote, self.keys), *level_exprs)

    def level_rows(self, combinations_df: DataFrame) -> DataFrame:
        """Unpivot combinations to one row per ``level_column`` and non-null ``level``, keeping the other columns."""
        level_columns = {
            column: f"_level{index}" for index, column in enumerate(self.columns)
        }
        id_columns = [
            column
            for column in combinations_df.columns
            if column not in level_columns.values()
        ]
        return melt(
            combinations_df,
            id_columns,
            level_columns,
            "level_column",
            "level",
            "string",
        ).where("level IS NOT NULL")

    def with_levels(self, levels: Levels) -> PivotModel:
        """Build a model from known levels, skipping the pass that finds them."""
        pivot_levels = {column: list(levels.get(column, [])) for column in self.columns}
        return PivotModel(self.keys, self.measure, pivot_levels, self.aggregates)

    def cell_inputs(self, df: DataFrame) -> DataFrame:
        """Return the keys plus ``_level<i>`` and ``_value<i>`` per pivot column, ready to aggregate into cells.

        Simple aggregates keep one row per input row. The others are pre-aggregated to one row per cell.
        """
        keys = [sql.quote(key) for key in self.keys]
        measure_expr = sql.quote(self.measure)
        if isinstance(df.schema[self.measure].dataType, (DoubleType, FloatType)):
            measure_expr = f"nanvl({measure_expr}, NULL)"
        level_exprs = [
            f"string({sql.quote(column)}) AS _level{index}"
            for index, column in enumerate(self.columns)
        ]
        valid_df = df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        measure_df = valid_df.selectExpr(
            *keys, f"{measure_expr} AS _measure", *level_exprs
        )

        simple_exprs = []
        indices_by_agg = defaultdict(list)
        for index, agg_func in enumerate(self.aggregates):
            if agg_func in _SIMPLE_AGGREGATES:
                simple_exprs += [
                    f"_level{index}",
                    f"{_SIMPLE_AGGREGATES[agg_func].addend} AS _value{index}",
                ]
            else:
                indices_by_agg[agg_func].append(index)
        cell_dfs = [
            self._finished_cells(measure_df, agg_func, indices)
            for agg_func, indices in indices_by_agg.items()
        ]
        return stack(
            [*cell_dfs, measure_df.selectExpr(*keys, *simple_exprs)]
            if simple_exprs
            else cell_dfs
        )

    def _finished_cells(
        self, measure_df: DataFrame, agg_func: Aggregate, indices: list[int]
    ) -> DataFrame:
        """Compute the cells of all columns that share ``agg_func`` in a single aggregation."""
        keys = [sql.quote(key) for key in self.keys]
        cell_keys = [*self.keys, "_block", "_level"]
        explode_expr = f"posexplode(array({', '.join(f'_level{index}' for index in indices)})) AS (_block, _level)"
        exploded_df = measure_df.selectExpr(*keys, "_measure", explode_expr).where(
            "_level IS NOT NULL"
        )
        if agg_func == "median":
            cells_df = grouped_median(
                exploded_df, cell_keys, "_measure", "_cell", partition_by=self.keys
            )
        else:
            agg_expr = _PER_CELL_AGGREGATES.get(agg_func, agg_func)(F.col("_measure"))
            cells_df = exploded_df.groupBy(*map(sql.quote, cell_keys)).agg(
                agg_expr.alias("_cell")
            )
        level_exprs = [
            f"IF(_block = {block}, _level, NULL) AS _level{index}"
            for block, index in enumerate(indices)
        ]
        return cells_df.selectExpr(
            *keys, *level_exprs, *[f"_cell AS _value{index}" for index in indices]
        )

    def _fit(self, dataset: DataFrame) -> PivotModel:
        distinct_df = self.combinations(dataset).drop(*self.keys).distinct()
        return self.with_levels(collect_levels(self.level_rows(distinct_df)))


@dataclass
class PivotModel(Fitted):
    """A pivot with fixed levels. An unseen level gets no column, but its key still gets a row."""

    keys: list[str]
    measure: str
    levels: dict[str, list[str]]
    aggregates: list[Aggregate]

    def features(self, column: str | None = None) -> list[str]:
        """Return the feature names in column order, optionally for a single categorical column."""
        columns = self.levels if column is None else [column]
        return [
            one_hot_feature_name(name, level)
            for name in columns
            for level in self.levels[name]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # All columns share one conditional aggregation, so there is a single shuffle of rows pre-aggregated by key.
        inputs_df = Pivot(
            self.keys, self.measure, list(self.levels), self.aggregates
        ).cell_inputs(dataset)
        keys = [sql.quote(key) for key in self.keys]
        cell_conditions = []
        slot_exprs = []
        cell_exprs = []
        for index, (column, levels) in enumerate(self.levels.items()):
            combine_func = _SIMPLE_AGGREGATES.get(
                self.aggregates[index], _SIMPLE_AGGREGATES["max"]
            ).combine
            cell_conditions.append(
                f"(_level{index} IS NOT NULL AND _value{index} IS NOT NULL)"
            )
            slot_exprs += [
                f"int(array_position({sql.text_array(levels)}, _level{index})) AS _slot{index}",
                f"_value{index}",
            ]
            cell_exprs += [
                f"coalesce({combine_func}(IF(_slot{index} = {slot}, _value{index}, NULL)), 0) AS {column_name(feature)}"
                for slot, feature in enumerate(self.features(column), start=1)
            ]
        indexed_df = inputs_df.where(" OR ".join(cell_conditions)).selectExpr(
            *keys, *slot_exprs
        )
        if len(cell_exprs) > _MAX_CONDITIONAL_CELLS and len(set(self.aggregates)) == 1:
            return self._by_cell_first(indexed_df, combine_func)
        return (
            indexed_df.groupBy(*keys)
            .agg(F.expr(f"struct({', '.join(cell_exprs)}) AS _cells"))
            .selectExpr(*keys, "_cells.*")
        )

    def _by_cell_first(self, indexed_df: DataFrame, combine_func: str) -> DataFrame:
        """Build the same table in two phases for many levels: aggregate by key and cell, then pivot the result."""
        keys = [sql.quote(key) for key in self.keys]
        struct_exprs = []
        offset = 0
        for index, levels in enumerate(self.levels.values()):
            struct_exprs.append(
                f"(IF(_slot{index} > 0, _slot{index} + {offset}, 0) AS _cell, _value{index} AS _value)"
            )
            offset += len(levels)
        exploded_df = indexed_df.selectExpr(
            *keys, f"inline(array({', '.join(struct_exprs)}))"
        )
        wide_df = (
            exploded_df.groupBy(*keys)
            .pivot("_cell", list(range(1, offset + 1)))
            .agg(F.expr(f"{combine_func}(_value)"))
        )
        feature_exprs = [
            f"coalesce(`{cell}`, 0) AS {column_name(name)}"
            for cell, name in enumerate(self.features(), start=1)
        ]
        return wide_df.selectExpr(*keys, *feature_exprs)


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    columns: list[str] | None = None,
    aggregates: Aggregate | list[Aggregate] = "sum",
) -> DataFrame:
    """Fit and apply a pivot, returning one row per key and one column per feature."""
    return Pivot.of(df, keys, measure, columns, aggregates).fit(df).transform(df)


def outer_join_pivots(pivot_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join wide tables on ``keys``, filling missing feature values with 0."""
    joined_df = reduce(
        lambda left, right: left.join(right, list(keys), "full"), pivot_dfs
    )
    quoted_names = {column: sql.quote(column) for column in joined_df.columns}
    return joined_df.selectExpr(
        *[
            name if column in keys else f"coalesce({name}, 0) AS {name}"
            for column, name in quoted_names.items()
        ]
    )
