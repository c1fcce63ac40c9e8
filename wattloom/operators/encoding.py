"""Numeric encoding of string columns: one-hot encoding, ordinal encoding and mode imputation.

Each stage replaces its input columns in place and passes the others through, so a ``pyspark.ml.Pipeline`` can apply
a different sequence of stages to each group of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.functions.names import column_name, one_hot_feature_name
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import aggregate, melt
from wattloom.operators.levels import collect_per_level

NULL_LEVEL = "None"


def _level_expr(column: str) -> str:
    return f"coalesce(string({sql.quote(column)}), '{NULL_LEVEL}')"


def _decimal_string_expr(column: str) -> str:
    string_expr = f"string({sql.quote(column)})"
    return f"IF({sql.is_decimal(string_expr)}, {string_expr}, NULL)"


class OneHotEncoder(Estimator):
    """Collects the levels of all columns in one pass, sorted by code point. Null sorts last, as the level ``None``."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        long_df = melt(
            dataset,
            [],
            {column: _level_expr(column) for column in self.columns},
            "attribute",
            "level",
            "string",
        )
        rows = collect_per_level(
            aggregate(long_df, ["attribute", "level"], n_rows="count(*)")
        )
        level_counts = {column: {} for column in self.columns}
        for row in sorted(rows, key=lambda row: (row.level == NULL_LEVEL, row.level)):
            level_counts[row.attribute][row.level] = row.n_rows
        return OneHotModel(level_counts)


@dataclass
class OneHotModel(Fitted):
    """Replaces each column with one 0/1 indicator per fitted level. None is dropped; unseen levels give all zeros."""

    level_counts: dict[str, dict[str, int]]

    def features(self, column: str | None = None) -> list[str]:
        """Return the indicator feature names for ``column``, or for all columns in order if it is omitted."""
        columns = self.level_counts if column is None else [column]
        return [
            one_hot_feature_name(name, level)
            for name in columns
            for level in self.level_counts[name]
        ]

    def to_slots(self, df: DataFrame) -> DataFrame:
        """Replace each column with its 1-based level index, or 0 if unseen. Use this compact form for joins."""
        index_columns = {
            column: F.expr(
                f"int(array_position({sql.text_array(levels)}, {_level_expr(column)}))"
            )
            for column, levels in self.level_counts.items()
        }
        return df.withColumns(index_columns)

    def from_slots(self, df: DataFrame) -> DataFrame:
        """Expand each level index column into its indicator columns."""
        select_exprs = []
        for column in df.columns:
            if column in self.level_counts:
                select_exprs += [
                    f"IF({sql.quote(column)} = {level_index}, 1D, 0D) AS {column_name(feature)}"
                    for level_index, feature in enumerate(
                        self.features(column), start=1
                    )
                ]
            else:
                select_exprs.append(sql.quote(column))
        return df.selectExpr(*select_exprs)

    def slot_from_indicators(self, column: str) -> str:
        """Return a SQL expression that recovers a column's level index from its indicator columns."""
        return f"int(array_position({sql.array(map(column_name, self.features(column)), 'double')}, 1D))"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.from_slots(self.to_slots(dataset))


@dataclass
class OrdinalEncoder(Fitted):
    """Replaces each value in a column with its 0-based index in ``order``. Unlisted values raise an error.

    Nulls are treated as ``null_as``. Use :meth:`accepts` to filter out unlisted values first.
    """

    column: str
    order: list[str]
    null_as: str | None = None

    def accepts(self) -> str:
        """Return a SQL predicate that is true for rows that can be encoded. It never evaluates to null."""
        return f"coalesce({sql.is_one_of(self._value(), self.order)}, false)"

    def _value(self) -> str:
        quoted_column = sql.quote(self.column)
        return (
            quoted_column
            if self.null_as is None
            else f"coalesce({quoted_column}, {sql.text(self.null_as)})"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ordinal_expr = (
            f"double(array_position({sql.text_array(self.order)}, {self._value()}) - 1)"
        )
        error_expr = f"raise_error(concat({sql.text(f'unlisted {self.column}: ')}, coalesce({self._value()}, 'null')))"
        return dataset.withColumn(
            self.column, F.expr(f"IF({self.accepts()}, {ordinal_expr}, {error_expr})")
        )


@dataclass(frozen=True)
class ImputationStats:
    """A column's fill value as a string (None if it has no numeric values) and the number of rows to impute."""

    value: str | None = None
    n_filled: int = 0


class ModeImputer(Estimator):
    """Finds the most frequent plain decimal in each string column. Ties break lexicographically: '16' before '8'."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        long_df = melt(
            dataset,
            [],
            {column: _decimal_string_expr(column) for column in self.columns},
            "attribute",
            "text",
            "string",
        )
        modes_df = aggregate(
            aggregate(long_df, ["attribute", "text"], n_rows="count(*)"),
            ["attribute"],
            value="min_by(text, IF(text IS NULL, NULL, struct(-n_rows, text)))",
            n_filled="sum(IF(text IS NULL, n_rows, 0))",
        )
        stats_by_column = {
            row.attribute: ImputationStats(row.value, row.n_filled)
            for row in modes_df.collect()
        }
        return ModeImputerModel(
            {
                column: stats_by_column.get(column, ImputationStats())
                for column in self.columns
            }
        )


@dataclass
class ModeImputerModel(Fitted):
    """Casts string columns to double, imputing the fitted mode for nulls and values that are not plain decimals."""

    fills: dict[str, ImputationStats]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_columns = {}
        for column, stats in self.fills.items():
            mode_literal = "NULL" if stats.value is None else sql.text(stats.value)
            imputed_columns[column] = F.expr(
                f"double(coalesce({_decimal_string_expr(column)}, {mode_literal}))"
            )
        return dataset.withColumns(imputed_columns)
