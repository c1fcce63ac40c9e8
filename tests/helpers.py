"""Helpers for creating and inspecting small test DataFrames."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table
from wattloom.functions.names import feature_name
from wattloom.operators.frames import create_local_df
from wattloom.sources.schemas import SCHEMAS
from wattloom.sources.warehouse import Warehouse


def frame(spark: SparkSession, schema: str, *rows) -> DataFrame:
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def make_warehouse(spark: SparkSession, **rows: list[tuple]) -> Warehouse:
    """Build a warehouse from rows, padding missing trailing columns with nulls. Unspecified tables are empty."""

    def load_table(table: str) -> DataFrame:
        schema = SCHEMAS[table]
        return create_local_df(
            spark,
            [row + (None,) * (len(schema) - len(row)) for row in rows.get(table, [])],
            schema,
        )

    return Warehouse(spark, load_table)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(wide_df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column. Each entry maps exact feature names to values."""
    return {
        key: dict(zip(map(feature_name, wide_df.columns[1:]), values))
        for key, *values in wide_df.collect()
    }


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_file_mtimes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(directory)).rglob("*")
        if path.is_file()
    }


def exclude_tables(warehouse: Warehouse, *tables: str) -> Warehouse:
    """Wrap the warehouse so that reading any of the given tables raises ``ConnectionError``."""

    def load_table(table: str) -> DataFrame:
        if table in tables:
            raise ConnectionError(f"{table} is out of reach")
        return warehouse[table]

    return Warehouse(warehouse.spark, load_table)
