"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str | Path, **overrides: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with one view per source table. Overrides are queries over the ``stored_<table>`` views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW stored_{table} AS FROM read_parquet('{files}')"
        )
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS {overrides.get(table, f'FROM stored_{table}')}"
        )
    return connection


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats match within tolerance; null differs from NaN."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_cols = {
        name: pc.cast(table[name], pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | float_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
