"""Tests for pivoting one measure by multiple columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, frame, get_physical_plan
from tests.odd_tables import EDGE_CASE_STRINGS
from wattloom.operators.pivot import (
    AGGREGATE_NAMES,
    Pivot,
    PivotModel,
    outer_join_pivots,
    pivot,
)

SCHEMA = "key int, a string, b string, value double"


@pytest.fixture
def rows(spark):
    return frame(
        spark,
        SCHEMA,
        (1, "p", "u", 1),
        (1, "p", None, 2),
        (1, "q", "u", 4),
        (2, "p", None, 8),
        (3, None, None, 9),
        (None, "r", "v", 1),
    )


def test_multi_column_pivot_drops_null_keys_and_levels(rows):
    cells = collect_by_key(pivot(rows, ["key"], "value"))
    assert cells == {
        1: {"a_p": 3, "a_q": 4, "b_u": 5},
        2: {"a_p": 8, "a_q": 0, "b_u": 0},
    }


def test_outer_join_of_single_pivots_matches_multi_column_pivot(rows):
    single_pivots = [pivot(rows, ["key"], "value", [column]) for column in "ab"]
    assert collect_by_key(outer_join_pivots(single_pivots, ["key"])) == collect_by_key(
        pivot(rows, ["key"], "value")
    )


def test_all_columns_share_one_shuffle(rows):
    assert (
        get_physical_plan(
            pivot(rows, ["key"], "value", ["a", "b"], ["sum", "mean"])
        ).count("Exchange")
        == 1
    )


def test_every_aggregate_matches_pandas(spark):
    rng, n_rows = np.random.default_rng(3), 150
    data = pd.DataFrame(
        {name: rng.choice(["x", "y", "z", None], n_rows) for name in AGGREGATE_NAMES}
    )
    data["key"], data["value"] = rng.integers(0, 25, n_rows), rng.choice(
        [1.0, 2.5, -4.0, np.nan], n_rows
    )
    data.loc[n_rows] = ["only_missing"] * len(AGGREGATE_NAMES) + [99, np.nan]
    blocks = [
        data.pivot_table("value", "key", name, name).sort_index(axis=1)
        for name in AGGREGATE_NAMES
    ]
    first, *others = [
        block.add_prefix(f"{name}_") for name, block in zip(AGGREGATE_NAMES, blocks)
    ]
    expected = first.join(others, how="outer").fillna(0).sort_index()

    schema = ", ".join(
        [*[f"{name} string" for name in AGGREGATE_NAMES], "key bigint", "value double"]
    )
    df = frame(spark, schema, *data.itertuples(index=False, name=None))
    pivoted_df = pivot(
        df, ["key"], "value", list(AGGREGATE_NAMES), list(AGGREGATE_NAMES)
    )
    actual = pd.DataFrame.from_dict(
        collect_by_key(pivoted_df), orient="index"
    ).sort_index()
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_names=False
    )


def test_accepts_callable_aggregate(rows):
    pivoted_df = pivot(
        rows, ["key"], "value", ["a"], lambda value: F.max(value) - F.min(value)
    )
    assert collect_by_key(pivoted_df) == {
        1: {"a_p": 1, "a_q": 0},
        2: {"a_p": 0, "a_q": 0},
    }


def test_levels_are_preserved_verbatim_and_sorted_by_code_point(spark):
    levels = [*EDGE_CASE_STRINGS, "video", "Video", "video "]
    df = frame(
        spark, SCHEMA, *[(1, level, None, index) for index, level in enumerate(levels)]
    )
    cells = collect_by_key(pivot(df, ["key"], "value"))[1]
    assert list(cells.items()) == sorted(
        (f"a_{level}", index) for index, level in enumerate(levels)
    )


def test_restored_pivot_preserves_schema_and_keys_with_unseen_levels(
    spark, rows, folder
):
    Pivot(["key"], "value", ["a"]).fit(rows).store(folder)
    new_df = frame(spark, SCHEMA, (7, "new", None, 1), (8, "q", None, 2))
    assert collect_by_key(PivotModel.restore(folder).transform(new_df)) == {
        7: {"a_p": 0, "a_q": 0},
        8: {"a_p": 0, "a_q": 2},
    }


def test_empty_input_returns_only_key_columns(spark):
    pivoted_df = pivot(frame(spark, SCHEMA), ["key"], "value")
    assert (pivoted_df.columns, pivoted_df.count()) == (["key"], 0)


def test_invalid_arguments_are_rejected(rows):
    with pytest.raises(TypeError, match="list"):
        pivot(rows, ["key"], "value", "a")
    with pytest.raises(ValueError, match="1 aggregates were given for 2"):
        pivot(rows, ["key"], "value", ["a", "b"], ["sum"])
    with pytest.raises(ValueError, match="unknown aggregates"):
        pivot(rows, ["key"], "value", ["a"], "mode")


def test_raises_when_levels_exceed_pivot_max_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "20")
    with pytest.raises(ValueError, match="more than 20 levels"):
        pivot(
            session.range(21).selectExpr("1 AS key", "id AS level", "id AS value"),
            ["key"],
            "value",
        )


@pytest.mark.parametrize("function", ["sum", "count", "mean", "min", "median"])
def test_high_cardinality_plan_matches_conditional_aggregation(
    spark, monkeypatch, function
):
    expressions = [
        "id % 7 AS k",
        "string(nullif(id % 5, 0)) AS a",
        "string(nullif(id % 11, 3)) AS b",
    ]
    df = spark.range(60).selectExpr(*expressions, "double(nullif(id % 13, 2)) AS v")
    expected_df = pivot(df, ["k"], "v", ["a", "b"], function)
    monkeypatch.setattr("wattloom.operators.pivot._MAX_CONDITIONAL_CELLS", 1)
    actual_df = pivot(df, ["k"], "v", ["a", "b"], function)
    assert actual_df.dtypes == expected_df.dtypes and sorted(
        actual_df.collect()
    ) == sorted(expected_df.collect())
