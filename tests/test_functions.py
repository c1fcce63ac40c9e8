"""Tests for SQL literals, scalar expressions and name encoding."""

from __future__ import annotations

import re
from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame
from tests.odd_tables import EDGE_CASE_STRINGS
from wattloom.functions import sql
from wattloom.functions.names import column_name, feature_name, find_columns
from wattloom.sources.locations import folder_name

text_strategy = st.text() | st.text("_xX20aA .")


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@given(text_strategy)
@settings(max_examples=500)
def test_column_name_is_valid_identifier_and_round_trips(feature):
    column = column_name(feature)
    assert re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", column)
    assert feature_name(column) == feature


@given(text_strategy)
def test_encoded_names_avoid_case_insensitive_collisions(text):
    for encode in (column_name, folder_name):
        assert (encode(text).lower() == encode(text.swapcase()).lower()) == (
            text == text.swapcase()
        )
    assert re.fullmatch(r"[a-z0-9][a-z0-9_-]*", folder_name(text))


def test_find_columns_resolves_encoded_and_unencoded_names():
    columns = ["X 1", "a__b", "temp_avg", column_name("os_Lumora 8.1")]
    assert find_columns(["os_Lumora 8.1", "X 1", "a__b"], columns) == [
        columns[3],
        "X 1",
        "a__b",
    ]
    with pytest.raises(ValueError, match="nrs"):
        find_columns(["nrs"], columns)


def test_literals_preserve_values(spark):
    numbers = [-0.1, 1e-300, 1 / 3, inf, None]
    assert evaluate(spark, *map(sql.text, EDGE_CASE_STRINGS)) == EDGE_CASE_STRINGS
    assert evaluate(spark, *map(sql.number, numbers)) == numbers
    assert evaluate(spark, sql.text_array([])) == [[]]


def test_non_finite_values_become_null(spark):
    expressions = [
        sql.finite_or_null(sql.number(value)) for value in (-1.5, nan, inf, -inf)
    ]
    assert evaluate(spark, *expressions) == [-1.5, None, None, None]


def test_numeric_patterns_require_full_match_and_ascii_digits(spark):
    df = frame(
        spark,
        "text string",
        "07",
        "-3.5",
        "123456789",
        "1234567890",
        "3\n",
        "٣",
        "1e3",
        "8.",
        "",
    )
    assert [row.text for row in df.where(sql.is_digits("text")).collect()] == [
        "07",
        "123456789",
    ]
    decimals = [row.text for row in df.where(sql.is_decimal("text")).collect()]
    assert decimals == ["07", "-3.5", "123456789", "1234567890"]


def test_calendar_features_start_week_on_monday_and_accept_date_strings(spark):
    assert evaluate(spark, *sql.calendar_features("'2024-01-01'")) == [0, 1]
    assert evaluate(
        spark, *sql.calendar_features(sql.date_literal(date(2024, 12, 29)))
    ) == [6, 12]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    dates = evaluate(
        spark, *[sql.utc_date(sql.timestamp_literal(value)) for value in timestamps]
    )
    assert dates == [value.date() for value in timestamps]


def test_thousands_of_terms_can_be_summed(spark):
    assert evaluate(spark, sql.total(["(id + 1)"] * 3_000), sql.total([])) == [3_000, 0]
