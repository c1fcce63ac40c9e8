"""Test weighted means, core counts, lookups, exact medians and skew-safe joins."""

from __future__ import annotations

from datetime import date
from math import nan

import numpy as np
import pytest
from pytest import approx

from tests.helpers import assert_same_rows, frame, get_physical_plan, rows_of
from wattloom import Cohort
from wattloom.operators.joins import apply_bloom_filter, lookup_join, salted_join
from wattloom.operators.median import grouped_median
from wattloom.operators.weighted import with_weighted_contributions
from wattloom.plans import telemetry

DAY = date(2024, 1, 1)


def readings(spark, value_col, **readings_by_device):
    rows = [
        (guid, DAY, *pair)
        for guid, pairs in readings_by_device.items()
        for pair in pairs
    ]
    return frame(spark, f"guid string, dt date, nrs bigint, {value_col} double", *rows)


def test_daily_power_weights_by_sample_count_including_missing_readings(spark):
    df = readings(
        spark,
        "mean",
        a=[(1, 10), (3, 20)],
        b=[(1, 10), (2, None), (1, nan)],
        c=[(0, 50)],
        d=[(None, 5)],
    )
    expected = [("a", 17.5, 4), ("b", 2.5, 4), ("c", None, 0), ("d", None, None)]
    assert rows_of(telemetry.daily_power(df).drop("dt")) == expected


def test_undefined_temperature_defaults_to_zero(spark):
    df = readings(spark, "avg_val", a=[(0, 50)], b=[(2, None)], c=[(1, 10), (3, None)])
    assert rows_of(telemetry.daily_temperature(df).drop("dt")) == [
        ("a", 0),
        ("b", 0),
        ("c", 2.5),
    ]


def test_contributions_sum_to_weighted_mean(spark):
    df = with_weighted_contributions(
        readings(spark, "value", a=[(1, 10), (3, 20), (4, None)]),
        ["guid"],
        "value",
        "nrs",
    )
    assert rows_of(df.select("total_weight", "contribution")) == [
        (8, None),
        (8, 1.25),
        (8, 7.5),
    ]


def test_cpu_usage_requires_total_and_core_rows_and_compares_ids_as_strings(spark):
    cpu_ids = {
        "both": ["_TOTAL", *map(str, range(16))],
        "padded": ["_TOTAL", "07", "0"],
        "only_total": ["_TOTAL"],
        "only_cores": ["3"],
    }
    rows = [(guid, DAY, cpu_id, 2, 5.0) for guid in cpu_ids for cpu_id in cpu_ids[guid]]
    states_df = frame(
        spark,
        "guid string, dt date, cpu_id string, sample_count bigint, average double",
        *rows,
    )
    assert rows_of(telemetry.cpu_normalized(states_df)) == [
        ("both", DAY, 50, 2),
        ("padded", DAY, 40, 2),
    ]
    numeric_df = telemetry.cpu_normalized(states_df, numeric_core_ids=True)
    assert rows_of(numeric_df) == [("both", DAY, 80, 2), ("padded", DAY, 40, 2)]


def test_core_counts_use_lexicographic_and_numeric_max_ids(spark):
    rng = np.random.default_rng(1)
    id_strings = [
        "".join(rng.choice(list("0019"), length)) for length in rng.integers(1, 10, 900)
    ]
    cpu_ids = {str(guid): id_strings[guid::300] for guid in range(300)}
    states_df = frame(
        spark,
        "guid string, cpu_id string",
        *[(guid, cpu_id) for guid in cpu_ids for cpu_id in cpu_ids[guid]],
    )
    expected = [
        (guid, int(max(ids)) + 1, max(map(int, ids)) + 1)
        for guid, ids in sorted(cpu_ids.items())
    ]
    assert rows_of(telemetry.core_counts(states_df)) == expected


def test_process_names_match_exactly(spark):
    lookup_df = frame(
        spark,
        "frgnd_proc_name string, sw_category string",
        ("a.exe", "Office"),
        ("b.exe", None),
    )
    processes_df = frame(
        spark, "frgnd_proc_name string", "a.exe", "A.EXE", "b.exe", None
    )
    categories = dict(telemetry.with_app_category(processes_df, lookup_df).collect())
    assert categories == {
        "a.exe": "Office",
        "A.EXE": "Other",
        "b.exe": "Other",
        None: "Other",
    }
    with pytest.raises(ValueError, match="2 times"):
        telemetry.validate_category_lookup(lookup_df.union(lookup_df))


def test_cohort_deduplicates_devices_by_default(spark):
    cohort = Cohort(frame(spark, "guid string", "a", "a", "B", None))
    facts_df = frame(spark, "guid string", "a", "b", None)
    assert rows_of(cohort.rows_of(facts_df)) == [("a",)]
    assert rows_of(cohort.rows_of(facts_df, once_per_listing=True)) == [("a",), ("a",)]


@pytest.mark.parametrize("witnesses", [0, 2, 100])
def test_cohort_values_are_exact_for_any_broadcast_sample_size(unbroadcast, witnesses):
    cohort = Cohort(frame(unbroadcast, "guid string", "a", "a", "b", "c", None))
    rows = [
        ("a", "common"),
        ("b", "common"),
        ("c", "rare"),
        ("d", "rare"),
        ("d", "outside"),
        (None, "nobody"),
    ]
    values_df = cohort.values_among(
        frame(unbroadcast, "guid string, level string", *rows), witnesses
    )
    assert rows_of(values_df) == [("common",), ("rare",)]


@pytest.mark.parametrize("max_values", [3, 500, 1_000_000])
def test_medians_are_exact_for_any_per_task_value_limit(spark, max_values):
    rng = np.random.default_rng(2)
    groups = {
        "even": rng.normal(size=20_000),
        "odd": rng.exponential(size=20_001),
        "ties": rng.integers(0, 4, 9_000),
        "middle_between_two_ties": np.repeat([1.0, 9.0], 3_000),
        "copies_then_spread": np.append(np.zeros(5_000), rng.random(5_000)),
        "constant": np.full(1_000, 7.0),
        "pair": np.array([1.0, 2.0]),
        None: rng.random(700),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("no_values", None), ("pair", None)]
    values_df = frame(spark, "name string, value double", *rows).repartition(5)
    medians = dict(
        grouped_median(values_df, ["name"], "value", max_values=max_values).collect()
    )
    assert medians == approx(
        {name: np.median(values) for name, values in groups.items()}, rel=1e-15
    )


def make_skewed_tables(session):
    """Return a skewed fact table (one third on a hot key, one third null keys) and a lookup covering some keys."""
    facts_df = session.range(0, 24_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return facts_df, session.range(0, 24_000, 2).selectExpr(
        "id AS key", "-id AS label", "IF(id = 0, 8000, 1) AS n_facts"
    )


@pytest.mark.parametrize("counted_in", [None, "n_facts"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how, counted_in):
    facts_df, lookup_df = make_skewed_tables(unbroadcast)
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], how, counted_in, 1_000),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how, counted_in", [("left", None), ("inner", "n_facts")])
def test_salting_spreads_hot_key_across_partitions(spark, how, counted_in):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        *make_skewed_tables(session), ["key"], how, counted_in, rows_per_split=1_000
    )
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.selectExpr("max(count)").first()[0] <= 4_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    facts_df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS key")
    filtered_df = apply_bloom_filter(
        facts_df, facts_df.where("id < 2000"), "key", 2_000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 2000)", "count_if(id >= 2000)"
    ).first()
    assert (
        filtered_df.columns == facts_df.columns
        and true_positives == 2_000
        and false_positives < 0.02 * 48_000
    )


def test_cohort_is_large_reflects_actual_size(spark):
    fleet_df = spark.range(3_000_000).selectExpr("id", "repeat('x', 25) || id AS guid")
    assert not Cohort(spark.createDataFrame([("a",), ("b",)], "guid string")).is_large
    assert not Cohort(fleet_df.where("id % 1000 = 0")).is_large
    assert Cohort(fleet_df).is_large


def test_lookup_join_salts_only_above_broadcast_threshold(spark):
    facts_df = spark.range(10**9).selectExpr("id AS key")
    assert "_salt" not in get_physical_plan(
        lookup_join(facts_df, spark.range(100).selectExpr("id AS key"), ["key"], "left")
    )
    assert "_salt" in get_physical_plan(
        lookup_join(
            facts_df, spark.range(10**8).selectExpr("id AS key"), ["key"], "left"
        )
    )
