"""Check that physical plans use scan, join and aggregation strategies that scale to large tables."""

from __future__ import annotations

import re

import pytest

from tests.comparison import assert_same_table, connect_duckdb
from tests.helpers import get_physical_plan
from wattloom.queries import extraction, features, reporting
from wattloom.queries.definitions import build_sql_definition
from wattloom.sources.schemas import TELEMETRY_DATE_COLUMNS

FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
]


@pytest.mark.parametrize(
    "job",
    [
        extraction.extract_app_usage,
        extraction.temperature_contribution,
        features.daily_panel,
        features.pivot_all_columns,
        reporting.device_coverage,
        reporting.usage_mix_by_persona,
        reporting.cohort_vs_fleet,
    ],
)
def test_jobs_stay_correct_and_distributed_with_broadcast_disabled(
    unbroadcast, odd_dir, job
):
    result_df = job(unbroadcast, odd_dir)
    assert [
        operator
        for operator in FORBIDDEN_PLAN_NODES
        if operator in get_physical_plan(result_df)
    ] == []
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(odd_dir)
        .sql(build_sql_definition(job.__name__))
        .to_arrow_table(),
    )


def test_small_cohort_joins_before_aggregation_and_large_cohort_after(
    spark, unbroadcast, odd_dir
):
    broadcast_plan, shuffle_plan = (
        get_physical_plan(extraction.daily_power(session, odd_dir))
        for session in (spark, unbroadcast)
    )
    assert broadcast_plan.index("partial_sum") < broadcast_plan.index(
        "BroadcastHashJoin"
    )
    assert (
        shuffle_plan.index("LeftSemi") < shuffle_plan.index("partial_sum")
        and "Broadcast" not in shuffle_plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(extraction.daily_temperature(spark, odd_dir), "formatted")
    assert "StringContains(metric_name,TEMPERATURE)" in plan
    assert (
        "struct<guid:string,dt:date,metric_name:string,nrs:bigint,avg_val:double>"
        in plan
    )


def test_panel_scans_each_source_once_and_uses_hash_aggregation(spark, odd_dir):
    plan = get_physical_plan(features.daily_panel(spark, odd_dir), "formatted")
    scanned_tables = re.findall(
        r"Location: .*/(app_usage|web_visits|hw_metrics|cpu_states)\.parquet", plan
    )
    assert sorted(scanned_tables) == [
        "app_usage",
        "cpu_states",
        "hw_metrics",
        "web_visits",
    ]
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "job, tables",
    [
        (extraction.cohort_filter, ["package_power"]),
        (extraction.extract_app_usage, ["app_usage"]),
        (extraction.extract_web_usage, ["web_visits"]),
        (extraction.extract_temperature, ["hw_metrics"]),
        (extraction.app_categorize, ["app_usage"]),
        (extraction.temperature_contribution, ["hw_metrics"]),
        (features.daily_panel, ["app_usage", "cpu_states", "hw_metrics", "web_visits"]),
        (
            reporting.approx_reading_quantiles,
            ["cpu_states", "hw_metrics", "package_power"],
        ),
        (reporting.repeated_rows, sorted(TELEMETRY_DATE_COLUMNS)),
    ],
)
def test_telemetry_is_scanned_once_with_broadcast_disabled(
    unbroadcast, odd_dir, job, tables
):
    plan = get_physical_plan(job(unbroadcast, odd_dir), "formatted")
    assert (
        sorted(
            re.findall(
                rf"Location: .*/({'|'.join(TELEMETRY_DATE_COLUMNS)})\.parquet", plan
            )
        )
        == tables
    )


def test_large_cohort_applies_bloom_filter_before_salted_join(unbroadcast, odd_dir):
    plan = get_physical_plan(extraction.extract_app_usage(unbroadcast, odd_dir))
    assert re.search(
        r"hashpartitioning\(guid#\d+, _salt#\d+", plan
    ).start() < plan.index("BroadcastHashJoin [_word")
