"""Tests for how categorical levels and scaling are fitted, using data small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import collect_by_key, frame, get_physical_plan, make_warehouse
from wattloom import FLEET, Features
from wattloom.plans.devices import EncodedDevices
from wattloom.plans.panel import Usage
from wattloom.plans.populations import build_features_by_population

DAY = date(2024, 1, 1)
OTHER_DAY = date(2024, 1, 2)


@pytest.fixture
def fleet(spark):
    """Three devices with one panel day each. Only a and b have web visits; c has no power rows; b also has an app-only day."""
    return make_warehouse(
        spark,
        app_usage=[
            ("a", "WAKE", DAY, "x.exe", 1),
            ("b", "WAKE", DAY, "x.exe", 2),
            ("c", "WAKE", DAY, "x.exe", 3),
            ("b", "LOCK", OTHER_DAY, "x.exe", 9),
            ("c", "IDLE", DAY, "x.exe", 0),
        ],
        web_visits=[
            ("a", DAY, None, "work", None, 10),
            ("b", DAY, None, "work", None, 30),
        ],
        hw_metrics=[
            (guid, DAY, None, 1, "TEMPERATURE", None, 1, 40.0) for guid in "abc"
        ],
        cpu_states=[
            (guid, DAY, cpu_id, 1, 5.0) for guid in "abc" for cpu_id in ("_TOTAL", "0")
        ],
        package_power=[("a", DAY, 1, 7.0), ("b", DAY, 1, None)],
        sysinfo=[(guid,) for guid in "abc"],
    )


def test_panel_is_scaled_before_unmetered_days_are_dropped(fleet):
    features = Features.build(fleet, FLEET)
    matrix = collect_by_key(features.matrix())
    assert {guid: row["power_mean"] for guid, row in matrix.items()} == {"a": 7, "b": 0}
    assert [matrix[guid]["sw_category_Other"] for guid in "ab"] == pytest.approx(
        [-1.224745, 0]
    )
    assert [matrix[guid]["web_parent_category_work"] for guid in "ab"] == [-1, 1]
    assert (
        collect_by_key(features.fit.transform(features.rows))["c"][
            "web_parent_category_work"
        ]
        == 0
    )


def test_levels_are_fitted_per_population_including_levels_with_no_panel_usage(
    spark, fleet
):
    members_df = frame(
        spark,
        "guid string, population string",
        ("a", "ab"),
        ("b", "ab"),
        ("a", "ac"),
        ("c", "ac"),
    )
    populations = build_features_by_population(
        Usage.of(fleet, FLEET),
        lambda: EncodedDevices.fit(fleet["sysinfo"]),
        members_df,
        ["ab", "ac"],
        everyone="all",
    )
    event_levels = {
        name: features.fit.levels["sw_event_name"]
        for name, features in populations.items()
    }
    assert event_levels == {
        "ab": ["LOCK", "WAKE"],
        "ac": ["IDLE", "WAKE"],
        "all": ["IDLE", "LOCK", "WAKE"],
    }
    assert collect_by_key(populations["ab"].matrix())["b"]["sw_category_Other"] == 1
    assert "PartitionFilters: [isnotnull(member_of" in get_physical_plan(
        populations["ab"].rows, "formatted"
    )
