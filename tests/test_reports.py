"""Tests for each report, using fleets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

from pytest import approx

from tests.helpers import frame, rows_of, make_warehouse
from wattloom import FLEET
from wattloom.plans.extracts import Extracts
from wattloom.plans.panel import Usage
from wattloom.reports import energy, power, quality, sketches, usage


def make_date(day: int, month: int = 1) -> date:
    """Return a date in 2024. January 1 of that year is a Monday."""
    return date(2024, month, day)


def make_device_row(
    guid: str, cpu_family: str = "i5", chassis: str = "Notebook", persona: str = "Gamer"
) -> tuple:
    return (guid, "North", *[None] * 6, cpu_family, None, None, persona, chassis)


def watts(guid: str, *daily_means: float) -> list[tuple]:
    return [
        (guid, make_date(day), 1, float(mean))
        for day, mean in enumerate(daily_means, start=1)
    ]


def load(guid: str, *usage_pcts: float) -> list[tuple]:
    """Build the CPU usage rows for a two-core device."""
    total_rows = [
        (guid, make_date(day), "_TOTAL", 1, float(pct))
        for day, pct in enumerate(usage_pcts, start=1)
    ]
    return [*total_rows, (guid, None, "1", 1, 0.0)]


def make_temperature_rows(guid: str, *days: int) -> list[tuple]:
    return [
        (guid, make_date(day), None, 1, "TEMPERATURE", None, 1, 44.0) for day in days
    ]


def extracts(spark, **table_rows) -> Extracts:
    return Extracts.of(make_warehouse(spark, **table_rows), FLEET)


def test_outlier_detection_requires_ten_days_and_nonzero_spread(spark):
    rows = (
        watts("a", 9, 9, 9, 10, 10, 10, 11, 11, 15, 30)
        + watts("few", 1, 2, 99)
        + watts("flat", *[5] * 10, 50)
    )
    assert rows_of(power.find_outlier_days(extracts(spark, package_power=rows))) == [
        ("a", make_date(10), 30, 10, 1, 20)
    ]


def test_device_regression_estimates_idle_power_and_load_slope(spark):
    rows = watts("a", 5, 7, 9, 11, 13) + watts("steady", 1, 2, 3, 4, 5)
    fleet = extracts(
        spark,
        package_power=rows,
        cpu_states=load("a", 10, 20, 30, 40, 50) + load("steady", *[9] * 5),
    )
    assert rows_of(power.fit_device_regressions(fleet)) == [
        ("a", 5, approx(0.1), approx(3), approx(1))
    ]


def test_power_summaries_by_attribute_calendar_cpu_and_temperature(spark):
    rows = watts("a", 10, 20) + watts("b", 60)
    tables = make_warehouse(
        spark,
        package_power=rows,
        cpu_states=load("a", 24, 25),
        hw_metrics=make_temperature_rows("a", 1, 2),
        sysinfo=[make_device_row("a"), make_device_row("b")],
    )
    fleet = Extracts.of(tables, FLEET)
    by_family_df = power.summarize_by_attribute(fleet, tables["sysinfo"]).where(
        "attribute = 'cpu_family'"
    )
    assert rows_of(by_family_df) == [("cpu_family", "i5", 2, 3, 30, 20)]
    assert rows_of(power.summarize_by_calendar(fleet, tables["sysinfo"])) == [
        (1, 1, 0, 2, 2, 35, 25),
        (1, 1, 1, 1, 1, 20, 0),
    ]
    assert rows_of(power.summarize_by_cpu_and_temperature(fleet)) == [
        (0, 40, 1, 1, 10, 10, 10),
        (50, 40, 1, 1, 20, 20, 20),
    ]


def test_study_is_weighted_to_fleet_distribution(spark):
    fleet = [
        make_device_row("a"),
        make_device_row("b"),
        make_device_row("c"),
        make_device_row("d", "i9"),
        make_device_row("e", "Atom"),
    ]
    members = [("a", "s"), ("a", "s"), ("d", "s")]
    tables = make_warehouse(
        spark,
        package_power=watts("a", 8, 12) + watts("d", 50),
        sysinfo=fleet,
        cohort=members,
    )
    means_df = power.fleet_weighted_mean(
        Extracts.of(tables), tables["cohort"], tables["sysinfo"]
    )
    assert rows_of(means_df) == [("s", 2, 30, approx(20), approx(0.8))]
    weights_df = (
        quality.compare_cohort_to_fleet(tables)
        .where("attribute = 'cpu_family'")
        .select("level_name", "weight")
    )
    assert rows_of(weights_df) == [
        ("Atom", None),
        ("i5", approx(1.2)),
        ("i9", approx(0.4)),
    ]


def test_device_coverage_and_join_attrition(spark):
    tables = make_warehouse(
        spark,
        app_usage=[("a", None, make_date(day), "x", 1) for day in (1, 2, 5, 6)]
        + [("b", None, make_date(1), "x", 1)],
        web_visits=[("a", make_date(1), None, "work")],
        hw_metrics=make_temperature_rows("a", 1, 5, 6),
        cpu_states=load("a", *[1] * 6),
        package_power=watts("a", *[1] * 5),
        sysinfo=[make_device_row("a")],
    )
    assert rows_of(quality.device_coverage(tables, FLEET)) == [
        ("a", 4, 1, 3, 6, 5, 2, 3, True, True),
        ("b", 1, 0, 0, 0, 0, 0, None, False, False),
    ]
    assert rows_of(quality.join_attrition(tables, FLEET)) == [
        (1, "app", 5, 2, 0, 4),
        (2, "temperature", 3, 1, 2, 2),
        (3, "cpu", 3, 1, 0, 2),
        (4, "power", 2, 1, 1, 1),
        (5, "device", 2, 1, 0, 1),
    ]


def test_drift_is_scaled_by_panel_stddev_and_requires_consecutive_months(spark):
    # The overall mean is 4 and the standard deviation is 2.
    values = [
        (make_date(1), 2),
        (make_date(2), 2),
        (make_date(1, 2), 6),
        (make_date(1, 4), 6),
    ]
    panel_df = frame(
        spark, "guid string, dt date, load double", *[("a", *row) for row in values]
    )
    drift_df = usage.feature_drift(panel_df).select(
        "month_start", "month_mean", "shift"
    )
    assert rows_of(drift_df) == [
        (make_date(1), 2, None),
        (make_date(1, 2), 6, 2),
        (make_date(1, 4), 6, None),
    ]


def test_duplicate_counts_and_arrival_delay(spark):
    on_time = datetime(2024, 1, 2)
    late = datetime(2024, 1, 4)
    duplicates = [
        ("a", make_date(1), "x", None, None, 5, load_ts)
        for load_ts in (on_time, on_time, late)
    ]
    tables = make_warehouse(
        spark,
        web_visits=[*duplicates, ("a", make_date(1), None, "x", None, 5, on_time)],
    )
    assert rows_of(quality.count_duplicate_rows(tables)) == [
        ("web_visits", 4, 2, 1, 0.5)
    ]
    assert rows_of(quality.arrival_delay(tables)) == [
        ("web_visits", 1, 3, 0.75),
        ("web_visits", 3, 1, 1),
    ]


def test_flags_devices_above_twenty_times_median_row_count(spark):
    row_counts = {"a": 1, "b": 1, "c": 2, "edge": 40, "flood": 56, None: 900}
    tables = make_warehouse(
        spark,
        package_power=[
            (guid,) for guid, count in row_counts.items() for _ in range(count)
        ],
    )
    assert rows_of(quality.find_high_volume_devices(tables)) == [
        ("package_power", "flood", 56, 2, 0.56)
    ]


def test_usage_time_and_energy_by_process_and_category(spark):
    app_durations = [("word", 30), ("word", 0), ("game", 10), ("game", 0), ("game", 0)]
    tables = make_warehouse(
        spark,
        app_usage=[("a", None, make_date(1), *row) for row in app_durations],
        app_categories=[("word", "Office")],
        package_power=[
            ("a", make_date(1), 1440, 100.0),
            ("a", make_date(2), 720, 50.0),
        ],
        sysinfo=[make_device_row("a")],
    )
    by_category = dict(
        energy.energy_by_app_category(tables, FLEET)
        .select("sw_category", "energy_kwh")
        .collect()
    )
    assert by_category == approx({"Office": 0.15, "Other": 0.05, None: 0.05})
    assert rows_of(energy.monthly_energy(tables, FLEET)) == [
        ("North", 1, make_date(1), 1, approx(3), approx(0.25))
    ]
    assert rows_of(
        usage.usage_share_by_persona(Usage.of(tables, FLEET), tables["sysinfo"])
    ) == [
        ("app", "Gamer", "Office", 30, 1, 0.75),
        ("app", "Gamer", "Other", 10, 1, 0.25),
    ]
    assert rows_of(quality.uncategorized_processes(tables, FLEET)) == [
        ("game", 1, 10, 3, 1)
    ]
    assert rows_of(sketches.find_frequent_processes(tables["app_usage"], 0.5)) == [
        (make_date(1), "game", 3, 5)
    ]
