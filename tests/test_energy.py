"""Tests for fleet energy and emissions, using data small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from pytest import approx

from tests.helpers import collect_by_key, frame, rows_of, make_warehouse
from wattloom.models.processes import fit_process_watts
from wattloom.reports import footprint
from wattloom.reports.energy import extrapolated_emissions

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SAMPLES_PER_HOUR = 720


def make_fleet_warehouse(spark, power_rows):
    """Build a warehouse with three device-days of equal usage on two devices, plus two devices with no telemetry."""
    days = [("metered", MONDAY), ("metered", TUESDAY), ("unmetered", MONDAY)]
    country_by_guid = {
        "metered": "North",
        "unmetered": "North",
        "silent": "North",
        "abroad": "South",
    }
    return make_warehouse(
        spark,
        app_usage=[(guid, "WAKE", day, "a.exe", 10) for guid, day in days],
        hw_metrics=[
            (guid, day, "AC", 10, "TEMPERATURE", None, 1, 40.0) for guid, day in days
        ],
        cpu_states=[
            (guid, day, cpu_id, 1, 5.0)
            for guid, day in days
            for cpu_id in ("_TOTAL", "0")
        ],
        package_power=power_rows,
        sysinfo=[
            (guid, country, *[None] * 10, "Notebook")
            for guid, country in country_by_guid.items()
        ],
    )


def test_unmetered_days_and_non_reporting_devices_are_estimated_from_peers(spark):
    ten_hours_at_100_watts = ("metered", MONDAY, 10 * SAMPLES_PER_HOUR, 100.0)
    countries = collect_by_key(
        extrapolated_emissions(
            make_fleet_warehouse(spark, [ten_hours_at_100_watts]), {"North": 0.1}, 0.5
        )
    )
    assert countries["North"] == approx(
        {
            "n_devices": 3,
            "n_reporting": 2,
            "measured_days": 1,
            "modelled_days": 2,
            "measured_kwh": 1,
            "modelled_kwh": 2,
            "extrapolated_kwh": 1.5,
            "total_kwh": 4.5,
            "kg_co2e_per_kwh": 0.1,
            "emissions_kg_co2e": 0.45,
        }
    )
    assert (
        countries["South"]["total_kwh"],
        countries["South"]["emissions_kg_co2e"],
    ) == approx((1.5, 0.75))


def test_total_energy_is_zero_without_power_readings(spark):
    countries = collect_by_key(extrapolated_emissions(make_fleet_warehouse(spark, [])))
    assert {name: row["total_kwh"] for name, row in countries.items()} == {
        "North": 0,
        "South": 0,
    }


def test_footprint_reports_match_hand_calculated_values(spark):
    warehouse = make_warehouse(
        spark,
        package_power=[
            ("a", MONDAY, 3600, 100.0),
            ("a", MONDAY, -5, 9.0),
            ("a", MONDAY, 5, -1.0),
        ],
        power_sampling=[("a", 2.0)],
        device_uptime=[
            ("a", MONDAY, 3.0),
            ("a", MONDAY, 5.0),
            ("a", MONDAY, 25.0),
            ("a", TUESDAY, 4.0),
        ]
        + [("peer", MONDAY, 1.0), ("stranger", MONDAY, 2.0), ("off", MONDAY, -1.0)],
        sysinfo=[(guid, "North", *[None] * 10, "Notebook") for guid in ("a", "peer")],
        grid_intensity=[
            (1, "North", date(2023, 6, 1), 9.0),
            (2, "North", date(2023, 6, 1), 0.1),
        ]
        + [
            (3, "North", MONDAY, -1.0),
            (4, "North", date(2024, 2, 1), 7.0),
            (5, "NORTH", MONDAY, 8.0),
        ],
        app_usage=[
            ("a", None, MONDAY, name, duration_ms)
            for name, duration_ms in (("x", 1), ("y", 4), ("z", -3), (None, 50))
        ],
    )
    predictions_df = frame(
        spark,
        "guid string, dt date, predicted_power double",
        ("a", MONDAY, 1.0),
        ("a", TUESDAY, -8.0),
    )
    energy_df = footprint.daily_energy(warehouse, predictions_df)
    assert rows_of(energy_df.drop("dt")) == [
        ("a", 0, 0, 4, "model", 0, 0),
        ("a", 2, approx(0.2), 3, "same_day", 100, approx(0.3)),
        ("peer", 0, 0, 1, "peers", approx(100), approx(0.1)),
        ("stranger", 0, 0, 2, "fleet", approx(100), approx(0.2)),
    ]
    emissions_df = footprint.emissions_by_country(energy_df, warehouse).select(
        "country", "factor_id", "emissions_kg"
    )
    assert rows_of(emissions_df) == [
        ("North", 2, approx(0.06)),
        ("Unknown", None, approx(0.095)),
    ]
    assert rows_of(footprint.footprint_by_process(energy_df, warehouse)) == [
        (None, None, 3, 0, approx(0.3), approx(0.105)),
        ("x", "Other", 1, 1, approx(0.1), approx(0.01)),
        ("y", "Other", 1, 4, approx(0.4), approx(0.04)),
    ]


def test_empty_tables_produce_empty_footprint_and_process_watts(spark):
    warehouse = make_warehouse(spark)
    energy_df = footprint.daily_energy(
        warehouse, footprint.predict_unmetered_watts(warehouse)
    )
    assert footprint.footprint_by_process(energy_df, warehouse).isEmpty()
    assert fit_process_watts(
        warehouse["app_usage"], warehouse["package_power"]
    ).isEmpty()
