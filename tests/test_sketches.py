"""Tests that the sketch-based reports stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from wattloom.queries import reporting
from wattloom.queries.definitions import build_sql_definition


@pytest.mark.job(run=reporting.approx_level_counts)
def test_approx_level_counts_are_within_tolerance(result, duck):
    assert result.num_rows == 9
    for row in result.to_pylist():
        column = row["column_name"]
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {row['source_table']}"
        ((n_rows, n_null, n_levels),) = duck.sql(exact_sql).fetchall()
        assert (row["n_rows"], row["n_null"]) == (n_rows, n_null)
        assert row["approx_levels"] == pytest.approx(n_levels, rel=0.03)
        assert row["too_wide"] == (row["approx_levels"] > 10_000)


@pytest.mark.job(run=reporting.approx_active_devices)
def test_approx_active_devices_are_within_tolerance(result, duck):
    exact = duck.sql("""
        WITH used AS (
            SELECT coalesce(sw_category, 'Other') AS category, frgnd_proc_dt AS dt, guid, count(*) AS n
            FROM app_usage LEFT JOIN app_categories USING (frgnd_proc_name)
            WHERE guid IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
        )
        SELECT days.category, days.dt, sum(n) FILTER (used.dt = days.dt), count(*) FILTER (used.dt = days.dt),
               count(DISTINCT guid) FILTER (days.dt - used.dt < 7), count(DISTINCT guid)
        FROM (SELECT DISTINCT category, dt FROM used) days
        JOIN used ON used.category = days.category AND days.dt - used.dt BETWEEN 0 AND 27
        GROUP BY ALL
        """).fetchall()
    exact, estimated = sorted(exact), sorted(
        tuple(row.values()) for row in result.to_pylist()
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts = np.array([row[3:] for row in exact])
    assert (
        np.abs(np.array([row[3:] for row in estimated]) - exact_counts)
        <= np.maximum(2, 0.05 * exact_counts)
    ).all()


@pytest.mark.job(run=reporting.approx_reading_quantiles)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(result, duck):
    groups = duck.sql(f"""
        SELECT kind, coalesce(cpu_family, 'Unknown'), list(reading)
        FROM (
            SELECT 'power' AS kind, guid, mean AS reading FROM package_power
            UNION ALL SELECT 'temperature', guid, avg_val FROM hw_metrics WHERE metric_name LIKE '%TEMPERATURE%'
            UNION ALL SELECT 'cpu', guid, average FROM cpu_states WHERE cpu_id = '_TOTAL'
        ) LEFT JOIN ({build_sql_definition("device_clean")}) USING (guid)
        WHERE isfinite(reading) GROUP BY ALL
        """).fetchall()
    readings = {(kind, family): np.array(values) for kind, family, values in groups}
    assert result.num_rows == len(readings)
    for row in result.to_pylist():
        values = readings[row["reading_kind"], row["cpu_family"]]
        assert row["n_readings"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in values
            assert (values < row[column]).mean() <= quantile + 0.002 and (
                values <= row[column]
            ).mean() >= quantile - 0.002
