"""Energy and emissions derived from power samples. All figures cover the processor package, not the whole machine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.models.linear import PREDICTION_COLUMN
from wattloom.models.training import InsufficientDataError, train_on_all_rows
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.joins import merge_join
from wattloom.plans import devices, telemetry
from wattloom.plans.cohort import FLEET, Cohort
from wattloom.plans.matrix import Features
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.warehouse import Warehouse

SAMPLE_SECONDS = 5.0

# Approximate global average carbon intensity of electricity, used when no country-specific value is available.
DEFAULT_KG_CO2E_PER_KWH = 0.475

# This window is applied to aggregated data with one row per country and portability.
_PORTABILITY_WINDOW = "OVER (PARTITION BY portable)"


def measured_energy(
    package_power_df: DataFrame,
    period_expr: str,
    sample_seconds: float = SAMPLE_SECONDS,
) -> DataFrame:
    """Aggregate valid power samples into ``hours`` and ``kwh`` per device and period.

    ``period_expr`` is a SQL expression that derives the period from ``dt``.
    """
    valid_df = package_power_df.where(
        f"dt IS NOT NULL AND nrs > 0 AND {sql.finite_or_null('mean')} >= 0"
    )
    hours_per_sample = sql.number(sample_seconds / 3600)
    return aggregate(
        valid_df.selectExpr("guid", f"{period_expr} AS period", "nrs", "mean"),
        ["guid", "period"],
        hours=f"sum(double(nrs)) * {hours_per_sample}",
        kwh=f"sum(nrs * mean) * {hours_per_sample} / 1000",
    )


def monthly_energy(
    warehouse: Warehouse, cohort: Cohort, sample_seconds: float = SAMPLE_SECONDS
) -> DataFrame:
    """Aggregate a cohort's measured hours and energy by country, portability and month."""
    per_device_df = cohort.per_device(
        lambda scope: measured_energy(
            scope.rows_of(warehouse["package_power"]),
            sql.month_start("dt"),
            sample_seconds,
        )
    )
    return aggregate(
        _with_segment(
            per_device_df.withColumnRenamed("period", "month_start"),
            warehouse["sysinfo"],
            "left",
        ),
        ["country", "portable", "month_start"],
        n_devices="count(*)",
        measured_hours="sum(hours)",
        energy_kwh="sum(kwh)",
    )


def energy_by_app_category(
    warehouse: Warehouse, cohort: Cohort, sample_seconds: float = SAMPLE_SECONDS
) -> DataFrame:
    """Allocate a cohort's measured energy to app categories in proportion to foreground time per device-day.

    Energy from days with no foreground time is reported under a null category.
    """
    telemetry.validate_category_lookup(warehouse["app_categories"])

    def allocate_device_energy(scope: Cohort) -> DataFrame:
        events_df = scope.rows_of(telemetry.app_events(warehouse["app_usage"])).where(
            "frgnd_proc_duration_ms > 0"
        )
        labelled_df = telemetry.with_app_category(
            events_df, warehouse["app_categories"]
        )
        durations_df = aggregate(
            labelled_df,
            [*DEVICE_DAY_KEYS, "sw_category"],
            spent="sum(frgnd_proc_duration_ms)",
        )
        energy_df = measured_energy(
            scope.rows_of(warehouse["package_power"]), "dt", sample_seconds
        )
        joined_df = merge_join(
            energy_df.withColumnRenamed("period", "dt"),
            durations_df,
            DEVICE_DAY_KEYS,
            "left",
        )
        shares_df = joined_df.selectExpr(
            "*", "coalesce(spent / sum(spent) OVER (PARTITION BY guid, dt), 1) AS share"
        )
        return aggregate(
            shares_df,
            ["guid", "sw_category"],
            hours="sum(share * hours)",
            kwh="sum(share * kwh)",
        )

    return aggregate(
        cohort.per_device(allocate_device_energy),
        ["sw_category"],
        n_devices="count(*)",
        measured_hours="sum(hours)",
        energy_kwh="sum(kwh)",
        mean_watts="1000 * sum(kwh) / sum(hours)",
    )


def extrapolated_emissions(
    warehouse: Warehouse,
    kg_co2e_per_kwh: Mapping[str, float] | None = None,
    default_kg_co2e_per_kwh: float = DEFAULT_KG_CO2E_PER_KWH,
    sample_seconds: float = SAMPLE_SECONDS,
) -> DataFrame:
    """Estimate fleet energy and emissions by country from telemetry alone, without uptime data.

    Total energy has three components:

    * ``measured_kwh`` comes from power samples.
    * ``modelled_kwh`` covers days with usage but no samples: predicted power times the device's mean measured
      hours per day. Devices that were never metered use the mean hours of devices with the same portability.
    * ``extrapolated_kwh`` covers devices with no measured or modelled days: the mean energy of reporting devices
      with the same country and portability, falling back to portability alone if there are none.

    ``kg_co2e_per_kwh`` maps each country to its grid carbon intensity.
    """
    per_device_df = _with_segment(
        _energy_per_device(warehouse, sample_seconds), warehouse["sysinfo"], "full"
    )
    segments_df = _extrapolate_to_nonreporting_devices(
        _energy_per_segment(per_device_df)
    )
    count_cols = ["n_devices", "n_reporting", "measured_days", "modelled_days"]
    energy_cols = ["measured_kwh", "modelled_kwh", "extrapolated_kwh"]
    sum_exprs = {name: f"sum({name})" for name in [*count_cols, *energy_cols]}
    countries_df = aggregate(
        segments_df,
        ["country"],
        **sum_exprs,
        total_kwh=f"sum({sql.total(energy_cols)})",
    )

    intensity_map = {
        country: sql.number(value) for country, value in (kg_co2e_per_kwh or {}).items()
    }
    intensity_expr = f"coalesce({sql.lookup('country', intensity_map, 'double')}, {sql.number(default_kg_co2e_per_kwh)})"
    return countries_df.selectExpr(
        "*",
        f"{intensity_expr} AS kg_co2e_per_kwh",
        f"total_kwh * {intensity_expr} AS emissions_kg_co2e",
    )


def _energy_per_segment(per_device_df: DataFrame) -> DataFrame:
    """Aggregate measured and modelled energy by country and portability."""
    segments_df = aggregate(
        per_device_df,
        ["country", "portable"],
        n_devices="count(*)",
        n_reporting="count(measured_days)",
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("measured_days", "modelled_days", "hours", "measured_kwh")
        },
        own_hours_kwh="coalesce(sum(kw_days * try_divide(hours, measured_days)), 0)",
        never_metered_kw_days="sum(IF(measured_days = 0, kw_days, 0))",
    )
    mean_hours_expr = f"try_divide(sum(hours) {_PORTABILITY_WINDOW}, sum(measured_days) {_PORTABILITY_WINDOW})"
    never_metered_kwh_expr = f"coalesce(never_metered_kw_days * {mean_hours_expr}, 0)"
    return segments_df.selectExpr(
        "*", f"own_hours_kwh + {never_metered_kwh_expr} AS modelled_kwh"
    )


def _extrapolate_to_nonreporting_devices(segments_df: DataFrame) -> DataFrame:
    """Add ``extrapolated_kwh``, the estimated energy of each segment's non-reporting devices."""
    reporting_kwh_expr = "measured_kwh + modelled_kwh"
    fallback_expr = f"try_divide(sum({reporting_kwh_expr}) {_PORTABILITY_WINDOW}, sum(n_reporting) {_PORTABILITY_WINDOW})"
    mean_kwh_expr = (
        f"coalesce(try_divide({reporting_kwh_expr}, n_reporting), {fallback_expr}, 0)"
    )
    return segments_df.selectExpr(
        "*", f"(n_devices - n_reporting) * {mean_kwh_expr} AS extrapolated_kwh"
    )


def _energy_per_device(warehouse: Warehouse, sample_seconds: float) -> DataFrame:
    """Return each reporting device's measured energy and its predicted kilowatts summed over unmetered days."""
    measured_df = measured_energy(
        FLEET.rows_of(warehouse["package_power"]), "dt", sample_seconds
    )
    union_df = stack(
        [measured_df.withColumnRenamed("period", "dt"), _predict_fleet_power(warehouse)]
    )
    daily_df = aggregate(
        union_df,
        DEVICE_DAY_KEYS,
        hours="max(hours)",
        kwh="max(kwh)",
        kw="IF(count(kwh) = 0, max(kw), NULL)",
    )
    return aggregate(
        daily_df,
        ["guid"],
        measured_days="count(kwh)",
        modelled_days="count(kw)",
        hours="sum(hours)",
        measured_kwh="sum(kwh)",
        kw_days="sum(kw)",
    )


def _predict_fleet_power(warehouse: Warehouse) -> DataFrame:
    """Train on the fleet's metered days and predict kilowatts, clipped at zero, for every device-day in the panel."""
    features = Features.build(warehouse, FLEET)
    matrix_df = features.fit.transform(features.rows).drop("metered")
    try:
        model = train_on_all_rows(
            matrix_df.where(f"{sql.finite_or_null('power_mean')} >= 0")
        )
    except InsufficientDataError:
        return matrix_df.where("false").selectExpr(*DEVICE_DAY_KEYS, "0D AS kw")
    return model.transform(matrix_df).selectExpr(
        *DEVICE_DAY_KEYS, f"greatest({PREDICTION_COLUMN}, 0) / 1000 AS kw"
    )


def _with_segment(
    per_device_df: DataFrame, sysinfo_df: DataFrame, how: str
) -> DataFrame:
    joined_df = per_device_df.join(devices.clean_records(sysinfo_df), "guid", how)
    return joined_df.selectExpr(
        *per_device_df.columns,
        f"coalesce(countryname_normalized, '{devices.UNKNOWN}') AS country",
        f"{devices.PORTABLE_FLAG_EXPR} AS portable",
    )
