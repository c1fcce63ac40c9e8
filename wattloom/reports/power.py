"""Reports on daily power draw by device attribute, calendar period, CPU usage and temperature, and device."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.frames import aggregate
from wattloom.operators.median import grouped_median
from wattloom.plans import devices, telemetry
from wattloom.plans.extracts import Extracts
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import materialize

# Values whose spread is within this tolerance are treated as constant.
_DISPERSION_TOLERANCE = 1e-6


def measured_days(extracts: Extracts) -> DataFrame:
    """Return the device-days with a non-null date and ``power_mean``."""
    return (
        extracts["power"]
        .where("dt IS NOT NULL AND mean IS NOT NULL")
        .selectExpr(*DEVICE_DAY_KEYS, "mean AS power_mean")
    )


def summarize_by_attribute(extracts: Extracts, sysinfo: DataFrame) -> DataFrame:
    """Compute the mean and exact median of daily power for each level of each device attribute."""
    group_keys = ["attribute", "level_name"]
    daily_df = materialize(
        measured_days(extracts).join(devices.clean_records(sysinfo), "guid"),
        "measured_days",
    )
    per_device = aggregate(
        daily_df,
        ["guid", *devices.REPORTED_ATTRIBUTES],
        days="count(*)",
        watts="sum(power_mean)",
    )
    means = aggregate(
        devices.unpivot_attributes(per_device, ["days", "watts"]),
        group_keys,
        n_devices="count(*)",
        n_days="sum(days)",
        mean_power="sum(watts) / sum(days)",
    )
    medians = grouped_median(
        devices.unpivot_attributes(daily_df, ["power_mean"]),
        group_keys,
        "power_mean",
        "median_power",
    )
    return means.join(medians, group_keys)


def summarize_by_calendar(extracts: Extracts, sysinfo: DataFrame) -> DataFrame:
    """Summarize daily power by portability, month and day of week."""
    daily_df = (
        measured_days(extracts)
        .join(devices.chassis(sysinfo), "guid")
        .selectExpr("*", *sql.calendar_features("dt"))
    )
    return aggregate(
        daily_df,
        ["portable", "month_of_year", "day_of_week"],
        n_days="count(*)",
        n_devices="count(DISTINCT guid)",
        mean_power="avg(power_mean)",
        power_deviation="stddev_pop(power_mean)",
    )


def summarize_by_cpu_and_temperature(
    extracts: Extracts, usage_step: int = 50, temperature_step: int = 5
) -> DataFrame:
    """Summarize daily power by bins of core-scaled CPU usage and temperature, labelled by their lower bounds."""

    def bin_start_expr(column: str, step: int) -> str:
        return f"try_cast(double(floor(round({column}, 6) / {step:d})) * {step:d} AS BIGINT)"

    daily_df = extracts.per_device(
        lambda scoped: _join_power_and_cpu_usage(scoped).join(
            telemetry.daily_temperature(scoped["temp"]), DEVICE_DAY_KEYS
        )
    )
    binned_df = daily_df.selectExpr(
        "*",
        f"{bin_start_expr('norm_usage', usage_step)} AS usage_from",
        f"{bin_start_expr('temp_avg', temperature_step)} AS temp_from",
    )
    return aggregate(
        binned_df,
        ["usage_from", "temp_from"],
        n_days="count(*)",
        n_devices="count(DISTINCT guid)",
        mean_power="avg(power_mean)",
        min_power="min(power_mean)",
        max_power="max(power_mean)",
    )


def fleet_weighted_mean(
    extracts: Extracts, cohort: DataFrame, sysinfo: DataFrame
) -> DataFrame:
    """Compute each study's mean device power, both unweighted and post-stratified to the fleet.

    Strata are defined by CPU family and portability. ``fleet_covered`` is the share of the fleet in strata that the
    study contains; the weighted estimate applies only to that share.
    """
    strata_keys = ["cpu_family", "portable"]
    fleet = devices.clean_records(sysinfo).selectExpr(
        "guid",
        f"coalesce(cpu_family, '{devices.UNKNOWN}') AS cpu_family",
        f"{devices.PORTABLE_FLAG_EXPR} AS portable",
    )
    fleet_shares = aggregate(
        fleet, strata_keys, fleet_share=f"count(*) / {sql.number(sysinfo.count())}"
    )
    per_device = aggregate(measured_days(extracts), ["guid"], watts="avg(power_mean)")
    cohort_devices = per_device.join(fleet, "guid").join(cohort.distinct(), "guid")
    return aggregate(
        aggregate(
            cohort_devices, ["study", *strata_keys], size="count(*)", watts="avg(watts)"
        ).join(fleet_shares, strata_keys),
        ["study"],
        n_devices="sum(size)",
        study_mean_power="sum(size * watts) / sum(size)",
        fleet_mean_power="sum(fleet_share * watts) / sum(fleet_share)",
        fleet_covered="sum(fleet_share)",
    )


def find_outlier_days(
    extracts: Extracts, min_days: int = 10, max_score: float = 5.0
) -> DataFrame:
    """Return device-days whose power is more than ``max_score`` median absolute deviations from the device's median.

    Window partitions have one row per day, so their size is bounded by the date range, not the number of readings.
    """
    device_window = "OVER (PARTITION BY guid)"
    return (
        measured_days(extracts)
        .selectExpr(
            "*",
            f"median(power_mean) {device_window} AS device_median",
            f"count(*) {device_window} AS n_days",
        )
        .where(f"n_days >= {min_days:d}")
        .selectExpr(
            "* EXCEPT (n_days)",
            f"median(abs(power_mean - device_median)) {device_window} AS device_spread",
        )
        .where(f"device_spread >= {sql.number(_DISPERSION_TOLERANCE)}")
        .selectExpr(
            "*", "try_divide(power_mean - device_median, device_spread) AS score"
        )
        .where(f"abs(round(score, 6)) > {sql.number(max_score)}")
    )


def fit_device_regressions(extracts: Extracts, min_days: int = 5) -> DataFrame:
    """Fit a least-squares regression of power on CPU usage for each device.

    The intercept is the idle power draw and the slope is watts per unit of CPU usage.
    """
    device_stats = aggregate(
        extracts.per_device(_join_power_and_cpu_usage),
        ["guid"],
        n_days="count(*)",
        span="least(max(norm_usage) - min(norm_usage), max(power_mean) - min(power_mean))",
        usage="avg(norm_usage)",
        power="avg(power_mean)",
        slope="try_divide(covar_pop(power_mean, norm_usage), var_pop(norm_usage))",
        inverse_slope="try_divide(covar_pop(power_mean, norm_usage), var_pop(power_mean))",
    )
    valid_fits = device_stats.where(
        f"n_days >= {min_days:d} AND span > {sql.number(_DISPERSION_TOLERANCE)}"
    )
    return valid_fits.selectExpr(
        "guid",
        "n_days",
        "slope",
        "power - slope * usage AS intercept",
        "slope * inverse_slope AS r2",
    )


def _join_power_and_cpu_usage(extracts: Extracts) -> DataFrame:
    return measured_days(extracts).join(
        extracts["cpu_util"].where("norm_usage IS NOT NULL"), DEVICE_DAY_KEYS
    )
