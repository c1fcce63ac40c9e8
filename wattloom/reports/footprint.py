"""Daily fleet energy consumption, and emissions by country and by process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.models.deployment import PowerPredictor
from wattloom.models.linear import PREDICTION_COLUMN
from wattloom.models.training import Experiment, InsufficientDataError, train
from wattloom.operators.frames import aggregate, create_local_df, stack
from wattloom.operators.joins import (
    SHORT_LIST_BYTES,
    can_broadcast,
    lookup_join,
    merge_join,
)
from wattloom.plans import devices, telemetry
from wattloom.plans.matrix import Features
from wattloom.reports.energy import DEFAULT_KG_CO2E_PER_KWH, SAMPLE_SECONDS
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import materialize
from wattloom.sources.warehouse import Warehouse

_PEER_GROUP_KEYS = ["cpu_family", "portable"]
_MEAN_WATTS_EXPR = "try_divide(1000 * sum(measured_kwh), sum(measured_hours))"


def predict_unmetered_watts(warehouse: Warehouse) -> DataFrame:
    """Predict power for each cohort device-day without a power value, using the standard power model.

    Returns an empty DataFrame if there is not enough data to fit the model.
    """
    features = Features.build(warehouse)
    try:
        model = train(Experiment.of(features)).model
    except InsufficientDataError:
        return create_local_df(
            warehouse.spark, [], f"guid string, dt date, {PREDICTION_COLUMN} double"
        )
    return PowerPredictor(features.fit, model).predict_unmetered(features.rows)


def daily_energy(
    warehouse: Warehouse, predictions: DataFrame, sample_seconds: float = SAMPLE_SECONDS
) -> DataFrame:
    """Compute each device-day's measured energy and a separate estimate for its unmetered uptime.

    The estimate uses the first available source of ``watts``, recorded in ``basis``: ``same_day`` measurements, the
    ``model`` (from ``predictions``), the mean of ``peers`` by CPU family and portability, or the ``fleet`` mean.
    ``sample_seconds`` is the fallback for devices with an unknown sampling interval.
    """
    daily_df = materialize(
        _aggregate_daily_sources(warehouse, predictions, sample_seconds), "energy_days"
    )
    totals = aggregate(
        daily_df,
        _PEER_GROUP_KEYS,
        measured_kwh="sum(measured_kwh)",
        measured_hours="sum(measured_hours)",
    )
    peer_totals = materialize(totals, "peers")
    fleet_watts = (
        aggregate(peer_totals, [], watts=_MEAN_WATTS_EXPR).first().watts or 0.0
    )
    peer_watts = aggregate(peer_totals, _PEER_GROUP_KEYS, peer_watts=_MEAN_WATTS_EXPR)
    basis_columns = {
        "same_day": "own_watts",
        "model": "model_watts",
        "peers": "peer_watts",
    }
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{basis}'"
        for basis, column in basis_columns.items()
    )
    watts_expr = (
        f"coalesce({', '.join(basis_columns.values())}, {sql.number(fleet_watts)})"
    )
    return lookup_join(
        daily_df, peer_watts, _PEER_GROUP_KEYS, "left", SHORT_LIST_BYTES
    ).selectExpr(
        *DEVICE_DAY_KEYS,
        "measured_hours",
        "measured_kwh",
        "unmetered_hours",
        f"CASE {when_clauses} ELSE 'fleet' END AS basis",
        f"{watts_expr} AS watts",
        f"{watts_expr} * unmetered_hours / 1000 AS estimated_kwh",
    )


def with_carbon_intensity(
    daily_df: DataFrame, warehouse: Warehouse, default: float = DEFAULT_KG_CO2E_PER_KWH
) -> DataFrame:
    """Add ``country``, ``month_start``, ``kg_co2e_per_kwh`` and its ``factor_id`` to each device-day.

    A country's emission factor is effective from its month until the next valid factor, and a revision supersedes it.
    Countries are matched exactly. If no factor matches, ``default`` is used and ``factor_id`` is null.
    """
    grid_df = warehouse["grid_intensity"]
    valid_df = grid_df.where(
        f"valid_from IS NOT NULL AND {sql.finite_or_null('kg_co2e_per_kwh')} >= 0"
    )
    factors = aggregate(
        valid_df, ["country", "valid_from"], factor="max((factor_id, kg_co2e_per_kwh))"
    ).selectExpr(
        "country AS grid",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY country ORDER BY valid_from) AS replaced_from",
        "factor.*",
    )
    countries = devices.clean_records(warehouse["sysinfo"]).selectExpr(
        "guid", "countryname_normalized"
    )
    enriched_df = merge_join(daily_df, countries, ["guid"], "left").selectExpr(
        *daily_df.columns,
        f"coalesce(countryname_normalized, '{devices.UNKNOWN}') AS country",
        f"{sql.month_start('dt')} AS month_start",
    )
    join_condition = F.expr(
        "country = grid AND month_start >= valid_from AND (month_start >= replaced_from) IS NOT TRUE"
    )
    joined_df = enriched_df.join(
        F.broadcast(factors) if can_broadcast(grid_df, SHORT_LIST_BYTES) else factors,
        join_condition,
        "left",
    )
    intensity_expr = (
        f"coalesce(kg_co2e_per_kwh, {sql.number(default)}) AS kg_co2e_per_kwh"
    )
    return joined_df.selectExpr(*enriched_df.columns, intensity_expr, "factor_id")


def emissions_by_country(daily_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate the output of :func:`daily_energy` into energy and emissions by country and month."""
    return aggregate(
        with_carbon_intensity(daily_df, warehouse),
        ["country", "month_start", "factor_id", "kg_co2e_per_kwh"],
        n_devices="count(DISTINCT guid)",
        n_days="count(*)",
        measured_kwh="sum(measured_kwh)",
        estimated_kwh="sum(estimated_kwh)",
        energy_kwh="sum(measured_kwh + estimated_kwh)",
        emissions_kg="sum((measured_kwh + estimated_kwh) * kg_co2e_per_kwh)",
    )


def footprint_by_process(daily_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Allocate the energy and emissions of each :func:`daily_energy` row to processes by share of foreground time.

    Device-days with no foreground time are reported under a null process name.
    """
    telemetry.validate_category_lookup(warehouse["app_categories"])
    events = telemetry.app_events(warehouse["app_usage"]).dropna(
        subset=[*DEVICE_DAY_KEYS, "frgnd_proc_name"]
    )
    durations = aggregate(
        events,
        [*DEVICE_DAY_KEYS, "frgnd_proc_name"],
        spent="sum(frgnd_proc_duration_ms)",
    ).where("spent > 0")
    # Each device-day window partition has one row per process, regardless of the number of events.
    allocated_df = merge_join(
        with_carbon_intensity(daily_df, warehouse), durations, DEVICE_DAY_KEYS, "left"
    ).selectExpr(
        "*",
        "(measured_kwh + estimated_kwh) * coalesce(spent / sum(spent) OVER (PARTITION BY guid, dt), 1) AS kwh",
    )
    totals = aggregate(
        allocated_df,
        ["frgnd_proc_name"],
        n_devices="count(DISTINCT guid)",
        duration_ms="coalesce(sum(spent), 0)",
        energy_kwh="sum(kwh)",
        emissions_kg="sum(kwh * kg_co2e_per_kwh)",
    )
    return telemetry.with_app_category(totals, warehouse["app_categories"]).selectExpr(
        "frgnd_proc_name",
        "IF(frgnd_proc_name IS NULL, NULL, sw_category) AS sw_category",
        *totals.columns[1:],
    )


def _aggregate_daily_sources(
    warehouse: Warehouse, predictions: DataFrame, sample_seconds: float
) -> DataFrame:
    """Return device-days with samples or uptime, aggregating all three daily sources in a single shuffle."""
    sources = [
        warehouse["package_power"].where(
            f"nrs > 0 AND {sql.finite_or_null('mean')} >= 0"
        ),
        warehouse["device_uptime"].where("on_hours BETWEEN 0 AND 24"),
        predictions.selectExpr(
            *DEVICE_DAY_KEYS, f"greatest({PREDICTION_COLUMN}, 0) AS model_watts"
        ),
    ]
    daily_df = aggregate(
        stack(sources).dropna(subset=DEVICE_DAY_KEYS),
        DEVICE_DAY_KEYS,
        samples="coalesce(sum(double(nrs)), 0)",
        own_watts="sum(nrs * mean) / sum(double(nrs))",
        on_hours="max(on_hours)",
        model_watts="max(model_watts)",
    ).where("samples > 0 OR on_hours IS NOT NULL")
    for lookup_df in (
        devices.clean_records(warehouse["sysinfo"]),
        warehouse["power_sampling"],
    ):
        daily_df = merge_join(daily_df, lookup_df, ["guid"], "left")
    hours_expr = f"samples * IF({sql.finite_or_null('sample_seconds')} > 0, sample_seconds, {sql.number(sample_seconds)}) / 3600"
    return daily_df.selectExpr(
        *DEVICE_DAY_KEYS,
        f"coalesce(cpu_family, '{devices.UNKNOWN}') AS cpu_family",
        f"{devices.PORTABLE_FLAG_EXPR} AS portable",
        f"{hours_expr} AS measured_hours",
        f"coalesce({hours_expr} * own_watts / 1000, 0) AS measured_kwh",
        f"greatest(on_hours - {hours_expr}, 0) AS unmetered_hours",
        "own_watts",
        "model_watts",
    )
