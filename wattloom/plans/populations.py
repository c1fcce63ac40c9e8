"""Build features for multiple overlapping device populations, such as studies, from a single shared panel."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.functions.names import one_hot_feature_name
from wattloom.operators.frames import aggregate
from wattloom.operators.levels import Levels, collect_levels_by, merge_levels
from wattloom.operators.scaling import Scaling, SummaryStats, collect_summary_stats_by
from wattloom.plans.devices import EncodedDevices
from wattloom.plans.matrix import FittedFeaturePipeline, Features, stage_panel
from wattloom.plans.panel import Usage, get_panel_columns, panel_features
from wattloom.sources.scratch import materialize


def build_features_by_population(
    usage: Usage,
    encode_devices: Callable[[], EncodedDevices],
    members_df: DataFrame,
    names: Sequence[str],
    everyone: str | None = None,
) -> dict[str, Features]:
    """Build features for each population, with the same levels and scaling as if it were fitted independently.

    ``members_df`` pairs a ``guid`` with a ``population`` from ``names``. ``everyone`` names an additional population
    containing all devices in ``usage``. The number of passes over the data does not grow with the population count.
    """
    device_populations_df = aggregate(
        members_df, ["guid"], populations="collect_set(population)"
    )
    global_names = [] if everyone is None else [everyone]
    populations_expr = (
        f"concat(coalesce(populations, array()), {sql.text_array(global_names)})"
    )
    explode_expr = f"explode({populations_expr}) AS population"

    panel_df, levels, encoding = stage_panel(
        usage, encode_devices, device_populations_df, levels_from=usage
    )
    stats = collect_summary_stats_by(
        panel_df.selectExpr("*", explode_expr), get_panel_columns(levels), "population"
    )

    # A level with nonzero usage in a population's panel rows is known to belong to it. Other levels may still occur on
    # days outside the panel, so look those up in the telemetry. They are few and occur rarely.
    unconfirmed_levels = merge_levels(
        *[
            _filter_levels_by_usage(levels, stats.get(name, {}), has_time=False)
            for name in names
        ]
    )
    telemetry_levels = {}
    if any(unconfirmed_levels.values()):
        device_levels_df = usage.devices_with(unconfirmed_levels).join(
            device_populations_df, "guid"
        )
        telemetry_levels = collect_levels_by(
            device_levels_df.selectExpr("*", explode_expr), "population"
        )

    # With multiple populations, partition the materialized rows by population so each reads only its own partition.
    indexed_df = panel_df.selectExpr("*", "explode(populations) AS _name")
    indexed_df = indexed_df.selectExpr(
        "* EXCEPT (_name)",
        f"array_position({sql.text_array(names)}, _name) AS member_of",
    )
    if len(names) > 1:
        indexed_df = materialize(indexed_df, "populations", partition_by="member_of")

    def build_features(name: str) -> Features:
        confirmed_levels = (
            levels
            if name == everyone
            else _filter_levels_by_usage(levels, stats.get(name, {}), has_time=True)
        )
        merged_levels = merge_levels(confirmed_levels, telemetry_levels.get(name, {}))
        pipeline = FittedFeaturePipeline(
            merged_levels,
            Scaling.of(panel_features(merged_levels), stats.get(name, {}), fill=0.0),
            encoding,
        )
        population_df = (
            panel_df
            if name == everyone
            else indexed_df.where(f"member_of = {names.index(name) + 1}")
        )
        return Features(population_df, lambda: pipeline)

    return {name: build_features(name) for name in [*names, *global_names]}


def _filter_levels_by_usage(
    levels: Levels, feature_stats: dict[str, SummaryStats], has_time: bool
) -> Levels:
    """Return the levels whose feature has a nonzero value, or those with none if ``has_time`` is false."""
    nonzero_features = {
        feature for feature, stats in feature_stats.items() if stats.low or stats.high
    }
    return {
        column: [
            level
            for level in levels[column]
            if (one_hot_feature_name(column, level) in nonzero_features) == has_time
        ]
        for column in levels
    }
