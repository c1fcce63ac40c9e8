"""Expanding-window backtest of the power model: for each month, train on all earlier days and test on that month."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name
from wattloom.models.linear import fit_least_squares
from wattloom.operators.frames import create_local_df
from wattloom.operators.levels import collect_levels_by, merge_levels
from wattloom.operators.moments import iter_grouped_moments
from wattloom.operators.scaling import SummaryStats, collect_summary_stats_by
from wattloom.plans.cohort import Cohort
from wattloom.plans.devices import EncodedDevices
from wattloom.plans.matrix import CALENDAR_FEATURES, IN_MATRIX, TARGET_EXPR
from wattloom.plans.panel import Usage, get_panel_columns, panel_features
from wattloom.sources.scratch import materialize
from wattloom.sources.warehouse import Warehouse

_MONTH_INDEX_SQL = "year(dt) * 12 + month(dt) - 1"
_RESULT_SCHEMA = "month_start date, n_features int, n_train bigint, n_test bigint, test_mse double, test_r2 double, bias double"


def monthly_backtest(warehouse: Warehouse, cohort: Cohort | None = None) -> DataFrame:
    """Return test metrics for each month in the feature matrix except the first.

    Future data never leaks into a fit's categorical levels or scaling.

    The number of passes is independent of the number of months. A scaled feature is a linear combination of its raw
    value (0 if null) and a non-null flag, so their monthly moments can be rescaled for any cut-off. Only the running
    total and one month's moments are held in memory, even if bad device clocks produce many spurious months.
    """
    spark = warehouse.spark
    usage = Usage.of(warehouse, cohort)
    monthly_levels, devices, _ = run_concurrently(
        spark,
        lambda: collect_levels_by(
            usage.level_rows(by={"month": _MONTH_INDEX_SQL}), "month"
        ),
        lambda: EncodedDevices.fit(warehouse["sysinfo"]),
        usage.check,
    )
    all_levels = merge_levels(*monthly_levels.values())
    raw_features = panel_features(all_levels)
    fixed_features = [*devices.encoding.features(), *CALENDAR_FEATURES]
    raw_columns = get_panel_columns(all_levels)
    value_exprs = [
        *[f"coalesce({column}, 0)" for column in raw_columns],
        *[f"int({column} IS NOT NULL)" for column in raw_columns],
        *map(column_name, fixed_features),
        TARGET_EXPR,
    ]
    panel = materialize(
        usage.panel(all_levels, usage.metered_readings(devices.codes)), "panel"
    )
    matrix = devices.encoding.indicators.from_slots(
        panel.where(IN_MATRIX).selectExpr("*", *sql.calendar_features("dt"))
    )
    monthly_stats = collect_summary_stats_by(panel, raw_columns, _MONTH_INDEX_SQL)
    months = sorted({*monthly_stats, *monthly_levels})
    position_expr = (
        f"array_position({sql.array(map(str, months), 'int')}, {_MONTH_INDEX_SQL}) - 1"
    )

    results, train, train_levels, train_stats, n_merged = (
        [],
        None,
        {},
        dict.fromkeys(raw_features, SummaryStats()),
        0,
    )
    for position, month_moments in iter_grouped_moments(
        matrix, value_exprs, position_expr, len(months)
    ):
        for month in months[n_merged:position]:
            train_levels = merge_levels(train_levels, monthly_levels.get(month, {}))
            train_stats |= {
                name: train_stats[name] + stats
                for name, stats in monthly_stats.get(month, {}).items()
            }
        if train:
            feature_stats = {
                name: train_stats[name] for name in panel_features(train_levels)
            }
            scaling = _build_scaling_matrix(
                raw_features, feature_stats, len(fixed_features) + 1
            )
            model = fit_least_squares(
                train.project(scaling), [*feature_stats, *fixed_features]
            )
            test = model.score(month_moments.project(scaling))
            start = datetime.date(months[position] // 12, months[position] % 12 + 1, 1)
            results.append(
                (
                    start,
                    len(model.coefficients),
                    train.n_rows,
                    test.n_rows,
                    test.mse,
                    test.r2,
                    test.bias,
                )
            )
        train = train + month_moments if train else month_moments
        n_merged = position
    return create_local_df(spark, results, _RESULT_SCHEMA)


def _build_scaling_matrix(
    raw_features: list[str], feature_stats: dict[str, SummaryStats], n_unscaled: int
) -> np.ndarray:
    """Build the matrix mapping (raw values, non-null flags, unscaled columns) to (scaled, unscaled columns)."""
    n_raw = len(raw_features)
    scaling = np.zeros((len(feature_stats) + n_unscaled, 2 * n_raw + n_unscaled))
    scaling[len(feature_stats) :, 2 * n_raw :] = np.eye(n_unscaled)
    for row, (feature, stats) in enumerate(feature_stats.items()):
        # A feature with zero variance in the training data gets no weight, so its row can stay 0.
        if stats.deviation:
            position = raw_features.index(feature)
            scaling[row, [position, n_raw + position]] = (
                1 / stats.deviation,
                -stats.centre / stats.deviation,
            )
    return scaling
