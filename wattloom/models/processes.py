"""Ridge regression of daily mean power on hours of use per program, with a per-device intercept.

There are too many programs for a covariance matrix, so the normal equations are solved by conjugate gradients. Each
iteration is one pass over materialized sparse rows. The intercepts are implicit: demeaning a device's rows is
equivalent to adding one row that holds the sums over its days, with a weight of -1 / (number of days).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.models import solvers
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.joins import lookup_join, merge_join
from wattloom.plans import telemetry
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import materialize

PENALTY = 10.0

# Each iteration broadcasts 16 bytes per program, or 400 MB at this limit. Program names are not part of that broadcast.
MAX_PROGRAMS = 25_000_000

_MS_PER_HOUR = 3_600_000
_COEFFICIENT_TOLERANCE = 1e-5


def fit_process_watts(
    app_usage_df: DataFrame, package_power_df: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Estimate each program's contribution to daily mean power, in watts per hour of use.

    Returns one row per program used on a day with a non-null mean power, with its ``coefficient`` and ``n_days``.
    Every row repeats ``n_train`` (the number of device-days) and ``objective`` (the sum of squared errors plus
    ``penalty`` times the sum of squared coefficients). Negative daily usage totals are clipped to zero.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    usage_df = materialize(
        _build_daily_program_usage(app_usage_df, package_power_df), "program_days"
    )
    programs_df = aggregate(
        usage_df,
        ["frgnd_proc_name"],
        n_days="count_if(hours > 0)",
        pull="sum(hours * excess)",
    )
    programs_df = materialize(
        programs_df.selectExpr("*", "monotonically_increasing_id() AS id"), "programs"
    )
    if programs_df.count() > MAX_PROGRAMS:
        raise ValueError(
            f"more than {MAX_PROGRAMS} programs were used; group their names first"
        )
    program_ids, rhs = (
        column.to_numpy()
        for column in programs_df.select("id", "pull").toArrow().sort_by("id")
    )
    indexed_usage_df = lookup_join(
        usage_df,
        programs_df.select("frgnd_proc_name", "id"),
        ["frgnd_proc_name"],
        "inner",
    )
    sparse_df = materialize(
        _build_sparse_rows(indexed_usage_df.where("hours > 0")), "sparse_rows"
    )

    diagonal_terms_df = sparse_df.selectExpr("weight", "inline(entries)").selectExpr(
        "id", "weight * hours * hours AS part"
    )
    coefficients, residual = solvers.conjugate_gradients(
        lambda direction: _multiply_normal_matrix(sparse_df, program_ids, direction)
        + penalty * direction,
        rhs,
        diagonal=_sum_partial_vectors(diagonal_terms_df, program_ids) + penalty,
        tolerance=_COEFFICIENT_TOLERANCE * penalty,
    )
    n_train, total_sum_squares = (
        usage_df.where("is_first")
        .selectExpr("count(*)", "coalesce(sum(excess * excess), 0)")
        .first()
    )
    coefficients_df = programs_df.sparkSession.createDataFrame(
        pa.table({"id": program_ids, "coefficient": coefficients})
    )
    objective = sql.number(total_sum_squares - coefficients @ (rhs + residual))
    return programs_df.join(coefficients_df, "id").selectExpr(
        "frgnd_proc_name",
        "coefficient",
        "n_days",
        f"{n_train}L AS n_train",
        f"{objective} AS objective",
    )


def _build_daily_program_usage(
    app_usage_df: DataFrame, package_power_df: DataFrame
) -> DataFrame:
    """Return hours per program for device-days with power data. ``excess`` is daily power minus the device mean."""
    events_df = telemetry.app_events(app_usage_df).dropna(
        subset=[*DEVICE_DAY_KEYS, "frgnd_proc_name"]
    )
    hours_expr = f"greatest(sum(frgnd_proc_duration_ms), 0) / {_MS_PER_HOUR}"
    program_hours_df = aggregate(
        events_df, [*DEVICE_DAY_KEYS, "frgnd_proc_name"], hours=hours_expr
    )
    daily_usage_df = aggregate(
        program_hours_df,
        DEVICE_DAY_KEYS,
        times="collect_list((frgnd_proc_name, hours))",
    )
    device_days_df = merge_join(
        daily_usage_df,
        telemetry.daily_power(package_power_df).where("mean IS NOT NULL"),
        DEVICE_DAY_KEYS,
    ).selectExpr(
        "*",
        "mean - avg(mean) OVER (PARTITION BY guid) AS excess",
        "count(*) OVER (PARTITION BY guid) AS device_days",
    )
    exploded_df = device_days_df.selectExpr(
        *DEVICE_DAY_KEYS, "excess", "device_days", "posexplode(times) AS (place, time)"
    )
    return exploded_df.selectExpr(
        *DEVICE_DAY_KEYS, "excess", "device_days", "place = 0 AS is_first", "time.*"
    )


def _build_sparse_rows(usage_df: DataFrame) -> DataFrame:
    entries_expr = "collect_list((id, hours))"
    device_totals_df = aggregate(
        usage_df, ["guid", "device_days", "id"], hours="sum(hours)"
    )
    day_rows_df = aggregate(
        usage_df, DEVICE_DAY_KEYS, weight="1D", entries=entries_expr
    )
    device_rows_df = aggregate(
        device_totals_df,
        ["guid", "device_days"],
        weight="-1D / device_days",
        entries=entries_expr,
    )
    return stack([day_rows_df, device_rows_df]).select("weight", "entries")


def _multiply_normal_matrix(
    sparse_df: DataFrame, program_ids: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ W @ X @ direction`` by summing ``weight * dot(row, direction) * row`` over all rows."""
    broadcast_arrays = sparse_df.sparkSession.sparkContext.broadcast(
        (program_ids, direction)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_ids, vector = broadcast_arrays.value
        partial_sum = np.zeros(len(vector))
        for batch in batches:
            row_indices = batch["entries"].value_parent_indices().to_numpy()
            entry_ids, hours = (
                field.to_numpy() for field in batch["entries"].flatten().flatten()
            )
            column_indices = np.searchsorted(sorted_ids, entry_ids)
            weighted_dots = (
                np.bincount(row_indices, hours * vector[column_indices], len(batch))
                * batch["weight"].to_numpy()
            )
            np.add.at(partial_sum, column_indices, hours * weighted_dots[row_indices])
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"id": sorted_ids[nonzero_indices], "part": partial_sum[nonzero_indices]}
        )

    try:
        return _sum_partial_vectors(
            sparse_df.mapInArrow(multiply_partition, "id bigint, part double"),
            program_ids,
        )
    finally:
        broadcast_arrays.destroy()


def _sum_partial_vectors(partials_df: DataFrame, program_ids: np.ndarray) -> np.ndarray:
    totals = aggregate(partials_df, ["id"], total="sum(part)").toArrow()
    vector = np.zeros(len(program_ids))
    vector[np.searchsorted(program_ids, totals["id"].to_numpy())] = totals[
        "total"
    ].to_numpy()
    return vector
