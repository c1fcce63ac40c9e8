"""Tests for train/test splits, moments, solvers and the training entry point, using data with known results."""

from __future__ import annotations

import hashlib
import math
import os
from itertools import islice
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.helpers import frame, rows_of
from wattloom import (
    Cohort,
    Experiment,
    Features,
    Location,
    ParquetWarehouse,
    generate_features,
    train,
)
from wattloom.models import clusters, robust, solvers
from wattloom.models.linear import (
    LinearModel,
    fit_lasso,
    fit_least_squares,
    regression_metrics,
)
from wattloom.models.nonlinear import NonlinearModel, fit_nonlinear
from wattloom.models.robust import fit_huber
from wattloom.models.training import InsufficientDataError
from wattloom.operators.moments import (
    Moments,
    compute_grouped_moments,
    iter_grouped_moments,
)
from wattloom.operators.split import HoldoutSplitter


def moments(*columns):
    return Moments.of(np.array(columns, dtype=float).T)


def make_noisy_matrix(spark, power_expr: str, n_rows: int = 2_000):
    ids_df = spark.range(0, n_rows, 1, 3)
    features_df = ids_df.selectExpr(
        "id", "randn(1) AS load", "randn(20) AS `Heat.C`", "id % 2 AS big"
    )
    return features_df.selectExpr(
        "* EXCEPT (id)", f"{power_expr} + randn(300) / 10 AS power_mean"
    )


@pytest.mark.parametrize(
    "n_rows, max_sorted_rows",
    [(0, 100), (1, 100), (11, 100), (15, 100), (30_000, 1), (30_000, 100)],
)
def test_holdout_is_first_twenty_percent_by_key_hash(spark, n_rows, max_sorted_rows):
    keys_df = spark.range(n_rows).repartition(3)
    split_df = (
        HoldoutSplitter(["id"], max_sorted_rows=max_sorted_rows)
        .fit(keys_df)
        .transform(keys_df)
    )
    hash_ordered_keys = sorted(
        range(n_rows), key=lambda key: hashlib.md5(f"1|{key}".encode()).hexdigest()
    )
    assert {row.id for row in split_df.where("is_test").collect()} == set(
        hash_ordered_keys[: math.ceil(n_rows / 5)]
    )


def test_duplicate_rows_are_assigned_to_same_split(spark):
    duplicates_df = spark.range(50).selectExpr("7 AS value")
    split_df = (
        HoldoutSplitter(["value"], max_sorted_rows=10)
        .fit(duplicates_df)
        .transform(duplicates_df)
    )
    assert rows_of(split_df.distinct()) == [(7, True)]


def test_moments_are_stable_under_partitioning_and_large_offsets(spark):
    ids_df = spark.range(0, 30_000, 1, 20)
    df = ids_df.selectExpr(
        "id % 3 = 0 AS hot", "1e9 + sin(id) AS x", "id % 7 AS y", "0.1D AS z"
    )
    pandas_df = df.toPandas()
    for (hot,), group_moments in compute_grouped_moments(
        df, ["x", "y", "z"], ["hot"]
    ).items():
        values = pandas_df[pandas_df.hot == hot][["x", "y", "z"]]
        assert group_moments.n_rows == len(values)
        assert group_moments.covariance == approx(
            values.cov(ddof=0).to_numpy(), abs=1e-6
        )
        assert (
            group_moments.varies.tolist() == [True, True, False]
            and not group_moments.scatter[2].any()
        )


def test_least_squares_splits_weight_across_collinear_features():
    x, y = [1, 2, 3], [3, 5, 7]
    model = fit_least_squares(moments(x, x, [4, 4, 4], y), ["x", "again", "constant"])
    assert (model.coefficients, model.intercept) == (
        approx({"x": 1, "again": 1, "constant": 0}),
        approx(1),
    )


def test_lasso_penalizes_unstandardized_coefficients():
    model = fit_lasso(moments([1, 2, 3], [3, 5, 7]), ["x"])
    assert (model.coefficients["x"], model.intercept) == approx((0.5, 4))


@given(st.integers(0, 10**6), st.integers(2, 60), st.sampled_from([3, 0.3, 0.01]))
@settings(derandomize=True)
def test_lasso_satisfies_kkt_conditions_with_collinear_features_and_few_rows(
    seed, n_rows, alpha
):
    rng = np.random.default_rng(seed)
    continuous = rng.normal(size=(n_rows, 6)) * [1, 1, 1, 10, 0.1, 3]
    indicators = np.eye(4)[rng.integers(0, 4, n_rows)]
    x = np.column_stack(
        [continuous, continuous[:, 0], continuous[:, 1] + continuous[:, 2], indicators]
    )
    y = x @ rng.normal(size=12) * 4 + rng.normal(size=n_rows)
    model = fit_lasso(Moments.of(np.column_stack([x, y])), list("abcdefghijkl"), alpha)
    neg_gradient = x.T @ (y - x @ model.weights - model.intercept) / n_rows
    assert np.abs(neg_gradient).max() <= alpha + 1e-5
    assert neg_gradient[model.weights != 0] == approx(
        alpha * np.sign(model.weights[model.weights != 0]), abs=1e-5
    )


@pytest.mark.parametrize(
    "actual, predicted, mse, r2",
    [
        ([1, 2, 3], [1, 2, 4], 1 / 3, 0.5),
        ([5, 5], [5, 5], 0, 1),
        ([5, 5], [4, 6], 1, 0),
    ],
)
def test_metrics_from_moments_match_metrics_from_rows(
    spark, actual, predicted, mse, r2
):
    score = LinearModel({"x": 1.0}, 0.0).score(moments(predicted, actual))
    row = regression_metrics(
        frame(spark, "y double, predicted_power double", *zip(actual, predicted)), "y"
    ).first()
    assert (score.mse, score.r2, row.mse, row.r2) == approx((mse, r2, mse, r2))


def test_model_trained_without_keys_matches_features_by_name(spark, folder):
    trained = train(make_noisy_matrix(spark, "4 + 2 * load - `Heat.C`"))
    assert trained.coefficients == approx({"load": 2, "Heat.C": -1, "big": 0}, abs=0.02)
    assert (trained.training.n_rows, trained.test.n_rows) == (
        1_600,
        400,
    ) and trained.test.r2 > 0.99

    trained.model.store(folder)
    model = LinearModel.restore(folder)
    reordered_df = frame(spark, "big int, `Heat.C` double, load double", (0, 1, 3))
    assert model == trained.model
    assert model.transform(reordered_df).first().predicted_power == approx(9, abs=0.05)
    with pytest.raises(ValueError, match="lacks the features"):
        model.transform(reordered_df.drop("big"))


@pytest.mark.parametrize("levels", [3, 400])
def test_collinear_one_hot_blocks_get_minimum_norm_solution_at_any_width(spark, levels):
    rng = np.random.default_rng(levels)
    one_hot_blocks = [
        np.eye(size)[rng.integers(0, size, 1_500)] for size in (levels, 5)
    ]
    x = np.column_stack([*one_hot_blocks, rng.random(1_500)])
    columns = {f"x{i}": column for i, column in enumerate(x.T)}
    columns["power_mean"] = x @ rng.normal(size=x.shape[1]) + rng.normal(size=len(x))
    experiment = Experiment(spark.createDataFrame(pa.table(columns)))
    rows = experiment.training_rows.drop("is_test").toArrow().to_pandas().to_numpy()
    centred = rows - rows.mean(axis=0)
    min_norm_weights = np.linalg.lstsq(centred[:, :-1], centred[:, -1], rcond=1e-5)[0]
    assert train(experiment).model.weights == approx(min_norm_weights, abs=1e-5)


def test_fit_raises_when_solver_does_not_converge(spark):
    with mock.patch.object(solvers, "_LASSO_SWEEPS", 1), pytest.raises(
        solvers.ConvergenceError
    ):
        fit_lasso(moments([1, 2, 3], [3, 5, 7]), ["x"])
    with mock.patch.object(robust, "_MAX_PASSES", 1), pytest.raises(
        solvers.ConvergenceError
    ):
        fit_huber(
            Experiment(make_noisy_matrix(spark, "load + IF(id % 50 = 0, 1e9, 0)"))
        )


def test_split_without_keys_is_stable_under_rounding_error(spark):
    matrix_df = make_noisy_matrix(spark, "id").selectExpr("*", "0D AS idle")
    jittered_df = matrix_df.selectExpr(
        "load * (1 + 1e-15) AS load", "`Heat.C`", "big", "power_mean", "-1e-17 AS idle"
    )
    expected, actual = (
        rows_of(Experiment(df).test_rows.select("power_mean"))
        for df in (matrix_df, jittered_df)
    )
    assert expected == actual


def test_default_matrix_split_and_fit_are_independent_of_partitioning_and_keep_keys(
    spark, odd_dir, folder
):
    results = []
    for n_partitions, keep_keys in ((4, False), (7, False), (7, True)):
        session = spark.newSession()
        output_dir = folder / str(n_partitions)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        tables = ParquetWarehouse(session, odd_dir)
        experiment = Experiment(
            generate_features(
                tables,
                Cohort.of_studies(tables),
                output_dir.path,
                output_dir.path,
                keep_keys,
            )
        )
        results.append(
            [
                train(experiment).test.mse,
                *sorted(row.power_mean for row in experiment.test_rows.collect()),
            ]
        )
    assert results[0] == approx(results[2]) and results[1] == approx(results[2])


def test_iter_grouped_moments_fetches_many_groups_without_collect(spark):
    df = spark.range(0, 3_000, 1, 4)
    with mock.patch.object(type(df), "collect", side_effect=AssertionError):
        groups = iter_grouped_moments(df, ["id"], "id % 200", 200)
        assert [
            (group_id, stats.n_rows, stats.low[0])
            for group_id, stats in islice(groups, 5)
        ] == [(n, 15, n) for n in range(5)]


def test_failed_save_preserves_previous_model(folder):
    old_model = LinearModel({"x": 1.0}, 0.0)
    new_model = LinearModel({"x": 2.0}, 0.0)
    old_model.store(folder)
    with mock.patch.object(Location, "move_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        new_model.store(folder)
    assert LinearModel.restore(folder) == old_model
    new_model.store(folder)
    assert LinearModel.restore(folder) == new_model


def test_nonlinear_model_outperforms_linear_model_given_enough_rows(spark):
    experiment = Experiment.of(
        Features.build(
            ParquetWarehouse(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
        )
    )
    linear = train(experiment)
    scored_df = fit_nonlinear(experiment).transform(experiment.test_rows)
    assert (
        linear.training.n_rows >= 10_000
        and regression_metrics(scored_df, "power_mean").first().mse < linear.test.mse
    )


def test_train_rejects_invalid_input(spark):
    matrix_df = make_noisy_matrix(spark, "load", n_rows=1)
    with pytest.raises(ValueError, match="model_type"):
        train(matrix_df, "ridge")
    with pytest.raises(ValueError, match="target"):
        train(matrix_df.drop("power_mean"))
    with pytest.raises(ValueError, match="not numeric"):
        train(matrix_df.selectExpr("*", "'a' AS name"))
    with pytest.raises(InsufficientDataError):
        train(matrix_df)


def test_outliers_bias_least_squares_but_not_huber_regression(spark):
    experiment = Experiment(
        make_noisy_matrix(spark, "10 + 2 * load + IF(id % 50 = 0, 1e9, 0)")
    )
    assert train(experiment).model.intercept > 20
    assert fit_huber(experiment).model.intercept == approx(10, abs=0.3)


def test_nonlinear_model_learns_nonlinearities_and_interactions_and_can_be_saved(
    spark, folder
):
    experiment = Experiment(
        make_noisy_matrix(spark, "3 * abs(`Heat.C`) + 4 * load * big")
    )
    fit_nonlinear(experiment).store(folder)
    scored_df = NonlinearModel.restore(folder).transform(experiment.test_rows)
    assert scored_df.columns == [*experiment.test_rows.columns, "predicted_power"]
    assert (
        regression_metrics(scored_df, "power_mean").first().mse
        < train(experiment).test.mse / 10
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 4, 7])
def test_no_empty_clusters_with_few_or_duplicate_profiles(spark, n_distinct):
    shares = [i / 10 for i in range(n_distinct)]
    profiles_df = frame(
        spark,
        "profile array<double>",
        *[[share, 1 - share] for share in shares + shares[:1] * 500],
    )
    cluster_ids = {
        row.cluster_id for row in clusters.cluster_profiles(profiles_df).collect()
    }
    assert cluster_ids == set(range(min(n_distinct, 6)))
