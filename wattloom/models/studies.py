"""Cross-validation, ablation, standard errors and penalty tuning. Each takes one pass for any number of fits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import feature_name
from wattloom.models.linear import fit_lasso, fit_least_squares, lasso_objective
from wattloom.models.training import Experiment, InsufficientDataError, TrainedModel
from wattloom.operators.frames import aggregate, create_local_df, get_numeric_columns
from wattloom.operators.moments import (
    GroupKey,
    Moments,
    compute_grouped_moments,
    leave_one_out,
    pool_moments,
)
from wattloom.operators.split import fold

DEFAULT_NUM_FOLDS = 5
JACKKNIFE_GROUPS = 20
DEFAULT_ALPHAS = (3.0, 1.0, 0.3, 0.1, 0.03)

ABLATION_SCHEMA = "dropped_group string, n_features int, train_mse double, test_mse double, test_r2 double"
STABILITY_SCHEMA = "feature string, coefficient double, std_error double, min_coefficient double, max_coefficient double, n_groups int"
LASSO_PATH_SCHEMA = (
    "step_no int, feature string, alpha double, coefficient double, "
    "intercept double, objective double, train_mse double"
)


def compute_correlations(matrix: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, or null if either is constant."""
    columns = sorted(get_numeric_columns(matrix), key=feature_name)
    feature_names = list(map(feature_name, columns))
    moments = compute_grouped_moments(matrix, list(map(sql.quote, columns))).get(())
    rows = (
        [
            (index, row[index + 1 :], moments.n_rows)
            for index, row in enumerate(moments.correlation)
        ]
        if moments
        else []
    )
    upper_triangle_df = create_local_df(
        matrix.sparkSession, rows, "first int, later array<double>, n_rows bigint"
    )
    return upper_triangle_df.selectExpr(
        "first", "n_rows", "posexplode(later) AS (gap, value)"
    ).selectExpr(
        f"get({sql.text_array(feature_names)}, first) AS feature_a",
        f"get({sql.text_array(feature_names)}, first + 1 + gap) AS feature_b",
        "nanvl(value, NULL) AS correlation",
        "n_rows",
    )


def fit_per_label(
    experiment: Experiment, device_labels_df: DataFrame, label: str
) -> dict[int, TrainedModel]:
    """Fit a least-squares model per value of an integer device label, reusing the global scaling and split."""
    training, test = experiment.moments_by(
        [label], device_labels_df.selectExpr("guid", label)
    )
    return {
        group_key[0]: TrainedModel.scored(
            fit_least_squares(moments, experiment.features),
            moments,
            test.get(group_key),
        )
        for group_key, moments in training.items()
    }


def cross_validate(
    experiment: Experiment, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Cross-validate the least-squares model with folds grouped by device.

    Returns one row of metrics per fold. Uses all rows, ignoring the holdout split.
    """
    fold_expr = fold("guid", num_folds, experiment.seed)
    device_folds_df = (
        experiment.matrix.selectExpr("guid")
        .distinct()
        .selectExpr(f"{fold_expr} AS fold")
    )
    fold_moments, device_counts = run_concurrently(
        experiment.spark,
        lambda: compute_grouped_moments(
            experiment.matrix, experiment.values, [fold_expr]
        ),
        lambda: dict(
            aggregate(device_folds_df, ["fold"], n_devices="count(*)").collect()
        ),
    )
    rows = []
    for (fold_id,), training, validation in leave_one_out(fold_moments):
        result = TrainedModel.scored(
            fit_least_squares(training, experiment.features), training, validation
        )
        rows.append(
            (
                fold_id,
                device_counts[fold_id],
                training.n_rows,
                validation.n_rows,
                result.training.mse,
                result.test.mse,
                result.test.r2,
            )
        )
    schema = "fold int, n_devices bigint, n_train bigint, n_test bigint, train_mse double, test_mse double, test_r2 double"
    return create_local_df(experiment.spark, rows, schema)


def run_ablation(
    experiment: Experiment, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate the least-squares model with each feature group dropped, plus an all-features baseline (``none``)."""
    training, test = experiment.moments()
    rows = []
    for group_name, dropped_features in {**feature_groups, "none": []}.items():
        feature_indices = [
            index
            for index, feature in enumerate(experiment.features)
            if feature not in dropped_features
        ]
        subset_moments = training.select([*feature_indices, -1])
        model = fit_least_squares(
            subset_moments, [experiment.features[index] for index in feature_indices]
        )
        result = TrainedModel.scored(
            model, subset_moments, test and test.select([*feature_indices, -1])
        )
        rows.append(
            (
                group_name,
                len(feature_indices),
                result.training.mse,
                result.test.mse,
                result.test.r2,
            )
        )
    return create_local_df(experiment.spark, rows, ABLATION_SCHEMA)


def estimate_jackknife_errors(
    experiment: Experiment, num_groups: int = JACKKNIFE_GROUPS
) -> DataFrame:
    """Estimate each coefficient's standard error with a grouped jackknife.

    Whole devices are left out because days from the same device are correlated.
    """
    group_moments = _compute_fold_moments(experiment, num_groups)[0]
    full_weights = fit_least_squares(
        pool_moments(group_moments.values()), experiment.features
    ).weights
    replicates = np.array(
        [
            fit_least_squares(training, experiment.features).weights
            for _, training, _ in leave_one_out(group_moments)
        ]
    )
    std_errors = replicates.std(axis=0) * np.sqrt(len(replicates) - 1)
    feature_stats = np.column_stack(
        [full_weights, std_errors, replicates.min(axis=0), replicates.max(axis=0)]
    ).tolist()
    rows = [
        (feature, *stats, len(replicates))
        for feature, stats in zip(experiment.features, feature_stats)
    ]
    return create_local_df(experiment.spark, rows, STABILITY_SCHEMA)


def compute_lasso_path(
    experiment: Experiment, alphas: Sequence[float] = DEFAULT_ALPHAS
) -> DataFrame:
    """Compute the lasso coefficients for each penalty, showing the order in which features enter the model."""
    training, _ = experiment.moments()
    rows = []
    for step, alpha in enumerate(alphas, start=1):
        model = fit_lasso(training, experiment.features, alpha)
        summary = (
            model.intercept,
            lasso_objective(model, training, alpha),
            model.score(training).mse,
        )
        rows += [
            (step, feature, alpha, weight, *summary)
            for feature, weight in model.coefficients.items()
        ]
    return create_local_df(experiment.spark, rows, LASSO_PATH_SCHEMA)


@dataclass(frozen=True)
class PenaltyTrial:
    """The mean training objective across folds and the out-of-fold MSE for one penalty."""

    alpha: float
    mean_objective: float
    cv_mse: float


@dataclass(frozen=True)
class PenaltySearchResult:
    """All trials, the best trial, and the model refitted on the full training set with the best penalty."""

    trials: list[PenaltyTrial]
    chosen: PenaltyTrial
    fit: TrainedModel


def tune_lasso_penalty(
    experiment: Experiment,
    alphas: Sequence[float] = DEFAULT_ALPHAS,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> PenaltySearchResult:
    """Select the lasso penalty by device-grouped cross-validation on the training set. Ties go to the larger alpha."""
    fold_moments, test = _compute_fold_moments(experiment, num_folds)
    training = pool_moments(fold_moments.values())
    splits = list(leave_one_out(fold_moments))
    trials = []
    for alpha in alphas:
        fold_fits = [
            (
                fit_lasso(fold_training, experiment.features, alpha),
                fold_training,
                validation,
            )
            for _, fold_training, validation in splits
        ]
        mean_objective = fmean(
            lasso_objective(model, fold_training, alpha)
            for model, fold_training, _ in fold_fits
        )
        squared_error = sum(
            validation.n_rows * model.score(validation).mse
            for model, _, validation in fold_fits
        )
        trials.append(
            PenaltyTrial(alpha, mean_objective, squared_error / training.n_rows)
        )
    best_trial = min(trials, key=lambda trial: (trial.cv_mse, -trial.alpha))
    model = fit_lasso(training, experiment.features, best_trial.alpha)
    return PenaltySearchResult(
        trials, best_trial, TrainedModel.scored(model, training, test)
    )


def _compute_fold_moments(
    experiment: Experiment, num_folds: int
) -> tuple[dict[GroupKey, Moments], Moments | None]:
    training, test = experiment.moments_by(
        [f"IF(is_test, 0, {fold('guid', num_folds, experiment.seed)})"]
    )
    if len(training) < 2:
        raise InsufficientDataError("the training rows' devices all fall in one fold")
    return training, pool_moments(test.values())
