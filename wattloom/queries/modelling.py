"""Fitting, validating, explaining and applying power models. Jobs return no rows if training data is insufficient."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.models import categories, clusters, explain, studies
from wattloom.models.backtest import monthly_backtest as backtest
from wattloom.models.deployment import PowerPredictor
from wattloom.models.linear import PREDICTION_COLUMN, LinearModel
from wattloom.models.linear import regression_metrics as metrics
from wattloom.models.nonlinear import fit_nonlinear
from wattloom.models.processes import fit_process_watts
from wattloom.models.robust import fit_huber
from wattloom.models.training import (
    TARGET,
    Experiment,
    InsufficientDataError,
    TrainedModel,
    train,
)
from wattloom.operators.frames import aggregate, create_local_df
from wattloom.operators.split import HoldoutSplitter
from wattloom.plans import devices, investigation
from wattloom.plans.cohort import FLEET, Cohort
from wattloom.plans.matrix import Features
from wattloom.plans.panel import Usage
from wattloom.plans.populations import build_features_by_population
from wattloom.reports import power, quality
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import create_scratch_folder, scratch_scope, materialize
from wattloom.sources.warehouse import ParquetWarehouse, Warehouse

_COEFFICIENTS_SCHEMA = "feature string, coefficient double, intercept double"
_METRICS_SCHEMA = "n_train bigint, n_test bigint, test_mse double, test_r2 double"
_PREDICTIONS_SCHEMA = "guid string, dt date, power_mean double, predicted_power double"


def _with_output_schema(columns: str) -> Callable:
    """Return a decorator that converts a job's result rows to a DataFrame with the schema ``columns``.

    DataFrame results pass through unchanged. ``InsufficientDataError`` produces an empty DataFrame.
    """

    def decorator(job: Callable) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def wrapper(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
            try:
                result = job(spark, data_dir, **kwargs)
                return (
                    result
                    if isinstance(result, DataFrame)
                    else create_local_df(spark, result, columns)
                )
            except InsufficientDataError:
                return create_local_df(spark, [], columns)

        return wrapper

    return decorator


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.of(Features.build(ParquetWarehouse(spark, data_dir)))


def _get_metrics(fit: TrainedModel) -> tuple:
    return fit.training.n_rows, fit.test.n_rows, fit.test.mse, fit.test.r2


def _predict_holdout(warehouse: Warehouse) -> DataFrame:
    experiment = Experiment.of(Features.build(warehouse))
    return (
        train(experiment)
        .model.transform(experiment.test_rows)
        .selectExpr(*DEVICE_DAY_KEYS, TARGET, PREDICTION_COLUMN)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feature matrix's device-days to a deterministic 80/20 train/test split."""
    warehouse = ParquetWarehouse(spark, data_dir)
    device_days_df = materialize(
        quality.get_matrix_device_days(warehouse, Cohort.of_studies(warehouse)),
        "matrix_days",
    )
    return (
        HoldoutSplitter(DEVICE_DAY_KEYS).fit(device_days_df).transform(device_days_df)
    )


@scratch_scope()
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all features and power to identify predictive and redundant features."""
    return studies.compute_correlations(
        Features.build(ParquetWarehouse(spark, data_dir)).matrix()
    )


@scratch_scope()
@_with_output_schema(f"{_COEFFICIENTS_SCHEMA}, {_METRICS_SCHEMA}")
def train_power_model(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Train a least-squares model of daily power and return its feature coefficients and holdout metrics."""
    fit = train(_build_experiment(spark, data_dir))
    return [
        (*term, fit.model.intercept, *_get_metrics(fit))
        for term in fit.coefficients.items()
    ]


@scratch_scope()
@_with_output_schema(f"{_COEFFICIENTS_SCHEMA}, objective double, {_METRICS_SCHEMA}")
def train_power_lasso(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> list[tuple]:
    """Train a lasso model of daily power and return its sparse coefficients and holdout metrics."""
    fit = train(_build_experiment(spark, data_dir), "lasso", alpha)
    objective = fit.training.mse / 2 + alpha * sum(map(abs, fit.coefficients.values()))
    return [
        (*term, fit.model.intercept, objective, *_get_metrics(fit))
        for term in fit.coefficients.items()
    ]


@scratch_scope()
@_with_output_schema(
    "study string, n_features int, n_devices bigint, n_train bigint, n_test bigint, "
    "intercept double, test_mse double, test_r2 double"
)
def run_investigation(
    spark: SparkSession, data_dir: str, study: str = "baseline"
) -> list[tuple]:
    """Run one study end to end, writing its feature matrix and returning its model metrics."""
    shared_folder = create_scratch_folder(spark, "shared")
    study_folder = create_scratch_folder(spark, "investigation")
    fit = investigation.run_investigation(
        ParquetWarehouse(spark, data_dir), study, shared_folder, study_folder
    )
    n_devices = (
        investigation.Investigation(spark, study_folder)
        .matrix.read()
        .selectExpr("guid")
        .distinct()
        .count()
    )
    n_train, n_test, test_mse, test_r2 = _get_metrics(fit)
    return [
        (
            study,
            len(fit.coefficients),
            n_devices,
            n_train,
            n_test,
            fit.model.intercept,
            test_mse,
            test_r2,
        )
    ]


@_with_output_schema(_PREDICTIONS_SCHEMA)
def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the power model, then write its prediction for every holdout device-day."""
    experiment = _build_experiment(spark, data_dir)
    folder = create_scratch_folder(spark, "model")
    train(experiment).model.store(folder / "model")
    scored_df = LinearModel.restore(folder / "model").transform(experiment.test_rows)
    return (
        StoredDataset(folder, "predictions")
        .write(scored_df.selectExpr(*DEVICE_DAY_KEYS, TARGET, PREDICTION_COLUMN))
        .read()
    )


@_with_output_schema(
    "is_test boolean, n_rows bigint, mse double, r2 double, bias double, mae double"
)
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the power model on the training and holdout sets to check for overfitting."""
    experiment = _build_experiment(spark, data_dir)
    return metrics(
        train(experiment).model.transform(experiment.rows), TARGET, ["is_test"]
    )


@_with_output_schema("guid string, dt date, reason string, predicted_power double")
def predict_unmetered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write power estimates for device-days with usage data but no valid power reading."""
    features = Features.build(ParquetWarehouse(spark, data_dir))
    folder = create_scratch_folder(spark, "model")
    model = train(Experiment.of(features)).model
    PowerPredictor(features.fit, model).store(folder / "predictor")
    estimates_df = PowerPredictor.restore(folder / "predictor").predict_unmetered(
        features.rows
    )
    return StoredDataset(folder, "estimated_power").write(estimates_df).read()


@scratch_scope()
@_with_output_schema(
    f"feature string, fleet_coefficient double, cohort_coefficient double, {_METRICS_SCHEMA}"
)
def fleet_power_model(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Train the power model on all reporting devices and compare its coefficients with the cohort model's."""
    warehouse = ParquetWarehouse(spark, data_dir)
    members_df = warehouse["cohort"].selectExpr("guid", "'cohort' AS population")
    features = build_features_by_population(
        Usage.of(warehouse, FLEET),
        lambda: devices.EncodedDevices.fit(warehouse["sysinfo"]),
        members_df,
        names=["cohort"],
        everyone="fleet",
    )

    def fit_cohort_coefs() -> dict[str, float]:
        try:
            return train(Experiment.of(features["cohort"])).coefficients
        except InsufficientDataError:
            return {}

    fit, cohort_coefs = run_concurrently(
        spark, lambda: train(Experiment.of(features["fleet"])), fit_cohort_coefs
    )
    return [
        (feature, coef, cohort_coefs.get(feature), *_get_metrics(fit))
        for feature, coef in fit.coefficients.items()
    ]


@_with_output_schema(
    "attribute string, level_name string, n_days bigint, n_devices bigint, bias double, mse double"
)
def residuals_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout bias and MSE by device attribute to identify where the power model performs poorly."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return explain.residuals_by_attribute(
        _predict_holdout(warehouse), warehouse["sysinfo"]
    )


@_with_output_schema(
    "guid string, feature_group string, watts double, n_days bigint, baseline double"
)
def power_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each device's predicted watts to apps, browsing, temperature, CPU, hardware and calendar features."""
    features = Features.build(ParquetWarehouse(spark, data_dir))
    return explain.attribute_power(Experiment.of(features), features.fit.groups())


@scratch_scope()
@_with_output_schema(f"portable int, {_COEFFICIENTS_SCHEMA}, {_METRICS_SCHEMA}")
def chassis_models(spark: SparkSession, data_dir: str) -> Iterator[tuple]:
    """Train separate power models for portable and non-portable devices."""
    warehouse = ParquetWarehouse(spark, data_dir)
    experiment = Experiment.of(Features.build(warehouse))
    for portable, fit in studies.fit_per_label(
        experiment, devices.chassis(warehouse["sysinfo"]), "portable"
    ).items():
        yield from (
            (portable, *term, fit.model.intercept, *_get_metrics(fit))
            for term in fit.coefficients.items()
        )


@scratch_scope()
def device_fold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the power model with folds grouped by device to measure performance on unseen devices."""
    return studies.cross_validate(
        Experiment(Features.build(ParquetWarehouse(spark, data_dir)).matrix())
    )


@scratch_scope()
def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the power model on each month, retraining on an expanding window of all earlier days."""
    return backtest(ParquetWarehouse(spark, data_dir))


@scratch_scope()
@_with_output_schema(studies.ABLATION_SCHEMA)
def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the power model without each feature group in turn to assess which telemetry is worth collecting."""
    features = Features.build(ParquetWarehouse(spark, data_dir))
    return studies.run_ablation(Experiment.of(features), features.fit.groups())


@scratch_scope()
@_with_output_schema(studies.STABILITY_SCHEMA)
def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coefficient's jackknife standard error, accounting for within-device correlation."""
    return studies.estimate_jackknife_errors(_build_experiment(spark, data_dir))


@scratch_scope()
@_with_output_schema(studies.LASSO_PATH_SCHEMA)
def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path over decreasing penalties to show the order in which features enter the model."""
    return studies.compute_lasso_path(_build_experiment(spark, data_dir))


@scratch_scope()
@_with_output_schema(
    "step_no int, alpha double, n_train bigint, mean_objective double, cv_mse double, chosen boolean, test_mse double"
)
def lasso_alpha_search(spark: SparkSession, data_dir: str) -> Iterator[tuple]:
    """Tune the lasso penalty with device-grouped cross-validation and report the selected model's holdout MSE."""
    search = studies.tune_lasso_penalty(_build_experiment(spark, data_dir))
    for step, trial in enumerate(search.trials, start=1):
        is_chosen = trial is search.chosen
        test_mse = search.fit.test.mse if is_chosen else None
        yield step, trial.alpha, search.fit.training.n_rows, trial.mean_objective, trial.cv_mse, is_chosen, test_mse


@scratch_scope()
@_with_output_schema(
    f"{_COEFFICIENTS_SCHEMA}, n_train bigint, objective double, test_mae double"
)
def robust_power_fit(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Fit a Huber regression of power to limit the influence of sensor spikes and zero-filled targets."""
    fit = fit_huber(_build_experiment(spark, data_dir))
    summary = (fit.model.intercept, fit.n_train, fit.objective, fit.test_mae)
    return [(*term, *summary) for term in fit.model.coefficients.items()]


@_with_output_schema(_PREDICTIONS_SCHEMA)
def nonlinear_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power on the holdout set using a model with nonlinear effects and interactions."""
    experiment = _build_experiment(spark, data_dir)
    return (
        fit_nonlinear(experiment)
        .transform(experiment.test_rows)
        .selectExpr(*DEVICE_DAY_KEYS, TARGET, PREDICTION_COLUMN)
    )


def process_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watts added to a device's daily mean power per hour of each process, across the fleet."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return fit_process_watts(warehouse["app_usage"], warehouse["package_power"])


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cohort devices by app usage share and join each device's mean power for comparing clusters."""
    usage = Usage.of(ParquetWarehouse(spark, data_dir))
    mean_power_df = aggregate(
        power.measured_days(usage.extracts), ["guid"], mean_power="avg(power_mean)"
    )
    return clusters.cluster_profiles(clusters.build_usage_profiles(usage)).join(
        mean_power_df, "guid", "left"
    )


@_with_output_schema(
    "frgnd_proc_name string, name_role string, sw_category string, suggested_category string"
)
def suggest_app_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a suggested category for each process name missing from the lookup table, for manual review."""
    warehouse = ParquetWarehouse(spark, data_dir)
    suggestions_df = categories.suggest_categories(
        warehouse["app_categories"], warehouse["app_usage"]
    )
    return (
        StoredDataset(create_scratch_folder(spark, "suggestions"), "app_categories")
        .write(suggestions_df)
        .read()
    )
