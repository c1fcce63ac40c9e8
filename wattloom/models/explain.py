"""Feature attribution and residual analysis for power models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.models.linear import PREDICTION_COLUMN, fit_least_squares
from wattloom.models.training import TARGET, Experiment
from wattloom.operators.frames import aggregate, melt
from wattloom.plans import devices


def attribute_power(
    experiment: Experiment, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Attribute each device's predicted power to feature groups, relative to the mean training target (``baseline``).

    A group's ``watts`` is the sum of its coefficients times the difference between the device's feature means and
    the training means, so the baseline plus a device's watts equals its mean prediction.
    """
    train_moments, _ = experiment.moments()
    model = fit_least_squares(train_moments, experiment.features)
    baseline_effects = dict(
        zip(experiment.features, model.weights * train_moments.mean[:-1])
    )
    effect_exprs, watts_exprs = {}, {}
    for index, (group, features) in enumerate(feature_groups.items()):
        effect_exprs[f"effect{index}"] = (
            f"avg({model.effect(experiment.columns, features)})"
        )
        watts_exprs[group] = (
            f"effect{index} - {sql.number(sum(baseline_effects[feature] for feature in features))}"
        )
    per_device = aggregate(
        experiment.matrix, ["guid"], n_days="count(*)", **effect_exprs
    )
    return melt(
        per_device, ["guid", "n_days"], watts_exprs, "feature_group", "watts", "double"
    ).selectExpr(
        "guid",
        "feature_group",
        "watts",
        "n_days",
        f"{sql.number(train_moments.mean[-1])} AS baseline",
    )


def residuals_by_attribute(predictions: DataFrame, sysinfo: DataFrame) -> DataFrame:
    """Compute the mean residual (``bias``) and mean squared error for each level of each device attribute."""
    residuals = predictions.selectExpr(
        "guid", f"{TARGET} - {PREDICTION_COLUMN} AS residual"
    )
    per_device = aggregate(
        residuals,
        ["guid"],
        days="count(*)",
        total="sum(residual)",
        squares="sum(residual * residual)",
    )
    unpivoted_df = devices.unpivot_attributes(
        per_device.join(devices.clean_records(sysinfo), "guid"),
        ["days", "total", "squares"],
    )
    return aggregate(
        unpivoted_df,
        ["attribute", "level_name"],
        n_days="sum(days)",
        n_devices="count(*)",
        bias="sum(total) / sum(days)",
        mse="sum(squares) / sum(days)",
    )
