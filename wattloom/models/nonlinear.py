"""Nonlinear power model: ridge regression on a basis expansion of the top features, including interactions.

Watts per unit of load vary by processor and saturate under full load. The basis has terms for both effects. Fitting
takes two passes over the data, whereas a tree ensemble needs one pass per level of every tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.functions.names import find_columns
from wattloom.models import solvers
from wattloom.models.linear import PREDICTION_COLUMN, LinearModel, fit_with_solver
from wattloom.models.training import Experiment
from wattloom.operators.fitted import Fitted
from wattloom.operators.moments import (
    Moments,
    compute_grouped_moments,
    leave_one_out,
    pool_moments,
)

NUM_TOP_FEATURES = 16

# Knot positions for the nonlinear terms, in standard deviations from the feature's mean.
_KNOTS = (-2, -1, 0, 1, 2)
_PENALTIES = (1.0, 0.3, 0.1, 0.03, 0.01, 0.001, 0.0001)
_NUM_FOLDS = 4


@dataclass(frozen=True)
class SelectedFeature:
    """A feature selected for interaction terms and, unless it is binary, for nonlinear terms."""

    name: str
    mean: float
    deviation: float
    curved: bool


@dataclass(frozen=True)
class BasisExpansion:
    """A basis of all original features, plus tanh step functions and pairwise interactions of the top features.

    The added terms are bounded, so they cannot amplify an outlier into an extreme prediction.
    """

    features: list[str]
    strong: list[SelectedFeature]

    def expand(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame with helper columns added, and one SQL expression per basis term."""
        columns = dict(
            zip(self.features, map(sql.quote, find_columns(self.features, df.columns)))
        )
        helper_exprs, step_terms = {}, []
        for index, feature in enumerate(self.strong):
            z_score = f"({columns[feature.name]} - {sql.number(feature.mean)}) / {sql.number(feature.deviation)}"
            helper_exprs[f"_squashed{index}"] = (
                f"tanh({z_score} / 3D) AS _squashed{index}"
            )
            step_terms += [
                f"tanh(2D * ({z_score} - {sql.number(knot)}))"
                for knot in _KNOTS
                if feature.curved
            ]
        interaction_terms = [
            f"{left} * {right}" for left, right in combinations(helper_exprs, 2)
        ]
        return df.selectExpr("*", *helper_exprs.values()), [
            *columns.values(),
            *step_terms,
            *interaction_terms,
        ]


@dataclass
class NonlinearModel(Fitted):
    """A fitted model with one weight per basis term and an intercept."""

    basis: BasisExpansion
    weights: list[float]
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expanded_df, terms = self.basis.expand(dataset)
        weighted_sum = sql.total(
            [
                f"{term} * {sql.number(weight)}"
                for term, weight in zip(terms, self.weights)
                if weight
            ]
        )
        scored_df = expanded_df.selectExpr(
            "*", f"{sql.number(self.intercept)} + {weighted_sum} AS {PREDICTION_COLUMN}"
        )
        return scored_df.drop(*expanded_df.columns[len(dataset.columns) :])


def fit_nonlinear(
    experiment: Experiment, num_top_features: int = NUM_TOP_FEATURES
) -> NonlinearModel:
    """Fit on the training set only. One pass selects the basis; a second fits it and cross-validates the penalty."""
    basis = BasisExpansion(
        experiment.features,
        _select_top_features(
            experiment.moments()[0], experiment.features, num_top_features
        ),
    )
    expanded_df, terms = basis.expand(experiment.training_rows)
    fold_moments = compute_grouped_moments(
        expanded_df,
        [*terms, experiment.values[-1]],
        [f"pmod({experiment.row_hash}, {_NUM_FOLDS})"],
    )
    splits = list(leave_one_out(fold_moments))

    def fit_ridge(moments: Moments, penalty: float) -> LinearModel:
        return fit_with_solver(
            lambda cov_xx, cov_xy: solvers.ridge(
                cov_xx, cov_xy, penalty * np.diag(cov_xx)
            ),
            moments,
            terms,
        )

    def compute_validation_error(penalty: float) -> float:
        return sum(
            validation.n_rows * fit_ridge(training, penalty).score(validation).mse
            for _, training, validation in splits
        )

    linear_model = fit_ridge(
        pool_moments(fold_moments.values()),
        min(_PENALTIES, key=compute_validation_error),
    )
    return NonlinearModel(basis, linear_model.weights.tolist(), linear_model.intercept)


def _select_top_features(
    moments: Moments, features: Sequence[str], num_features: int
) -> list[SelectedFeature]:
    """Select the features with the largest absolute standardised coefficients in a lightly penalised ridge fit."""
    nonconstant = np.flatnonzero(moments.varies[:-1])
    correlation = np.nan_to_num(moments.correlation)
    variance = np.diag(moments.covariance)
    coefficients = solvers.ridge(
        correlation[np.ix_(nonconstant, nonconstant)],
        correlation[nonconstant, -1],
        np.full(len(nonconstant), 0.1),
    )
    # The variance reaches this upper bound only if every value equals the minimum or the maximum.
    is_binary = np.isclose(
        variance, (moments.high - moments.mean) * (moments.mean - moments.low), atol=0
    )
    return [
        SelectedFeature(
            features[index],
            float(moments.mean[index]),
            float(np.sqrt(variance[index])),
            not is_binary[index],
        )
        for index in nonconstant[np.argsort(-np.abs(coefficients))[:num_features]]
    ]
