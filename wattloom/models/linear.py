"""Linear models: fitted from moments, scored from moments, and applied to rows as one native expression.

Moments given to this module hold the model's features in order, followed by the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.functions.names import find_columns
from wattloom.models import solvers
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import aggregate
from wattloom.operators.moments import Moments

PREDICTION_COLUMN = "predicted_power"

# A mean squared error this small is floating-point error.
_PERFECT_FIT_TOLERANCE = 1e-18


@dataclass(frozen=True)
class RegressionScore:
    """How well a model does on some rows. ``bias`` is the mean of actual minus predicted. No rows give no numbers."""

    n_rows: int = 0
    mse: float | None = None
    r2: float | None = None
    bias: float | None = None


@dataclass
class LinearModel(Fitted):
    """Coefficients by feature name, and an intercept. Features are matched by name; a missing one is an error."""

    coefficients: dict[str, float]
    intercept: float

    @property
    def weights(self) -> np.ndarray:
        return np.array(list(self.coefficients.values()), dtype=float)

    def effect(
        self, columns: Sequence[str], features: Sequence[str] | None = None
    ) -> str:
        """An expression over a table's columns for the sum of coefficient times value, of all or some features."""
        features = list(self.coefficients if features is None else features)
        pairs = zip(
            find_columns(features, columns),
            (self.coefficients[feature] for feature in features),
        )
        return sql.total(
            [
                f"{sql.quote(column)} * {sql.number(weight)}"
                for column, weight in pairs
                if weight
            ]
        )

    def score(self, moments: Moments | None) -> RegressionScore:
        """The error on the rows behind the moments. For a constant target, R² is 1 if the fit is perfect, else 0."""
        if moments is None:
            return RegressionScore()
        residual = np.append(-self.weights, 1.0)
        bias = float(residual @ moments.mean - self.intercept)
        mse = max(float(residual @ moments.covariance @ residual), 0.0) + bias**2
        r2 = (
            1 - mse / moments.covariance[-1, -1]
            if moments.varies[-1]
            else mse <= _PERFECT_FIT_TOLERANCE
        )
        return RegressionScore(moments.n_rows, mse, float(r2), bias)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.selectExpr(
            "*",
            f"{sql.number(self.intercept)} + {self.effect(dataset.columns)} AS {PREDICTION_COLUMN}",
        )


def fit_with_solver(
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray],
    moments: Moments,
    features: Sequence[str],
) -> LinearModel:
    """Fit with a solver of ``(feature covariance, covariance with the target)``. Constant features get exactly 0."""
    covariance = moments.covariance
    varying = np.flatnonzero((moments.varies & (np.diag(covariance) > 0))[:-1])
    weights = np.zeros(len(features))
    weights[varying] = solve(
        covariance[np.ix_(varying, varying)], covariance[varying, -1]
    )
    return LinearModel(
        dict(zip(features, weights.tolist())),
        float(moments.mean[-1] - moments.mean[:-1] @ weights),
    )


def fit_least_squares(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Least squares with an intercept and, as full indicator blocks are collinear, the smallest coefficient norm."""
    return fit_with_solver(solvers.minimum_norm, moments, features)


def fit_lasso(
    moments: Moments, features: Sequence[str], alpha: float = 1.0
) -> LinearModel:
    """The lasso on the features as they are, not rescaled. The intercept is not penalised."""
    return fit_with_solver(partial(solvers.lasso, alpha=alpha), moments, features)


def lasso_objective(model: LinearModel, moments: Moments, alpha: float) -> float:
    """What the lasso minimises: half the mean squared error plus ``alpha`` times the absolute coefficients."""
    return model.score(moments).mse / 2 + alpha * float(np.abs(model.weights).sum())


def regression_metrics(
    scored: DataFrame, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """``n_rows``, ``mse``, ``r2``, ``bias`` and ``mae`` of any model's predictions, in one aggregation."""
    actual = sql.quote(target)
    residual = f"({actual} - {PREDICTION_COLUMN})"
    mse = f"avg({residual} * {residual})"
    r2 = f"IF(max({actual}) > min({actual}), 1 - try_divide({mse}, var_pop({actual})), double({mse} <= {_PERFECT_FIT_TOLERANCE}))"
    bias = f"avg({residual})"
    mae = f"avg(abs({residual}))"
    return aggregate(scored, by, n_rows="count(*)", mse=mse, r2=r2, bias=bias, mae=mae)
