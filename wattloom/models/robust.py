"""Linear power model fitted with the Huber loss, for robustness to sensor spikes and zero-filled targets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from wattloom.models import solvers
from wattloom.models.linear import LinearModel, fit_least_squares, regression_metrics
from wattloom.models.training import Experiment
from wattloom.operators.moments import Moments, compute_grouped_moments, pool_moments

THRESHOLD_WATTS = 5.0

# Scale factors for the outliers' contribution to the Hessian. 1 gives iteratively reweighted least squares, which
# always descends; near 0 gives Newton's method, which converges in a few steps. All are evaluated in one pass.
_DAMPING_FACTORS = (1.0, 0.1, 0.001)
_TOLERANCE = 1e-9
_MAX_PASSES = 100


@dataclass(frozen=True)
class RobustFit:
    """A fitted model with its mean Huber loss on the training set and its mean absolute error on the test set."""

    model: LinearModel
    n_train: int
    objective: float
    test_mae: float | None


def fit_huber(experiment: Experiment, threshold: float = THRESHOLD_WATTS) -> RobustFit:
    """Minimise the mean Huber loss, which is quadratic for residuals up to ``threshold`` watts and linear beyond."""
    unweighted_moments = experiment.moments()[0]
    best = _select_best_model(
        experiment,
        [fit_least_squares(unweighted_moments, experiment.features)],
        threshold,
    )
    for _ in range(_MAX_PASSES):
        candidate_models, expected_decreases = zip(
            *(best.step(damping) for damping in _DAMPING_FACTORS)
        )
        # Cap the tolerance: spikes can inflate the objective arbitrarily, which would otherwise stop the fit early.
        if max(expected_decreases) <= _TOLERANCE * min(best.objective, threshold**2):
            break
        candidate = _select_best_model(experiment, candidate_models, threshold)
        if candidate.objective >= best.objective:
            break
        best = candidate
    else:
        raise solvers.ConvergenceError(
            f"the robust fit was still improving after {_MAX_PASSES} passes"
        )
    test_mae = (
        regression_metrics(
            best.model.transform(experiment.test_rows), experiment.target
        )
        .first()
        .mae
    )
    return RobustFit(best.model, unweighted_moments.n_rows, best.objective, test_mae)


@dataclass(frozen=True)
class _EvaluatedModel:
    """A model with the moments of its inliers (``near``) and outliers (``far``).

    Outliers are rows whose absolute residual exceeds the threshold. They are weighted by ``threshold / abs(residual)``.
    """

    model: LinearModel
    threshold: float
    near: Moments | None
    far: Moments | None

    @property
    def objective(self) -> float:
        """The mean Huber loss. An outlier's weighted squared residual equals ``threshold * abs(residual)``."""
        loss = 0.0
        if self.near:
            loss += self.near.weight * self.model.score(self.near).mse / 2
        if self.far:
            loss += (
                self.far.weight * self.model.score(self.far).mse
                - self.far.n_rows * self.threshold**2 / 2
            )
        return loss / self._pooled(1.0).n_rows

    def step(self, damping: float) -> tuple[LinearModel, float]:
        """Return the model after one damped Newton step, and the expected decrease in the objective."""
        moments = self._pooled(1.0)
        hessian_moments = self._pooled(damping)

        # Negative gradient of the loss. Centring the features on the Hessian-weighted mean decouples the intercept.
        neg_intercept_gradient = moments.weight * self.model.score(moments).bias
        residual_scatter = moments.scatter @ np.append(-self.model.weights, 1.0)
        neg_gradient = (
            residual_scatter
            + neg_intercept_gradient * (moments.mean - hessian_moments.mean)
        )[:-1]

        nonconstant = np.flatnonzero(moments.varies[:-1])
        weight_step = np.zeros(len(neg_gradient))
        weight_step[nonconstant] = solvers.minimum_norm(
            hessian_moments.scatter[np.ix_(nonconstant, nonconstant)],
            neg_gradient[nonconstant],
        )
        intercept_step = neg_intercept_gradient / hessian_moments.weight

        coefficients = dict(
            zip(self.model.coefficients, (self.model.weights + weight_step).tolist())
        )
        intercept = (
            self.model.intercept
            + intercept_step
            - hessian_moments.mean[:-1] @ weight_step
        )
        expected_decrease = (
            neg_gradient @ weight_step + neg_intercept_gradient * intercept_step
        ) / (2 * moments.n_rows)
        return LinearModel(coefficients, float(intercept)), float(expected_decrease)

    def _pooled(self, outlier_scale: float) -> Moments:
        outlier_moments = self.far.reweighted(outlier_scale) if self.far else None
        return pool_moments(
            moments for moments in (self.near, outlier_moments) if moments
        )


def _select_best_model(
    experiment: Experiment, models: Sequence[LinearModel], threshold: float
) -> _EvaluatedModel:
    """Evaluate all models in one pass over the training set and return the one with the lowest loss."""
    model_params = [(model.weights, model.intercept) for model in models]

    def assign_groups_and_weights(
        values: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for index, (weights, intercept) in enumerate(model_params):
            abs_residuals = np.abs(values[:, -1] - values[:, :-1] @ weights - intercept)
            yield 2 * index + (abs_residuals > threshold), threshold / np.maximum(
                abs_residuals, threshold
            )

    group_moments = compute_grouped_moments(
        experiment.training_rows, experiment.values, weigh=assign_groups_and_weights
    )
    evaluated_models = [
        _EvaluatedModel(
            model,
            threshold,
            group_moments.get((2 * index,)),
            group_moments.get((2 * index + 1,)),
        )
        for index, model in enumerate(models)
    ]
    return min(evaluated_models, key=lambda candidate: candidate.objective)
