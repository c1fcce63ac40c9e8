"""Solvers for regression coefficients from covariances. System size depends on the feature count, not the row count."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Eigenvalues below this fraction of the largest are treated as zero, i.e. as exact collinearity.
RANK_TOLERANCE = 1e-10

_LASSO_TOLERANCE = 1e-11
_LASSO_SWEEPS = 1_000
_GRADIENT_STEPS = 2_000


class ConvergenceError(ArithmeticError):
    """Raised when an iterative solver fails to converge."""


def minimum_norm(covariance: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution, so collinear features share weight instead of cancelling."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    return eigenvectors[:, is_nonzero] @ (
        eigenvectors[:, is_nonzero].T @ target / eigenvalues[is_nonzero]
    )


def ridge(
    covariance: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve least squares with a positive L2 penalty per coefficient."""
    return np.linalg.solve(covariance + np.diag(penalties), target)


def lasso(covariance: np.ndarray, target: np.ndarray, alpha: float) -> np.ndarray:
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the coefficients.

    Coordinate descent selects the active set. It converges slowly on collinear features, so the active coefficients
    are solved for exactly after each sweep.
    """
    weights = np.zeros(len(target))
    tolerance = _LASSO_TOLERANCE * max(1.0, np.abs(target).max(initial=0))
    for _ in range(_LASSO_SWEEPS):
        neg_gradient = target - covariance @ weights
        kkt_violation = np.where(
            weights == 0,
            np.abs(neg_gradient) - alpha,
            np.abs(neg_gradient - alpha * np.sign(weights)),
        )
        if kkt_violation.max(initial=0) <= tolerance:
            return weights
        for feature in np.argsort(-kkt_violation):
            variance = covariance[feature, feature]
            partial_residual_cov = (
                target[feature]
                - covariance[feature] @ weights
                + variance * weights[feature]
            )
            weights[feature] = (
                partial_residual_cov - np.clip(partial_residual_cov, -alpha, alpha)
            ) / variance
        _solve_active_set(weights, covariance, target, alpha)
    raise ConvergenceError(
        f"the lasso is {kkt_violation.max():g} from its optimality conditions after {_LASSO_SWEEPS} sweeps"
    )


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a positive definite system by Jacobi-preconditioned conjugate gradients.

    Needs only the matrix-vector product and the diagonal. Returns the solution and the residual.
    """
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    for _ in range(_GRADIENT_STEPS):
        if np.linalg.norm(residual) <= tolerance:
            return solution, residual
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    raise ConvergenceError(
        f"a residual of {np.linalg.norm(residual):g} is left after {_GRADIENT_STEPS} steps"
    )


def _solve_active_set(
    weights: np.ndarray, covariance: np.ndarray, target: np.ndarray, alpha: float
) -> None:
    """Optimise the non-zero weights in place with their signs fixed. Weights that reach 0 leave the active set."""
    while (active := np.flatnonzero(weights)).size:
        active_cov = covariance[np.ix_(active, active)]
        active_weights = weights[active]
        step = ridge(
            active_cov,
            target[active]
            - active_cov @ active_weights
            - alpha * np.sign(active_weights),
            1e-12 * np.diag(active_cov),
        )
        zero_crossings = np.flatnonzero(active_weights * (active_weights + step) < 0)
        if not zero_crossings.size:
            weights[active] += step
            return
        step_sizes = -active_weights[zero_crossings] / step[zero_crossings]
        weights[active] += step_sizes.min() * step
        weights[active[zero_crossings[step_sizes.argmin()]]] = 0.0
