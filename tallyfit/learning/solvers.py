"""Exact solvers that fit a :class:`~tallyfit.learning.model.Regression` from moments."""

from collections.abc import Sequence

import numpy as np

from tallyfit.errors import ConvergenceError, DivergenceError
from tallyfit.learning.model import Regression
from tallyfit.learning.moments import Moments

MAX_SIGN_SEARCHES = 1000

# An iterative fit has converged when :func:`max_kkt_violation` is within this tolerance.
GRADIENT_TOLERANCE = 1e-6

# A tiny L2 penalty ensures a unique minimum, even for a pure L1 fit with collinear terms.
MIN_L2_RATIO = 1e-10


def solve_weights(
    moments: Moments, regression: Regression, multiplicities: Sequence[int]
) -> np.ndarray:
    """Solve for each term's weight on its original scale; 0 if the term or label is constant."""
    covariance = moments.covariance()
    sd = moments.sd()
    if not np.isfinite(covariance).all():
        raise DivergenceError("the values are too large for their squares to be finite")
    weights = np.zeros(len(sd) - 1)
    nonconstant = np.flatnonzero(sd[1:] > 0)
    if sd[0] == 0 or not len(nonconstant):
        return weights

    sqrt_multiplicities = np.sqrt(multiplicities)[nonconstant]
    scale = sd[nonconstant + 1] / sqrt_multiplicities
    hessian = covariance[np.ix_(nonconstant + 1, nonconstant + 1)] / np.outer(
        scale, scale
    )
    label_cov = covariance[0, nonconstant + 1] / scale
    l1 = regression.penalty * regression.l1_ratio * sqrt_multiplicities
    l2 = regression.penalty * max(1 - regression.l1_ratio, MIN_L2_RATIO) / sd[0]

    solution = _solve_ridge(hessian, label_cov, l2, np.zeros(len(nonconstant)))
    if l1.any():
        solution = _feature_sign_search(hessian, label_cov, l2, l1, solution)
    weights[nonconstant] = solution / scale
    return weights


def compute_penalty(
    sd: np.ndarray,
    weights: Sequence[float],
    regression: Regression,
    multiplicities: Sequence[int],
) -> float:
    """Compute the elastic net penalty, given the standard deviations of the label and terms."""
    if sd[0] == 0:
        return 0.0
    scaled = np.abs(weights) * sd[1:]
    l2_term = np.sum(scaled**2 / multiplicities) / (2 * sd[0])
    elastic_net_term = (
        regression.l1_ratio * scaled.sum() + (1 - regression.l1_ratio) * l2_term
    )
    return float(regression.penalty * elastic_net_term)


def max_kkt_violation(
    gradient: np.ndarray,
    sd: np.ndarray,
    weights: Sequence[float],
    regression: Regression,
    multiplicities: Sequence[int],
) -> float:
    """Return the largest per-term KKT violation, which is 0 if and only if the fit is optimal.

    ``gradient`` is the covariance of the residual with each term. The violation is measured with
    the label and terms standardised.
    """
    nonconstant = sd[1:] > 0
    if sd[0] == 0:
        return 0.0
    scaled = (np.array(weights) * sd[1:] / multiplicities)[nonconstant]
    l1 = regression.penalty * regression.l1_ratio
    smooth_grad = (
        gradient[nonconstant] / sd[1:][nonconstant]
        + (regression.penalty - l1) / sd[0] * scaled
    )
    violations = np.where(
        scaled == 0,
        np.abs(smooth_grad) - l1,
        np.abs(smooth_grad + l1 * np.sign(scaled)),
    )
    return float(violations.max(initial=0) / sd[0])


def _solve_ridge(
    hessian: np.ndarray, label_cov: np.ndarray, l2: float, l1_grad: np.ndarray
) -> np.ndarray:
    """Solve ``(hessian + l2 * I) b = label_cov - l1_grad``.

    With collinear terms, the null-space components of ``label_cov`` can be pure rounding error,
    which a tiny penalty would amplify. Such components are set to 0.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    tolerance = eigenvalues[-1] * len(eigenvalues) * np.finfo(float).eps
    in_null_space = eigenvalues <= tolerance
    projection = eigenvectors.T @ label_cov
    solution_norm = np.linalg.norm(
        projection[~in_null_space] / (eigenvalues[~in_null_space] + l2)
    )
    is_noise = in_null_space & (np.abs(projection) <= tolerance * solution_norm)

    rhs = np.where(is_noise, 0, projection) - eigenvectors.T @ l1_grad
    diagonal = np.where(is_noise, 0, np.abs(eigenvalues)) + l2
    return eigenvectors @ np.divide(
        rhs, diagonal, out=np.zeros_like(rhs), where=diagonal > 0
    )


def _feature_sign_search(
    hessian: np.ndarray,
    label_cov: np.ndarray,
    l2: float,
    l1: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Solve the elastic net problem by feature-sign search (Lee, Battle, Raina and Ng, 2006).

    Fixing the signs of the weights reduces the problem to a linear system. A coordinate descent
    sweep proposes the signs. Each step lowers the objective, so a repeated sign pattern is optimal.
    """
    solution, seen_signs = start.copy(), set()
    for _ in range(MAX_SIGN_SEARCHES):
        for j, row in enumerate(hessian):
            residual_cov = label_cov[j] - row @ solution + row[j] * solution[j]
            solution[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1[j], 0)
                / (row[j] + l2)
            )
        while (active := np.flatnonzero(solution)).size:
            current = solution[active]
            submatrix = hessian[np.ix_(active, active)]
            target = _solve_ridge(
                submatrix, label_cov[active], l2, l1[active] * np.sign(current)
            )
            sign_flips = np.flatnonzero(target * current < 0)
            if not sign_flips.size:
                solution[active] = target
                break
            # Step to the first zero crossing and drop that weight from the active set.
            step_sizes = current[sign_flips] / (
                current[sign_flips] - target[sign_flips]
            )
            solution[active] = current + step_sizes.min() * (target - current)
            solution[active[sign_flips[step_sizes.argmin()]]] = 0
        signs = tuple(np.sign(solution))
        if signs in seen_signs:
            return solution
        seen_signs.add(signs)
    raise ConvergenceError(
        f"the weights' signs still change after {MAX_SIGN_SEARCHES} searches"
    )
