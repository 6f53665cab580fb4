"""Linear regression fits and error metrics, computed from moments aggregated by Spark."""

import math
from collections.abc import Sequence

import numpy as np

from tipsmith.operators.moments import EPSILON, Moments, Term, scaling_factors

INTERCEPT = "intercept"

# The intercept and each term's weight in original (unstandardized) units.
Weights = dict[Term, float]

# A sum of squared errors this small, relative to the label's scatter, is floating-point noise.
_EXACT_FIT_TOLERANCE = 1e-22


def least_squares(
    moments: Moments, label: str, features: Sequence[Term], penalty: float = 0.0
) -> Weights:
    """Minimize the mean squared error plus ``penalty`` times the squared standardized weights.

    If features are collinear, as a full one-hot block always is with the intercept, this returns
    the minimum-norm solution in standardized units. A category unseen in training contributes
    nothing and is therefore predicted like an average category. Constant features get weight 0.
    """
    return ridge_path(moments, label, features, [penalty])[0]


def ridge_path(
    moments: Moments, label: str, features: Sequence[Term], penalties: Sequence[float]
) -> list[Weights]:
    """Compute ``least_squares`` for each penalty, reusing a single SVD."""
    stats = moments.of([*features, label])
    left_vectors, singular_values, right_vectors = _standardized_svd(stats.of(features))
    projected_label = left_vectors.T @ stats.root[:, -1]

    def solve(penalty: float) -> Weights:
        slopes = right_vectors @ (
            projected_label * singular_values / (singular_values**2 + penalty)
        )
        intercept = stats.mean[-1] - slopes @ stats.mean[:-1]
        return {INTERCEPT: float(intercept), **dict(zip(features, slopes.tolist()))}

    return list(map(solve, penalties))


def rmse(moments: Moments, label: str, weights: Weights) -> float:
    """Return the root mean squared error of ``weights`` on the rows summarized by ``moments``."""
    features = [term for term in weights if term != INTERCEPT]
    stats = moments.of([*features, label])
    residual_coefs = np.array([*(-weights[term] for term in features), 1.0])
    bias = residual_coefs @ stats.mean - weights[INTERCEPT]
    sse = np.sum((stats.root @ residual_coefs) ** 2) + stats.count * bias**2
    noise_floor = _EXACT_FIT_TOLERANCE * np.sum(stats.root[:, -1] ** 2)
    return math.sqrt(sse / stats.count) if sse > noise_floor else 0.0


def r_squared(moments: Moments, label: str, weights: Weights) -> float | None:
    """Return the coefficient of determination, or None if the label has zero variance."""
    variance = moments.of([label]).scatter[0, 0] / moments.count
    return 1 - rmse(moments, label, weights) ** 2 / variance if variance else None


def standard_errors(
    moments: Moments, label: str, weights: Weights
) -> dict[Term, float | None]:
    """Return the classical OLS standard error of each weight.

    All are None if the fit is rank-deficient or has no residual degrees of freedom.
    """
    features = [term for term in weights if term != INTERCEPT]
    stats = moments.of(features)
    _, singular_values, right_vectors = _standardized_svd(stats)
    dof = stats.count - len(weights)
    if len(singular_values) < len(features) or dof <= 0:
        return dict.fromkeys(weights)
    variance = rmse(moments, label, weights) ** 2 * stats.count / dof
    inverse_root = right_vectors / singular_values
    intercept_factor = 1 / stats.count + np.sum((stats.mean @ inverse_root) ** 2)
    factors = [intercept_factor, *np.sum(inverse_root**2, axis=1)]
    return {
        t: math.sqrt(variance * factor)
        for t, factor in zip([INTERCEPT, *features], factors)
    }


def _standardized_svd(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the SVD of the standardized ``moments.root``, with right vectors in original units.

    A component is dropped as collinear only if its singular value is within the rounding error
    expected for this number of terms.
    """
    factors = scaling_factors(np.linalg.norm(moments.root, axis=0))
    u, singular_values, vt = np.linalg.svd(moments.root * factors, full_matrices=False)
    mask = singular_values > 16 * EPSILON * max(
        len(factors), 16
    ) ** 2 * singular_values.max(initial=0)
    return u[:, mask], singular_values[mask], vt[mask].T * factors[:, None]
