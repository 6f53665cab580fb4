"""Linear regression with Huber loss, which is robust to outlier tips.

MLlib's Huber regression estimates its threshold from the data. This implementation uses a fixed
threshold in dollars, so that fits on different months are comparable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tipsmith.errors import NotConvergedError
from tipsmith.functions.numbers import is_finite
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.layout import CORE_FEATURES, TIPS
from tipsmith.models.core_model import Coefficients
from tipsmith.models.least_squares import INTERCEPT, least_squares
from tipsmith.operators.moments import moments, product_matrix, product_sums

HUBER_THRESHOLD = 2.0
TOLERANCE = 1e-6
MAX_PASSES = 200

_MIN_DAMPING = 1e-4


@dataclass(frozen=True)
class _LossState:
    """The loss, negative gradient, and inlier and outlier curvature matrices at given weights."""

    weights: np.ndarray
    loss: float
    downhill: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the weight update for the given damping.

        Damping 0 gives the Newton step. Damping 1 gives the iteratively reweighted least squares
        (IRLS) step, which never increases the loss.
        """
        hessian = self.inliers + damping * self.outliers
        return np.linalg.lstsq(hessian, self.downhill, rcond=1e-13)[0]


def huber_regression(
    trips: DataFrame,
    features: Sequence[str] = CORE_FEATURES,
    threshold: float = HUBER_THRESHOLD,
) -> Coefficients:
    """Minimize the Huber loss, which is quadratic up to ``threshold`` and linear beyond it.

    Starts from the least-squares solution and takes damped Newton steps, usually about five. Each
    step requires one scan of the features and one small aggregation.
    """
    stats = moments(trips, [*features, TIPS])
    if stats is None:
        return Coefficients({}, 0)
    mean = stats.mean[:-1]
    std = np.sqrt(np.diag(stats.scatter)[:-1] / stats.count)
    inverse_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)
    standardized_df = trips.filter(is_finite(*features, TIPS)).selectExpr(
        TIPS,
        *(
            f"({quoted(name)} - {literal(mean[i])}) * {literal(inverse_std[i])} AS x{i}"
            for i, name in enumerate(features)
        ),
    )
    initial_weights = least_squares(stats, TIPS, features)
    slopes = np.array([initial_weights[name] for name in features])
    state = _evaluate_loss(
        standardized_df, np.array([stats.mean[-1], *slopes * std]), threshold
    )

    damping = 0.01
    for _ in range(MAX_PASSES):
        expected_decrease = state.downhill @ state.step(_MIN_DAMPING) / 2
        if expected_decrease <= TOLERANCE * state.loss + 1e-20 * stats.count:
            slopes = state.weights[1:] * inverse_std
            intercept = float(state.weights[0] - slopes @ mean)
            return Coefficients(
                {INTERCEPT: intercept, **dict(zip(features, slopes))}, stats.count
            )
        candidate = _evaluate_loss(
            standardized_df, state.weights + state.step(damping), threshold
        )
        if candidate.loss < state.loss:
            state = candidate
            damping = max(damping / 4, _MIN_DAMPING)
        else:
            damping = min(damping * 10, 1.0)
    raise NotConvergedError(
        f"The robust fit did not settle within {MAX_PASSES} passes."
    )


def _evaluate_loss(
    standardized_df: DataFrame, weights: np.ndarray, threshold: float
) -> _LossState:
    inputs = ["1D", *standardized_df.columns[1:]]
    delta = literal(float(threshold))
    prediction_expr = " + ".join(
        f"{literal(weight)} * {x}" for weight, x in zip(weights, inputs)
    )
    sums = (
        standardized_df.withColumn("r", expr(f"{TIPS} - ({prediction_expr})"))
        .withColumn("w", expr(f"{delta} / greatest(abs(r), {delta})"))
        .groupBy(expr("w = 1"))
        .agg(
            expr(f"sum(if(w = 1, r * r / 2, {delta} * (abs(r) - {delta} / 2)))"),
            expr(f"array({', '.join(f'sum(w * r * {x})' for x in inputs)})"),
            product_sums(inputs, weight="w"),
        )
        .collect()
    )
    curvature = dict.fromkeys([True, False], np.zeros((len(inputs), len(inputs))))
    for is_inlier, _, _, products in sums:
        curvature[is_inlier] = product_matrix(products, len(inputs))
    loss = sum(row[1] for row in sums)
    neg_gradient = np.sum([row[2] for row in sums], axis=0)
    return _LossState(weights, loss, neg_gradient, curvature[True], curvature[False])
