"""Bootstrap resampling in a single scan, regardless of the number of resamples.

Spark bins rows with similar values into grid cells and aggregates each cell's moments. Each
resample draws multinomial cell counts, as sampling rows with replacement would, and adds Gaussian
noise for the small within-cell variance. Outliers fall in separate cells, which preserves skewness
and heavy tails. No per-row random numbers are used, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tipsmith.operators.moments import Moments, group_moments, scaling_factors

RESAMPLES, SEED, LEVEL = 1000, 42, 0.95

# Exclusive upper bound on the absolute cell index of any finite double.
_MAX_CELL_INDEX = 2840
MAX_CELLS = (2 * _MAX_CELL_INDEX + 1) ** 2


def assign_cell(x_col: str, y_col: str) -> Column:
    """Return the grid cell ID for a row's values in two columns.

    The grid is logarithmic: cells are about 0.25 wide near 0 and keep widening with magnitude, so
    values of very different magnitudes never share a cell.
    """

    def build_index_sql(name: str) -> str:
        return f"int(sign({name}) * rint(ln(1 + abs({name})) * 4))"

    return expr(
        f"{build_index_sql(x_col)} * {2 * _MAX_CELL_INDEX + 1} + {build_index_sql(y_col)}"
    )


def cell_moments(df: DataFrame, names: Sequence[str], cell: Column) -> list[Moments]:
    """Return the moments of each non-empty cell, ordered by cell ID."""
    moments_by_cell = group_moments(df, names, cell, MAX_CELLS, for_fitting=False)
    return [moments_by_cell[cell_id] for cell_id in sorted(moments_by_cell)]


def resample_means(
    cells: Sequence[Moments], n_resamples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean of sampled cell means and the noise to add, per resample and term."""
    counts = np.array([cell.count for cell in cells])
    n = int(counts.sum())
    n_terms = len(cells[0].terms)
    rng = np.random.default_rng(seed)
    cell_covariances = np.array([cell.scatter.ravel() / cell.count for cell in cells])
    cell_stats = np.hstack([[cell.mean for cell in cells], cell_covariances])
    totals = np.array(
        [rng.multinomial(n, counts / n) @ cell_stats for _ in range(n_resamples)]
    )

    # Standardize first so that a high-variance term does not cause precision loss in the others.
    covariances = totals[:, n_terms:].reshape(n_resamples, n_terms, n_terms)
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    factors = scaling_factors(stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances * factors[:, :, None] * factors[:, None, :]
    )
    corr_sqrt = (
        eigenvectors
        * np.sqrt(eigenvalues.clip(0))[:, None, :]
        @ eigenvectors.transpose(0, 2, 1)
    )
    noise = (
        stddevs * (corr_sqrt @ rng.standard_normal((n_resamples, n_terms, 1)))[:, :, 0]
    )
    return totals[:, :n_terms] / n, noise / n


def compute_resample_variance(
    means: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variance of x and a non-constant mask. The first two terms must be x and x**2."""
    variance, noiseless_variance = (
        moments[:, 1] - moments[:, 0] ** 2 for moments in (means + noise, means)
    )
    return variance, (noiseless_variance > 1e-12 * means[:, 1]) & (variance > 0)


def interval(estimates: np.ndarray, level: float) -> np.ndarray:
    """Return the percentile confidence interval at ``level``, computed along the first axis."""
    return np.quantile(estimates, [(1 - level) / 2, (1 + level) / 2], axis=0)
