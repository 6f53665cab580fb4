"""Sufficient statistics for least squares and correlation: counts, means and co-moments.

Spark aggregates the moments per group. Their size depends only on the number of columns, and the
moments of several groups can be merged into those of their union. Cross-validation folds,
regularization penalties, feature subsets and expanding monthly windows therefore need no rescan.

Sums of products lose precision when a mean is large or one outlier dominates several columns. If
the first scan detects this, a second scan avoids the loss by centering each group on its own mean
and projecting it onto its own principal axes before aggregating.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import batched, combinations, combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tipsmith.functions.numbers import finite_sql, is_finite, is_finite_sql
from tipsmith.functions.sql_text import quoted
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most, join_null_safe
from tipsmith.sources.inputs import create_local_df

# A numeric column name, or (column, value) for the one-hot indicator of a categorical value.
Term = str | tuple[str, int]

EPSILON = np.finfo(float).eps

_CORRELATION_BLOCK_SIZE = 6


@dataclass(frozen=True, eq=False)
class Moments:
    """Mergeable row count, means and co-moments of a set of terms.

    ``root`` is a square-root factor of the scatter matrix, with one column per term. It has the
    same cross-products as the centered rows and retains twice as many significant digits as the
    scatter matrix itself.
    """

    terms: tuple[Term, ...]
    count: int
    mean: np.ndarray
    root: np.ndarray

    @cached_property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: entry (i, j) is the sum of products of centered terms i and j."""
        return self.root.T @ self.root

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        root = np.vstack(
            [self.root, other.root, delta * np.sqrt(self.count * other.count / count)]
        )
        if len(root) > 3 * len(self.terms):
            root = np.linalg.qr(root, mode="r")
        return Moments(
            self.terms, count, self.mean + delta * (other.count / count), root
        )

    def of(self, terms: Sequence[Term]) -> "Moments":
        """Return the moments of a subset of the terms, in the given order."""
        index_by_term = {term: index for index, term in enumerate(self.terms)}
        indices = [index_by_term[term] for term in terms]
        return Moments(
            tuple(terms), self.count, self.mean[indices], self.root[:, indices]
        )

    def renamed(self, old: Term, new: Term) -> "Moments":
        return replace(
            self, terms=tuple(new if term == old else term for term in self.terms)
        )

    def to_json(self) -> dict:
        arrays = {"mean": self.mean.tolist(), "root": self.root.tolist()}
        return {"terms": list(self.terms), "count": self.count, **arrays}

    @classmethod
    def from_json(cls, data: Mapping) -> "Moments":
        terms = tuple(data["terms"])
        root = np.reshape(data["root"], (-1, len(terms)))
        return cls(terms, data["count"], np.array(data["mean"]), root)


@dataclass(frozen=True, eq=False)
class Axes:
    """An affine projection ``(x - origin) @ forward``; ``back`` recovers ``x - origin`` from it."""

    origin: np.ndarray
    forward: np.ndarray
    back: np.ndarray


@dataclass(frozen=True, eq=False)
class ProductSums:
    """A group's Gram matrix (sums of products) of ``(1, *terms)``, with numeric terms first.

    ``spans`` holds the min and max of each numeric term, which identify constant terms exactly.
    Rounding error gives a constant a tiny variance that a fit would otherwise treat as signal.
    """

    terms: tuple[Term, ...]
    products: np.ndarray
    spans: np.ndarray

    def is_precise(self, for_fitting: bool) -> bool:
        """Check that the variances are accurate and, for a fit, the matrix is well-conditioned."""
        non_constant = np.flatnonzero(self.spans[:, 0] < self.spans[:, 1])
        scatter = self._scatter()[np.ix_(non_constant, non_constant)]
        sum_squares = np.diag(self.products)[1 + non_constant]
        if not np.all(np.diag(scatter) > (1e-3 if for_fitting else 1e-7) * sum_squares):
            return False
        return not for_fitting or bool(np.all(_principal_axes(scatter)[0] > 1e-7))

    def axes(self) -> Axes:
        """Estimate the principal axes of the numeric terms from these sums."""
        n = len(self.spans)
        has_variance = self.spans[:, 0] < self.spans[:, 1]
        scatter = self._scatter()[:n, :n]
        noise_floor = 1e4 * EPSILON * np.diag(self.products)[1 : 1 + n]
        scale = np.sqrt(np.diag(scatter).clip(0) + noise_floor) * has_variance
        _, rotation = _principal_axes(scatter, scale)
        mean = self.products[0, 1 : 1 + n] / self.products[0, 0]
        return Axes(
            mean, scaling_factors(scale)[:, None] * rotation, rotation.T * scale
        )

    def moments(self, axes: Axes | None = None) -> Moments:
        """Convert the sums to moments, inverting the projection onto ``axes`` if one was used."""
        n = len(self.spans)
        constant = np.flatnonzero(self.spans[:, 0] == self.spans[:, 1])
        mean = self.products[0, 1:] / self.products[0, 0]
        scatter = self._scatter()
        scale = np.sqrt(np.diag(scatter).clip(0))
        if axes is None:
            scale[constant] = 0
        eigenvalues, eigenvectors = _principal_axes(scatter, scale)
        is_significant = (
            eigenvalues > 16 * len(eigenvalues) * EPSILON * eigenvalues.max()
        )
        root = (
            eigenvectors[:, is_significant] * np.sqrt(eigenvalues[is_significant])
        ).T * scale
        if axes is not None:
            mean[:n], root[:, :n] = (
                axes.origin + mean[:n] @ axes.back,
                root[:, :n] @ axes.back,
            )
        mean[constant] = self.spans[constant, 0]
        return Moments(self.terms, round(self.products[0, 0]), mean, root)

    def _scatter(self) -> np.ndarray:
        count = self.products[0, 0]
        sums = self.products[0, 1:]
        return self.products[1:, 1:] - np.outer(sums, sums / count)


def compute_stable_moments(
    scan: Callable[[Mapping[Hashable, Axes] | None], Mapping[Hashable, ProductSums]],
    for_fitting: bool = True,
) -> dict[Hashable, Moments]:
    """Compute per-group moments with ``scan``, rescanning along principal axes if imprecise."""
    first_pass = scan(None)
    if all(sums.is_precise(for_fitting) for sums in first_pass.values()):
        return {group: sums.moments() for group, sums in first_pass.items()}
    axes = {group: sums.axes() for group, sums in first_pass.items()}
    return {group: sums.moments(axes[group]) for group, sums in scan(axes).items()}


def pooled(groups: Iterable[Moments | None]) -> Moments | None:
    """Merge the moments of several groups. ``None`` represents an empty group or result."""
    non_empty = [group for group in groups if group is not None]
    return reduce(add, non_empty) if non_empty else None


def scaling_factors(scale: np.ndarray) -> np.ndarray:
    """Return the standardization factors ``1 / scale``, with 0 for constant terms."""
    return np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)


def product_sums(columns: Sequence[str], weight: str | None = None) -> Column:
    """Aggregate SQL expressions into the upper triangle of their Gram matrix, in row-major order.

    Plain sums stay in a single codegen loop and run several times faster than ``covar_pop``.
    """
    factor = f"{weight} * " if weight else ""
    pairs = combinations_with_replacement(columns, 2)
    return expr(f"array({', '.join(f'sum({factor}{a} * {b})' for a, b in pairs)})")


def symmetric_from_upper(upper: np.ndarray) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle."""
    return np.triu(upper) + np.triu(upper, 1).T


def product_matrix(sums: Sequence[float], size: int) -> np.ndarray:
    """Expand the output of ``product_sums`` into a full symmetric matrix."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums
    return symmetric_from_upper(upper)


def group_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Column | None = None,
    max_groups: int = MAX_MONTHS,
    for_fitting: bool = True,
) -> dict[Hashable, Moments]:
    """Compute moments for each value of ``by``, using the rows where all ``columns`` are finite.

    A group's moments are independent of the other groups and of row order.
    """
    group_key = lit(None).cast("int") if by is None else by
    xs = [f"x{i}" for i in range(len(columns))]
    finite_df = df.filter(is_finite(*columns)).select(
        group_key.alias("_group"),
        *(expr(f"double({quoted(c)}) AS {x}") for c, x in zip(columns, xs)),
    )
    min_max = expr(f"array({', '.join(f'array(min({x}), max({x}))' for x in xs)})")

    def scan(axes: Mapping[Hashable, Axes] | None) -> dict[Hashable, ProductSums]:
        input_df, cols = (
            (finite_df, xs) if axes is None else _project_onto_axes(finite_df, xs, axes)
        )
        sums_df = input_df.groupBy("_group").agg(product_sums(["1D", *cols]), min_max)
        return {
            key: ProductSums(
                tuple(columns), product_matrix(products, 1 + len(xs)), np.array(spans)
            )
            for key, products, spans in collect_at_most(
                sums_df, max_groups, "groups to summarize"
            )
        }

    return compute_stable_moments(scan, for_fitting)


def moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over the rows where all ``columns`` are finite; ``None`` if no row is."""
    return group_moments(df, columns).get(None)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    Each scan covers two blocks of six columns, so up to twelve columns fit in one scan.
    """
    blocks, results = list(batched(columns, _CORRELATION_BLOCK_SIZE)), {}
    for scan_cols in [a + b for a, b in combinations(blocks, 2)] or blocks:
        results |= _correlations(df, scan_cols)
    return create_local_df(
        df.sparkSession,
        ((*pair, *results[pair]) for pair in combinations(columns, 2)),
        "column_a string, column_b string, n_trips bigint, correlation double",
    )


def _correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], tuple]:
    """Return the row count and correlation of each column pair.

    Rows are grouped by a bitmask of their finite columns. Each pair merges the moments of the
    groups in which both of its bits are set.
    """
    mask_sql = " + ".join(
        f"if({is_finite_sql(c)}, {1 << i}, 0)" for i, c in enumerate(columns)
    )
    filled_df = df.selectExpr(
        f"{mask_sql} AS _present",
        *(f"coalesce({finite_sql(c)}, 0D) AS {quoted(c)}" for c in columns),
    )
    by_mask = group_moments(
        filled_df, columns, col("_present"), 1 << len(columns), for_fitting=False
    )

    def correlate(i: int, j: int) -> tuple:
        pair = [columns[i], columns[j]]
        bits = 1 << i | 1 << j
        stats = pooled(
            m.of(pair) for mask, m in sorted(by_mask.items()) if mask & bits == bits
        )
        if stats is None:
            return 0, None
        scale = np.sqrt(np.diag(stats.scatter)).prod()
        return stats.count, (
            float(np.clip(stats.scatter[0, 1] / scale, -1, 1)) if scale else None
        )

    return {
        (columns[i], columns[j]): correlate(i, j)
        for i, j in combinations(range(len(columns)), 2)
    }


def _project_onto_axes(
    df: DataFrame, xs: Sequence[str], axes: Mapping[Hashable, Axes]
) -> tuple[DataFrame, list[str]]:
    """Project each row onto its group's axes; return the DataFrame and coordinate column names."""
    axes_schema = StructType.fromDDL("origin array<double>, forward array<double>")
    axes_df = create_local_df(
        df.sparkSession,
        (
            (key, basis.origin.tolist(), basis.forward.ravel().tolist())
            for key, basis in axes.items()
        ),
        StructType([df.schema["_group"], *axes_schema]).toNullable(),
    )
    indices = range(len(xs))
    coordinates = {
        f"z{j}": expr(
            " + ".join(
                f"({xs[i]} - origin[{i}]) * forward[{i * len(xs) + j}]" for i in indices
            )
        )
        for j in indices
    }
    joined_df = join_null_safe(df, broadcast(axes_df), ["_group"])
    return joined_df.withColumns(coordinates), list(coordinates)


def _principal_axes(
    scatter: np.ndarray, scale: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of the standardized scatter matrix."""
    factors = scaling_factors(np.sqrt(np.diag(scatter)) if scale is None else scale)
    return np.linalg.eigh(scatter * np.outer(factors, factors))
