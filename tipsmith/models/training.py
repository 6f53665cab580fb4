"""Exact least-squares training of the full tip model, sharing scans across multiple fits.

An iterative solver scans the data a hundred times per fit, and cross-validation repeats that for
every fold and hyperparameter value. This module aggregates the data once into moments per fold or
month, then derives every fit and validation error from those sufficient statistics.
"""

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tipsmith.layout import LICENSE, LICENSE_INDEX, PREDICTION, TIPS
from tipsmith.models.least_squares import ridge_path, rmse
from tipsmith.models.tip_model import TipModel, score_with_selected_model
from tipsmith.operators.category_moments import category_moments
from tipsmith.operators.labels import (
    LabelIndex,
    apply_selected_index,
    build_frequency_indexes,
)
from tipsmith.operators.moments import Moments, pooled
from tipsmith.operators.quantiles import exact_quantiles
from tipsmith.operators.validation import Features
from tipsmith.sources.inputs import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A model with its training row count and RMSE. ``model`` is None if there were no rows."""

    model: TipModel | None = None
    n_train: int = 0
    train_rmse: float | None = None


@dataclass(frozen=True)
class FoldResult:
    """A fit on the training folds, with its RMSE on the held-out fold."""

    fit: FitResult
    n_valid: int
    valid_rmse: float | None


@dataclass(frozen=True)
class CrossValidationResult:
    """Per-fold results and the refit with its test error, keyed by penalty in ascending order."""

    folds: Mapping[float, Sequence[FoldResult]]
    refits: Mapping[float, FoldResult]

    @property
    def errors(self) -> dict[float, float | None]:
        """The mean validation RMSE for each penalty, or None if any fold is empty."""
        return {penalty: _mean_rmse(folds) for penalty, folds in self.folds.items()}

    @property
    def best_penalty(self) -> float:
        """The penalty with the lowest mean validation RMSE. Ties go to the smaller penalty."""
        errors = self.errors
        return min(errors, key=lambda penalty: errors[penalty] or 0.0)

    @property
    def best(self) -> FitResult:
        return self.refits[self.best_penalty].fit

    @property
    def mean_rmse(self) -> float | None:
        """The best penalty's mean validation RMSE."""
        return self.errors[self.best_penalty]


def fit_tip_model(df: DataFrame, features: Features, penalty: float = 0.0) -> FitResult:
    """Regress tips on the features and the frequency-ranked license index. Expects valid rows."""
    return fit_per_group(df, features, lit(0), 1, penalty)[0]


def fit_per_group(
    df: DataFrame,
    features: Features,
    group: Column,
    n_groups: int,
    penalty: float = 0.0,
) -> list[FitResult]:
    """Fit one model per zero-based ``group``, using only that group's rows."""
    indexes = build_frequency_indexes(
        df, LICENSE, group, [{group_id} for group_id in range(n_groups)]
    )
    indexed_df = apply_selected_index(indexes, df, LICENSE, group, LICENSE_INDEX)
    numeric_cols = [*features.continuous, LICENSE_INDEX, TIPS]
    moments = category_moments(indexed_df, features.categorical, numeric_cols, group)
    return [
        _fit_ridge_path(moments.get(i), features, index, [penalty])[0]
        for i, index in enumerate(indexes)
    ]


def fit_expanding_window(
    df: DataFrame, features: Features, step: Column, n_steps: int, penalty: float = 0.0
) -> list[FitResult]:
    """Fit one model per zero-based ``step``, using all rows up to and including that step.

    Each row is aggregated once, regardless of how many training windows include it.
    """
    indexes = build_frequency_indexes(
        df, LICENSE, step, [list(range(n + 1)) for n in range(n_steps)]
    )
    rank_cols = {}
    for index in indexes:
        if _ranking_key(index) not in rank_cols:
            rank_cols[_ranking_key(index)] = f"_rank_{len(rank_cols)}"
            df = index.apply(df, LICENSE, rank_cols[_ranking_key(index)])
    numeric_cols = [*features.continuous, *rank_cols.values(), TIPS]
    moments = category_moments(df, features.categorical, numeric_cols, step)
    cumulative_moments = accumulate(
        map(moments.get, range(n_steps)), lambda acc, x: pooled([acc, x])
    )
    fits = []
    for window_moments, index in zip(cumulative_moments, indexes):
        train_moments = window_moments and window_moments.renamed(
            rank_cols[_ranking_key(index)], LICENSE_INDEX
        )
        fits += _fit_ridge_path(train_moments, features, index, [penalty])
    return fits


def cross_validate(
    df: DataFrame,
    features: Features,
    fold: Column,
    n_folds: int = 3,
    penalties: Sequence[float] = (0.0,),
) -> CrossValidationResult:
    """Run k-fold cross-validation for each ridge penalty, then refit each on all folds.

    Each fold's license index is built from its training rows only, to prevent data leakage.
    Rows whose ``fold`` equals ``n_folds`` form the test set, used only to evaluate the refits.
    """
    return cross_validate_groups(df, features, lit(0), 1, fold, n_folds, penalties)[0]


def cross_validate_groups(
    df: DataFrame,
    features: Features,
    group: Column,
    n_groups: int,
    fold: Column,
    n_folds: int = 3,
    penalties: Sequence[float] = (0.0,),
) -> list[CrossValidationResult]:
    """Cross-validate each zero-based ``group`` independently, sharing the same two scans."""
    penalties, n_splits = sorted(set(map(float, penalties))), n_folds + 1
    split_id = group * n_splits + fold

    def get_train_split_ids(group_id: int, held_out: int) -> list[int]:
        return [
            group_id * n_splits + split for split in range(n_folds) if split != held_out
        ]

    subsets = [
        get_train_split_ids(group_id, split)
        for split in range(n_splits)
        for group_id in range(n_groups)
    ]
    indexes = list(
        batched(build_frequency_indexes(df, LICENSE, split_id, subsets), n_groups)
    )
    # License rankings rarely differ between folds, so identical rankings share a column.
    rank_cols, rank_col_by_split = {}, []
    for split_indexes in indexes:
        ranking = tuple(map(_ranking_key, split_indexes))
        if ranking not in rank_cols:
            rank_cols[ranking] = f"_rank_{len(rank_cols)}"
            df = apply_selected_index(
                split_indexes, df, LICENSE, group, rank_cols[ranking]
            )
        rank_col_by_split.append(rank_cols[ranking])
    numeric_cols = [*features.continuous, *rank_cols.values(), TIPS]
    moments = category_moments(df, features.categorical, numeric_cols, split_id)

    def evaluate_fold(group_id: int, held_out: int) -> list[FoldResult]:
        def pool_moments(split_ids: list[int]) -> Moments | None:
            combined = pooled(map(moments.get, split_ids))
            return combined and combined.renamed(
                rank_col_by_split[held_out], LICENSE_INDEX
            )

        train_moments = pool_moments(get_train_split_ids(group_id, held_out))
        holdout_moments = pool_moments([group_id * n_splits + held_out])
        return [
            FoldResult(
                fit,
                holdout_moments.count if holdout_moments else 0,
                (
                    rmse(holdout_moments, TIPS, fit.model.weights)
                    if holdout_moments and fit.model
                    else None
                ),
            )
            for fit in _fit_ridge_path(
                train_moments, features, indexes[held_out][group_id], penalties
            )
        ]

    def cross_validate_group(group_id: int) -> CrossValidationResult:
        *fold_results, refits = (
            evaluate_fold(group_id, held_out) for held_out in range(n_splits)
        )
        return CrossValidationResult(
            dict(zip(penalties, zip(*fold_results))), dict(zip(penalties, refits))
        )

    return list(map(cross_validate_group, range(n_groups)))


def validate_folds(
    df: DataFrame, features: Features, fold: Column, n_folds: int = 3
) -> DataFrame:
    """Return each fold's row counts, RMSEs and exact median absolute validation error.

    A single outlier can dominate a fold's RMSE, so the median is worth the extra scans.
    """
    cv_result = cross_validate(df, features, fold, n_folds)
    log.info("The mean held-out RMSE is %s.", cv_result.mean_rmse)
    fold_results = cv_result.folds[cv_result.best_penalty]
    errors_df = score_with_selected_model(
        [result.fit.model for result in fold_results], df, fold
    ).select(fold.alias("fold"), F.abs(col(TIPS) - col(PREDICTION)).alias("error"))
    quantiles = {"valid_median_error": 0.5}
    medians_df = exact_quantiles(
        errors_df, ["fold"], "error", quantiles, mostly_distinct=True
    )
    summary_df = create_local_df(
        df.sparkSession,
        (
            (
                fold_id,
                result.fit.n_train,
                result.n_valid,
                result.fit.train_rmse,
                result.valid_rmse,
            )
            for fold_id, result in enumerate(fold_results)
        ),
        "fold int, n_train bigint, n_valid bigint, train_rmse double, valid_rmse double",
    )
    return summary_df.join(medians_df, "fold", "left")


def _fit_ridge_path(
    moments: Moments | None,
    features: Features,
    license_index: LabelIndex,
    penalties: Sequence[float],
) -> list[FitResult]:
    if moments is None:
        return [FitResult()] * len(penalties)
    observed_terms = [
        term
        for term, mean in zip(moments.terms, moments.mean)
        if isinstance(term, tuple) and mean
    ]
    path = ridge_path(
        moments, TIPS, [*observed_terms, *features.continuous, LICENSE_INDEX], penalties
    )
    return [
        FitResult(
            TipModel(features, w, license_index), moments.count, rmse(moments, TIPS, w)
        )
        for w in path
    ]


def _ranking_key(index: LabelIndex) -> Hashable:
    """Return a key for deduplicating indexes. Only in-memory indexes are compared by content."""
    return index if isinstance(index.labels, DataFrame) else tuple(index.labels.items())


def _mean_rmse(folds: Sequence[FoldResult]) -> float | None:
    errors = [fold.valid_rmse for fold in folds]
    return None if None in errors else fmean(errors)
