"""Experiments with the core tip model.

Each experiment aggregates the data once, regardless of how many fits it compares, and uses only
rows where the tip and all features are finite.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tipsmith.functions.draws import assign_fold
from tipsmith.layout import COEFFICIENTS_SCHEMA, CORE_FEATURES, MONTH, TIPS, TRIP_ID
from tipsmith.models.least_squares import (
    Weights,
    least_squares,
    r_squared,
    rmse,
    standard_errors,
)
from tipsmith.operators.moments import Moments, group_moments, moments, pooled
from tipsmith.operators.reports import within_caps
from tipsmith.operators.sampling import TEST, TRAIN, split_label
from tipsmith.sources.inputs import create_local_df

FOLDS = 3
PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)


@dataclass(frozen=True)
class Coefficients:
    """Fitted weights and the training row count. The weights are empty if there were no rows."""

    weights: Weights
    n_trips: int

    @classmethod
    def fit(cls, stats: Moments | None, penalty: float = 0.0) -> "Coefficients":
        """Regress the tip on all other terms in ``stats``."""
        if stats is None:
            return cls({}, 0)
        features = [term for term in stats.terms if term != TIPS]
        return cls(least_squares(stats, TIPS, features, penalty), stats.count)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = ((term, weight, self.n_trips) for term, weight in self.weights.items())
        return create_local_df(spark, rows, COEFFICIENTS_SCHEMA).coalesce(1)


def coefficients_with_errors(
    trips: DataFrame, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Return the least-squares coefficients with their standard errors."""
    stats = moments(trips, [*features, TIPS])
    weights = Coefficients.fit(stats).weights
    std_errors = standard_errors(stats, TIPS, weights) if stats else {}
    return create_local_df(
        trips.sparkSession,
        (
            (term, weight, std_errors[term], stats.count)
            for term, weight in weights.items()
        ),
        "term string, coefficient double, std_error double, n_trips bigint",
    )


def tune_ridge(
    trips: DataFrame,
    features: Sequence[str] = CORE_FEATURES,
    penalties: Sequence[float] = PENALTIES,
) -> tuple[DataFrame, Coefficients | None]:
    """Return each penalty's cross-validated RMSE and the best model refitted on all rows.

    Ties go to the smaller penalty. If any fold is empty, returns an empty DataFrame and None.
    """
    folds = _fold_moments(trips, features)
    errors = {
        p: _cross_validated_rmse(folds, features, p) for p in sorted(penalties) if folds
    }
    best_penalty = min(errors, key=errors.get, default=None)
    results_df = create_local_df(
        trips.sparkSession,
        (
            (float(penalty), error, penalty == best_penalty)
            for penalty, error in errors.items()
        ),
        "penalty double, mean_rmse double, is_best boolean",
    )
    return results_df, Coefficients.fit(pooled(folds), best_penalty) if folds else None


def feature_ablation(
    trips: DataFrame, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Return the cross-validated RMSE without each feature, and its ratio to the full model's."""
    folds = _fold_moments(trips, features)
    errors = {
        dropped: _cross_validated_rmse(
            folds, [name for name in features if name != dropped]
        )
        for dropped in ("none", *features)
        if folds
    }
    return create_local_df(
        trips.sparkSession,
        (
            (name, e, e / errors["none"] if errors["none"] else None)
            for name, e in errors.items()
        ),
        "dropped string, mean_rmse double, rmse_ratio double",
    )


def backtest(trips: DataFrame, features: Sequence[str] = CORE_FEATURES) -> DataFrame:
    """Evaluate each month with a model and a mean-tip baseline fitted on all earlier months."""
    by_month = group_moments(trips, [*features, TIPS], col(MONTH))
    train, rows = None, []
    for month in sorted(by_month):
        test = by_month[month]
        if train is not None:
            model = least_squares(train, TIPS, features)
            baseline = least_squares(train, TIPS, [])
            metrics = (
                rmse(test, TIPS, model),
                rmse(test, TIPS, baseline),
                r_squared(test, TIPS, model),
            )
            rows.append((month, train.count, test.count, *metrics))
        train = pooled([train, test])
    return create_local_df(
        trips.sparkSession,
        rows,
        f"{MONTH} string, n_train bigint, n_test bigint,"
        " rmse double, baseline_rmse double, r2 double",
    )


def compare_capping(
    trips: DataFrame, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Return the test RMSE for each train/test combination of all rows and rows within the caps."""
    groups = group_moments(
        trips, [*features, TIPS], struct(split_label(), within_caps())
    )
    scopes = {"all": (True, False), "capped": (True,)}

    def evaluate(train_scope: str, test_scope: str) -> tuple:
        train = pooled(groups.get((TRAIN, capped)) for capped in scopes[train_scope])
        test = pooled(groups.get((TEST, capped)) for capped in scopes[test_scope])
        error = (
            rmse(test, TIPS, least_squares(train, TIPS, features))
            if train and test
            else None
        )
        row_counts = (split.count if split else 0 for split in (train, test))
        return train_scope, test_scope, *row_counts, error

    return create_local_df(
        trips.sparkSession,
        (
            evaluate(train_scope, test_scope)
            for train_scope in scopes
            for test_scope in scopes
        ),
        "train_scope string, test_scope string, n_train bigint, n_test bigint, rmse double",
    )


def _fold_moments(trips: DataFrame, features: Sequence[str]) -> list[Moments]:
    """Return the moments of each fold, or an empty list if any fold is empty."""
    by_fold = group_moments(trips, [*features, TIPS], assign_fold(TRIP_ID, FOLDS))
    return (
        [by_fold[fold] for fold in range(FOLDS)]
        if by_fold.keys() >= set(range(FOLDS))
        else []
    )


def _cross_validated_rmse(
    folds: Sequence[Moments], features: Sequence[str], penalty: float = 0.0
) -> float:
    def held_out_rmse(held_out: Moments) -> float:
        training = pooled(fold for fold in folds if fold is not held_out)
        return rmse(held_out, TIPS, least_squares(training, TIPS, features, penalty))

    return fmean(map(held_out_rmse, folds))
