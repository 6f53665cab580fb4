"""Challenger tip models, trained on the same split as the linear model and stored alongside it.

Each run quarantines invalid rows, fits an MLlib pipeline on the training set, saves it with its
encodings, and writes the scored test set to ``trusted/challenger_results_<tag>``.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, greatest, lit, when

from tipsmith.functions.numbers import is_finite
from tipsmith.functions.sql_text import quoted
from tipsmith.jobs.scoring import load_mllib_model, save_mllib_model
from tipsmith.layout import CORE_FEATURES, LICENSE, MEASURES, PREDICTION, TIPS, TRIP_ID
from tipsmith.models import mllib
from tipsmith.models.least_squares import least_squares, r_squared, rmse
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.operators.moments import group_moments
from tipsmith.operators.sampling import (
    SPLIT_SEED,
    TEST,
    TRAIN,
    split_label,
    train_test_split,
)
from tipsmith.operators.validation import Features, filter_unusable_rows
from tipsmith.session import get_shared_dir
from tipsmith.sources.conform import require_columns
from tipsmith.sources.lake import TRUSTED, Lake
from tipsmith.sources.table import Table

log = logging.getLogger(__name__)

TIPPED, TIP_CHANCE = "tipped", "tip_chance"
TIP_PROBABILITY_FEATURES = Features(
    (LICENSE, "pickup_hour", "pickup_day_of_week"), CORE_FEATURES
)
TREE_FEATURES = Features(
    (LICENSE, "pickup_zone", "pickup_hour", "pickup_day_of_week"),
    tuple(name for name in MEASURES if name != TIPS),
)
# MLlib trees use 4 bytes per row per one-hot feature, about 60 times the row's size in Parquet.
TREE_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ChallengerResult:
    """All valid rows with the model's predictions, and its test metrics by name.

    Both are empty if no model could be trained.
    """

    scored: DataFrame
    n_unusable: int
    test_errors: dict[str, float | None] = field(default_factory=dict)


def challenger_results(lake: Lake) -> Table:
    """Return the table of scored test rows, keyed by tag, with each run's metrics in its notes."""
    return lake.table(TRUSTED, "challenger_results")


def train_tip_chance(
    lake: Lake, trips: DataFrame, tag: str = "tip-chance"
) -> ChallengerResult:
    """Train an unregularized logistic regression on whether a rider tips.

    Reports log loss and ROC AUC. The training set must contain both tipped and untipped trips.
    """
    valid_df, n_unusable = _quarantine_invalid_rows(
        lake, trips, TIP_PROBABILITY_FEATURES, tag
    )
    valid_df = valid_df.withColumn(TIPPED, col(TIPS) > 0)
    train_df = train_test_split(valid_df)[0].withColumn(
        "label", col(TIPPED).cast("double")
    )
    if train_df.select(TIPPED).distinct().count() < 2:
        return ChallengerResult(
            valid_df.withColumn(TIP_CHANCE, lit(0.0)).limit(0), n_unusable
        )
    classifier = LogisticRegression(maxIter=mllib.MAX_ITERATIONS, tol=1e-8)
    model = _fit_and_save(lake, train_df, TIP_PROBABILITY_FEATURES, classifier, tag)
    tip_probability = vector_to_array("probability")[1].alias(TIP_CHANCE)
    scored_df = model.transform(valid_df).select(
        *map(quoted, valid_df.columns), tip_probability
    )

    def compute_metrics(test_df: DataFrame) -> dict[str, float | None]:
        true_class_prob = when(col(TIPPED), col(TIP_CHANCE)).otherwise(
            1 - col(TIP_CHANCE)
        )
        log_loss, n_classes = test_df.agg(
            avg(-F.log(greatest(true_class_prob, lit(1e-15)))), count_distinct(TIPPED)
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=TIP_CHANCE, labelCol="label"
        )
        labeled_df = test_df.withColumn("label", col(TIPPED).cast("double"))
        return {
            "log_loss": log_loss,
            "roc_area": evaluator.evaluate(labeled_df) if n_classes == 2 else None,
        }

    return _evaluate_model(lake, scored_df, n_unusable, tag, compute_metrics)


def train_boosted_trees(
    lake: Lake,
    trips: DataFrame,
    tag: str = "boosted",
    n_trees: int = 15,
    depth: int = 3,
) -> ChallengerResult:
    """Train gradient-boosted trees on the tip amount. Reports RMSE and R2 with a linear baseline.

    Categorical features are one-hot encoded so that a tree cannot overfit by ordering hundreds of
    zones by their noisy mean tips.
    """
    valid_df, n_unusable = _quarantine_invalid_rows(lake, trips, TREE_FEATURES, tag)
    continuous_cols = TREE_FEATURES.continuous
    split_moments = group_moments(valid_df, [*continuous_cols, TIPS], split_label())
    if TRAIN not in split_moments:
        return ChallengerResult(mllib.predict(None, valid_df).limit(0), n_unusable)
    # Boosting truncates its growing lineage by checkpointing to the shared directory.
    get_shared_dir(lake.spark)
    regressor = GBTRegressor(
        labelCol=TIPS,
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.2,
        minInstancesPerNode=20,
        seed=SPLIT_SEED,
    )
    train_df = _repartition_for_trees(
        train_test_split(valid_df)[0], split_moments[TRAIN].count
    )
    model = _fit_and_save(lake, train_df, TREE_FEATURES, regressor, tag)
    scored_df = model.transform(valid_df).select(
        *map(quoted, valid_df.columns), PREDICTION
    )

    def compute_metrics(test_df: DataFrame) -> dict[str, float | None]:
        tree_metrics = regression_metrics(test_df).first()
        test_moments = split_moments.get(TEST)
        baseline = least_squares(split_moments[TRAIN], TIPS, continuous_cols)
        return {
            "rmse": tree_metrics["rmse"],
            "r2": tree_metrics["r2"],
            "baseline_rmse": test_moments and rmse(test_moments, TIPS, baseline),
            "baseline_r2": test_moments and r_squared(test_moments, TIPS, baseline),
        }

    return _evaluate_model(lake, scored_df, n_unusable, tag, compute_metrics)


def _quarantine_invalid_rows(
    lake: Lake, trips: DataFrame, features: Features, tag: str
) -> tuple[DataFrame, int]:
    """Quarantine rows whose tip or continuous features are not finite.

    Returns the valid rows and the number of quarantined rows.
    """
    require_columns(trips, [TRIP_ID, TIPS, *features.names], "The cleaned trips")
    lake.set_aside.create(
        filter_unusable_rows(trips, Features((), features.continuous)), tag
    )
    return (
        trips.filter(is_finite(*features.continuous, TIPS)),
        lake.set_aside.read([tag]).count(),
    )


def _repartition_for_trees(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly to at most about ``TREE_ROWS_PER_TASK`` rows, regardless of file size."""
    if n_rows <= TREE_ROWS_PER_TASK:
        return train_df
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_rows / TREE_ROWS_PER_TASK), parallelism)
    # MLlib samples split thresholds by row position, so sort to make the order deterministic.
    return train_df.repartition(n_partitions).sortWithinPartitions(
        *TREE_FEATURES.names, TIPS
    )


def _fit_and_save(
    lake: Lake, train_df: DataFrame, features: Features, estimator: Estimator, tag: str
) -> PipelineModel:
    """Fit and save the pipeline, then return it reloaded from storage.

    A freshly fitted model references the Spark session, which cannot be serialized into tasks.
    """
    model = mllib.fit_pipeline(
        mllib.tip_pipeline(features, estimator, rank_licenses=False), train_df
    )
    save_mllib_model(lake, model, tag)
    return load_mllib_model(lake, tag)


def _evaluate_model(
    lake: Lake,
    scored_df: DataFrame,
    n_unusable: int,
    tag: str,
    compute_metrics: Callable[[DataFrame], dict[str, float | None]],
) -> ChallengerResult:
    table = challenger_results(lake)
    staged = table.stage(train_test_split(scored_df)[1], tag)
    metrics = compute_metrics(table.read_datasets([staged]))
    table.commit({tag: staged.noting(n_unusable=n_unusable, **metrics)})
    log.info("%s set %d rows aside. On the test rows: %s", tag, n_unusable, metrics)
    return ChallengerResult(scored_df, n_unusable, metrics)
