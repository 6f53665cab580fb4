"""Queries that train, evaluate and apply tip models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tipsmith.functions.calendar import model_tag
from tipsmith.functions.draws import assign_fold
from tipsmith.functions.numbers import is_finite
from tipsmith.jobs import challengers, decoding, promotion, reporting, scoring, training
from tipsmith.layout import (
    CALENDAR_FIELDS,
    FARE,
    MODEL_TAG,
    MONTH,
    PREDICTION,
    TIPS,
    TRIP_ID,
)
from tipsmith.models import core_model, mllib, monitoring
from tipsmith.models.robust import huber_regression
from tipsmith.models.tip_model import TipModel, score
from tipsmith.models.training import fit_tip_model, validate_folds
from tipsmith.operators import reports, sampling
from tipsmith.operators.encoding import filter_encodable_rows
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.operators.lines import fit_line
from tipsmith.operators.sampling import SPLIT, TEST, TRAIN, split_label
from tipsmith.operators.validation import Features, filter_usable_rows
from tipsmith.plans.inputs import create_landed_lake, read_models
from tipsmith.sources.inputs import create_local_df, read_table
from tipsmith.sources.lake import Lake

log = logging.getLogger(__name__)


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each usable trip's split label and prediction."""
    lake = Lake.scratch(spark)
    trips = _read_cleaned_trips(spark, data_dir)
    tag = model_tag(_get_latest_month(trips))
    training.train_model(lake, trips, tag)
    scored = score(_load_model_if_exists(lake, tag), filter_usable_rows(trips))
    return scored.select(TRIP_ID, MONTH, TIPS, split_label(), PREDICTION)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain monthly and return each champion/challenger comparison and promotion decision."""
    lake = create_landed_lake(spark, data_dir)
    promotion.retrain_and_promote(lake, read_models(spark, data_dir))
    return promotion.Registry(lake).decisions.read().orderBy(MONTH)


def train_monthly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate one model per month, then score that month's usable trips."""
    lake = Lake.scratch(spark)
    trips = _read_cleaned_trips(spark, data_dir)
    tags = {
        month: run.tag
        for month, run in training.train_monthly_models(lake, trips).items()
    }
    scored = scoring.score_by_month(lake, filter_usable_rows(trips), tags)
    return scored.select(TRIP_ID, MODEL_TAG, TIPS, split_label(), PREDICTION)


def select_monthly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE per month and ridge penalty, saving and evaluating each month's best model."""
    settings = training.TrainingSettings(
        penalties=core_model.PENALTIES, hashed_folds=False
    )
    runs_by_month = training.train_monthly_models(
        Lake.scratch(spark), _read_cleaned_trips(spark, data_dir), settings
    )
    return create_local_df(
        spark,
        (
            (
                month,
                penalty,
                run.n_train,
                run.n_test,
                cv_rmse,
                test_rmse,
                penalty == run.penalty,
            )
            for month, run in runs_by_month.items()
            for penalty, cv_rmse, test_rmse in run.grid
            if cv_rmse is not None
        ),
        f"{MONTH} string, penalty double, n_train bigint, n_test bigint, cv_rmse double,"
        " test_rmse double, is_best boolean",
    )


def decode_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the monthly models' test vector slots back to features using only persisted data."""
    lake = Lake.scratch(spark)
    training.train_monthly_models(
        lake,
        filter_encodable_rows(_read_cleaned_trips(spark, data_dir), CALENDAR_FIELDS),
    )
    reopened_lake = Lake(spark, lake.root)
    decoding.check_stored_predictions(reopened_lake, reopened_lake.models.keys())
    return decoding.decode_features(reopened_lake, reopened_lake.models.keys())


def tip_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each trip is tipped using logistic regression."""
    scored = challengers.train_tip_chance(
        Lake.scratch(spark), _read_cleaned_trips(spark, data_dir)
    ).scored
    return scored.select(
        TRIP_ID, split_label(), challengers.TIPPED, challengers.TIP_CHANCE
    )


def boosted_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips with gradient-boosted trees for comparison with the linear models."""
    scored = challengers.train_boosted_trees(
        Lake.scratch(spark), _read_cleaned_trips(spark, data_dir)
    ).scored
    return scored.select(TRIP_ID, TIPS, split_label(), PREDICTION)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the latest month, save and reload the model, then score every month."""
    lake = Lake.scratch(spark)
    trips = _read_cleaned_trips(spark, data_dir)
    usable_trips = filter_usable_rows(trips)
    latest_month = _get_latest_month(trips)
    is_holdout = col(MONTH) == latest_month
    fitted_model = fit_tip_model(
        usable_trips.filter(~is_holdout), Features.by_type(trips)
    ).model
    if fitted_model is None:
        scored = score(None, usable_trips).limit(0)
    else:
        tag = model_tag(_get_latest_month(trips.filter(~is_holdout)))
        scoring.save_models(lake, {tag: fitted_model})
        loaded_model = scoring.load_model(Lake(spark, lake.root), tag)
        scoring.check_same_predictions(fitted_model, loaded_model, usable_trips)
        scoring.write_scored(
            lake,
            scoring.tagged_scores(loaded_model, tag, usable_trips.filter(is_holdout)),
        )
        scored = score(loaded_model, usable_trips)
    split = when(is_holdout, "later").otherwise(TRAIN).alias(SPLIT)
    return scored.select(TRIP_ID, MONTH, TIPS, split, PREDICTION)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cleaned trips with the latest saved model, write the scores and read them back."""
    lake = Lake.scratch(spark)
    scoring.score_with_latest(
        lake, _read_cleaned_trips(spark, data_dir), read_models(spark, data_dir)
    )
    return lake.scores.read().select(TRIP_ID, MONTH, MODEL_TAG, TIPS, PREDICTION)


def run_landing_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return tips by day for the train and test splits."""
    lake = create_landed_lake(spark, data_dir)
    if lake.landed.datasets:
        tag = reporting.run_landing_to_reports(lake).tag
        model = _load_model_if_exists(lake, tag)
        test_report = reporting.read_report(lake, "tips_by_day", tag)
    else:
        model = None
        test_report = reports.tips_by_day(lake.test_results.read())
    train, _ = sampling.train_test_split(filter_usable_rows(lake.cleaned.read()))
    train_report = reports.tips_by_day(score(model, train))
    return train_report.select(lit(TRAIN).alias(SPLIT), "*").union(
        test_report.select(lit(TEST), "*")
    )


def fit_wide_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model to all usable trips, save it, and read its weights back."""
    lake = Lake.scratch(spark)
    trips = _read_cleaned_trips(spark, data_dir)
    fit = fit_tip_model(filter_usable_rows(trips), Features.by_type(trips))
    if fit.model is not None:
        log.info("Training RMSE is %.4f on %d rows.", fit.train_rmse, fit.n_train)
        tag = model_tag(_get_latest_month(trips))
        metadata = {"n_train": fit.n_train, "train_rmse": fit.train_rmse}
        scoring.save_models(lake, {tag: fit.model}, {tag: metadata})
    return scoring.get_saved_models(lake).weights.drop(MODEL_TAG)


def cross_validate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's 3-fold cross-validation metrics, with folds assigned by trip ID."""
    trips = _read_cleaned_trips(spark, data_dir)
    return validate_folds(
        filter_usable_rows(trips), Features.by_type(trips), assign_fold(TRIP_ID, 3), 3
    )


def tip_model_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips with a model that adds trip time and categorical zone and license features."""
    trips = _read_cleaned_trips(spark, data_dir)
    features = mllib.zone_model_features(trips)
    usable_trips = trips.filter(is_finite(*features.continuous, TIPS))
    train, test = sampling.train_test_split(usable_trips)
    model = mllib.fit_pipeline(mllib.tip_pipeline(features, rank_licenses=False), train)
    metrics = regression_metrics(mllib.predict(model, test)).first()
    log.info(
        "On the test rows, RMSE is %s and R2 is %s.", metrics["rmse"], metrics["r2"]
    )
    return mllib.predict(model, usable_trips).select(
        TRIP_ID, TIPS, split_label(), PREDICTION
    )


def fit_tip_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core model's coefficients, in dollars per unit, with their standard errors."""
    return core_model.coefficients_with_errors(_read_cleaned_trips(spark, data_dir))


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core model's cross-validated RMSE per ridge penalty; refit and save the best."""
    grid, best_model = core_model.tune_ridge(_read_cleaned_trips(spark, data_dir))
    if best_model is not None:
        log.info(
            "Saved %s",
            Lake.scratch(spark).core_models.create(best_model.to_table(spark), "ridge"),
        )
    return grid


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among correlated features with lasso; dropped features have a coefficient of 0."""
    return mllib.lasso(_read_cleaned_trips(spark, data_dir)).to_table(spark)


def robust_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the core model's coefficients with Huber loss to limit the effect of outlier tips."""
    return huber_regression(_read_cleaned_trips(spark, data_dir)).to_table(spark)


def backtest_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the core model on each month, training on all preceding months."""
    return core_model.backtest(_read_cleaned_trips(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution by cross-validating the core model without it."""
    return core_model.feature_ablation(_read_cleaned_trips(spark, data_dir))


def capped_training_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare core models trained with and without fare and tip outliers."""
    return core_model.compare_capping(_read_cleaned_trips(spark, data_dir))


def tip_lines_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of tip on fare for each pickup zone."""
    return fit_line(_read_cleaned_trips(spark, data_dir), FARE, TIPS, ["pickup_zone"])


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on each month of cleaned trips for model selection."""
    return monitoring.compare_models(
        _read_cleaned_trips(spark, data_dir), read_models(spark, data_dir)
    )


def unseen_values_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with calendar or license values unseen in training, per saved model."""
    return monitoring.count_unseen_values(
        _read_cleaned_trips(spark, data_dir), read_models(spark, data_dir)
    )


def _read_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaned_trips")


def _get_latest_month(trips: DataFrame) -> str:
    return trips.agg(F.max(MONTH)).first()[0] or "empty"


def _load_model_if_exists(lake: Lake, tag: str) -> TipModel | None:
    """Load the tagged model or return None; a run with no training rows saves no model."""
    return scoring.load_model(lake, tag) if tag in lake.models else None
