"""Tests for model fits and statistics on data with a few synthetic extreme outliers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests import brute_force, made_up
from tests.brute_force import fit_least_squares, fit_one_hot, rmse, build_design_matrix
from tests.support import assert_same_rows
from tipsmith.errors import NotConvergedError, TooManyValuesError
from tipsmith.layout import CLEANED_SCHEMA, CORE_FEATURES
from tipsmith.models import core_model, mllib
from tipsmith.models.tip_model import score
from tipsmith.models.training import fit_tip_model
from tipsmith.operators.evaluation import metric_intervals
from tipsmith.operators.moments import correlations
from tipsmith.operators.validation import Features
from tipsmith.sources.inputs import create_local_df

NORMAL_TRIPS = made_up.generate_cleaned_trips(900, ["2021-03", "2021-04", "2021-05"])
EXTREME_VALUES = dict.fromkeys(
    ["trip_miles", "base_passenger_fare", "sales_tax", "tolls"], 99_999_999.0
)


def table(spark, rows):
    return made_up.make_df(spark, rows, CLEANED_SCHEMA).coalesce(1)


def test_backtest_is_unaffected_by_later_outliers_regardless_of_row_order(spark):
    outliers = [
        {**NORMAL_TRIPS[0], "file_month": "2021-09", "base_passenger_fare": 1e9}
    ] * 60
    expected = core_model.backtest(table(spark, NORMAL_TRIPS)).collect()
    for rows in (outliers + NORMAL_TRIPS, NORMAL_TRIPS + outliers):
        actual = core_model.backtest(table(spark, rows)).where("file_month < '2021-09'")
        assert_same_rows(actual.collect(), expected)


def test_correlations_exclude_missing_values_pairwise(spark):
    outliers = [{**NORMAL_TRIPS[0], "base_passenger_fare": 1e9, "tolls": None}] * 60
    columns = [
        *brute_force.DOUBLE_COLUMNS,
        "tips",
        "trip_time",
        "pickup_hour",
        "pickup_minute",
    ]
    expected = (
        pd.DataFrame(outliers + NORMAL_TRIPS)[columns].astype(float).corr().fillna(9)
    )
    actual = (
        correlations(table(spark, outliers + NORMAL_TRIPS), columns).fillna(9).collect()
    )
    assert len(actual) == 14 * 13 / 2
    for a, b, _, value in actual:
        assert value == pytest.approx(expected[a][b], abs=1e-8)


def test_core_model_matches_least_squares_with_multi_column_outlier(spark):
    rows = [{**NORMAL_TRIPS[0], **EXTREME_VALUES}, *NORMAL_TRIPS]
    coefficients = fit_least_squares(pd.DataFrame(rows), CORE_FEATURES)
    pdf = pd.DataFrame(rows)
    x = build_design_matrix(pdf, CORE_FEATURES)
    variance = np.sum((pdf.tips - x @ coefficients) ** 2) / (len(x) - len(coefficients))
    std_errors = np.sqrt(variance) * np.linalg.norm(np.linalg.pinv(x), axis=1)
    actual = core_model.coefficients_with_errors(table(spark, rows)).collect()
    assert [row.coefficient for row in actual] == pytest.approx(coefficients, rel=1e-5)
    assert [row.std_error for row in actual] == pytest.approx(std_errors, rel=1e-5)


@pytest.mark.parametrize(
    "wild", [{"pickup_year": 2999, "dropoff_year": 2999}, EXTREME_VALUES]
)
def test_full_model_matches_least_squares_with_outlier(spark, wild):
    rows = [{**NORMAL_TRIPS[0], **wild}, *NORMAL_TRIPS]
    trips = table(spark, rows)
    pdf = pd.DataFrame(rows)
    fit = fit_tip_model(trips, Features.by_type(trips))
    scaled = pdf.assign(
        **{name: pdf[name] / pdf[name].std() for name in EXTREME_VALUES}
    )
    expected = fit_one_hot(scaled)(scaled)
    assert fit.train_rmse == pytest.approx(rmse(pdf.tips, expected), rel=1e-6)
    assert score(fit.model, trips).toPandas().prediction.tolist() == pytest.approx(
        expected, abs=1e-4
    )


def make_high_cardinality_df(spark, n_zones):
    return spark.range(3 * n_zones, numPartitions=1).select(
        (col("id") % n_zones * 1000).alias("pickup_zone"),
        (xxhash64("id") % 100 / 10.0).alias("tips"),
        lit("A").alias("hvfhs_license_num"),
    )


def compute_optimal_rmse(df):
    pdf = df.toPandas()
    return rmse(pdf.tips, pdf.groupby("pickup_zone").tips.transform("mean"))


def test_exact_fit_handles_high_cardinality_feature(spark):
    df = make_high_cardinality_df(spark, 2060)
    fit = fit_tip_model(df, Features(("pickup_zone",), ()))
    assert fit.train_rmse == pytest.approx(compute_optimal_rmse(df))


def test_mllib_converges_or_raises_above_normal_solver_feature_limit(
    spark, monkeypatch
):
    df = make_high_cardinality_df(spark, 4200).where(
        "pickup_zone % 3 > 0 OR tips > 0 OR tips < -5"
    )
    features = Features(("pickup_zone",), ())
    model = mllib.fit_pipeline(mllib.tip_pipeline(features, rank_licenses=False), df)
    summary = model.stages[-1].summary
    assert model.stages[-1].numFeatures > 4096 and summary.totalIterations > 0
    assert summary.rootMeanSquaredError == pytest.approx(
        compute_optimal_rmse(df), rel=1e-5
    )

    single_iter_pipeline = mllib.tip_pipeline(
        features, mllib.linear_regression(maxIter=1), False
    )
    with pytest.raises(NotConvergedError):
        mllib.fit_pipeline(single_iter_pipeline, df)
    monkeypatch.setattr(mllib, "MAX_CATEGORY_VALUES", 1000)
    with pytest.raises(TooManyValuesError):
        mllib.fit_pipeline(single_iter_pipeline, df)


def test_rmse_interval_matches_bootstrap_with_mixed_magnitude_outliers(spark):
    rng = np.random.default_rng(0)
    tips = np.r_[rng.exponential(2, 3000), np.arange(3000, 3500, 50), 99_999]
    prediction = rng.normal(2, 0.5, len(tips))
    scored_df = create_local_df(
        spark, zip(tips, prediction), "tips double, prediction double"
    )
    actual = metric_intervals(scored_df).where("metric = 'rmse'").first()
    bounds = np.percentile(
        brute_force.bootstrap(rmse, tips, prediction), [0.3, 7, 93, 99.7]
    )
    assert bounds[0] <= actual.lo <= bounds[1] and bounds[2] <= actual.hi <= bounds[3]
