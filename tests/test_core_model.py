"""Compare core model fits with NumPy reference fits on the full table."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests import brute_force, made_up
from tests.brute_force import (
    filter_finite_rows,
    fit_least_squares,
    read,
    rmse,
    build_design_matrix,
)
from tests.support import assert_same_rows
from tipsmith.layout import CLEANED_SCHEMA, CORE_FEATURES
from tipsmith.models import core_model, mllib
from tipsmith.models.robust import huber_regression
from tipsmith.operators.category_moments import category_moments
from tipsmith.operators.moments import group_moments, pooled
from tipsmith.plans import modeling, steps, streams

TERMS = ["intercept", *CORE_FEATURES]


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(tables):
    return filter_finite_rows(read(tables), [*CORE_FEATURES, "tips"])


def error(train, test, features=CORE_FEATURES, penalty=0.0):
    return rmse(
        test.tips,
        build_design_matrix(test, features)
        @ fit_least_squares(train, features, penalty),
    )


def compute_cv_error(rows, features=CORE_FEATURES, penalty=0.0):
    folds = [rows.trip_id % 3 == fold for fold in range(3)]
    return float(
        np.mean([error(rows[~fold], rows[fold], features, penalty) for fold in folds])
    )


def in_order(coefficients_df, terms=TERMS):
    coefficients = dict(coefficients_df.select("term", "coefficient").collect())
    assert sorted(coefficients) == sorted(terms)
    return np.array([coefficients[term] for term in terms])


def huber_loss(x, y, weights):
    abs_residuals = np.abs(y - x @ weights)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2
    ).sum()


def minimize_huber_loss(x, y):
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        sqrt_sample_weights = np.sqrt(2 / np.maximum(np.abs(y - x @ weights), 2))
        weights = np.linalg.lstsq(
            x * sqrt_sample_weights[:, None], y * sqrt_sample_weights
        )[0]
    return huber_loss(x, y, weights)


def test_coefficients_and_standard_errors(spark, tables, rows):
    x = build_design_matrix(rows, CORE_FEATURES)
    weights = fit_least_squares(rows, CORE_FEATURES)
    variance = ((rows.tips - x @ weights) ** 2).sum() / (len(rows) - 7)
    std_errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    expected = zip(TERMS, weights.tolist(), std_errors.tolist(), [len(rows)] * 7)
    assert_same_rows(modeling.fit_tip_coefficients(spark, tables).collect(), expected)


@pytest.mark.parametrize(
    "query", [steps.linear_regression, streams.stream_refit_tip_model]
)
def test_alternative_fits_match_least_squares_coefficients(spark, tables, rows, query):
    expected = fit_least_squares(rows, CORE_FEATURES)
    assert in_order(query(spark, tables)) == pytest.approx(expected, rel=1e-5, abs=1e-8)


@pytest.mark.parametrize("tolls", ["0.1D", "2 * sales_tax - trip_miles"])
def test_rank_deficient_fit_minimizes_squared_error(spark, tolls):
    trips_df = made_up.make_df(
        spark, made_up.generate_cleaned_trips(60), CLEANED_SCHEMA
    )
    trips_df = trips_df.withColumn("tolls", expr(tolls))
    rows = trips_df.toPandas()
    coefficients_df = core_model.coefficients_with_errors(trips_df)
    predicted = build_design_matrix(rows, CORE_FEATURES) @ in_order(coefficients_df)
    assert rmse(rows.tips, predicted) == pytest.approx(error(rows, rows))
    assert {row.std_error for row in coefficients_df.collect()} == {None}


def test_ridge_grid_search(spark, tables, rows):
    errors = {
        penalty: compute_cv_error(rows, penalty=penalty)
        for penalty in core_model.PENALTIES
    }
    best_penalty = min(errors, key=errors.get)
    expected = [
        (penalty, value, penalty == best_penalty) for penalty, value in errors.items()
    ]
    assert_same_rows(modeling.tune_ridge_penalty(spark, tables).collect(), expected)
    _, best_model = core_model.tune_ridge(
        spark.read.parquet(f"{tables}/cleaned_trips.parquet")
    )
    weights = list(best_model.weights.values())
    assert weights == pytest.approx(
        fit_least_squares(rows, CORE_FEATURES, best_penalty)
    )


def test_mllib_cross_validation(spark, tables, rows):
    ols_result, lasso_result = steps.cross_validate(spark, tables).collect()
    assert ols_result == pytest.approx((0, compute_cv_error(rows)))
    errors = []
    for fold in (rows.trip_id % 3 == i for i in range(3)):
        weights = brute_force.fit_lasso(rows[~fold], CORE_FEATURES, lasso_result[0])
        errors.append(
            rmse(
                rows[fold].tips,
                build_design_matrix(rows[fold], CORE_FEATURES) @ weights,
            )
        )
    assert lasso_result.mean_rmse == pytest.approx(np.mean(errors), rel=1e-4)


def test_ablation(spark, tables, rows):
    errors = {
        dropped: compute_cv_error(
            rows, [name for name in CORE_FEATURES if name != dropped]
        )
        for dropped in ("none", *CORE_FEATURES)
    }
    expected = [
        (dropped, value, value / errors["none"]) for dropped, value in errors.items()
    ]
    assert_same_rows(modeling.feature_ablation(spark, tables).collect(), expected)


def test_skips_cross_validation_when_a_fold_is_empty(spark):
    trips_df = made_up.make_df(
        spark, made_up.generate_cleaned_trips(30), CLEANED_SCHEMA
    ).where("trip_id % 3 > 0")
    grid_df, best_model = core_model.tune_ridge(trips_df)
    assert (
        grid_df.count(),
        best_model,
        core_model.feature_ablation(trips_df).count(),
    ) == (0, None, 0)


def test_backtest(spark, tables, rows):
    expected = []
    for month in sorted(set(rows.file_month))[1:]:
        train = rows[rows.file_month < month]
        test = rows[rows.file_month == month]
        errors = error(train, test), rmse(test.tips, train.tips.mean())
        r2 = 1 - errors[0] ** 2 / np.var(test.tips)
        expected.append((month, len(train), len(test), *errors, r2))
    assert_same_rows(modeling.backtest_next_month(spark, tables).collect(), expected)


def test_capped_training(spark, tables, rows):
    scopes = {"all": rows, "capped": brute_force.filter_within_caps(rows)}
    expected = []
    for train_scope, test_scope in product(scopes, repeat=2):
        train = scopes[train_scope]
        test = scopes[test_scope]
        train = train[brute_force.compute_train_mask(train)]
        test = test[~brute_force.compute_train_mask(test)]
        expected.append(
            (train_scope, test_scope, len(train), len(test), error(train, test))
        )
    assert_same_rows(
        modeling.capped_training_comparison(spark, tables).collect(), expected
    )


def test_lasso_satisfies_kkt_conditions(spark, tables):
    features = mllib.LASSO_FEATURES
    rows = filter_finite_rows(read(tables), [*features, "tips"])
    weights = in_order(
        modeling.lasso_feature_selection(spark, tables), ["intercept", *features]
    )
    x = build_design_matrix(rows, features)
    neg_gradient = (
        x.T @ (rows.tips - x @ weights) / len(x) / np.r_[1, x.std(axis=0)[1:]]
    )
    is_active = weights[1:] != 0
    assert neg_gradient[0] == pytest.approx(0, abs=1e-9)
    assert neg_gradient[1:][is_active] == pytest.approx(
        0.05 * np.sign(weights[1:][is_active]), abs=1e-4
    )
    assert np.all(np.abs(neg_gradient[1:][~is_active]) <= 0.05 + 1e-4)


def test_robust_fit_minimizes_huber_loss(spark, tables, rows):
    x = build_design_matrix(rows, CORE_FEATURES)
    y = rows.tips.to_numpy()
    weights = in_order(modeling.robust_tip_model(spark, tables))
    assert huber_loss(x, y, weights) == pytest.approx(
        minimize_huber_loss(x, y), rel=1e-5
    )


def test_robust_fit_handles_extreme_outliers(spark):
    trips = made_up.generate_cleaned_trips(300)
    for trip in trips:
        trip["tolls"] = 0.0
    trips[0]["tips"], trips[1]["base_passenger_fare"], trips[2]["tips"] = (
        1e4,
        1e4,
        -900.0,
    )
    df = made_up.make_df(spark, trips, CLEANED_SCHEMA)
    rows = df.toPandas()
    weights = huber_regression(df).weights
    x = build_design_matrix(rows, CORE_FEATURES)
    y = rows.tips.to_numpy()
    loss = huber_loss(x, y, list(weights.values()))
    assert loss == pytest.approx(minimize_huber_loss(x, y), rel=1e-5)
    assert weights["tolls"] == 0


def test_column_constant_in_some_groups_has_exactly_zero_variance_over_many_rows(spark):
    df = spark.range(900_000, numPartitions=1).selectExpr(
        "int(log10(id + 100)) AS part",
        "if(id < 900, 2.6D + id % 2, 0D) AS fee",
        "int(id % 5) AS slot",
        "id % 7 / 10D AS tips",
    )
    summaries = (
        group_moments(df, ["fee", "tips"], col("part")),
        category_moments(df, ["slot"], ["fee", "tips"], col("part")),
    )
    for moments_by_part in summaries:
        pooled_moments = pooled(moments_by_part[part] for part in (3, 4, 5)).of(
            ["fee", "tips"]
        )
        assert (pooled_moments.mean[0], *pooled_moments.scatter[0]) == (0, 0, 0)
        assert core_model.Coefficients.fit(pooled_moments).weights["fee"] == 0
