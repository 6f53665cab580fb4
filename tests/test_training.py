"""Tests for the full model against a dense NumPy reference fit, and for the related jobs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr, lit, when

from tests import brute_force, made_up
from tests.brute_force import (
    DOUBLE_COLUMNS,
    fit_one_hot,
    read,
    rmse,
    compute_train_mask,
    usable,
)
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith.errors import (
    OutputExistsError,
    ReconciliationError,
    SchemaError,
    TipsmithError,
)
from tipsmith.jobs import reporting, scoring, training
from tipsmith.jobs.landing import land_trips
from tipsmith.layout import CALENDAR_FIELDS, CLEANED_SCHEMA, LANDED_SCHEMA
from tipsmith.models import mllib, saved
from tipsmith.models.tip_model import score
from tipsmith.models.training import cross_validate, fit_tip_model
from tipsmith.operators import labels
from tipsmith.operators.validation import Features
from tipsmith.plans import modeling, steps
from tipsmith.sources.lake import Lake

# Small enough that a few hundred rows determine all the coefficients.
SMALL_FEATURE_SET = Features(
    ("pickup_day_of_week", "pickup_hour"), ("base_passenger_fare", "tolls")
)
SETTINGS = training.TrainingSettings(features=SMALL_FEATURE_SET)


@pytest.fixture(params=["larger_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(spark):
    rows = made_up.generate_cleaned_trips(600, ["2021-04", "2021-05"])
    rows[0]["tolls"], rows[1]["pickup_hour"], rows[-1]["tips"] = made_up.NAN, None, None
    return made_up.make_df(spark, rows, CLEANED_SCHEMA)


def assert_least_squares(actual, training_rows, **fit_kwargs):
    """Assert that the training predictions match the unique least-squares predictions."""
    expected = fit_one_hot(training_rows, **fit_kwargs)(training_rows)
    assert_same_rows(
        zip(actual.trip_id, actual.tips, actual.prediction),
        zip(training_rows.trip_id, training_rows.tips, expected.tolist()),
        1e-4,
    )


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_train_tip_model_matches_least_squares(spark, tables):
    rows = usable(read(tables))
    actual = modeling.train_tip_model(spark, tables).toPandas()
    assert sorted(actual.trip_id) == sorted(rows.trip_id)
    assert list(actual.split == "train") == list(compute_train_mask(actual))
    assert_least_squares(
        actual[actual.split == "train"], rows[compute_train_mask(rows)]
    )
    assert np.isfinite(actual.prediction).all()


def test_cross_validation_errors_match_reference_fit(spark, larger_dir):
    rows = usable(read(larger_dir))
    actual = modeling.cross_validate_tip_model(spark, larger_dir)
    assert actual.count() == 3
    for fold in actual.collect():
        train = rows[rows.trip_id % 3 != fold.fold]
        valid = rows[rows.trip_id % 3 == fold.fold]
        predict = fit_one_hot(train)
        assert (fold.n_train, fold.n_valid) == (len(train), len(valid))
        assert fold.train_rmse == pytest.approx(rmse(train.tips, predict(train)))
        assert fold.valid_rmse == pytest.approx(
            rmse(valid.tips, predict(valid)), rel=0.01
        )
        median = np.median(np.abs(valid.tips - predict(valid)))
        assert fold.valid_median_error == pytest.approx(median, rel=0.01)


def test_monthly_models_match_least_squares(spark, tables):
    rows = usable(read(tables))
    actual = modeling.train_monthly_models(spark, tables).toPandas()
    assert sorted(actual.trip_id) == sorted(rows.trip_id)
    for month, month_rows in rows[compute_train_mask(rows)].groupby("file_month"):
        assert_least_squares(
            actual[(actual.model_tag == month[-5:]) & (actual.split == "train")],
            month_rows,
        )


def test_reloaded_model_scores_latest_month(spark, tables):
    all_rows = read(tables)
    actual = modeling.save_and_reload_model(spark, tables).toPandas()
    rows = usable(all_rows)
    latest_month = all_rows.file_month.max()
    assert list(actual.split == "later") == list(actual.file_month == latest_month)
    assert len(actual) == len(rows)
    assert_least_squares(
        actual[actual.split == "train"], rows[rows.file_month < latest_month]
    )


def test_published_weights_reproduce_predictions(spark, tables):
    rows = usable(read(tables))
    actual = modeling.fit_wide_model_weights(spark, tables).collect()
    weights = {(feature, slot): weight for feature, slot, weight in actual}
    slots = {(name, value) for name in CALENDAR_FIELDS for value in rows[name]}
    assert set(weights) == slots | {
        (n, None) for n in ("intercept", "license_index", *DOUBLE_COLUMNS)
    }

    ranks = brute_force.rank_licenses_by_frequency(rows)
    index = rows.hvfhs_license_num.map(ranks).fillna(len(ranks))
    rows = rows.assign(intercept=1, license_index=index)
    terms = (
        weight * (rows[name] if slot is None else rows[name] == slot)
        for (name, slot), weight in weights.items()
    )
    assert_least_squares(rows.assign(prediction=sum(terms)), rows)


def test_zone_model_matches_least_squares(spark, tables):
    numeric_cols = ["trip_time", *DOUBLE_COLUMNS]
    rows = brute_force.filter_finite_rows(read(tables), [*numeric_cols, "tips"])
    actual = modeling.tip_model_with_zones(spark, tables).toPandas()
    assert sorted(actual.trip_id) == sorted(rows.trip_id)
    assert np.isfinite(actual.prediction).all()
    fit_kwargs = {
        "categories": mllib.ZONE_MODEL_CATEGORIES,
        "numbers": numeric_cols,
        "rank_licenses": False,
    }
    assert_least_squares(
        actual[actual.split == "train"], rows[compute_train_mask(rows)], **fit_kwargs
    )


@pytest.mark.parametrize("query", [steps.fit_tip_stages, steps.save_model])
def test_mllib_test_rmse_matches_reference_fit(spark, larger_dir, query):
    rows = usable(read(larger_dir))
    actual = query(spark, larger_dir).toPandas()
    test = rows[~compute_train_mask(rows)]
    assert sorted(actual.trip_id) == sorted(test.trip_id)
    expected_rmse = rmse(test.tips, fit_one_hot(rows[compute_train_mask(rows)])(test))
    assert rmse(actual.tips, actual.prediction) == pytest.approx(
        expected_rmse, rel=0.01
    )


def test_end_to_end_pipeline_matches_reference(spark, tables):
    landed = spark.read.parquet(f"{tables}/trips.parquet").collect()
    cleaned = made_up.make_arrow_table(
        (made_up.as_cleaned(row.asDict()) for row in landed), CLEANED_SCHEMA
    )
    rows = usable(cleaned.to_pandas())
    rows = rows.assign(prediction=fit_one_hot(rows[compute_train_mask(rows)])(rows))
    rows = brute_force.filter_within_caps(
        rows.assign(split=np.where(compute_train_mask(rows), "train", "test"))
    )
    actual = modeling.run_landing_to_reports(spark, tables).collect()
    assert len(actual) == 14
    for day in actual:
        day_rows = rows[
            (rows.split == day.split) & (rows.dropoff_day_of_week == day.position)
        ]
        assert (day.n_trips, day.mean_tips) == pytest.approx(
            (len(day_rows), day_rows.tips.mean())
        )
        if day.split == "train":
            assert day.mean_prediction == pytest.approx(
                day_rows.prediction.mean(), abs=1e-4
            )


def test_training_report_and_stored_outputs_are_correct(lake, trips):
    report = training.train_model(lake, trips, "21-05", SETTINGS)
    rows = brute_force.filter_finite_rows(
        trips.toPandas(), [*SMALL_FEATURE_SET.names, "tips"]
    )
    train = rows[compute_train_mask(rows)]
    test = rows[~compute_train_mask(rows)]
    predict = fit_one_hot(
        train, SMALL_FEATURE_SET.categorical, SMALL_FEATURE_SET.continuous
    )
    assert (report.n_unusable, report.n_train, report.n_test) == (
        3,
        len(train),
        len(test),
    )
    assert report.train_rmse == pytest.approx(rmse(train.tips, predict(train)))
    assert report.test_rmse == pytest.approx(rmse(test.tips, predict(test)))
    assert report.test_r2 == pytest.approx(1 - report.test_rmse**2 / np.var(test.tips))
    assert report.train_rmse < report.cross_validated_rmse < 1.3 * report.train_rmse

    reasons = lake.set_aside.read(["21-05"]).select("bad_columns").collect()
    assert sorted(reasons) == [("pickup_hour",), ("tips",), ("tolls",)]
    weights = scoring.load_model(Lake(lake.spark, lake.root), "21-05").weights
    slots = [
        *(("pickup_day_of_week", day) for day in range(8)),
        *(("pickup_hour", hour) for hour in range(24)),
        *SMALL_FEATURE_SET.continuous,
        "license_index",
    ]
    weight_vector = np.array([weights.get(slot, 0) for slot in slots])
    stored_df = Lake(lake.spark, lake.root).test_results.read(["21-05"])
    for row in stored_df.withColumn("dense", vector_to_array("features")).collect():
        assert (row.features.size, list(row.features.toArray())) == (35, row.dense)
        assert row.prediction == pytest.approx(
            weights["intercept"] + row.features.dot(weight_vector)
        )

    with pytest.raises(OutputExistsError):
        training.train_model(lake, trips, "21-05", SETTINGS)
    with pytest.raises(TipsmithError, match="another split"):
        training.train_model(
            lake, trips, "21-05", replace(SETTINGS, seed=1), resume=True
        )


def test_holdout_rows_do_not_leak_into_model(spark, tmp_path, trips):
    test_ids = trips.toPandas().trip_id[~compute_train_mask(trips.toPandas())].tolist()
    is_test = col("trip_id").isin(test_ids)
    corrupted_df = trips.withColumns(
        {
            "tips": when(is_test, 99.0).otherwise(col("tips")),
            "hvfhs_license_num": when(is_test, "C3").otherwise(
                col("hvfhs_license_num")
            ),
        }
    )
    models = []
    for name, df in {"plain": trips, "spoiled": corrupted_df}.items():
        lake = Lake(spark, f"{tmp_path}/{name}")
        training.train_model(lake, df, "21-05", SETTINGS)
        models.append(lake.models.read().collect())
    assert_same_rows(*models)


def test_cross_validation_selects_penalty_when_model_overfits(trips):
    df = trips.dropna()
    features = Features.by_type(trips)
    cv_result = cross_validate(df, features, col("trip_id") % 3, penalties=[1.0, 0.0])
    assert cv_result.best_penalty == 1.0
    assert cv_result.best.train_rmse > fit_tip_model(df, features).train_rmse


def test_unseen_category_is_scored_as_average_category(trips):
    df = trips.dropna()
    model = fit_tip_model(df, SMALL_FEATURE_SET).model
    scored_df = score(model, df.withColumn("pickup_hour", lit(99)))
    (bias,) = scored_df.selectExpr("avg(prediction - tips)").first()
    assert bias == pytest.approx(0, abs=0.05)


def test_predictions_are_unchanged_when_licenses_exceed_collect_limit(
    lake, trips, monkeypatch
):
    df = trips.dropna().withColumn(
        "hvfhs_license_num", expr("string(trip_id * trip_id % 17)")
    )
    baseline_model = fit_tip_model(df, SMALL_FEATURE_SET).model
    expected = score(baseline_model, df).collect()
    for module in (labels, saved):
        monkeypatch.setattr(module, "MAX_COLLECTED_LABELS", 2)
    scoring.save_models(lake, {"many": fit_tip_model(df, SMALL_FEATURE_SET).model})
    loaded_model = scoring.load_model(lake, "many")
    assert not isinstance(loaded_model.licenses.labels, dict)
    assert_same_rows(score(loaded_model, df).collect(), expected)


def test_saved_model_preserves_custom_features(lake, trips):
    df = trips.dropna()
    features = Features(("pickup_zone",), ("trip_time",))
    scoring.save_models(lake, {"own": fit_tip_model(df, features).model})
    loaded_model = scoring.load_model(lake, "own")
    fit_kwargs = {"categories": features.categorical, "numbers": features.continuous}
    assert_least_squares(
        score(loaded_model, df).toPandas(), df.toPandas(), **fit_kwargs
    )
    with pytest.raises(SchemaError, match="trip_time"):
        score(loaded_model, df.drop("trip_time"))


def test_prediction_mismatch_raises_reconciliation_error(trips):
    model = fit_tip_model(trips.dropna(), SMALL_FEATURE_SET).model
    scoring.check_same_predictions(model, model, trips)
    modified_model = replace(model, weights={**model.weights, "tolls": 1.0})
    with pytest.raises(ReconciliationError):
        scoring.check_same_predictions(model, modified_model, trips)


def test_scoring_is_idempotent_and_counts_unscored_rows(spark, lake, trips):
    scoring.save_models(
        lake, {"21-05": fit_tip_model(trips.dropna(), SMALL_FEATURE_SET).model}
    )
    for _ in range(2):
        assert (
            scoring.score_with_latest(lake, trips, scoring.get_saved_models(lake)) == 2
        )
    assert Lake(spark, lake.root).scores.read().count() == 600


def test_training_error_lists_missing_columns(lake, trips):
    with pytest.raises(SchemaError, match="trip_id, tips"):
        training.train_model(lake, trips.drop("trip_id", "tips"), "21-05")


def test_monthly_training_skips_completed_months(spark, lake, trips, monkeypatch):
    unlabeled_trip = {**made_up.as_cleaned(made_up.trip(1, "2021-06")), "tips": None}
    trips = trips.union(made_up.make_df(spark, [unlabeled_trip], CLEANED_SCHEMA))
    training.train_monthly_models(lake, trips.where("file_month = '2021-04'"), SETTINGS)
    completed_mtimes = get_file_mtimes(lake.root, "*_21-04/*")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(scoring, "score", stop)
        training.train_monthly_models(Lake(spark, lake.root), trips, SETTINGS)
    model_mtimes = get_file_mtimes(lake.root, "tip_prediction_model_*/*")

    reports = training.train_monthly_models(Lake(spark, lake.root), trips, SETTINGS)
    assert get_file_mtimes(lake.root, "*_21-04/*") == completed_mtimes
    assert get_file_mtimes(lake.root, "tip_prediction_model_*/*") == model_mtimes
    row_counts = [
        (report.n_unusable, report.n_train + report.n_test)
        for report in reports.values()
    ]
    assert row_counts == [(2, 298), (1, 299), (1, 0)]
    assert [report.test_rmse is None for report in reports.values()] == [
        False,
        False,
        True,
    ]


def test_interrupted_run_reruns_only_incomplete_stages(spark, lake, monkeypatch):
    source_rows = made_up.generate_landed_trips(400, ["2021-04", "2021-05"])
    land_trips(lake, made_up.make_df(spark, source_rows, LANDED_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(scoring, "score", stop)
        reporting.run_landing_to_reports(lake, settings=SETTINGS)
    before = get_file_mtimes(lake.root, "*.parquet")

    monkeypatch.setattr(training, "cross_validate_groups", stop)
    report = reporting.run_landing_to_reports(Lake(spark, lake.root), settings=SETTINGS)
    after = get_file_mtimes(lake.root, "*.parquet")
    assert before.items() <= after.items()
    assert {path.parents[1].name for path in after.keys() - before.keys()} == {
        "trusted"
    }
    assert report.n_train + report.n_test == 400
    row_counts = [
        reporting.read_report(lake, name, "21-05").count() for name in reporting.REPORTS
    ]
    assert row_counts == [7, 30, 200, 7, 100]

    assert (
        reporting.run_landing_to_reports(Lake(spark, lake.root), settings=SETTINGS)
        == report
    )
    assert get_file_mtimes(lake.root, "*.parquet") == after
