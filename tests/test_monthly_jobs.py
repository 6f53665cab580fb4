"""Test the monthly model selection, decoding, refresh and compaction jobs."""

import logging
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests import brute_force, made_up
from tests.brute_force import filter_finite_rows, read, rmse, compute_train_mask
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith.errors import ReconciliationError
from tipsmith.jobs import (
    challengers,
    cleaning,
    compaction,
    decoding,
    refresh,
    scoring,
    training,
)
from tipsmith.jobs.landing import land_trips
from tipsmith.layout import CLEANED_SCHEMA, CORE_FEATURES, REISSUED_SCHEMA
from tipsmith.operators.validation import Features
from tipsmith.plans import modeling
from tipsmith.plans.inputs import read_models
from tipsmith.sources.lake import Lake

SMALL_FEATURE_SET = Features(
    ("pickup_month", "pickup_hour"), ("tolls", "base_passenger_fare")
)
ROWS = made_up.generate_cleaned_trips(300, ["2021-03", "2021-06"])


@pytest.fixture
def trips(spark):
    return made_up.make_df(spark, ROWS, CLEANED_SCHEMA)


def reopened(lake):
    return Lake(lake.spark, lake.root)


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_penalty_is_selected_per_month_by_cross_validation(spark, odd_dir):
    rows = brute_force.usable(read(odd_dir))
    actual = modeling.select_monthly_models(spark, odd_dir)
    grid = actual.toPandas()
    assert len(grid) == 5 * grid.file_month.nunique() > 5
    for month, month_grid in grid.groupby("file_month"):
        month_rows = rows[rows.file_month == month]
        train, test = (
            month_rows[compute_train_mask(month_rows)],
            month_rows[~compute_train_mask(month_rows)],
        )
        assert month_grid.penalty[month_grid.is_best].tolist() == [
            month_grid.penalty[month_grid.cv_rmse.idxmin()]
        ]
        for row in month_grid.itertuples():

            def holdout_rmse(train_rows, eval_rows, penalty=row.penalty):
                return rmse(
                    eval_rows.tips,
                    brute_force.fit_ridge(train_rows, penalty)(eval_rows),
                )

            fold_masks = [train.trip_id % 3 == fold for fold in range(3)]
            cv_rmse = np.mean(
                [holdout_rmse(train[~mask], train[mask]) for mask in fold_masks]
            )
            expected = cv_rmse, holdout_rmse(train, test)
            assert (row.n_train, row.n_test) == (len(train), len(test))
            assert (row.cv_rmse, row.test_rmse) == pytest.approx(expected, rel=1e-5)


def test_stored_feature_vectors_are_independent_of_other_months(spark, tmp_path, trips):
    settings = training.TrainingSettings(SMALL_FEATURE_SET, penalties=(0.0, 1.0))
    results = []
    for name, input_df in {
        "alone": trips.where("file_month = '2021-03'"),
        "all": trips,
    }.items():
        lake = Lake(spark, f"{tmp_path}/{name}")
        report = training.train_monthly_models(lake, input_df, settings)["2021-03"]
        results_df = spark.read.parquet(f"{lake.root}/trusted/test_results_21-03")
        assert results_df.schema["features"].dataType == VectorUDT()
        results.append(
            [
                (r.trip_id, *r.features.toArray(), r.prediction)
                for r in results_df.collect()
            ]
        )
    assert_same_rows(*results)
    best = min(report.grid, key=lambda candidate: candidate[1])
    assert best == pytest.approx(
        [report.penalty, report.cross_validated_rmse, report.test_rmse]
    )

    blocks = scoring.get_saved_models(reopened(lake)).blocks()
    assert [blocks[tag][0].width for tag in ("21-03", "21-06")] == [4, 7]
    assert scoring.load_model(reopened(lake), "21-03").features == SMALL_FEATURE_SET
    decoding.check_stored_predictions(lake, ["21-03", "21-06"])
    perturbed_df = results_df.withColumn("prediction", col("prediction") + 0.01)
    lake.test_results.commit({"21-03": lake.test_results.stage(perturbed_df, "21-03")})
    with pytest.raises(ReconciliationError, match="21-03"):
        decoding.check_stored_predictions(lake, ["21-03"])


def test_refresh_recomputes_only_reissued_months_even_after_interruption(
    spark, lake, trips, odd_dir, monkeypatch
):
    models = read_models(spark, odd_dir)
    cleaning.write_cleaned(lake, trips)
    assert refresh.refresh_scores(lake, models) == ["2021-03", "2021-06"]
    march_mtimes = get_file_mtimes(lake.root, "month=2021-03/*")
    june_trip = made_up.trip(1, "2021-06", issued_at=datetime(2021, 9, 1))
    reissued_df = made_up.make_df(spark, [june_trip], REISSUED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "tagged_scores", stop)
        refresh.refresh_after_reissue(lake, reissued_df, models)
    assert refresh.refresh_after_reissue(reopened(lake), reissued_df, models) == [
        "2021-06"
    ]
    assert get_file_mtimes(lake.root, "month=2021-03/*") == march_mtimes

    all_mtimes = get_file_mtimes(lake.root, "*.parquet")
    assert refresh.refresh_after_reissue(reopened(lake), reissued_df, models) == []
    assert get_file_mtimes(lake.root, "*.parquet") == all_mtimes
    report = spark.read.parquet(
        refresh.scored_tips_by_day(lake).path(refresh.ALL_MONTHS)
    )
    scores = reopened(lake).scores.read().toPandas()
    assert (len(scores), report.toPandas().n_trips.sum()) == (
        151,
        len(brute_force.filter_within_caps(scores)),
    )


def test_compaction_preserves_rows_and_allows_later_appends(
    spark, lake, trips, monkeypatch
):
    table = lake.cleaned
    for _ in range(2):
        table.commit(table.append_by(trips.repartition(3), col("file_month")))
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(
            table,
            "read_from_footers",
            lambda datasets: table.read_datasets(datasets).limit(9),
        )
        compaction.compact_months(lake, ["2021-03"])

    [march_result] = compaction.compact_months(lake, ["2021-03"])
    assert (march_result.n_files_before, march_result.n_files_after) == (6, 1)
    compacted_mtimes = get_file_mtimes(lake.root, "cleaned_trips/month=2021-03/part-*")
    assert [result.n_files_before for result in compaction.compact_months(lake)] == [
        1,
        6,
    ]
    assert (
        get_file_mtimes(lake.root, "cleaned_trips/month=2021-03/part-*").items()
        == compacted_mtimes.items()
    )
    table.commit(table.append_by(trips, col("file_month")))
    stored_df = spark.read.parquet(*map(table.path, table.keys()))
    assert stored_df.dtypes == trips.dtypes
    assert_same_rows(stored_df.collect(), trips.collect() * 3)


def test_tip_probability_model_minimizes_log_loss(spark, lake, larger_dir):
    trips = spark.read.parquet(f"{larger_dir}/cleaned_trips.parquet")
    result = challengers.train_tip_chance(lake, trips)
    scored = result.scored.toPandas()
    rows = filter_finite_rows(read(larger_dir), [*CORE_FEATURES, "tips"])
    assert (len(scored), result.n_unusable) == (
        len(rows),
        len(read(larger_dir)) - len(rows),
    )

    def log_loss(df, probability):
        return -np.log(np.where(df.tips > 0, probability, 1 - probability)).mean()

    train = scored[compute_train_mask(scored)]
    test = scored[~compute_train_mask(scored)]
    min_loss = log_loss(
        train, brute_force.fit_logistic(train, challengers.TIP_PROBABILITY_FEATURES)
    )
    assert log_loss(train, train.tip_chance) == pytest.approx(min_loss, abs=1e-3)
    probabilities = test.tip_chance.to_numpy()
    concordance = np.sign(
        probabilities[test.tipped][:, None] - probabilities[~test.tipped]
    )
    expected = {
        "log_loss": log_loss(test, test.tip_chance),
        "roc_area": (concordance.mean() + 1) / 2,
    }
    assert result.test_errors == pytest.approx(expected, abs=1e-3)
    assert challengers.challenger_results(lake).read().count() == len(test)
    assert scoring.load_mllib_model(lake, "tip-chance").stages[-1].numFeatures > 30


def test_tip_probability_model_scores_after_cleaning_in_same_session(
    spark, lake, data_dir
):
    land_trips(lake, spark.read.parquet(f"{data_dir}/trips.parquet"))
    cleaning.clean_months(lake)
    result = challengers.train_tip_chance(lake, lake.cleaned.read())
    min_prob, max_prob = result.scored.agg(
        F.min("tip_chance"), F.max("tip_chance")
    ).first()
    assert 0 <= min_prob < max_prob <= 1


def test_boosted_trees_error_is_comparable_to_linear_baseline(spark, lake, larger_dir):
    trips = spark.read.parquet(f"{larger_dir}/cleaned_trips.parquet")
    result = challengers.train_boosted_trees(lake, trips)
    scored = result.scored.toPandas()
    numeric_cols = challengers.TREE_FEATURES.continuous
    assert len(scored) == len(
        filter_finite_rows(read(larger_dir), [*numeric_cols, "tips"])
    )
    coefficients = brute_force.fit_least_squares(
        scored[compute_train_mask(scored)], numeric_cols
    )
    scored["baseline"] = (
        brute_force.build_design_matrix(scored, numeric_cols) @ coefficients
    )
    train = scored[compute_train_mask(scored)]
    test = scored[~compute_train_mask(scored)]
    assert rmse(train.tips, train.prediction) <= 1.02 * rmse(train.tips, train.baseline)
    tree_residuals = test.tips - test.prediction
    baseline_residuals = test.tips - test.baseline
    assert tree_residuals.abs().mean() <= 1.05 * baseline_residuals.abs().mean()
    assert result.test_errors["rmse"] == pytest.approx(rmse(tree_residuals, 0))
    assert result.test_errors["baseline_rmse"] == pytest.approx(
        rmse(baseline_residuals, 0)
    )


def test_boosted_trees_use_all_training_rows_in_bounded_partitions(
    spark, lake, data_dir, monkeypatch
):
    monkeypatch.setattr(challengers, "TREE_ROWS_PER_TASK", 40, raising=False)
    partition_sizes = []
    original_fit = challengers.mllib.fit_pipeline

    def fit_and_record_sizes(pipeline, df):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(pipeline, df)

    monkeypatch.setattr(challengers.mllib, "fit_pipeline", fit_and_record_sizes)
    trips = spark.read.parquet(f"{data_dir}/cleaned_trips.parquet")
    scored = challengers.train_boosted_trees(lake, trips, n_trees=1).scored.toPandas()
    assert sum(partition_sizes) == compute_train_mask(scored).sum() > 400
    assert max(partition_sizes) <= 40


def test_best_ridge_model_is_saved(spark, lake, data_dir, monkeypatch):
    monkeypatch.setattr(Lake, "scratch", lambda spark: lake)
    best_penalty = (
        modeling.tune_ridge_penalty(spark, data_dir).where("is_best").first().penalty
    )
    rows = filter_finite_rows(read(data_dir), [*CORE_FEATURES, "tips"])
    saved_coefficients = [
        row.coefficient for row in reopened(lake).core_models.read(["ridge"]).collect()
    ]
    assert saved_coefficients == pytest.approx(
        brute_force.fit_least_squares(rows, CORE_FEATURES, best_penalty)
    )


def test_model_with_zones_logs_test_metrics(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "tipsmith"):
        test = (
            modeling.tip_model_with_zones(spark, data_dir)
            .where("split = 'test'")
            .toPandas()
        )
    [logged_metrics] = [
        record.args for record in caplog.records if record.name == modeling.__name__
    ]
    test_rmse = rmse(test.tips, test.prediction)
    assert logged_metrics == pytest.approx(
        (test_rmse, 1 - test_rmse**2 / np.var(test.tips))
    )
