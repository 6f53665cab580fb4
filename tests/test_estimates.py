"""Test sketches, samples, densities and bootstraps against exact or brute-force results."""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import get, lit, rand, spark_partition_id

from tests import brute_force
from tests.brute_force import filter_within_caps, filter_finite_rows, read
from tests.support import assert_same_rows, connect_duckdb
from tipsmith.layout import MEASURES
from tipsmith.operators import profiling, sampling, sketches
from tipsmith.operators.distributions import density_curve, histogram
from tipsmith.operators.evaluation import metric_intervals, regression_metrics
from tipsmith.operators.lines import fit_line_band
from tipsmith.operators.moments import correlations
from tipsmith.operators.reports import actual_vs_predicted
from tipsmith.plans import landing, reports, steps
from tipsmith.sources.inputs import create_local_df


@pytest.fixture(params=["larger_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(values, estimate, probability):
    """Assert that the estimate is one of the values and has a rank error of at most 0.1%."""
    values, tolerance = np.asarray(values), 0.001 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() + 1 - tolerance <= probability * len(values)
    assert (values <= estimate).sum() + tolerance >= probability * len(values)


def assert_matches_bootstrap_ci(resampled, lo, hi):
    """Assert that the bounds are near the 2.5th and 97.5th percentiles of a reference bootstrap."""
    lo_min, lo_max, hi_min, hi_max = np.quantile(
        resampled, [0.008, 0.055, 0.945, 0.992], axis=0
    )
    assert np.all((lo_min - 1e-9 <= lo) & (lo <= lo_max + 1e-9))
    assert np.all((hi_min - 1e-9 <= hi) & (hi <= hi_max + 1e-9))


def assert_confidence_band(band, x, y):
    def fit_line(xs, ys):
        return (
            np.polyval(np.polyfit(xs, ys, 1), band.x) if xs.min() < xs.max() else None
        )

    assert list(band.x) == pytest.approx(np.linspace(min(x), max(x), 100))
    assert list(band.fit) == pytest.approx(fit_line(np.asarray(x), y))
    assert_matches_bootstrap_ci(brute_force.bootstrap(fit_line, x, y), band.lo, band.hi)


def assert_density(curve, values):
    values = np.asarray(values)
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    curve = curve.toPandas().sort_values("point")
    assert list(curve.x) == pytest.approx(grid)
    assert list(curve.density) == pytest.approx(exact, abs=0.0005 * exact.max())
    bin_width = np.ptp(grid) / 30
    assert list(curve.expected_trips) == pytest.approx(
        curve.density * len(values) * bin_width
    )


def test_landed_trips_profile_matches_exact_stats(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "tipsmith"):
        profile = landing.explore_landing_trips(spark, tables).collect()
    conn = connect_duckdb(tables)
    trips = read(tables, "trips")
    [(n_distinct,)] = conn.sql(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM trips)"
    ).fetchall()
    assert f"{len(trips)} rows, {n_distinct} without copies" in caplog.text
    assert [row.column_name for row in profile] == list(trips.columns[2:])
    for row in profile:
        counts = conn.sql(
            f"SELECT count(*), countif({row.column_name} IS NULL) FROM trips"
        )
        assert [(row.n_rows, row.n_null)] == counts.fetchall()
        if not pd.api.types.is_numeric_dtype(trips[row.column_name]):
            assert set(row[3:]) == {None}
            continue
        values = filter_finite_rows(trips, [row.column_name])[row.column_name]
        assert (
            row.n_values,
            row.mean,
            row.stddev,
            row.min_value,
            row.max_value,
        ) == pytest.approx(tuple(values.agg(["count", "mean", "std", "min", "max"])))
        for estimate, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_approx_quantile(values, estimate, probability)


def test_residual_quantiles(spark, tables):
    rows = filter_finite_rows(read(tables, "scored_trips"), ["tips", "prediction"])
    keys = [rows.file_month, rows.dropoff_day_of_week.fillna(0)]
    groups = (rows.tips - rows.prediction).groupby(keys)
    actual = reports.approx_residual_quantiles(spark, tables).collect()
    assert len(actual) == groups.ngroups
    for month, day, n_trips, *estimates in actual:
        residuals = groups.get_group((month, day or 0))
        assert n_trips == len(residuals)
        for estimate, probability in zip(
            estimates, (0.01, 0.05, 0.5, 0.95, 0.99), strict=True
        ):
            assert_approx_quantile(residuals, estimate, probability)


def test_small_distinct_counts_are_exact(spark, odd_dir):
    sql = """UNPIVOT (SELECT file_month, count(DISTINCT COLUMNS(* EXCLUDE (file_month)))
                      FROM trips GROUP BY 1) ON COLUMNS(* EXCLUDE (file_month))"""
    actual = landing.approx_distinct_by_month(spark, odd_dir).collect()
    assert_same_rows(actual, connect_duckdb(odd_dir).sql(sql).fetchall())


def test_large_distinct_counts_are_close_and_ignore_duplicates(spark):
    unique_df = spark.range(200_000, numPartitions=1)
    duplicated_df = unique_df.union(spark.range(200_000, numPartitions=5))
    first, second = (
        sketches.approx_distinct(df, ["id"]).first()
        for df in (unique_df, duplicated_df)
    )
    assert first.n_distinct == second.n_distinct == pytest.approx(200_000, rel=0.03)


def test_sketches_stay_accurate_after_two_stage_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    n = 600_000
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    ids = spark.range(n, numPartitions=7)
    df = ids.selectExpr(f"id * 7919 % {n} AS rank", "double(NULL) AS none")
    null_row, rank_row = sorted(
        sketches.approx_quantiles(df, df.columns, [], probabilities).collect()
    )
    assert null_row == ("none", 0, None, None, None)
    assert rank_row.n_values == n
    assert rank_row[2:] == pytest.approx(
        [p * n for p in probabilities.values()], abs=0.001 * n
    )
    assert sketches.approx_distinct(df, ["rank"]).first().n_distinct == pytest.approx(
        n, rel=0.03
    )


def test_sampled_profile_approximates_full_dataset(spark, larger_dir):
    trips = read(larger_dir, "trips")
    profile = landing.sampled_profile(spark, larger_dir).collect()
    assert_same_rows(profile, landing.sampled_profile(spark, larger_dir).collect())
    assert {row.column_name for row in profile} == set(MEASURES)
    for row in profile:
        values = filter_finite_rows(trips, [row.column_name])[row.column_name]
        tolerance = 1 / np.sqrt(len(values) / 4)
        assert row.n_sampled == pytest.approx(
            len(trips) / 4, abs=2 * np.sqrt(len(trips))
        )
        assert row.mean == pytest.approx(
            values.mean(), abs=5 * values.std() * tolerance
        )
        assert (
            values.quantile(0.5 - 3 * tolerance)
            <= row.median
            <= values.quantile(0.5 + 3 * tolerance)
        )
        assert {row.min_value, row.max_value} <= set(values)


def test_profile_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    df = spark.range(900, numPartitions=7).selectExpr(
        "1e9D + id * id AS x", "string(id) AS text"
    )
    assert_same_rows(
        profiling.sampled_profile(df).collect(),
        profiling.sampled_profile(df.repartition(2)).collect(),
    )
    stat_cols = [
        "column_name",
        "n_rows",
        "n_values",
        "mean",
        "stddev",
        "min_value",
        "max_value",
    ]
    approx_df, exact_df = (
        profiling.summary_stats(df, exact=flag) for flag in (False, True)
    )
    assert_same_rows(
        approx_df.select(stat_cols).collect(), exact_df.select(stat_cols).collect()
    )


def test_scored_trips_sample_takes_ten_percent_per_month(spark, tables):
    sample_df = reports.sample_scored_trips(spark, tables)
    full_df = spark.read.parquet(f"{tables}/scored_trips.parquet").select(
        sample_df.columns
    )
    assert sample_df.exceptAll(full_df).isEmpty()
    sample_counts = dict(sample_df.groupBy("file_month").count().collect())
    for month, n in full_df.groupBy("file_month").count().collect():
        assert sample_counts.get(month, 0) / n == pytest.approx(
            0.1, abs=1.5 / np.sqrt(n)
        )


def test_sample_is_independent_of_partitioning_and_proportional_for_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 64)
    df = spark.range(9000, numPartitions=2).selectExpr("least(id, 6000) AS key")
    sample = sampling.sample_rows(df).collect()
    assert_same_rows(
        sample, sampling.sample_rows(df.orderBy(rand(1)).repartition(5)).collect()
    )
    assert sample.count((6000,)) == 300
    assert len(sample) == pytest.approx(900, abs=90)


def test_file_sample_ignores_input_splits_and_samples_duplicates_independently(
    spark, tmp_path, configure
):
    table = pa.table(
        {"number": range(9000), "key": [min(n, 6000) for n in range(9000)]}
    )
    pq.write_table(table, tmp_path / "rows.parquet", row_group_size=500)
    unsplit_sample = sampling.sample_rows(spark.read.parquet(str(tmp_path))).collect()
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    split_df = sampling.sample_rows(spark.read.parquet(str(tmp_path)).select("key"))
    assert split_df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(split_df.collect(), [(row.key,) for row in unsplit_sample])
    assert len(unsplit_sample) == pytest.approx(900, abs=90)
    assert split_df.where("key = 6000").count() == pytest.approx(300, abs=50)


@pytest.mark.parametrize("exact", [False, True])
def test_string_min_and_max_use_code_point_order(spark, exact):
    strings = lit([None, "b", "\uff21", "\U0001f695", " "])
    df = spark.range(5, numPartitions=3).withColumn("code", get(strings, "id"))
    actual = profiling.summary_stats(df, exact=exact, text_range=True)
    assert_same_rows(
        actual.select(
            "column_name", "n_null", "max_value", "min_text", "max_text"
        ).collect(),
        [("id", 0, 4.0, None, None), ("code", 1, None, " ", "\U0001f695")],
    )


@pytest.mark.parametrize("key", ["trip_id", None])
def test_train_test_split_is_disjoint_exhaustive_and_grouped_by_id(spark, key):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 5) AS trip_id")
    splits = sampling.train_test_split(df.repartition(3), key=key)
    train, test = (split.collect() for split in splits)
    assert_same_rows(train + test, df.collect())
    assert not set(train) & set(test)
    assert len(train) / 6000 == pytest.approx(0.7, abs=0.03)


def test_histogram_closes_last_bin_and_pads_range_of_constant_column(spark):
    df = spark.range(31).selectExpr(
        "id AS steps", "2D AS flat", "double('nan') AS nothing"
    )
    bins = (
        histogram(df, df.columns).toPandas().sort_values("bin").groupby("column_name")
    )
    assert list(bins.groups) == ["flat", "steps"]
    assert list(bins.get_group("steps").n_trips) == [1] * 29 + [2]
    flat = bins.get_group("flat")
    assert (flat.bin_lo.min(), flat.bin_hi.max(), flat.n_trips.iloc[15]) == (
        1.5,
        2.5,
        31,
    )


def test_residual_and_prediction_densities_match_exact_kde(spark, tables):
    scored = read(tables, "scored_trips")
    rows = filter_finite_rows(filter_within_caps(scored), ["prediction"])
    assert_density(
        reports.report_residual_density(spark, tables), rows.tips - rows.prediction
    )
    predictions = filter_finite_rows(scored, ["prediction"]).prediction
    assert_density(steps.density_curve(spark, tables), predictions)


def test_density_handles_mass_concentrated_between_grid_points(spark):
    values = [*np.random.default_rng(0).normal(0, 1, 20_000), -1e4, 1.013e4]
    assert_density(
        density_curve(create_local_df(spark, zip(values), "v double"), "v"), values
    )
    assert density_curve(spark.range(5).selectExpr("1D AS v"), "v").isEmpty()


def test_confidence_band_for_day_of_week_means(spark, tables):
    rows = filter_within_caps(read(tables, "scored_trips")).replace(
        [np.inf, -np.inf], np.nan
    )
    by_day = rows[rows.dropoff_day_of_week.between(1, 7)].groupby("dropoff_day_of_week")
    band = reports.report_actual_vs_predicted(spark, tables).toPandas()
    assert_confidence_band(band, by_day.tips.mean(), by_day.prediction.mean())
    assert list(band.fit) == pytest.approx(band.intercept + band.slope * band.x)


def test_actual_vs_predicted_is_empty_for_constant_tips(spark, data_dir):
    scored = spark.read.parquet(f"{data_dir}/scored_trips.parquet")
    assert actual_vs_predicted(
        scored.withColumn("tips", scored.trip_id * 0 + 0.1)
    ).isEmpty()


def test_confidence_bands_for_individual_trips(spark, tables):
    rows = filter_finite_rows(
        filter_within_caps(read(tables, "scored_trips")), ["prediction"]
    )
    assert_confidence_band(
        reports.trip_fit_line_band(spark, tables).toPandas(), rows.tips, rows.prediction
    )
    rows = filter_finite_rows(read(tables), ["base_passenger_fare", "tips"])
    assert_confidence_band(
        steps.fit_line_band(spark, tables).toPandas(),
        rows.base_passenger_fare,
        rows.tips,
    )


def test_confidence_band_handles_extreme_outlier_and_is_independent_of_partitioning(
    spark,
):
    rng = np.random.default_rng(2)
    x = np.r_[rng.normal(1e6, 1, 399), 1e6 + 5000]
    y = 0.5 * x + rng.normal(0, 0.01, 400)
    df = create_local_df(spark, zip(x, y), "x double, y double")
    band = fit_line_band(df, "x", "y")
    assert_confidence_band(band.toPandas(), x, y)
    assert_same_rows(
        band.collect(), fit_line_band(df.repartition(5), "x", "y").collect()
    )
    assert fit_line_band(df.withColumn("x", lit(1.0)), "x", "y").isEmpty()


def test_metric_confidence_intervals_match_bootstrap(spark, tables):
    rows = filter_finite_rows(read(tables, "scored_trips"), ["tips", "prediction"])
    metrics = {
        "rmse": brute_force.rmse,
        "r2": lambda tips, predicted: 1
        - brute_force.rmse(tips, predicted) ** 2 / np.var(tips),
    }
    actual = reports.metric_confidence_intervals(spark, tables).collect()
    assert [row.metric for row in actual] == list(metrics)
    for name, estimate, lo, hi in actual:
        assert estimate == pytest.approx(metrics[name](rows.tips, rows.prediction))
        assert_matches_bootstrap_ci(
            brute_force.bootstrap(metrics[name], rows.tips, rows.prediction), lo, hi
        )


def test_r2_can_be_negative_and_is_null_for_constant_tips(spark):
    pairs = [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)]
    scored = create_local_df(spark, pairs, "tips double, prediction double")
    assert regression_metrics(scored).first() == pytest.approx(
        (3, (4 / 3) ** 0.5, 2 / 3, -1)
    )
    constant_df = scored.withColumn("tips", lit(0.1)).repartition(3)
    assert regression_metrics(constant_df).first().r2 is None
    assert metric_intervals(constant_df).collect()[1] == ("r2", None, None, None)


def test_correlation_is_numerically_stable_for_large_means(spark):
    ids = spark.range(1000, numPartitions=3)
    df = ids.selectExpr("1e9D + id % 7 AS a", "id % 7 - 1e9D AS b", "0.1D AS c")
    expected = [("a", "b", 1000, 1.0), ("a", "c", 1000, None), ("b", "c", 1000, None)]
    assert_same_rows(correlations(df, df.columns).collect(), expected)
