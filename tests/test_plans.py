"""Tests for the physical plan properties that determine cost at scale."""

import re

import pytest
from pyspark.sql.functions import avg, col, expr

from tipsmith.jobs import training
from tipsmith.models.tip_model import score_with_selected_model, with_feature_vectors
from tipsmith.operators.cleaning import clean_trips
from tipsmith.operators.sampling import sample_rows, train_test_split
from tipsmith.operators.validation import filter_unusable_rows, filter_usable_rows
from tipsmith.plans import cleaning, features, landing, modeling, reports, steps
from tipsmith.plans.inputs import read_models
from tipsmith.session import JIT_METHOD_LIMIT
from tipsmith.sources.inputs import read_table


@pytest.fixture
def explain(capsys, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.codegen.hugeMethodLimit": 65535,
        }
    )

    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def get_scanned_columns(plan):
    """Return the set of columns read by each Parquet scan in the plan."""
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: clean_trips(read_table(spark, data_dir, "trips")),
        cleaning.conform_drifted_files,
        features.train_test_split,
        features.license_frequency_index,
        features.assemble_feature_vectors,
        features.compact_one_hot_vectors,
        reports.trip_residuals_and_totals,
        steps.sample_rows,
        steps.score,
    ],
)
def test_row_level_queries_have_no_shuffle_or_python_udf(
    spark, data_dir, explain, query
):
    assert not re.search(
        "Exchange|Python|InArrow|InPandas", explain(query(spark, data_dir))
    )


def test_tips_by_day_prunes_columns_and_pushes_down_cap_filters(
    spark, data_dir, explain
):
    plan = explain(reports.report_tips_by_day(spark, data_dir))
    assert get_scanned_columns(plan) == [
        {"base_passenger_fare", "tips", "prediction", "dropoff_day_of_week"}
    ]
    assert (
        "LessThanOrEqual(base_passenger_fare,40.0), LessThanOrEqual(tips,100.0)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        landing.explore_landing_trips,
        landing.sampled_profile,
        landing.null_counts_by_month,
        landing.duplicate_audit_by_month,
        landing.monthly_revenue_trend,
        landing.revenue_forecast,
        modeling.compare_saved_models,
        reports.regression_metrics,
        reports.metrics_by_segment,
        reports.trip_fit_line,
    ],
)
def test_query_uses_single_scan(spark, data_dir, explain, query):
    assert len(get_scanned_columns(explain(query(spark, data_dir)))) == 1


@pytest.mark.parametrize(
    "query", [landing.preview_each_month, reports.largest_residuals_by_month]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, explain, query):
    plan = explain(query(spark, data_dir), "simple")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_monthly_test_sets_push_down_month_filter(
    spark, lake, data_dir, explain, monkeypatch
):
    original_stage = training.stage_test_results
    test_dfs = {}

    def spy_stage(lake, model, tag, test):
        test_dfs[tag] = test
        return original_stage(lake, model, tag, test)

    monkeypatch.setattr(training, "stage_test_results", spy_stage)
    training.train_monthly_models(lake, read_table(spark, data_dir, "cleaned_trips"))
    assert len(test_dfs) == 4
    for tag, test_df in test_dfs.items():
        assert re.search(
            rf"PushedFilters: .*EqualTo\(file_month,20{tag}\)", explain(test_df)
        )


def test_sampled_profile_samples_and_aggregates_before_shuffle(
    spark, data_dir, explain
):
    plan = explain(landing.sampled_profile(spark, data_dir), "simple")
    pre_shuffle_plan = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert re.search(r"(?s)Aggregate.*partial_.*Filter.*row_index", pre_shuffle_plan)
    assert "Exchange" not in explain(sample_rows(read_table(spark, data_dir, "trips")))


def test_reading_one_month_prunes_other_partitions(spark, lake):
    df = spark.range(9).withColumn("key", expr("string(id % 3)"))
    table = lake.monthly("raw", "numbers")
    table.commit(table.stage_by(df, col("key")))
    assert all("/month=1/" in path for path in table.read(["1"]).inputFiles())


@pytest.mark.parametrize("copies", [1, 12])
def test_largest_expressions_stay_under_jit_method_limit(
    spark, data_dir, explain, copies
):
    trips_df = read_table(spark, data_dir, "cleaned_trips")
    _, latest_model = read_models(spark, data_dir).load_latest()
    models = [latest_model] * copies
    _, test_df = train_test_split(filter_usable_rows(trips_df))
    scored_df = score_with_selected_model(models, test_df, col("trip_id") % copies)
    codegen_heavy_dfs = [
        with_feature_vectors(latest_model, scored_df),
        scored_df.where("prediction > 1").agg(avg("prediction")),
        filter_unusable_rows(trips_df),
    ]
    for df in codegen_heavy_dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_LIMIT
