"""Check that reports built from shared scans match the same reports built individually."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, assert_same_table
from tipsmith.jobs.reporting import REPORTS, read_report, write_reports
from tipsmith.operators import reports
from tipsmith.operators.distributions import Spread
from tipsmith.operators.report_set import ReportSet
from tipsmith.operators.sampling import sample_rows
from tipsmith.session import run_concurrently
from tipsmith.sources.inputs import read_table


def build_batched_reports(scored_df):
    report_set = ReportSet(scored_df)
    tables = run_concurrently(
        scored_df.sparkSession,
        lambda name: REPORTS[name](report_set).toArrow(),
        REPORTS,
    )
    return dict(tables)


def assert_matches_individual_reports(scored_df):
    for name, report in build_batched_reports(scored_df).items():
        assert_same_table(report, getattr(reports, name)(scored_df).toArrow())


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir", "empty_dir"])
def test_batched_reports_match_individual_reports(spark, request, folder):
    assert_matches_individual_reports(
        read_table(spark, request.getfixturevalue(folder), "scored_trips")
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"tips": "2D", "prediction": "0.5D"},
        {"prediction": "double('NaN')"},
        {"dropoff_day_of_week": "int(nullif(trip_id % 20, 3))"},
    ],
    ids=["one residual", "no residuals", "unknown days"],
)
def test_batched_reports_match_individual_reports_on_degenerate_scores(
    spark, data_dir, changes
):
    columns = {name: expr(sql) for name, sql in changes.items()}
    assert_matches_individual_reports(
        read_table(spark, data_dir, "scored_trips").withColumns(columns)
    )


def test_batched_reports_scan_input_twice(spark, data_dir):
    scored_df = read_table(spark, data_dir, "scored_trips")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_batched_reports(scored_df.mapInArrow(count_rows, scored_df.schema))
    assert rows_read.value == 2 * scored_df.count()


def test_write_reports_samples_all_reports_except_tips_by_day(spark, lake, data_dir):
    scored_df = read_table(spark, data_dir, "scored_trips")
    lake.test_results.create(scored_df, "20-11")
    assert write_reports(lake, "20-11", sample_share=0.5) == list(REPORTS)
    for name in REPORTS:
        input_df = (
            scored_df
            if name == "tips_by_day"
            else sample_rows(scored_df, 0.5, key="trip_id")
        )
        expected_df = getattr(reports, name)(input_df)
        assert_same_rows(
            read_report(lake, name, "20-11").collect(), expected_df.collect()
        )
    assert write_reports(lake, "20-11") == []


def test_pooled_spread_matches_spread_of_all_values():
    def compute_spread(values):
        return Spread(
            len(values), values.mean(), values.var(), values.min(), values.max()
        )

    values = 1e9 + np.sort(np.random.default_rng(0).normal(size=100))
    partial_spreads = [Spread(), *map(compute_spread, np.split(values, [1, 30]))]
    assert Spread.pooled(partial_spreads) == pytest.approx(compute_spread(values))
    assert Spread.pooled([Spread()]) == Spread()
