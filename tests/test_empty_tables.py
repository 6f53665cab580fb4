"""Check that every query runs on empty trip tables and returns the expected row count."""

import pytest

from tipsmith.plans.catalog import named_queries

# Expected row counts for queries whose output size does not depend on the input trips.
FIXED_ROW_COUNTS = {
    "capped_training_comparison": 4,
    "cross_validate": 2,
    "cross_validate_tip_model": 3,
    "explore_landing_trips": 24,
    "feature_layout_by_type": 25,
    "fit_line": 1,
    "measure_correlations": 45,
    "metric_confidence_intervals": 2,
    "null_counts": 1,
    "order_by_category": 7,
    "regression_metrics": 1,
    "report_tip_ratio_by_day": 7,
    "report_tips_by_day": 7,
    "run_landing_to_reports": 14,
    "sampled_profile": 10,
    "stream_tips_by_day": 7,
    "summary_stats": 18,
    "table_shape": 1,
    "tips_by_day": 7,
    "tips_by_weekday_and_hour": 168,
    "trip_fit_line": 1,
    "unseen_values_by_model": 45,
}


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_empty_input(spark, empty_dir, name):
    assert len(
        named_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
