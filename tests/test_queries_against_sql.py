"""Check that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tipsmith.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    landing,
    landing_sql,
    modeling,
    modeling_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    landing.land_monthly_files: landing_sql.LANDED_MONTHS,
    landing.null_counts_by_month: landing_sql.NULL_COUNTS_BY_MONTH,
    landing.drop_duplicate_trips: landing_sql.DISTINCT_TRIPS,
    landing.duplicate_audit_by_month: landing_sql.DUPLICATES_BY_MONTH,
    landing.preview_each_month: landing_sql.FIRST_TRIPS_BY_MONTH,
    landing.code_value_counts: landing_sql.CODE_VALUE_COUNTS,
    landing.measure_histograms: landing_sql.MEASURE_HISTOGRAMS,
    landing.landing_quality_by_month: landing_sql.QUALITY_ISSUES_BY_MONTH,
    landing.airport_fee_fill_audit: landing_sql.AIRPORT_FEE_FILL,
    landing.tips_by_weekday_and_hour: landing_sql.TIPS_BY_WEEKDAY_AND_HOUR,
    landing.tip_ratio_by_route: landing_sql.TIP_RATIO_BY_ROUTE,
    landing.monthly_revenue_trend: landing_sql.REVENUE_TREND,
    cleaning.clean_trips: cleaning_sql.CLEANED_TRIPS,
    cleaning.clean_trips_corrected: cleaning_sql.CORRECTED_TRIPS,
    cleaning.conform_drifted_files: cleaning_sql.CONFORMED_TRIPS,
    cleaning.replace_reissued_months: cleaning_sql.TRIPS_AT_LATEST_ISSUE,
    cleaning.refresh_after_reissue: cleaning_sql.PUBLISHED_MONTHS,
    cleaning.publish_issue_history: cleaning_sql.MONTHS_AS_OF_EACH_ISSUE,
    cleaning.upsert_current_trips: cleaning_sql.CURRENT_TRIPS,
    cleaning.reissue_changes: cleaning_sql.REISSUE_CHANGES,
    cleaning.validate_training_rows: cleaning_sql.TRAINING_ROW_VALIDATION,
    features.exact_summary_by_month: features_sql.SUMMARY_BY_MONTH,
    features.measure_correlations: features_sql.MEASURE_CORRELATIONS,
    features.feature_drift_by_month: features_sql.DRIFT_BY_MONTH,
    features.impute_missing_features: features_sql.IMPUTED_TRIPS,
    features.trip_history_features: features_sql.TIP_HISTORIES,
    features.train_test_split: features_sql.SPLIT_TRIPS,
    features.license_frequency_index: features_sql.LICENSE_RANKS,
    features.feature_layout_by_type: features_sql.FEATURE_LAYOUT,
    features.one_hot_calendar_fields: features_sql.CALENDAR_SLOTS,
    features.assemble_feature_vectors: features_sql.FEATURE_VECTORS,
    features.compact_one_hot_vectors: features_sql.COMPACT_SLOTS,
    modeling.score_with_saved_model: modeling_sql.SAVED_MODEL_SCORES,
    modeling.decode_stored_features: modeling_sql.TEST_SLOT_TOTALS,
    modeling.compare_saved_models: modeling_sql.SAVED_MODEL_ERRORS,
    modeling.tip_lines_by_zone: modeling_sql.TIP_LINES_BY_ZONE,
    modeling.unseen_values_by_model: modeling_sql.UNSEEN_VALUES,
    reports.report_tips_by_day: reports_sql.TIPS_BY_DAY,
    reports.report_residual_histogram: reports_sql.RESIDUAL_HISTOGRAM,
    reports.report_tip_ratio_by_day: reports_sql.TIP_RATIO_BY_DAY,
    reports.trip_residuals_and_totals: reports_sql.REPORT_ROWS,
    reports.cap_exclusions_by_month: reports_sql.CAP_EXCLUSIONS,
    reports.trip_fit_line: reports_sql.TRIP_LINES,
    reports.regression_metrics: reports_sql.METRICS_BY_MONTH,
    reports.metrics_by_segment: reports_sql.METRICS_BY_SEGMENT,
    reports.residuals_by_pickup_zone: reports_sql.RESIDUALS_BY_ZONE,
    reports.calibration_by_decile: reports_sql.CALIBRATION,
    reports.largest_residuals_by_month: reports_sql.LARGEST_RESIDUALS,
    streams.stream_clean_trips: cleaning_sql.CLEANED_TRIPS,
    streams.stream_drop_duplicates: landing_sql.DISTINCT_TRIPS,
    streams.stream_score_trips: streams_sql.LANDED_TRIP_SCORES,
    streams.stream_apply_reissues: streams_sql.LATEST_ISSUE_TOTALS,
    streams.stream_tips_by_day: reports_sql.TIPS_BY_DAY,
    streams.stream_hourly_tips: streams_sql.HOURLY_TIPS,
    streams.stream_model_error_by_date: streams_sql.ERRORS_BY_DATE,
    steps.scan_parquet: steps_sql.LANDED_ROWS,
    steps.write_cleaned: steps_sql.CLEANED_ROWS,
    steps.write_scored: steps_sql.TEST_FEATURE_VECTORS,
    steps.select_columns: steps_sql.REPORT_COLUMNS,
    steps.drop_columns: steps_sql.RETAINED_COLUMNS,
    steps.select_by_type: steps_sql.FEATURE_COLUMNS,
    steps.fill_nulls: steps_sql.FILLED_FEES,
    steps.filter_caps: steps_sql.CAPPED_ROWS,
    steps.sample_rows: steps_sql.SAMPLED_ROWS,
    steps.table_shape: steps_sql.TABLE_SHAPE,
    steps.null_counts: steps_sql.NULL_COUNTS,
    steps.summary_stats: steps_sql.COLUMN_SUMMARY,
    steps.drop_duplicates: steps_sql.DISTINCT_CLEANED_ROWS,
    steps.group_means: steps_sql.MEANS_BY_DAY,
    steps.ratio_of_means: steps_sql.TIP_RATIO_BY_MONTH,
    steps.histogram: steps_sql.TIP_HISTOGRAMS,
    steps.fit_line: steps_sql.DAILY_MEANS_FIT_LINE,
    steps.preview: steps_sql.FIRST_ROWS,
    steps.order_by_category: steps_sql.TRIPS_BY_ACTUAL_WEEKDAY,
    steps.datetime_parts: steps_sql.CALENDAR_PARTS,
    steps.weekend_flag: steps_sql.WEEKEND_FLAGS,
    steps.day_name: steps_sql.DAY_NAMES,
    steps.residuals: steps_sql.TRIP_RESIDUALS,
    steps.row_total: steps_sql.TRIP_TOTALS,
    steps.index_strings: steps_sql.SELF_FITTED_LICENSE_RANKS,
    steps.one_hot: steps_sql.SELF_FITTED_CALENDAR_SLOTS,
    steps.assemble_features: steps_sql.MODEL_FEATURE_VECTORS,
    steps.score: steps_sql.PREDICTED_ROWS,
    steps.tips_by_day: steps_sql.PREDICTED_TIPS_BY_DAY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_default_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@parametrize_queries
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])
