"""Reports on scored trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tipsmith.layout import DROPOFF_DAY, FARE, LICENSE, MONTH, PREDICTION, TIPS, TRIP_ID
from tipsmith.operators import evaluation, reports
from tipsmith.operators.evaluation import RESIDUAL
from tipsmith.operators.lines import fit_line, fit_line_band
from tipsmith.operators.sampling import sample_by_value
from tipsmith.sources.inputs import read_table


def report_tips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean actual and predicted tips per dropoff day."""
    return reports.tips_by_day(_read_scored_trips(spark, data_dir))


def report_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of residuals with 30 equal-width bins."""
    return reports.residual_histogram(_read_scored_trips(spark, data_dir))


def report_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve that overlays the residual histogram."""
    return reports.residual_density(_read_scored_trips(spark, data_dir))


def report_tip_ratio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean charges and actual and predicted tip-to-charge ratios per dropoff day."""
    return reports.tip_ratio_by_day(_read_scored_trips(spark, data_dir))


def report_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on actual tips using per-day means, with a 95% confidence band."""
    return reports.actual_vs_predicted(_read_scored_trips(spark, data_dir))


def trip_residuals_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip-level report rows with day name, residual and total charge."""
    report_rows = reports.report_rows(_read_scored_trips(spark, data_dir))
    return report_rows.select(
        TRIP_ID, reports.DAY_NAME, TIPS, PREDICTION, RESIDUAL, reports.TOTAL
    )


def sample_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the scored trips for diagnostics."""
    output_columns = [TRIP_ID, MONTH, DROPOFF_DAY, FARE, TIPS, PREDICTION]
    return sample_by_value(_read_scored_trips(spark, data_dir).select(*output_columns))


def cap_exclusions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trips, tips and prediction errors excluded by the report caps, per month."""
    return reports.cap_exclusions(_read_scored_trips(spark, data_dir), MONTH)


def trip_fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on actual tips at trip level, per month and overall."""
    capped_trips = reports.filter_caps(_read_scored_trips(spark, data_dir))
    return fit_line(capped_trips, TIPS, PREDICTION, [MONTH], overall=True)


def trip_fit_line_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence band for the overall ``trip_fit_line``."""
    capped_trips = reports.filter_caps(_read_scored_trips(spark, data_dir))
    return fit_line_band(capped_trips, TIPS, PREDICTION).drop("slope", "intercept")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 of the stored predictions, per month and overall."""
    return evaluation.regression_metrics(
        _read_scored_trips(spark, data_dir), [MONTH], overall=True
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for RMSE and R2 to separate real changes from noise."""
    return evaluation.metric_intervals(_read_scored_trips(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by license, pickup hour and dropoff day."""
    dimensions = [LICENSE, "pickup_hour", DROPOFF_DAY]
    return evaluation.errors_by_segment(_read_scored_trips(spark, data_dir), dimensions)


def residuals_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by pickup zone to detect bias, since the model has no zone features."""
    residual_stats = evaluation.residual_summary(
        _read_scored_trips(spark, data_dir), ["pickup_zone"]
    )
    zones = read_table(spark, data_dir, "taxi_zones").select(
        col("zone_id").alias("pickup_zone"), "zone_name", "district"
    )
    return residual_stats.join(zones, "pickup_zone", "left").select(
        *zones.columns, *residual_stats.columns[1:]
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted tips by prediction decile."""
    return evaluation.calibration_by_decile(_read_scored_trips(spark, data_dir))


def largest_residuals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 trips with the largest absolute residuals in each month."""
    return evaluation.largest_residuals(_read_scored_trips(spark, data_dir), [MONTH])


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles per month and dropoff day."""
    return evaluation.residual_quantiles(
        _read_scored_trips(spark, data_dir), [MONTH, DROPOFF_DAY]
    )


def _read_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_trips")
