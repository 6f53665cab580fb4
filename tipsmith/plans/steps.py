"""Individual pipeline steps, each applied to a full table for inspection in isolation."""

from functools import reduce

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tipsmith import layout
from tipsmith.functions import calendar, numbers
from tipsmith.jobs import cleaning as cleaning_job
from tipsmith.jobs import scoring
from tipsmith.layout import DROPOFF_DAY, FARE, LICENSE, MONTH, PREDICTION, TIPS, TRIP_ID
from tipsmith.models import core_model, mllib, tip_model
from tipsmith.operators import (
    cleaning,
    columns,
    distributions,
    encoding,
    evaluation,
    grouping,
    labels,
    lines,
    profiling,
    ranking,
    reports,
    sampling,
)
from tipsmith.operators.validation import Features, filter_usable_rows
from tipsmith.plans.inputs import create_landed_lake, read_models
from tipsmith.sources import lake as zones
from tipsmith.sources.inputs import create_local_df, read_table
from tipsmith.sources.lake import Lake


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union all landed months, locating each by lake root, zone and dataset name."""
    lake = create_landed_lake(spark, data_dir)
    dataset_names = map(lake.landed.name, lake.landed.keys())
    monthly_dfs = [
        zones.scan_parquet(spark, lake.root, zones.LANDING, name)
        for name in dataset_names
    ]
    return reduce(DataFrame.union, monthly_dfs or [lake.landed.read()])


def write_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned trips to the raw zone and read them back."""
    lake = Lake.scratch(spark)
    cleaning_job.write_cleaned(lake, read_table(spark, data_dir, "cleaned_trips"))
    return lake.cleaned.read()


def write_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest saved model's test results and read the feature vectors from Parquet."""
    lake, (tag, model) = Lake.scratch(spark), read_models(spark, data_dir).load_latest()
    _, test = sampling.train_test_split(
        filter_usable_rows(read_table(spark, data_dir, "cleaned_trips"))
    )
    test_results = spark.read.parquet(
        scoring.write_test_results(lake, model, tag or "none", test)
    )
    vector = encoding.unpack_vector(layout.FEATURES).alias("vector")
    return test_results.select(TRIP_ID, vector).select(TRIP_ID, "vector.*")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the tips-by-day report."""
    scored = read_table(spark, data_dir, "scored_trips")
    return columns.select_columns(scored, [TIPS, PREDICTION, FARE, DROPOFF_DAY])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the base number, flag and timestamp columns from landed trips."""
    unused_columns = (*layout.BASE_NUMBERS, *layout.FLAGS, *layout.TIMESTAMPS)
    return columns.drop_columns(read_table(spark, data_dir, "trips"), unused_columns)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select feature columns from cleaned trips by data type."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    return columns.select_by_type(trips, ["int", "double"], exclude=[TIPS])


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed trip's airport fee, filling nulls with 0."""
    fees = read_table(spark, data_dir, "trips").select(TRIP_ID, MONTH, "airport_fee")
    return columns.fill_nulls(fees, {"airport_fee": 0.0})


def filter_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep scored trips with a fare of at most 40 and a tip of at most 100."""
    return reports.filter_caps(read_table(spark, data_dir, "scored_trips"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the scored rows for 10% of trip IDs, without a shuffle."""
    return sampling.sample_rows(
        read_table(spark, data_dir, "scored_trips"), key=TRIP_ID
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the landed trips."""
    return profiling.table_shape(read_table(spark, data_dir, "trips"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the landed trips."""
    return profiling.null_counts(read_table(spark, data_dir, "trips"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed trips: moments, range and exact quartiles for measures; range for codes."""
    trips = read_table(spark, data_dir, "trips")
    column_names = [*layout.MEASURES, *layout.CODES]
    return profiling.summary_stats(trips, column_names, exact=True, text_range=True)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned trips; standard cleaning retains duplicates."""
    return cleaning.drop_duplicates(read_table(spark, data_dir, "cleaned_trips"))


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measure and the prediction per dropoff day, without applying caps."""
    scored = read_table(spark, data_dir, "scored_trips")
    return grouping.group_means(scored, [DROPOFF_DAY], [*layout.MEASURES, PREDICTION])


def ratio_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly actual and predicted tip-to-charge ratios for trips within the caps."""
    report_rows = reports.report_rows(read_table(spark, data_dir, "scored_trips"))
    means = grouping.group_means(
        report_rows, [MONTH], [TIPS, PREDICTION, reports.TOTAL]
    )
    return grouping.ratio_of_means(means, reports.TIP_RATIOS, reports.TOTAL)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of actual and predicted tips, each with 30 equal-width bins."""
    return distributions.histogram(
        read_table(spark, data_dir, "scored_trips"), [TIPS, PREDICTION]
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of the predicted tips."""
    return distributions.density_curve(
        read_table(spark, data_dir, "scored_trips"), PREDICTION
    )


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on actual tips using per-day means; ``n_days`` counts the days used."""
    daily_means = reports.mean_tips_per_day(read_table(spark, data_dir, "scored_trips"))
    line = lines.fit_line(daily_means, "mean_tips", "mean_prediction")
    return line.withColumnRenamed("n_trips", "n_days")


def fit_line_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tip on fare for the cleaned trips, with a 95% bootstrap confidence band."""
    return lines.fit_line_band(read_table(spark, data_dir, "cleaned_trips"), FARE, TIPS)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 landed trips, ordered by all columns."""
    trips = read_table(spark, data_dir, "trips")
    return ranking.preview(trips, 20, trips.columns)


def order_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips by actual pickup weekday, ordered Monday to Sunday."""
    weekday = calendar.day_name("pickup_day_of_week", first="Sunday").alias(
        reports.DAY_NAME
    )
    trips = read_table(spark, data_dir, "cleaned_trips")
    counts = trips.groupBy(weekday).agg(count("*").alias("n_trips"))
    return ranking.order_by_category(counts, reports.DAY_NAME, calendar.DAY_NAMES)


def datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 14 calendar fields for each landed trip."""
    trips = cleaning.add_calendar_fields(read_table(spark, data_dir, "trips"))
    return trips.select(TRIP_ID, *layout.CALENDAR_FIELDS)


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed trip's day-of-week fields and weekend (Friday or Saturday) flags."""
    trips = cleaning.add_calendar_fields(read_table(spark, data_dir, "trips"))
    output_columns = [TRIP_ID, "pickup_day_of_week", DROPOFF_DAY, *layout.WEEKEND_FLAGS]
    return cleaning.add_weekend_flags(trips).select(output_columns)


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored trip's dropoff day with its report label and actual weekday name."""
    return read_table(spark, data_dir, "scored_trips").select(
        TRIP_ID,
        DROPOFF_DAY,
        calendar.day_name(DROPOFF_DAY).alias("day_name"),
        calendar.day_name(DROPOFF_DAY, first="Sunday").alias("true_day_name"),
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored trip's residual (tip minus prediction), without applying caps."""
    scored = evaluation.with_residuals(read_table(spark, data_dir, "scored_trips"))
    return scored.select(TRIP_ID, TIPS, PREDICTION, evaluation.RESIDUAL)


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each landed trip's passenger charges, excluding the tip."""
    total = numbers.row_total(layout.CHARGES).alias(reports.TOTAL)
    return read_table(spark, data_dir, "trips").select(TRIP_ID, MONTH, total)


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each cleaned trip's license by frequency rank."""
    trips = read_table(spark, data_dir, "cleaned_trips").select(TRIP_ID, LICENSE)
    return labels.index_strings(trips, LICENSE).apply(
        trips, LICENSE, layout.LICENSE_INDEX
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each cleaned trip's calendar fields."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    encoded = encoding.one_hot(trips, layout.CALENDAR_FIELDS).encode(trips)
    return encoded.select(TRIP_ID, "size", "active")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for usable cleaned trips in the latest saved model's layout."""
    _, model = read_models(spark, data_dir).load_latest()
    scored = tip_model.score(
        model, filter_usable_rows(read_table(spark, data_dir, "cleaned_trips"))
    )
    return tip_model.with_feature_vectors(model, scored).select(TRIP_ID, "features.*")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest saved model's license index and prediction to the cleaned trips."""
    _, model = read_models(spark, data_dir).load_latest()
    return tip_model.score(model, read_table(spark, data_dir, "cleaned_trips"))


def tips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tips-by-day report from cleaned trips scored with the latest saved model."""
    return reports.tips_by_day(score(spark, data_dir))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the core model with MLlib and return its coefficients."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    return mllib.fit_coefficients(trips, layout.CORE_FEATURES).to_table(spark)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core model's MLlib cross-validated RMSE with and without a lasso penalty."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    features = Features((), layout.CORE_FEATURES)
    regression = mllib.linear_regression()
    usable_trips = filter_usable_rows(
        trips.select(TRIP_ID, TIPS, *features.names), features
    )
    penalties = [0.0, mllib.LASSO_PENALTY]
    grid_builder = ParamGridBuilder().baseOn({regression.elasticNetParam: 1.0})
    mean_rmses, _ = mllib.cross_validate_estimator(
        usable_trips,
        mllib.tip_pipeline(features, regression, rank_licenses=False),
        grid_builder.addGrid(regression.regParam, penalties).build(),
        core_model.FOLDS,
    )
    return create_local_df(
        spark, zip(penalties, mean_rmses), "penalty double, mean_rmse double"
    )


def fit_tip_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model as an MLlib pipeline and return its test set predictions."""
    model, test = _fit_with_mllib(read_table(spark, data_dir, "cleaned_trips"))
    return mllib.predict(model, test).select(TRIP_ID, TIPS, PREDICTION)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``fit_tip_stages`` predictions after an MLlib save/load round trip."""
    model, test = _fit_with_mllib(read_table(spark, data_dir, "cleaned_trips"))
    if model is not None:
        lake = Lake.scratch(spark)
        scoring.save_mllib_model(lake, model, "latest")
        model = scoring.load_mllib_model(lake, "latest")
    return mllib.predict(model, test).select(TRIP_ID, TIPS, PREDICTION)


def _fit_with_mllib(trips: DataFrame) -> tuple:
    train, test = sampling.train_test_split(filter_usable_rows(trips))
    return mllib.fit_pipeline(mllib.tip_pipeline(Features.by_type(trips)), train), test
