"""Feature profiling, engineering and encoding queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tipsmith.jobs import history_features, imputation
from tipsmith.layout import (
    CALENDAR_FIELDS,
    FILLED_COLUMNS,
    HISTORY_AS_OF,
    HISTORY_FEATURES,
    LANDED_SCHEMA,
    LICENSE,
    LICENSE_INDEX,
    MEASURES,
    MONTH,
    PREDICTION,
    TIPS,
    TRIP_ID,
    ZONES,
)
from tipsmith.operators import encoding
from tipsmith.operators.cleaning import clean_trips
from tipsmith.operators.columns import fill_nulls
from tipsmith.operators.distributions import compute_drift
from tipsmith.operators.labels import index_strings
from tipsmith.operators.moments import correlations
from tipsmith.operators.profiling import summary_stats
from tipsmith.operators.sampling import split_label
from tipsmith.operators.validation import Features, filter_usable_rows
from tipsmith.plans.inputs import read_models
from tipsmith.sources.conform import widen_types
from tipsmith.sources.inputs import read_table
from tipsmith.sources.lake import Lake


def exact_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, range and exact quartiles of each measure by month."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    return summary_stats(trips, MEASURES, [MONTH], exact=True).drop("n_rows", "n_null")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify tip predictors and collinear measures."""
    return correlations(read_table(spark, data_dir, "cleaned_trips"), MEASURES)


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new month's feature drift from the training data, to decide when to retrain."""
    landed_df = fill_nulls(read_table(spark, data_dir, "trips"), {"airport_fee": 0.0})
    return compute_drift(
        landed_df, read_table(spark, data_dir, "cleaned_trips"), MEASURES, MONTH
    )


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with per-route medians and score every landed trip."""
    lake = Lake.scratch(spark)
    imputation.fit_fill_values(lake, read_table(spark, data_dir, "cleaned_trips"))
    trips = clean_trips(
        widen_types(read_table(spark, data_dir, "trips"), LANDED_SCHEMA)
    )
    imputation.score_imputed(lake, trips, read_models(spark, data_dir))
    n_filled = size(FILLED_COLUMNS).alias("n_filled")
    return lake.imputed.read().select(
        TRIP_ID, MONTH, *imputation.IMPUTABLE_COLUMNS, n_filled, PREDICTION
    )


def trip_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing four-week tip features for each landed trip's pickup zone and route."""
    lake = Lake.scratch(spark)
    history_features.write_history_features(lake, read_table(spark, data_dir, "trips"))
    pickup_datetime = col(HISTORY_AS_OF).alias("pickup_datetime")
    return lake.with_history.read().select(
        TRIP_ID, pickup_datetime, *ZONES, *HISTORY_FEATURES
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip ``train`` or ``test`` using the deterministic 70/30 split."""
    return read_table(spark, data_dir, "cleaned_trips").select(
        TRIP_ID, MONTH, split_label()
    )


def license_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each new trip's license by its frequency rank in the training data."""
    license_indexer = index_strings(
        read_table(spark, data_dir, "cleaned_trips"), LICENSE
    )
    trips = read_table(spark, data_dir, "trips").select(TRIP_ID, LICENSE)
    return license_indexer.apply(trips, LICENSE, LICENSE_INDEX)


def feature_layout_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features inferred from column types and their positions in the feature vector."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    return encoding.feature_layout(trips, Features.by_type(trips))


def one_hot_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scored trips' calendar fields with an encoder fit on the training data."""
    encoder = encoding.one_hot(
        read_table(spark, data_dir, "cleaned_trips"), CALENDAR_FIELDS
    )
    encoded_df = encoder.encode(read_table(spark, data_dir, "scored_trips"))
    return encoded_df.select(TRIP_ID, "size", "active")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse feature vector for every trip that can be encoded."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    features = Features.by_type(trips)
    encodable_df = encoding.filter_encodable_rows(
        filter_usable_rows(trips, features), features.categorical
    )
    encoder = encoding.one_hot(encodable_df, features.categorical)
    indexed_df = index_strings(encodable_df, LICENSE).apply(
        encodable_df, LICENSE, LICENSE_INDEX
    )
    feature_vector = encoding.assemble_features(
        encoder, [*features.continuous, LICENSE_INDEX]
    )
    return indexed_df.withColumn("features", feature_vector).select(
        TRIP_ID, TIPS, "features.*"
    )


def compact_one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the license, zones and calendar fields with one index per observed value."""
    trips = read_table(spark, data_dir, "cleaned_trips")
    encoder = encoding.one_hot(trips, [LICENSE, *ZONES, *CALENDAR_FIELDS], compact=True)
    return encoder.encode(trips).select(TRIP_ID, "size", "active")
