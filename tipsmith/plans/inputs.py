"""Input helpers shared by the query modules."""

from pyspark.sql import SparkSession

from tipsmith.jobs.landing import land_trips
from tipsmith.models.saved import SavedModels
from tipsmith.operators.validation import STANDARD_FEATURES
from tipsmith.sources.inputs import read_table
from tipsmith.sources.lake import Lake


def create_landed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load the trips from ``data_dir`` into its landing zone."""
    lake = Lake.scratch(spark)
    land_trips(lake, read_table(spark, data_dir, "trips"))
    return lake


def read_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Load the saved models from ``data_dir``, assuming they use the standard features."""
    weights = read_table(spark, data_dir, "model_weights")
    return SavedModels(
        weights, read_table(spark, data_dir, "model_licenses"), STANDARD_FEATURES
    )
