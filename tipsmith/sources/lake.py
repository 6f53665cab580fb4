"""Data lake layout: four storage zones under one root, and the tables in each zone."""

from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tipsmith.errors import MissingDatasetError
from tipsmith.layout import (
    CLEANED_SCHEMA,
    COEFFICIENTS_SCHEMA,
    FEATURES,
    FILLED_COLUMNS,
    LANDED_SCHEMA,
    MODEL_TAG,
    REISSUED_SCHEMA,
    SAVED_MODEL_SCHEMA,
    SCORED_SCHEMA,
    WITH_HISTORY_SCHEMA,
)
from tipsmith.session import new_work_dir
from tipsmith.sources.files import FileStore
from tipsmith.sources.table import COMMITS, Table

# Zones for source data, cleaned data, fitted models, and scores and reports, respectively.
LANDING = "landing"
RAW = "raw"
MODELS = "models"
TRUSTED = "trusted"

_QUARANTINED_SCHEMA = StructType(
    [*CLEANED_SCHEMA, StructField("bad_columns", StringType())]
)
_TAGGED_SCORES_SCHEMA = StructType(
    [*SCORED_SCHEMA, StructField(MODEL_TAG, StringType())]
)
_TEST_RESULTS_SCHEMA = StructType(
    [*_TAGGED_SCORES_SCHEMA, StructField(FEATURES, VectorUDT())]
)
_IMPUTED_SCHEMA = StructType(
    [*_TAGGED_SCORES_SCHEMA, StructField(FILLED_COLUMNS, ArrayType(StringType()))]
)


class Lake:
    """A data lake rooted on any file system the session can access.

    Each table sees a snapshot taken at first access, plus any commits made through this instance.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared directory."""
        return cls(spark, new_work_dir(spark))

    def table(
        self,
        zone: str,
        prefix: str,
        schema: StructType | None = None,
        partition: str | None = None,
    ) -> Table:
        """Open a table stored as sibling directories, or partitioned by ``partition`` if given."""
        return Table(
            self.spark, f"{self.root}/{zone}", prefix, schema or StructType(), partition
        )

    def monthly(
        self, zone: str, prefix: str, schema: StructType | None = None
    ) -> Table:
        return self.table(zone, prefix, schema, "month")

    def tables(
        self, zones: Iterable[str] = (LANDING, RAW, MODELS, TRUSTED)
    ) -> Iterator[Table]:
        """Yield every table in ``zones`` that has at least one commit."""
        file_store = FileStore(self.spark, self.root)
        for zone in zones:
            for prefix in file_store.names_in(f"{self.root}/{zone}/{COMMITS}"):
                yield self.table(zone, prefix)

    @cached_property
    def landed(self) -> Table:
        """Unprocessed source trips, partitioned by month."""
        return self.monthly(LANDING, "trips", LANDED_SCHEMA)

    @cached_property
    def cleaned(self) -> Table:
        """Cleaned trips, partitioned by month."""
        return self.monthly(RAW, "cleaned_trips", CLEANED_SCHEMA)

    @cached_property
    def distinct(self) -> Table:
        """Source trips with exact duplicates removed, partitioned by month."""
        return self.monthly(RAW, "distinct_trips", LANDED_SCHEMA)

    @cached_property
    def current(self) -> Table:
        """The latest record for each trip, partitioned by that record's month."""
        return self.monthly(RAW, "current_trips", REISSUED_SCHEMA)

    @cached_property
    def usable(self) -> Table:
        """Cleaned trips that passed validation, partitioned by month."""
        return self.monthly(RAW, "usable_trips", CLEANED_SCHEMA)

    @cached_property
    def quarantine(self) -> Table:
        """Cleaned trips that failed validation, with failure reasons, partitioned by month."""
        return self.monthly(RAW, "quarantine", _QUARANTINED_SCHEMA)

    @cached_property
    def set_aside(self) -> Table:
        """Cleaned trips rejected by a training run, with reasons, partitioned by model tag."""
        return self.table(RAW, "set_aside", _QUARANTINED_SCHEMA, "tag")

    @cached_property
    def models(self) -> Table:
        """Tip models with their license index and feature vector layout, keyed by tag."""
        return self.table(MODELS, "tip_prediction_model", SAVED_MODEL_SCHEMA)

    @cached_property
    def core_models(self) -> Table:
        """Core tip model coefficients, keyed by fitting method."""
        return self.table(MODELS, "core_tip_model", COEFFICIENTS_SCHEMA)

    @cached_property
    def test_results(self) -> Table:
        """Each model's held-out trips with features and predictions, keyed by tag."""
        return self.table(TRUSTED, "test_results", _TEST_RESULTS_SCHEMA)

    @cached_property
    def scores(self) -> Table:
        """Trips scored by a saved model, partitioned by month."""
        return self.monthly(TRUSTED, "scored_trips", _TAGGED_SCORES_SCHEMA)

    @cached_property
    def fill_values(self) -> Table:
        """Per-route medians used to impute missing values, keyed by tag."""
        return self.table(MODELS, "fill_values")

    @cached_property
    def imputed(self) -> Table:
        """Trips scored after imputing missing values, partitioned by month."""
        return self.monthly(TRUSTED, "imputed_trips", _IMPUTED_SCHEMA)

    @cached_property
    def with_history(self) -> Table:
        """Cleaned trips with recent tip history for their zone and route, partitioned by month."""
        return self.monthly(RAW, "trips_with_history", WITH_HISTORY_SCHEMA)


def scan_parquet(spark: SparkSession, root: str, zone: str, name: str) -> DataFrame:
    """Read a dataset by zone and name, such as ``raw`` and ``cleaned_trips/month=2021-07``.

    Parquet written to the zone by another tool is read directly, provided its name does not use
    a lake table's prefix.
    """
    lake, is_uncommitted = Lake(spark, root), False
    for table in lake.tables([zone]):
        for key in table.keys():
            if table.name(key) == name:
                return table.read([key])
        if name.startswith((f"{table.prefix}_", f"{table.prefix}/")):
            is_uncommitted = True
    file_store = FileStore(spark, root)
    zone_dir = f"{lake.root}/{zone}"
    path = f"{zone_dir}/{name}"
    if is_uncommitted or not file_store.exists(path):
        raise MissingDatasetError(f"{zone_dir} does not hold {name}.")
    return spark.read.parquet(path)
