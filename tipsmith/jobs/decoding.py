"""Decode stored feature vectors into named features using only the saved models."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    count,
    expr,
    inline_outer,
    lit,
    when,
)

from tipsmith.errors import ReconciliationError
from tipsmith.functions.sql_text import array_literal
from tipsmith.jobs.scoring import get_saved_models
from tipsmith.layout import FEATURES, MODEL_TAG, MONTH, PREDICTION
from tipsmith.models.least_squares import INTERCEPT
from tipsmith.operators.encoding import unpack_vector
from tipsmith.sources.inputs import create_local_df
from tipsmith.sources.lake import Lake

PREDICTION_TOLERANCE = 1e-9

_FEATURE_BLOCK_SCHEMA = f"{MODEL_TAG} string, feature string, first_slot int, width int, is_category boolean"


def decode_features(lake: Lake, tags: Sequence[str]) -> DataFrame:
    """Return the feature name and totals per month and non-zero slot in the tags' test rows.

    ``value`` is the category that a one-hot slot encodes, and null for a continuous feature.
    """
    block_rows = [
        (tag, block.feature, block.first_slot, block.width, block.is_category)
        for tag, blocks in get_saved_models(lake, tags).blocks().items()
        for block in blocks
    ]
    slot = col("slot")
    first_slot = col("first_slot")
    entries = inline_outer(arrays_zip("vector.indices", "vector.entries"))
    totals = (
        _read_stored_vectors(lake, tags)
        .select(MODEL_TAG, MONTH, "vector.size", entries.alias("slot", "entry"))
        .filter(col("entry") != 0)
        .groupBy(MODEL_TAG, MONTH, slot, "size")
        .agg(count("*").alias("n_trips"), F.sum("entry").alias("entry_total"))
    )
    category_value = when(col("is_category"), slot - first_slot).alias("value")
    return (
        totals.join(
            create_local_df(lake.spark, block_rows, _FEATURE_BLOCK_SCHEMA), MODEL_TAG
        )
        .filter((slot >= first_slot) & (slot < first_slot + col("width")))
        .select(
            MONTH, slot, "size", "feature", category_value, "n_trips", "entry_total"
        )
    )


def check_stored_predictions(lake: Lake, tags: Sequence[str]) -> None:
    """Raise unless the saved weights and stored vectors reproduce the stored predictions."""
    saved_models = get_saved_models(lake, tags)
    models, mismatch_dfs = saved_models.load(), []
    for tag, blocks in saved_models.blocks().items():
        weights = models[tag].weights
        slot_weights = array_literal(
            weights.get(term, 0.0) for block in blocks for term in block.terms()
        )
        contributions = expr(
            f"zip_with(vector.indices, vector.entries, (i, x) -> {slot_weights}[i] * x)"
        )
        recomputed = aggregate("parts", lit(weights[INTERCEPT]), lambda acc, x: acc + x)
        magnitude = aggregate("parts", lit(1.0), lambda acc, x: acc + F.abs(x))
        within_tolerance = (
            F.abs(recomputed - col(PREDICTION)) <= PREDICTION_TOLERANCE * magnitude
        )
        vectors_df = _read_stored_vectors(lake, [tag]).withColumn(
            "parts", contributions
        )
        mismatch_dfs.append(
            vectors_df.filter(~within_tolerance.eqNullSafe(True)).select(MODEL_TAG)
        )
    mismatch_counts = (
        reduce(DataFrame.union, mismatch_dfs).groupBy(MODEL_TAG).count().collect()
        if mismatch_dfs
        else []
    )
    if mismatch_counts:
        raise ReconciliationError(
            f"Stored predictions differ from their vectors: {dict(mismatch_counts)}."
        )


def _read_stored_vectors(lake: Lake, tags: Sequence[str]) -> DataFrame:
    """Read the test rows directly by path, as a downstream job would."""
    table = lake.test_results
    table.require_present(tags)
    test_df = (
        lake.spark.read.parquet(*map(table.path, tags)) if tags else table.read([])
    )
    return test_df.select(
        MODEL_TAG, MONTH, PREDICTION, unpack_vector(FEATURES).alias("vector")
    )
