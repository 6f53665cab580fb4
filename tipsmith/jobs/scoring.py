"""Save and load tip models, and write their predictions to the trusted zone."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit

from tipsmith.errors import OutputExistsError, ReconciliationError
from tipsmith.functions.sql_text import build_lookup_expr
from tipsmith.layout import LICENSE_INDEX, MODEL_TAG, MONTH, PREDICTION
from tipsmith.models.saved import SavedModels, to_table
from tipsmith.models.tip_model import (
    TipModel,
    score,
    score_with_selected_model,
    with_mllib_vectors,
)
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.operators.lookups import distinct_keys
from tipsmith.sources.files import FileStore
from tipsmith.sources.lake import MODELS, Lake
from tipsmith.sources.table import Dataset

log = logging.getLogger(__name__)


def save_models(
    lake: Lake,
    models: Mapping[str, TipModel],
    notes: Mapping[str, Mapping[str, Any]] | None = None,
) -> None:
    """Save each model as ``models/tip_prediction_model_<tag>``. Never overwrites."""
    lake.models.require_absent(models)
    if not models:
        return
    staged = {
        tag: lake.models.stage(to_table(lake.spark, {tag: model}), tag)
        for tag, model in models.items()
    }
    for tag, metadata in (notes or {}).items():
        staged[tag] = staged[tag].noting(**metadata)
    lake.models.commit(staged)


def get_saved_models(lake: Lake, tags: Sequence[str] | None = None) -> SavedModels:
    """Return the lake's saved models, optionally filtered to ``tags``."""
    return SavedModels.from_table(lake.models.read(tags))


def load_model(lake: Lake, tag: str) -> TipModel:
    """Load a saved model. Its training data is not required."""
    return get_saved_models(lake, [tag]).load()[tag]


def save_mllib_model(lake: Lake, model: PipelineModel, tag: str) -> str:
    """Save a pipeline in MLlib's native format and return its path. Never overwrites."""
    path = _get_mllib_path(lake, tag)
    if FileStore(lake.spark, path).exists(path):
        raise OutputExistsError(f"{path} exists already.")
    model.save(path)
    return path


def load_mllib_model(lake: Lake, tag: str) -> PipelineModel:
    """Load a pipeline saved by ``save_mllib_model``."""
    return PipelineModel.load(_get_mllib_path(lake, tag))


def check_same_predictions(
    fitted_model: TipModel, loaded_model: TipModel, trips: DataFrame
) -> None:
    """Raise ``ReconciliationError`` if the two models' predictions differ for any trip."""
    scored_df = score(fitted_model, trips).withColumnRenamed(PREDICTION, "_fitted")
    n_mismatches = (
        score(loaded_model, scored_df).filter(f"NOT _fitted <=> {PREDICTION}").count()
    )
    if n_mismatches:
        raise ReconciliationError(
            f"The loaded model predicts {n_mismatches} trips differently."
        )


def tagged_scores(
    model: TipModel | None, tag: str | None, trips: DataFrame
) -> DataFrame:
    """Score cleaned trips, adding the ``prediction`` and ``model_tag`` columns."""
    tag_col = lit(tag).cast("string")
    return score(model, trips).drop(LICENSE_INDEX).withColumn(MODEL_TAG, tag_col)


def score_by_month(
    lake: Lake, trips: DataFrame, tags_by_month: Mapping[str, str]
) -> DataFrame:
    """Like ``tagged_scores``, but score each month with the saved model for its tag, if any."""
    models = get_saved_models(
        lake, [tag for tag in tags_by_month.values() if tag in lake.models]
    ).load()
    monthly_models = [models.get(tag) for tag in tags_by_month.values()]
    scored_df = score_with_selected_model(
        monthly_models, trips, get_month_index(list(tags_by_month))
    ).drop(LICENSE_INDEX)
    return scored_df.withColumn(
        MODEL_TAG, expr(f"string({build_lookup_expr(MONTH, tags_by_month)})")
    )


def get_month_index(months: Sequence[str]) -> Column:
    """Return the index of each row's month in ``months``, or null if it is not listed."""
    return expr(
        f"int({build_lookup_expr(MONTH, {month: i for i, month in enumerate(months)})})"
    )


def stage_test_results(
    lake: Lake,
    model: TipModel | None,
    tag: str,
    test: DataFrame,
    files: int | None = None,
) -> Dataset:
    """Stage usable test rows with predictions and MLlib vectors, recording metrics as metadata."""
    scored_df = with_mllib_vectors(
        model, score(model, test.withColumn(MODEL_TAG, lit(tag)))
    )
    dataset = lake.test_results.stage(scored_df, tag, files)
    n_test, rmse, _, r2 = regression_metrics(
        lake.test_results.read_datasets([dataset])
    ).first()
    return dataset.noting(n_test=n_test, test_rmse=rmse, test_r2=r2)


def write_test_results(
    lake: Lake,
    model: TipModel | None,
    tag: str,
    test: DataFrame,
    files: int | None = None,
) -> str:
    """Write test results to ``trusted/test_results_<tag>``; return the path. Never overwrites."""
    lake.test_results.require_absent([tag])
    lake.test_results.commit({tag: stage_test_results(lake, model, tag, test, files)})
    return lake.test_results.path(tag)


def write_scored(lake: Lake, scored_df: DataFrame, files: int | None = None) -> int:
    """Write scored trips to ``trusted/scored_trips`` and return the number of null predictions.

    Existing scores for the same months are overwritten in one commit, so reruns are idempotent.
    """
    unscored_metric = count_if(col(PREDICTION).isNull()).alias("unscored")
    table, observation = lake.scores, Observation()
    months = distinct_keys(scored_df, MONTH) if table.datasets else None
    observed_df = scored_df.observe(observation, unscored_metric)
    if any(month in table for month in months or []):
        staged = table.stage_by(observed_df, col(MONTH), files=files)
    else:
        staged = table.append_by(observed_df, col(MONTH), months, files=files)
    table.commit(staged)
    n_unscored = observation.get["unscored"] if staged else 0
    log.info(
        "Scored the months %s; %d trips could not be scored.",
        sorted(staged),
        n_unscored,
    )
    return n_unscored


def score_with_latest(lake: Lake, trips: DataFrame, saved_models: SavedModels) -> int:
    """Score cleaned trips with the latest saved model and write them with ``write_scored``."""
    tag, model = saved_models.load_latest()
    return write_scored(lake, tagged_scores(model, tag, trips))


def _get_mllib_path(lake: Lake, tag: str) -> str:
    return f"{lake.root}/{MODELS}/mllib_tip_model_{quote(tag, safe='')}"
