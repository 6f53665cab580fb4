"""Tip models as MLlib pipelines, for cases that ``models.training`` does not cover.

These are high-cardinality or nullable categorical features, such as zones and license codes; L1
penalties; other estimators; and exporting a ``PipelineModel`` to other tools. MLlib collects each
categorical feature's distinct values to the driver, so cardinality is checked first. Above 4,096
features it switches from the normal equations to an iterative solver, so a fit that reaches the
iteration limit is rejected.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, lit

from tipsmith.errors import NotConvergedError, TooManyValuesError
from tipsmith.functions.draws import assign_fold
from tipsmith.functions.numbers import is_finite
from tipsmith.functions.sql_text import quoted
from tipsmith.layout import (
    FEATURES,
    LICENSE,
    LICENSE_INDEX,
    MEASURES,
    PREDICTION,
    TIPS,
    TRIP_ID,
    ZONES,
)
from tipsmith.models.core_model import Coefficients
from tipsmith.models.least_squares import INTERCEPT
from tipsmith.operators.validation import Features

LASSO_FEATURES = tuple(name for name in MEASURES if name != TIPS)
LASSO_PENALTY = 0.05
ZONE_MODEL_CATEGORIES = (LICENSE, *ZONES, "pickup_hour", "pickup_day_of_week")
MAX_ITERATIONS = 5000
MAX_CATEGORY_VALUES = 1_000_000

# Full one-hot blocks make the normal equations singular. A ridge penalty this small does not
# affect the errors, and keeps the weights from growing huge and cancelling each other.
_STABILIZING_PENALTY = 1e-9


def linear_regression(**settings: Any) -> LinearRegression:
    """Build a regression of the tip on ``features`` with an intercept. ``settings`` go to MLlib."""
    defaults = {
        "labelCol": TIPS,
        "regParam": _STABILIZING_PENALTY,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-9,
    }
    return LinearRegression(**defaults | settings)


def tip_pipeline(
    features: Features, regression: Estimator | None = None, rank_licenses: bool = True
) -> Pipeline:
    """Build a pipeline that encodes and assembles the features, then fits the tip.

    Categorical features may be of any type. They are one-hot encoded over the values in the
    training data, with null as a separate value. Unseen values contribute nothing.
    """
    stages, input_cols = _build_one_hot_stages(features.categorical)
    input_cols += features.continuous
    if rank_licenses:
        indexer = StringIndexer(
            inputCol=LICENSE, outputCol=LICENSE_INDEX, handleInvalid="keep"
        )
        # Adding 0 drops the index column's metadata, so it is assembled as a numeric feature.
        stages += [
            indexer,
            _build_sql_transformer([f"{LICENSE_INDEX} + 0 AS license_rank"]),
        ]
        input_cols.append("license_rank")
    assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
    return Pipeline(stages=[*stages, assembler, regression or linear_regression()])


def cross_validate_estimator(
    rows: DataFrame,
    estimator: Estimator,
    grid: Sequence[dict] = ({},),
    folds: int = 3,
    seed: int | None = None,
) -> tuple[list[float | None], Transformer | None]:
    """Return each grid entry's mean held-out RMSE and the best model refitted on all rows.

    Folds are assigned by trip id, so duplicate trips never leak between training and validation.
    If any fold is empty, all RMSEs and the model are None.
    """
    folds_df = rows.withColumn("_fold", assign_fold(TRIP_ID, folds, seed))
    if folds_df.select("_fold").distinct().count() < folds:
        return [None] * len(grid), None
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=list(grid),
        evaluator=RegressionEvaluator(labelCol=TIPS),
        numFolds=folds,
        foldCol="_fold",
        parallelism=len(grid),
    ).fit(folds_df)
    return [float(error) for error in cv_model.avgMetrics], cv_model.bestModel


def zone_model_features(trips: DataFrame) -> Features:
    """Return the zone model's features, including those that ``Features.by_type`` omits.

    These are the trip time, and the zones and license as categorical features.
    """
    return Features(
        ZONE_MODEL_CATEGORIES, ("trip_time", *Features.by_type(trips).continuous)
    )


def fit_pipeline(pipeline: Pipeline, rows: DataFrame) -> PipelineModel | None:
    """Fit the pipeline, or return None if the input is empty."""
    n_rows, n_values = _count_rows_and_categories(pipeline, rows)
    if not n_rows:
        return None
    if n_values > MAX_CATEGORY_VALUES:
        raise TooManyValuesError(
            f"The categories have about {n_values} values, and MLlib's indexer would bring them all"
            f" to the driver. At most {MAX_CATEGORY_VALUES} are allowed."
        )
    model = pipeline.fit(rows)
    regressor = model.stages[-1]
    if (
        getattr(regressor, "hasSummary", False)
        and regressor.summary.totalIterations >= regressor.getMaxIter()
    ):
        raise NotConvergedError(
            f"The fit did not settle within {regressor.getMaxIter()} iterations."
        )
    return model


def predict(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add ``features`` and ``prediction``, or only a null prediction if there is no model."""
    if model is None:
        return rows.withColumn(PREDICTION, lit(None).cast("double"))
    return model.transform(rows).select(
        *map(quoted, rows.columns), FEATURES, PREDICTION
    )


def fit_coefficients(
    trips: DataFrame, features: Sequence[str], **settings: Any
) -> Coefficients:
    """Fit a regression on numeric columns, using rows where the features and tip are finite."""
    train_df = trips.select(*features, TIPS).filter(is_finite(*features, TIPS))
    regression = linear_regression(solver="normal", **settings)
    model = fit_pipeline(
        tip_pipeline(Features((), tuple(features)), regression, False), train_df
    )
    if model is None:
        return Coefficients({}, 0)
    lr_model = model.stages[-1]
    weights = {
        INTERCEPT: lr_model.intercept,
        **dict(zip(features, lr_model.coefficients.toArray())),
    }
    return Coefficients(weights, lr_model.summary.numInstances)


def lasso(
    trips: DataFrame,
    features: Sequence[str] = LASSO_FEATURES,
    penalty: float = LASSO_PENALTY,
) -> Coefficients:
    """Minimize half the MSE plus ``penalty`` times the L1 norm of the standardized weights.

    The solver iterates on the aggregated normal equations, so a tight tolerance adds no scans.
    """
    settings = {
        "regParam": penalty,
        "elasticNetParam": 1.0,
        "tol": 1e-12,
        "maxIter": 10_000,
    }
    return fit_coefficients(trips, features, **settings)


def _count_rows_and_categories(pipeline: Pipeline, rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the approximate total cardinality of the indexed columns."""
    names = []
    for stage in pipeline.getStages():
        if isinstance(stage, StringIndexer) and stage.isSet(stage.inputCols):
            names += [name.removesuffix("_text") for name in stage.getInputCols()]
        elif isinstance(stage, StringIndexer):
            names.append(stage.getInputCol())
    distinct_counts = (approx_count_distinct(quoted(name)) for name in names)
    n_rows, *n_values = rows.agg(count("*"), *distinct_counts).first()
    return n_rows, sum(n_values)


def _build_one_hot_stages(names: Sequence[str]) -> tuple[list, list[str]]:
    if not names:
        return [], []
    text_cols = [f"{name}_text" for name in names]
    index_cols = [f"{name}_index" for name in names]
    vector_cols = [f"{name}_vector" for name in names]
    cast_exprs = [
        f"coalesce('=' || string({quoted(name)}), 'null') AS {quoted(text_col)}"
        for name, text_col in zip(names, text_cols)
    ]
    # The indexer assigns unseen values to the last category, which is the one the encoder drops.
    stages = [
        _build_sql_transformer(cast_exprs),
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
    ]
    return stages, list(vector_cols)


def _build_sql_transformer(columns: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")
