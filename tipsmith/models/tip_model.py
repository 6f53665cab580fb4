"""The linear tip model, scored with a single Spark expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from tipsmith.functions.sql_text import (
    array_literal,
    build_choice_expr,
    literal,
    build_index_expr,
    quoted,
)
from tipsmith.layout import FEATURES, LICENSE, LICENSE_INDEX, PREDICTION
from tipsmith.models.least_squares import INTERCEPT, Weights
from tipsmith.operators.encoding import OneHot, assemble_features, with_mllib_vector
from tipsmith.operators.labels import LabelIndex, apply_selected_index
from tipsmith.operators.moments import Term
from tipsmith.operators.validation import Features
from tipsmith.sources.conform import require_columns


@dataclass(frozen=True)
class Block:
    """A feature's slots in a vector: one per value (from 0) if categorical, otherwise just one."""

    feature: str
    first_slot: int
    width: int
    is_category: bool

    @classmethod
    def end_to_end(cls, specs: Sequence[tuple[str, int, bool]]) -> list["Block"]:
        """Build contiguous blocks from ``(feature, width, is_category)`` tuples."""
        starts = accumulate((width for _, width, _ in specs), initial=0)
        return [cls(name, start, *spec) for (name, *spec), start in zip(specs, starts)]

    def terms(self) -> list[Term]:
        """Return the model term for each slot."""
        values = range(self.width)
        return (
            [(self.feature, value) for value in values]
            if self.is_category
            else [self.feature]
        )


@dataclass(frozen=True, eq=False)
class TipModel:
    """A linear model over numeric features, categorical values and the license's frequency rank."""

    features: Features
    weights: Weights
    licenses: LabelIndex

    @property
    def one_hot(self) -> OneHot:
        """The one-hot encoding, with each block sized to its feature's maximum training value."""
        names = self.features.categorical
        return OneHot(
            {name: max([-1, *_known_values([self], name)]) + 1 for name in names}
        )

    @property
    def numbers(self) -> list[str]:
        return [*self.features.continuous, LICENSE_INDEX]

    @property
    def blocks(self) -> list[Block]:
        """The layout of this model's feature vectors."""
        categorical_specs = [
            (name, width, True) for name, width in self.one_hot.widths.items()
        ]
        return Block.end_to_end(
            [*categorical_specs, *((name, 1, False) for name in self.numbers)]
        )


def score(model: TipModel | None, trips: DataFrame) -> DataFrame:
    """Add ``license_index`` and the unclipped ``prediction`` to cleaned trips.

    Categorical values with no weight in the model contribute nothing. The prediction is null for
    rows with a missing feature, and for all rows if there is no model.
    """
    return score_with_selected_model([model], trips, lit(0))


def score_with_selected_model(
    models: Sequence[TipModel | None], trips: DataFrame, model_index: Column
) -> DataFrame:
    """Score each row with the model at ``model_index``, in one pass without a shuffle.

    The weights are inlined in the expression as arrays, so the cost per row does not depend on the
    number of models.
    """
    available_models = [model for model in models if model is not None]
    if not available_models:
        return trips.withColumns(
            dict.fromkeys([LICENSE_INDEX, PREDICTION], F.expr("double(NULL)"))
        )
    features = _union_model_features(trips, available_models)

    def build_weight_expr(name: str) -> str:
        weights = (model.weights.get(name, 0.0) if model else None for model in models)
        return build_choice_expr(
            [f"double({literal(weight)})" for weight in weights], "_choice"
        )

    def build_category_expr(name: str) -> str:
        position, values = build_index_expr(name, _known_values(available_models, name))
        model_weights = (model.weights if model else {} for model in models)
        arrays = [
            array_literal(weights.get((name, value), 0.0) for value in values)
            for weights in model_weights
        ]
        return f"coalesce(get({build_choice_expr(arrays, '_choice')}, {position}), 0D * {quoted(name)})"

    numeric_terms = (
        f"{build_weight_expr(n)} * {quoted(n)}"
        for n in (*features.continuous, LICENSE_INDEX)
    )
    partial_sums = (
        " + ".join([build_weight_expr(INTERCEPT), *numeric_terms]),
        " + ".join(["0D", *map(build_category_expr, features.categorical)]),
    )
    # A missing feature makes its partial sum null, NaN or infinite, and `x + 0 * x` turns infinity
    # into NaN. Spark's subexpression elimination also moves the repeated expression into a separate
    # method, which keeps the generated code short enough for the JVM to compile.
    total_expr = " + ".join(f"({expr}) + 0D * ({expr})" for expr in partial_sums)
    licenses = [(model or available_models[0]).licenses for model in models]
    return (
        apply_selected_index(licenses, trips, LICENSE, model_index, LICENSE_INDEX)
        .withColumn("_choice", model_index.cast("int"))
        .withColumn("_total", F.expr(f"nanvl({total_expr}, double(NULL))"))
        # explode() stops Spark from inlining the whole sum into downstream filters on the prediction.
        .withColumn(PREDICTION, explode(array("_total")))
        .drop("_choice", "_total")
    )


def with_feature_vectors(model: TipModel | None, scored_df: DataFrame) -> DataFrame:
    """Add ``features`` to scored rows in the model's layout, in sparse (size, indices, values) form."""
    layout = (model.one_hot, model.numbers) if model else (OneHot({}), [LICENSE_INDEX])
    return scored_df.withColumn(FEATURES, assemble_features(*layout))


def with_mllib_vectors(model: TipModel | None, scored_df: DataFrame) -> DataFrame:
    """Add ``features`` to usable scored rows as MLlib vectors, or as null if there is no model."""
    if model is None:
        return scored_df.withColumn(FEATURES, lit(None).cast(VectorUDT()))
    return with_mllib_vector(scored_df, model.one_hot, model.numbers, FEATURES)


def _union_model_features(trips: DataFrame, models: Sequence[TipModel]) -> Features:
    """Return the union of the models' features, in the column order of ``trips``."""
    categorical = {name for model in models for name in model.features.categorical}
    continuous = {name for model in models for name in model.features.continuous}
    require_columns(
        trips, sorted({LICENSE, *categorical, *continuous}), "The trips to score"
    )
    return Features(
        tuple(name for name in trips.columns if name in categorical),
        tuple(name for name in trips.columns if name in continuous),
    )


def _known_values(models: Sequence[TipModel], name: str) -> list[int]:
    indicators = (
        term for model in models for term in model.weights if isinstance(term, tuple)
    )
    return sorted({value for feature, value in indicators if feature == name})
