"""Serialize tip models to and from DataFrames."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tipsmith.layout import LICENSE, LICENSE_INDEX, MODEL_TAG, SAVED_MODEL_SCHEMA
from tipsmith.models.least_squares import INTERCEPT, Weights
from tipsmith.models.tip_model import Block, TipModel
from tipsmith.operators.labels import MAX_COLLECTED_LABELS, LabelIndex
from tipsmith.operators.lookups import collect_at_most
from tipsmith.operators.validation import Features
from tipsmith.sources.inputs import create_local_df

log = logging.getLogger(__name__)

MAX_LOADED_TERMS = 1_000_000


def to_table(spark: SparkSession, models: Mapping[str, TipModel]) -> DataFrame:
    """Serialize models, keyed by tag, to one row per term, block and license code."""
    rows, license_dfs = [], []
    for tag, model in models.items():
        for term, weight in model.weights.items():
            feature, slot = (term, None) if isinstance(term, str) else term
            rows.append(
                {MODEL_TAG: tag, "feature": feature, "slot": slot, "weight": weight}
            )
        for position, block in enumerate(model.blocks):
            rows.append({MODEL_TAG: tag, "position": position, **vars(block)})
        labels = model.licenses.labels
        if isinstance(labels, DataFrame):
            license_dfs.append(
                labels.toDF(LICENSE, LICENSE_INDEX).withColumn(MODEL_TAG, lit(tag))
            )
        else:
            rows += [
                {MODEL_TAG: tag, LICENSE: c, LICENSE_INDEX: i}
                for c, i in labels.items()
            ]
    records = ([row.get(name) for name in SAVED_MODEL_SCHEMA.names] for row in rows)
    models_df = create_local_df(spark, records, SAVED_MODEL_SCHEMA).coalesce(1)
    for license_df in license_dfs:
        models_df = models_df.unionByName(license_df, allowMissingColumns=True)
    return models_df


@dataclass(frozen=True)
class SavedModels:
    """Stored models as two tables: ``weights`` by tag and term, and ``licenses`` by tag and code.

    A model's features are read from its ``layouts`` rows, or otherwise inferred from its terms. For
    externally produced tables, ``features`` can specify them, and any other terms are ignored.
    """

    weights: DataFrame
    licenses: DataFrame
    features: Features | None = None
    layouts: DataFrame | None = None

    @classmethod
    def from_table(cls, models_df: DataFrame) -> "SavedModels":
        """Create an instance from a DataFrame in the schema produced by ``to_table``."""
        return cls(
            models_df.filter("weight IS NOT NULL").select(
                MODEL_TAG, "feature", "slot", "weight"
            ),
            models_df.filter("feature IS NULL").select(
                MODEL_TAG, LICENSE, LICENSE_INDEX
            ),
            layouts=(
                models_df.filter("width IS NOT NULL")
                if "width" in models_df.columns
                else None
            ),
        )

    def blocks(self) -> dict[str, list[Block]]:
        """Return each model's saved feature vector layout, keyed by tag."""
        specs_by_tag = defaultdict(list)
        if self.layouts is not None:
            blocks_df = self.layouts.select(
                MODEL_TAG, "position", "feature", "width", "is_category"
            )
            for tag, _, *spec in sorted(
                collect_at_most(blocks_df, MAX_LOADED_TERMS, "model blocks")
            ):
                specs_by_tag[tag].append(spec)
        return {tag: Block.end_to_end(specs) for tag, specs in specs_by_tag.items()}

    def load(self) -> dict[str, TipModel]:
        """Load all models, sorted by tag."""
        weights_df = self.weights.select(MODEL_TAG, "feature", "slot", "weight")
        terms = defaultdict(list)
        for tag, *term in collect_at_most(weights_df, MAX_LOADED_TERMS, "model terms"):
            terms[tag].append(term)
        licenses = self._license_indexes(sorted(terms))
        blocks = self.blocks()
        return {
            tag: self._model(terms[tag], index, blocks.get(tag))
            for tag, index in licenses.items()
        }

    def load_latest(self) -> tuple[str, TipModel] | tuple[None, None]:
        """Return the maximum tag and its model, or ``(None, None)`` if there are no models."""
        (tag,) = self.weights.agg(F.max(MODEL_TAG)).first()
        if tag is None:
            return None, None
        is_latest = col(MODEL_TAG) == tag
        latest = replace(
            self,
            weights=self.weights.filter(is_latest),
            licenses=self.licenses.filter(is_latest),
        )
        return tag, latest.load()[tag]

    def _model(
        self, terms: list[list], licenses: LabelIndex, blocks: list | None
    ) -> TipModel:
        features = self.features or (
            _features_from_blocks(blocks) if blocks else _features_from_terms(terms)
        )
        weights: Weights = defaultdict(float)
        for feature, slot, weight in terms:
            if feature in (INTERCEPT, LICENSE_INDEX, *features.continuous):
                weights[feature] += weight
            elif feature in features.categorical and slot is not None:
                weights[feature, slot] += weight
            else:
                log.warning("Ignoring a weight of %s, which is not a feature.", feature)
        return TipModel(features, dict(weights), licenses)

    def _license_indexes(self, tags: list[str]) -> dict[str, LabelIndex]:
        codes_df = self.licenses.select(MODEL_TAG, LICENSE, LICENSE_INDEX)
        head = codes_df.take(MAX_COLLECTED_LABELS + 1)

        def build_index(tag: str) -> LabelIndex:
            if len(head) > MAX_COLLECTED_LABELS:
                labels_df = (
                    codes_df.filter(col(MODEL_TAG) == tag)
                    .drop(MODEL_TAG)
                    .toDF("label", "index")
                )
                return LabelIndex(labels_df.count(), labels_df)
            entries = sorted(
                (index, code) for row_tag, code, index in head if row_tag == tag
            )
            return LabelIndex.of(
                codes_df.sparkSession, {code: index for index, code in entries}
            )

        return {tag: build_index(tag) for tag in tags}


def _features_from_blocks(blocks: list[Block]) -> Features:
    feature_blocks = [block for block in blocks if block.feature != LICENSE_INDEX]
    return Features(
        tuple(block.feature for block in feature_blocks if block.is_category),
        tuple(block.feature for block in feature_blocks if not block.is_category),
    )


def _features_from_terms(terms: list[list]) -> Features:
    categorical = {feature for feature, slot, _ in terms if slot is not None}
    continuous = {feature for feature, _, _ in terms} - {
        *categorical,
        INTERCEPT,
        LICENSE_INDEX,
    }
    return Features(tuple(sorted(categorical)), tuple(sorted(continuous)))
