"""A text quality classifier trained by positive-unlabeled (PU) learning, with no negative examples.

Let p be the trusted (positive) texts, u the unlabeled texts, l the logistic loss and pi the class
prior, i.e. the fraction of good texts in u. An unbiased estimate of the risk of a scorer g is

    pi E_p l(g)  +  (E_u l(-g) - pi E_p l(-g)).

The term in parentheses estimates the loss on bad texts, which cannot be negative, so it is clipped
at 0 (Kiryo et al., 2017). For a linear g, the result is the maximum of two convex functions and is
minimized with Newton's method. Each step is a full pass over the features of all training rows,
with no sampling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, exp, lit

from tipsmith.errors import NotConvergedError
from tipsmith.llm.batches import (
    WHITESPACE,
    build_translation_table,
    split_words,
    segment_sums,
    get_text_buffers,
    iter_text_chunks,
)
from tipsmith.llm.tables import row_as_struct
from tipsmith.llm.text import text_or_empty

CHUNK_BYTES = 4 * 2**20
# Each byte class's fraction of a text is a feature. Other bytes, mostly symbols, form an extra class.
BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
# The fraction of a text's words that match each pattern is a feature.
WORD_CLASS_PATTERNS = (r"^\PL*$", r"^\P{Ll}*\p{Lu}\P{Ll}*$", r"[^\pL\pN.,;:]$", r"\pN")
N_REPEAT_NGRAM_ORDERS = 3
N_FEATURES = (
    len(BYTE_CLASSES) + 1 + len(WORD_CLASS_PATTERNS) + N_REPEAT_NGRAM_ORDERS + 2
)
SCORE_BINS = 1000
TRUSTED_RECALL = 0.9
PRIOR_MARGIN = 0.02
MAX_STEPS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model.

    ``weights`` holds the intercept followed by one coefficient per feature. ``prior`` is the class
    prior pi assumed in training.
    """

    weights: tuple[float, ...]
    prior: float

    def chance(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights[1:]))
        return 1 / (1 + exp(-sum(terms, lit(self.weights[0]))))


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from the full text only. Null text is treated as empty."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        values = np.concatenate(
            [extract_text_features(chunk["text"]).ravel() for chunk in chunks]
        )
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * N_FEATURES, values)

    row = row_as_struct(docs, ["features"])
    return docs.select(row, compute_features(text_or_empty()).alias("features")).select(
        "row.*", "features"
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The features are the fractions of each byte class, each word class and repeated n-grams,
    followed by the scaled logs of the word count and of the bytes per word.
    """
    data, byte_offsets = get_text_buffers(texts)
    unique_words, codes, offsets = split_words(
        texts, build_translation_table(WHITESPACE, lower=False)
    )
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(np.diff(offsets), 1)

    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    classes_by_text = np.split(byte_to_class[data], byte_offsets[1:-1])
    ratios = [
        *np.array(
            [
                np.bincount(classes, None, len(BYTE_CLASSES) + 1)
                for classes in classes_by_text
            ]
        ).T
        / n_bytes
    ]
    for pattern in WORD_CLASS_PATTERNS:
        is_match = pc.match_substring_regex(unique_words, pattern).to_numpy(
            zero_copy_only=False
        )
        ratios.append(segment_sums(is_match[codes], offsets) / n_words)

    # Sorting by (text, hash) keeps each text's n-grams in its segment and makes duplicates adjacent.
    text_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(offsets)
    ) << np.uint64(44)
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for shift in range(N_REPEAT_NGRAM_ORDERS):
        shifted_codes = np.where(
            shift < remaining_words, np.roll(codes, -shift), -1
        ).astype(np.uint64)
        hashes = (hashes + shifted_codes + np.uint64(2)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        keys = np.sort(text_prefixes | hashes >> np.uint64(20))
        is_duplicate = np.append(False, keys[1:] == keys[:-1])[: len(keys)]
        ratios.append(segment_sums(is_duplicate, offsets) / n_words)
    return np.column_stack(
        [*ratios, np.log(n_words) / 10, np.log(n_bytes / n_words) / 2]
    )


def fit_classifier(
    examples: DataFrame, prior: float | None = None, penalty: float = 1e-5
) -> QualityClassifier:
    """Fit a classifier to materialized rows with ``features`` and a ``trusted`` flag.

    A null flag counts as untrusted. All rows, including the trusted ones, form the unlabeled
    sample. The prior is estimated unless given, and rows are not deduplicated. With no trusted rows
    there is nothing to learn, so every text gets probability 0.5. Raises ``NotConvergedError`` if
    the fit does not converge.
    """
    examples = examples.select(
        "features", col("trusted").eqNullSafe(True).alias("trusted")
    )
    initial_weights = np.zeros(N_FEATURES + 1)
    if examples.filter("trusted").isEmpty():
        return QualityClassifier(tuple(initial_weights.tolist()), 0.5)
    if prior is None:

        def trusted_vs_all_risk(losses: _MeanLosses) -> list[_Risk]:
            return [losses.positive_as_good + losses.all_as_bad]

        ranker_weights = _minimize(
            examples, trusted_vs_all_risk, initial_weights, penalty
        )
        prior = estimate_prior(
            examples, QualityClassifier(tuple(ranker_weights.tolist()), 0.5)
        )

    def non_negative_risk(losses: _MeanLosses) -> list[_Risk]:
        positive_risk = prior * losses.positive_as_good
        return [
            positive_risk + losses.all_as_bad - prior * losses.positive_as_bad,
            positive_risk,
        ]

    weights = _minimize(examples, non_negative_risk, initial_weights, penalty)
    return QualityClassifier(tuple(weights.tolist()), prior)


def estimate_prior(examples: DataFrame, ranker: QualityClassifier) -> float:
    """Estimate the fraction of good texts using a model that separates trusted rows from all rows.

    Nearly all texts are good above the score threshold that recalls ``TRUSTED_RECALL`` of the
    trusted rows. The prior is therefore the fraction of all rows above that threshold divided by
    the fraction of trusted rows above it. The standard error and a margin are subtracted, because
    an overestimate would classify bad texts as good, while an underestimate only slightly lowers
    the scores of good texts.
    """
    score_bin = F.floor(ranker.chance(col("features")) * SCORE_BINS)
    counts = np.zeros((2, SCORE_BINS + 1))
    for row in (
        examples.groupBy(score_bin).agg(count_if("trusted"), count("*")).collect()
    ):
        counts[:, SCORE_BINS - row[0]] = row[1:]
    trusted_above, all_above = np.cumsum(counts, axis=1) / counts.sum(
        axis=1, keepdims=True
    )
    threshold_idx = np.searchsorted(trusted_above, TRUSTED_RECALL)
    relative_error = np.sqrt((1 - TRUSTED_RECALL) / counts[0].sum())
    estimate = (
        all_above[threshold_idx]
        / trusted_above[threshold_idx]
        * (1 - relative_error - PRIOR_MARGIN)
    )
    return float(min(estimate, 1 - PRIOR_MARGIN))


def classify(features_df: DataFrame, model: QualityClassifier) -> DataFrame:
    """Replace ``features`` with ``score``, the probability that the text is good, and ``predicted``.

    Rows are scored independently, so null ids and duplicates need no special handling. Null and
    empty texts get the same score. Existing columns with these names are overwritten, and empty
    input produces an empty result.
    """
    row = row_as_struct(features_df, ["features", "score", "predicted"])
    score = col("score")
    scored_df = features_df.select(row, model.chance(col("features")).alias("score"))
    return scored_df.select(
        "row.*", score, (score >= 0.5).cast("int").alias("predicted")
    )


# A risk evaluated at given weights, stacked into one matrix: value, gradient, then Hessian rows.
_Risk = np.ndarray


@dataclass(frozen=True)
class _MeanLosses:
    """Mean losses for trusted rows labeled good, trusted rows labeled bad and all rows labeled bad."""

    positive_as_good: _Risk
    positive_as_bad: _Risk
    all_as_bad: _Risk


def _compute_mean_losses(examples: DataFrame, weights: np.ndarray) -> _MeanLosses:
    def logistic_loss(x: np.ndarray, sign: int) -> _Risk:
        margin = sign * (x @ weights)
        error_prob = np.exp(-np.logaddexp(0, margin))
        totals = np.zeros(len(weights))
        totals[:2] = np.logaddexp(0, -margin).sum(), len(x)
        return np.vstack(
            [
                totals,
                -sign * error_prob @ x,
                (x.T * (error_prob * (1 - error_prob))) @ x,
            ]
        )

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(weights) + 2, len(weights)))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
            x = np.insert(features, 0, 1.0, axis=1)
            x_trusted = x[batch["trusted"].to_numpy(zero_copy_only=False)]
            sums += [
                logistic_loss(x_trusted, 1),
                logistic_loss(x_trusted, -1),
                logistic_loss(x, -1),
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums_df = examples.mapInArrow(
        sum_partition_losses, "place long, sum double"
    )
    totals = dict(partial_sums_df.groupBy("place").sum("sum").collect())
    sums = np.array([totals[i] for i in range(len(totals))]).reshape(
        3, -1, len(weights)
    )
    return _MeanLosses(*(loss_sum / loss_sum[0, 1] for loss_sum in sums))


def _minimize(
    examples: DataFrame,
    risk_fn: Callable[[_MeanLosses], list[_Risk]],
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimize the maximum of the convex risks plus a ridge penalty, using damped Newton steps."""

    def evaluate_risks(point: np.ndarray) -> list[_Risk]:
        ridge_value = np.full(len(point), point @ point / 2)
        ridge = penalty * np.vstack([ridge_value, point, np.eye(len(point))])
        return [risk + ridge for risk in risk_fn(_compute_mean_losses(examples, point))]

    risks, step_size = evaluate_risks(weights), 1.0
    for _ in range(MAX_STEPS):
        value = max(risk[0, 0] for risk in risks)
        step, floor = _newton_step(risks[0], risks[-1])
        if value - floor < TOLERANCE:
            return weights
        trial_weights = weights + step_size * step
        trial_risks = evaluate_risks(trial_weights)
        if max(risk[0, 0] for risk in trial_risks) < value:
            weights, risks, step_size = (
                trial_weights,
                trial_risks,
                min(2 * step_size, 1.0),
            )
        else:
            step_size /= 4
    raise NotConvergedError(
        f"After {MAX_STEPS} steps the risk can fall by {value - floor}."
    )


def _newton_step(one: _Risk, other: _Risk) -> tuple[np.ndarray, float]:
    """Return the step that minimizes the maximum of two risks' quadratic models, and that minimum.

    This is the Newton step of a convex combination of the two risks, whose mixing weight is found
    by bisection.
    """

    def evaluate_quadratic_model(risk: _Risk) -> float:
        return risk[0, 0] + risk[1] @ step + step @ risk[2:] @ step / 2

    alpha = 0.5
    for i in range(2, 50):
        mixture = alpha * one + (1 - alpha) * other
        step = np.linalg.solve(mixture[2:], -mixture[1])
        alpha += 0.5**i * np.sign(
            evaluate_quadratic_model(one) - evaluate_quadratic_model(other)
        )
    return step, evaluate_quadratic_model(mixture)
