import math
import zlib
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.errors import NotConvergedError
from tipsmith.llm import quality_classifier, queries
from tipsmith.llm.quality_classifier import (
    BYTE_CLASSES,
    N_FEATURES,
    QualityClassifier,
    classify,
    fit_classifier,
    extract_text_features,
    with_features,
)
from tipsmith.sources.inputs import create_local_df


def test_held_out_accuracy(spark, larger_dir):
    actual = queries.quality_scores(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in actual) == [
        i for i, _ in corpus.read_fixture_rows(larger_dir)
    ]
    for row in actual:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = dict(corpus.read_fixture_rows(larger_dir, "labels", ["doc_id", "quality"]))
    for label in (0, 1):
        held_out_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_fit_estimates_class_prior_and_minimizes_non_negative_pu_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < 0.6
    x = np.zeros((4000, N_FEATURES))
    x[:, :2] = rng.normal(size=(4000, 2)) + np.where(is_positive, 2, -2)[:, None]
    is_trusted = is_positive & (rng.random(4000) < 0.4)
    schema = "features array<double>, trusted boolean"
    train_df = create_local_df(spark, zip(x.tolist(), is_trusted.tolist()), schema)
    model = fit_classifier(train_df.coalesce(2))
    assert model.prior == pytest.approx(0.6, abs=0.07)

    def compute_risk(weights):
        logits = weights[0] + x @ weights[1:]
        negative_risk = (
            np.logaddexp(0, logits).mean()
            - model.prior * np.logaddexp(0, logits[is_trusted]).mean()
        )
        positive_risk = model.prior * np.logaddexp(0, -logits[is_trusted]).mean()
        return positive_risk + max(negative_risk, 0) + 1e-5 * weights @ weights / 2

    weights = np.array(model.weights)
    perturbed_weights = weights + rng.normal(scale=0.2, size=(200, len(weights)))
    assert compute_risk(weights) <= min(map(compute_risk, perturbed_weights)) + 2e-4
    assert np.mean((weights[0] + x @ weights[1:] > 0) == is_positive) > 0.98


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in corpus.make_edge_case_rows()]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES)
        and np.isfinite(batch_features).all()
    )
    assert batch_features == pytest.approx(
        np.vstack([extract_text_features(pa.array([text])) for text in texts])
    )


def test_handles_edge_cases_without_labeled_examples(spark):
    features_df = with_features(
        corpus.make_docs_df(spark, corpus.make_edge_case_rows())
    )
    model = fit_classifier(
        features_df.selectExpr("features", "boolean(NULL) AS trusted")
    )
    scored_df = classify(features_df, model)
    assert [row.score for row in scored_df.collect()] == [0.5] * len(
        corpus.make_edge_case_rows()
    )
    corpus.assert_extra_columns_preserved(scored_df, ["features", "score"])
    assert (
        classify(with_features(corpus.make_docs_df(spark, [])), model).collect() == []
    )


def compute_expected_features(text):
    data, words = text.encode(), plainly.words(text)
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    byte_counts = [
        sum(byte in byte_class for byte in data) for byte_class in BYTE_CLASSES
    ]
    word_categories = [" ".join(map(category, word)) for word in words]
    word_counts = [
        sum("L" not in categories for categories in word_categories),
        sum(
            "Lu" in categories and "Ll" not in categories
            for categories in word_categories
        ),
        sum(
            category(word[-1])[0] not in "LN" and word[-1] not in ".,;:"
            for word in words
        ),
        sum("N" in categories for categories in word_categories),
        *(
            len(words) - len(set(plainly.make_ngrams(words + [None] * n, n + 1)))
            for n in range(3)
        ),
    ]
    return [
        *(count / n_bytes for count in (*byte_counts, len(data) - sum(byte_counts))),
        *(count / n_words for count in word_counts),
        math.log(n_words) / 10,
        math.log(n_bytes / n_words) / 2,
    ]


def test_edge_case_scores_match_reference(spark):
    weights = np.random.default_rng(0).normal(size=N_FEATURES + 1)
    model = QualityClassifier(tuple(weights.tolist()), 0.5)
    scored_df = classify(
        with_features(corpus.make_docs_df(spark, corpus.make_edge_case_rows())), model
    )
    margins = (
        (i, weights @ [1, *compute_expected_features(text or "")])
        for i, text in corpus.make_edge_case_rows()
    )
    expected = [
        (i, 1 / (1 + math.exp(-margin)), int(margin >= 0)) for i, margin in margins
    ]
    assert_same_rows(
        scored_df.select("doc_id", "score", "predicted").collect(), expected
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    tables = {"documents": documents, "labels": pa.Table.from_pylist(labels)}
    input_dirs = data_dir, made_up.write_tables(tmp_path, tables)
    assert_same_rows(
        *(
            queries.quality_scores(spark, input_dir).collect()
            for input_dir in input_dirs
        )
    )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "MAX_STEPS", 1)
    features_df = with_features(
        corpus.make_docs_df(spark, corpus.make_edge_case_rows())
    )
    with pytest.raises(NotConvergedError):
        fit_classifier(features_df.selectExpr("features", "doc_id > 908 AS trusted"))
