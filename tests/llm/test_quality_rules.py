import math
import re
from collections import Counter
from statistics import fmean

import pytest

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries
from tipsmith.llm.quality_rules import (
    METRIC_COLUMNS,
    OUTPUT_COLUMNS,
    LikelihoodRatio,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from tipsmith.sources.inputs import create_local_df

NEUTRAL_LIKELIHOOD_RATIO = LikelihoodRatio((0,) * 4)


def compute_expected_metrics(text):
    words = plainly.words(text)
    lines = [line for line in (text or "").split("\n") if plainly.words(line)]
    trigrams = plainly.make_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_metrics_match_reference(spark):
    boundary_rows = [
        (1, corpus.generate_text(1, 3) + " " + " ".join(map(str, range(n))))
        for n in (46, 47)
    ]
    rows = [
        *corpus.make_edge_case_rows(),
        *boundary_rows,
        (2, "a b c a b c a b d"),
        (3, "a a a"),
        (4, "a a a a"),
    ]
    result_df = apply_quality_rules(
        corpus.make_docs_df(spark, rows), NEUTRAL_LIKELIHOOD_RATIO
    )
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept").collect(),
        [
            (
                doc_id,
                *compute_expected_metrics(text),
                not compute_expected_metrics(text)[-1],
            )
            for doc_id, text in rows
        ],
    )
    corpus.assert_extra_columns_preserved(result_df, OUTPUT_COLUMNS)


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, larger_dir):
    actual = queries.quality_verdicts(spark, larger_dir).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [
            (i, *compute_expected_metrics(text))
            for i, text in corpus.read_fixture_rows(larger_dir)
        ],
    )
    labels = dict(corpus.read_fixture_rows(larger_dir, "labels", ["doc_id", "quality"]))
    labeled_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert {labels[row.doc_id] for row in labeled_rows} == {0, 1}
    assert all(row.kept == labels[row.doc_id] for row in labeled_rows)


def test_score_is_mean_log_likelihood_ratio_of_multinomials(spark):
    trusted_df = corpus.make_docs_df(spark, [(1, "aaa bbb")])
    raw_df = corpus.make_docs_df(
        spark, [(1, "aaa bbb"), (2, "ccc"), (3, None), (4, "ccc")]
    )
    result_df = apply_quality_rules(
        raw_df, fit_likelihood_ratio(trusted_df, raw_df, smoothing=1)
    )
    scores = dict(result_df.select("doc_id", "log_ratio").collect())
    # There are 5 trusted and 9 raw n-gram features: two per word and one per bigram.
    shared_score = math.log(2 / (5 / 9 + 1))
    raw_only_score = math.log(1 / (2 * 5 / 9 + 1))
    assert scores == pytest.approx(
        {1: shared_score, 2: raw_only_score, 3: 0, 4: raw_only_score}, abs=1e-3
    )


def test_likelihood_ratio_matches_reference_and_generalizes_to_held_out_documents(
    spark, larger_dir
):
    rows = corpus.read_fixture_rows(larger_dir)
    labels = dict(corpus.read_fixture_rows(larger_dir, "labels", ["doc_id", "quality"]))
    trusted_rows = [(i, text) for i, text in rows if i % 2 and labels.get(i)]
    suffixes = zip({word[-2:] for _, text in rows for word in plainly.words(text)})
    suffix_hashes = dict(
        create_local_df(spark, suffixes, "e string")
        .selectExpr("e", "hash(e)")
        .collect()
    )

    def hash_features(text):
        words = plainly.words(text)
        word_hashes = list(map(plainly.xxh64, words))
        bigram_hashes = (
            a >> 20 ^ b >> 40 for a, b in plainly.make_ngrams(word_hashes, 2)
        )
        return [
            h % 2**14
            for h in (
                *word_hashes,
                *(suffix_hashes[word[-2:]] for word in words),
                *bigram_hashes,
            )
        ]

    trusted_counts, raw_counts = (
        Counter(b for _, text in dataset for b in hash_features(text))
        for dataset in (trusted_rows, rows)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((trusted_counts[bucket] + 2) / (n * scale + 2))
        for bucket, n in raw_counts.items()
    }
    docs_df = corpus.make_docs_df(spark, rows)
    model = fit_likelihood_ratio(corpus.make_docs_df(spark, trusted_rows), docs_df)
    actual = apply_quality_rules(docs_df, model).collect()
    for row in actual:
        assert row.log_ratio == pytest.approx(
            fmean(map(log_ratios.get, hash_features(row.text))), abs=5e-4
        )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in actual
            if row.doc_id % 2 == 0 and labels.get(row.doc_id) == label
        ]
        assert (
            fmean(row.kept == label for row in held_out_rows if not row.base_failed)
            >= 0.9
        )


def test_only_base_rules_apply_without_trusted_documents(spark):
    empty_df = corpus.make_docs_df(spark, [])
    docs_df = corpus.make_docs_df(spark, corpus.make_edge_case_rows())
    assert not any(fit_likelihood_ratio(empty_df, docs_df).weights)
    assert (
        apply_quality_rules(
            empty_df, fit_likelihood_ratio(empty_df, empty_df)
        ).collect()
        == []
    )


def test_quality_filter_avoids_shuffles_and_python_udfs_and_tokenizes_once(
    spark, data_dir
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = (
        apply_quality_rules(docs_df, NEUTRAL_LIKELIHOOD_RATIO)
        .filter("kept")
        .select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_replace") == 1
