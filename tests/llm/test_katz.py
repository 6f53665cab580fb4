import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import katz, parcels, queries
from tipsmith.llm.batches import compress_columns, decompress_columns
from tipsmith.llm.ngram_blocks import distinct_rows

END_TOKEN = ""


def tokenize_with_end(text):
    return [*plainly.words(text, lower=True), END_TOKEN]


class ReferenceKatzModel:
    """Dictionary-based Katz backoff model, implemented directly from the definition."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            for u, v, w in plainly.make_ngrams(
                [END_TOKEN, END_TOKEN, *tokenize_with_end(text)], 3
            ):
                for context in ((u, v), (v,), ()):
                    self.followers[context][w] += 1
        self.n = [Counter() for _ in range(3)]
        for context, counts in self.followers.items():
            self.n[len(context)].update(counts.values())
        self.alpha, self.total = cache(self.alpha), cache(self.total)

    def total(self, context):
        return self.followers[context].total()

    def discounted(self, context, word):
        r = self.followers[context][word]
        n = self.n[len(context)]
        if r <= 5 and 6 * n[6] < n[1]:
            cutoff_correction = 6 * n[6] / n[1]
            discount = ((r + 1) * n[r + 1] / n[r] / r - cutoff_correction) / (
                1 - cutoff_correction
            )
            if 0 < discount < 1:
                return r * discount / self.total(context)
        return (r - katz.RESERVED_MASS) / self.total(context)

    def alpha(self, context):
        seen = self.followers[context]
        leftover_mass = 1 - sum(self.discounted(context, word) for word in seen)
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in seen) if context else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def chance(self, context, word):
        if word in self.followers[context]:
            return self.discounted(context, word)
        return self.alpha(context) * (self.chance(context[1:], word) if context else 1)

    def scores(self, text):
        counts = self.followers[()]
        tokens = tokenize_with_end(text)
        smoothed_total = self.total(()) + 0.1 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[word] + 0.1) / smoothed_total) for word in tokens
        )
        trigrams = plainly.make_ngrams([END_TOKEN, END_TOKEN, *tokens], 3)
        score = sum(math.log10(self.chance((u, v), w)) for u, v, w in trigrams)
        return len(tokens), sum(word in counts for word in tokens), base_score, score


def test_query_matches_reference_model(spark, data_dir):
    rows = [
        (i, zlib.crc32(str(i).encode()) % 10 == 0, text)
        for i, text in corpus.read_fixture_rows(data_dir)
    ]
    reference = ReferenceKatzModel(text for _, held_out, text in rows if not held_out)
    expected = [
        (i, held_out, *reference.scores(text), reference.total(()))
        for i, held_out, text in rows
    ]
    result_df = queries.language_model_scores(spark, data_dir)
    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    ]
    assert_same_rows(result_df.select(columns).collect(), expected)


def test_scores_edge_case_rows_across_blocks_and_partitions_and_probabilities_sum_to_one(
    spark,
):
    rows = corpus.make_edge_case_rows() + [
        (i, corpus.generate_text(i, 60).replace("kaka", "la")) for i in range(40)
    ]
    docs = corpus.make_docs_df(spark, rows)
    is_train = col("doc_id") % 4 != 1
    model, scores_df = katz.fit_and_score(
        docs, is_train, block_bytes=3000, partition_tokens=800
    )
    reference = ReferenceKatzModel(
        text for i, text in rows if i is not None and math.fmod(i, 4) != 1
    )
    expected = [(i, *reference.scores(text)) for i, text in rows]
    assert_same_rows(scores_df.drop("trained").collect(), expected)
    assert model.counts.count() > 20

    # Each text is a prefix, one more token and, unless that is the end token, an end token. Dividing
    # out the prefix and end probabilities leaves that token's conditional probability. These must
    # sum to 1 over the vocabulary, one unknown word and the end token.
    for context in (
        ["la", "la"],
        ["never", "la"],
        corpus.generate_text(906, 2).split(),
    ):
        vocabulary = [word for word in reference.followers[()] if word != END_TOKEN]
        texts = [[*context, word] for word in (*vocabulary, "unknown")]
        docs = corpus.make_docs_df(spark, enumerate(map(" ".join, [*texts, context])))
        log_probs = dict(model.score(docs).select("doc_id", "score").collect())
        prefix_prob = reference.chance(
            (END_TOKEN, END_TOKEN), context[0]
        ) * reference.chance((END_TOKEN, context[0]), context[1])
        end_probs = [reference.chance(tuple(text[1:]), END_TOKEN) for text in texts] + [
            1
        ]
        total = sum(
            10 ** log_probs[i] / end_prob for i, end_prob in enumerate(end_probs)
        )
        assert total / prefix_prob == pytest.approx(1, abs=1e-9)


def test_hot_bigram_is_spread_across_partitions_with_multi_hop_routing(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 50)
    rng = random.Random(0)
    rows = [
        (i, " ".join(f"w{rng.randrange(3000)} is one" for _ in range(100)))
        for i in range(30)
    ]
    docs = corpus.make_docs_df(spark, rows)
    is_train = col("doc_id") < 25
    model, scores_df = katz.fit_and_score(
        docs, is_train, block_bytes=1000, partition_tokens=300
    )
    reference = ReferenceKatzModel(text for _, text in rows[:25])
    expected = [(i, *reference.scores(text)) for i, text in rows]
    assert_same_rows(scores_df.drop("trained").collect(), expected)
    assert model.hot.counts.tolist() == [2500]
    assert (
        max(len(decompress_columns(table.rows)[0]) for table in model.counts.collect())
        < 400
    )


@pytest.mark.parametrize("n", [30, 60, 120])
def test_message_count_scales_linearly_with_senders_and_receivers(spark, n):
    route = parcels.Route(n, n, fan_out=6)
    receivers = np.arange(n)
    sent = (
        route.send(parcels.Mail.addressed(sender, receivers, [receivers + sender]))
        for sender in range(n)
    )
    table = pa.table(
        parcels.to_record_batch(
            chain(*sent), parcels.ddl_to_arrow_schema(parcels.MESSAGE_SCHEMA)
        )
    )
    delivered = route.delivered(spark.createDataFrame(table)).toArrow().to_pylist()
    assert max(len(table), len(delivered)) <= 6 * n
    decoded = parcels.Mail.opened(delivered)
    assert list(decoded.receivers) == [
        message["bucket"] for message in delivered for _ in range(message["size"])
    ]
    expected = [(a, b, a + b) for a in range(n) for b in range(n)]
    assert sorted(zip(decoded.senders, decoded.receivers, *decoded.columns)) == expected


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores_df = katz.fit_and_score(
        corpus.make_docs_df(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert_same_rows(
        scores_df.collect(), [(1, False, 3, 0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0)]
    )
    assert (
        katz.fit_and_score(corpus.make_docs_df(spark, []), lit(True))[1].collect() == []
    )


def test_columns_of_any_bit_width_round_trip_through_compression_and_deduplication():
    rng = np.random.default_rng(0)
    columns = [rng.choice([0, 5, 2**40 + 1, 2**33], 500) for _ in range(3)] + [
        np.zeros(500, int)
    ]
    assert np.array_equal(decompress_columns(compress_columns(columns, 2)), columns)
    assert [
        len(column) for column in decompress_columns(compress_columns([np.zeros(0)]))
    ] == [0]
    distinct, inverse_indices = distinct_rows(columns)
    assert list(zip(*distinct)) == sorted(set(zip(*columns)))
    assert np.array_equal(np.array(distinct)[:, inverse_indices], columns)
