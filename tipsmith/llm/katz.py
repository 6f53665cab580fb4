"""A trigram language model with Katz backoff, stored in partitioned tables.

With c* the Good-Turing discounted count, a token w after u and v has the probability

    P(w | u, v) = c*(u v w) / c(u v)  if the trigram was seen, else  alpha(u, v) P(w | v)
    P(w | v)    = c*(v w) / c(v)      if the bigram was seen, else   alpha(v) P(w)
    P(w)        = c*(w) / N           if the word was seen, else the mass freed by discounting.

Each alpha normalizes its context's probabilities to sum to 1, and is 1 for an unseen context. No
n-gram is pruned. Both tables are partitioned by v; a frequent v is salted by w in the counts and by
u in the weights. Each trigram is thus co-located with the bigram it backs off to, so fitting needs
no join. Only the trigrams of the few hottest bigrams are salted further, and the counts of those
bigrams are available to every partition. Each text block sends each distinct n-gram once, as
compressed columns, to the partition that owns it.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tipsmith.llm.batches import compress_columns, segment_sums, decompress_columns
from tipsmith.llm.ngram_blocks import (
    BLOCK_BYTES,
    END,
    UNKNOWN,
    WordFrequencies,
    HotPairs,
    count_words,
    split_into_blocks,
    distinct_sorted_rows,
    distinct_rows,
    encode_blocks,
    find_hot_pairs,
    find_rows,
    compute_word_frequencies,
    build_vocabulary,
    extract_trigrams,
)
from tipsmith.llm.parcels import (
    MESSAGE_SCHEMA,
    Mail,
    Route,
    ddl_to_arrow_schema,
    to_record_batch,
    unpack_in_chunks,
    argsort_by_receiver,
    iter_rows,
)
from tipsmith.llm.tables import store, temporary

# Good-Turing discounting applies to counts up to and including this value.
MAX_DISCOUNTED_COUNT = 5
# Fixed discount for all other counts, so every context reserves some probability mass for backoff.
RESERVED_MASS = 0.1
PSEUDOCOUNT = 0.1
PARTITION_TOKENS = 1_000_000
# Sentinel for u that marks a context of v alone. An unknown word is never part of a context.
NO_CONTEXT_ID = UNKNOWN
SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Discounts:
    """Word frequencies and the per-count discounts for unigrams, bigrams and trigrams."""

    words: WordFrequencies
    losses: tuple[np.ndarray, np.ndarray, np.ndarray]

    def loss(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.losses[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.loss(order, counts)

    def unigram(self, w: np.ndarray) -> np.ndarray:
        """Return P(w). With no training tokens, every word is unknown and has probability 1."""
        word_freqs = self.words
        counts = self.words.count(w)
        if not word_freqs.n_tokens:
            return np.ones(len(w))
        unknown_mass = self.loss(1, word_freqs.counts) @ word_freqs.n_ids
        return (
            np.where(counts > 0, self.kept(1, counts), unknown_mass)
            / word_freqs.n_tokens
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, whose n-gram tables have one row of compressed columns per partition.

    ``counts`` holds v, w, u and the trigram count. ``weights`` holds v, u and their alphas.
    """

    vocabulary: DataFrame
    counts: DataFrame
    weights: DataFrame
    discounts: Discounts
    hot: HotPairs

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents, returning ``SCORES_SCHEMA`` rows; see ``fit_and_score``."""
        with temporary(split_into_blocks(docs, lit(False), block_bytes)) as blocks:
            encoded = encode_blocks(blocks, self.vocabulary)
        return _score(self, encoded)


def fit_and_score(
    docs: DataFrame,
    is_train: Column,
    block_bytes: int = BLOCK_BYTES,
    partition_tokens: int = PARTITION_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``is_train`` is true, and return it with scores for all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. The scores
    follow ``SCORES_SCHEMA``: ``score`` is the text's log10 probability, and ``base_score`` is the
    same under a unigram model with ``PSEUDOCOUNT`` added to every count. ``n_known`` is the number
    of tokens that occur in the training data.

    A null or empty text is just the end token. Rows are not deduplicated, so a duplicate row is
    trained on and scored twice, and null ids are passed through. A very long text is never split:
    its block just grows. Other columns are ignored. With no training rows both scores are 0, and
    empty input gives an empty result.
    """
    with ExitStack() as stack:
        blocks = stack.enter_context(
            temporary(split_into_blocks(docs, is_train, block_bytes))
        )
        word_counts = stack.enter_context(temporary(count_words(blocks)))
        word_freqs = compute_word_frequencies(word_counts, partition_tokens)
        vocabulary = store(build_vocabulary(word_counts))
        encoded = encode_blocks(blocks, vocabulary)
    hot_pairs = find_hot_pairs(encoded, word_freqs)
    counts = store(_count_trigrams(encoded, word_freqs, hot_pairs))
    discounts = _compute_discounts(counts, word_freqs)
    weights = store(_compute_backoff_weights(counts, discounts, hot_pairs))
    model = KatzModel(vocabulary, counts, weights, discounts, hot_pairs)
    return model, _score(model, encoded)


def good_turing_losses(n_with_count: np.ndarray) -> np.ndarray:
    """Return the discounts for counts 0 to ``MAX_DISCOUNTED_COUNT`` + 1.

    The last entry also applies to all larger counts. ``n_with_count[r]`` is the number of n-grams
    seen r times. Katz's formula scales the Good-Turing estimates so that the mass for unseen
    n-grams comes only from the small counts. If it gives no discount between 0 and the count, as
    on small or heavily duplicated corpora, the discount falls back to ``RESERVED_MASS``.
    """
    n = n_with_count.astype(float)
    r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
        discounts = (r - (r + 1) * n[r + 1] / n[r]) / (1 - correction)
    is_valid = (discounts > 0) & (discounts < r) & (correction < 1)
    return np.concatenate(
        [[0], np.where(is_valid, discounts, RESERVED_MASS), [RESERVED_MASS]]
    )


def _get_bigram_counts(
    trigrams: list[np.ndarray], hot_pairs: HotPairs
) -> tuple[np.ndarray, ...]:
    """Aggregate a partition's trigrams into bigrams.

    Returns v, w, the global bigram counts, a mask of the bigrams this partition owns, and each
    trigram's bigram index.
    """
    v, w, u, count = trigrams
    (v, w), bigram_idx = distinct_sorted_rows([v, w])
    counts = np.bincount(bigram_idx, count).astype(np.int64)
    is_owned = np.ones(len(v), bool)
    hot_rows, hot_idx = hot_pairs.find(v, w)
    counts[hot_rows] = hot_pairs.counts[hot_idx]
    is_owned[hot_rows] = (
        u[np.searchsorted(bigram_idx, hot_rows)] == hot_pairs.least_u[hot_idx]
    )
    return v, w, counts, is_owned, bigram_idx


def _count_trigrams(
    encoded: DataFrame, word_freqs: WordFrequencies, hot_pairs: HotPairs
) -> DataFrame:
    route = Route(encoded.count(), word_freqs.n_partitions, rising=2)

    def emit_counts(block: dict) -> Iterator[tuple]:
        u, v, w, offsets = extract_trigrams(block)
        train_mask = np.repeat(block["trains"], np.diff(offsets))
        (v, w, u), inverse = distinct_rows(
            [v[train_mask], w[train_mask], u[train_mask]]
        )
        partition_ids = word_freqs.partition(v, hot_pairs.salt(v, w, u))
        return route.send(
            Mail.addressed(
                block["block"], partition_ids, [v, w, u, np.bincount(inverse)]
            )
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        v, w, u, count = _sum_by_key(
            _iter_message_columns(batches), 3, word_freqs.partition_tokens
        )
        _, _, bigram_counts, is_owned, _ = _get_bigram_counts(
            [v, w, u, count], hot_pairs
        )
        yield pa.record_batch(
            {
                "partition": [key[0].as_py()],
                "rows": [compress_columns([v, w, u, count], 2)],
                "n_bigrams": [_counts_of_counts(bigram_counts[is_owned])],
                "n_trigrams": [_counts_of_counts(count)],
            }
        )

    schema = (
        "partition long, rows binary, n_bigrams array<long>, n_trigrams array<long>"
    )
    messages_df = route.delivered(_flat_map_messages(encoded, emit_counts))
    return messages_df.groupBy("bucket").applyInArrow(merge_counts, schema)


def _compute_discounts(counts: DataFrame, word_freqs: WordFrequencies) -> Discounts:
    count_values = range(MAX_DISCOUNTED_COUNT + 2)
    sums = [
        F.sum(col(name)[r])
        for name in ("n_bigrams", "n_trigrams")
        for r in count_values
    ]
    bigram_hist, trigram_hist = np.array(
        [n or 0 for n in counts.agg(*sums).first()]
    ).reshape(2, -1)
    unigram_hist = _counts_of_counts(word_freqs.counts, word_freqs.n_ids)
    return Discounts(
        word_freqs,
        tuple(map(good_turing_losses, (unigram_hist, bigram_hist, trigram_hist))),
    )


def _compute_backoff_weights(
    counts: DataFrame, discounts: Discounts, hot_pairs: HotPairs
) -> DataFrame:
    """Compute each context's alpha: freed mass divided by its unseen words' lower-order mass."""
    word_freqs = discounts.words
    route = Route(word_freqs.n_partitions, word_freqs.n_partitions, rising=2)

    def emit_partial_sums(partition: dict) -> Iterator[tuple]:
        v, w, u, count = decompress_columns(partition["rows"])
        *bigrams, is_owned, bigram_idx = _get_bigram_counts([v, w, u, count], hot_pairs)
        lower_order_prob = (
            discounts.kept(2, bigrams[2]) / word_freqs.count(bigrams[0])
        )[bigram_idx]
        bigram_v, bigram_w, bigram_count = (column[is_owned] for column in bigrams)
        no_context = np.full(len(bigram_v), NO_CONTEXT_ID)
        chunks = (
            [v, u, count, discounts.loss(3, count), lower_order_prob],
            [
                bigram_v,
                no_context,
                bigram_count,
                discounts.loss(2, bigram_count),
                discounts.unigram(bigram_w),
            ],
        )
        sums = _sum_by_key(chunks, 2, word_freqs.partition_tokens)
        return route.send(
            Mail.addressed(
                partition["partition"], word_freqs.partition(*sums[:2]), sums
            )
        )

    def compute_alphas(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        v, u, total_count, total_discount, lower_order_mass = _sum_by_key(
            _iter_message_columns(batches), 2, word_freqs.partition_tokens
        )
        alphas = total_discount / total_count / (1 - lower_order_mass)
        row = {
            "partition": key[0].as_py(),
            "rows": compress_columns([v, u], 2),
            "alphas": alphas.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])

    messages_df = route.delivered(_flat_map_messages(counts, emit_partial_sums))
    schema = "partition long, rows binary, alphas binary"
    return messages_df.groupBy("bucket").applyInArrow(compute_alphas, schema)


def _score(model: KatzModel, encoded: DataFrame) -> DataFrame:
    """Look up each block's n-gram counts, then its backoff weights, and sum scores per document."""
    discounts = model.discounts
    word_freqs = model.discounts.words
    hot_pairs = model.hot
    request_route = Route(encoded.count(), word_freqs.n_partitions)
    sorted_request_route = replace(request_route, rising=2)
    response_route = Route(request_route.n_receivers, request_route.n_senders)

    def request_counts(block: dict) -> Iterator[tuple]:
        u, v, w, _ = extract_trigrams(block)
        trigrams, _ = distinct_rows([v, w, u])
        partition_ids = word_freqs.partition(trigrams[0], hot_pairs.salt(*trigrams))
        return sorted_request_route.send(
            Mail.addressed(block["block"], partition_ids, trigrams)
        )

    def lookup_counts(partition: dict | None, requests: Mail) -> Iterator[tuple]:
        v, w, u, count = (
            decompress_columns(partition["rows"])
            if partition
            else np.zeros((4, 0), np.int64)
        )
        bigrams, bigram_idx = distinct_sorted_rows([v, w])
        bigram_count = np.bincount(bigram_idx, count).astype(np.int64)
        requested_bigram_idx = find_rows(requests.columns[:2], bigrams)
        requested_trigram_idx = find_rows(
            [requested_bigram_idx, requests.columns[2]], [bigram_idx, u]
        )
        ngram_counts = [
            np.append(count, 0)[requested_trigram_idx],
            np.append(bigram_count, 0)[requested_bigram_idx],
        ]
        return response_route.send(requests.answered(ngram_counts))

    def compute_partial_scores(block: dict, responses: Mail) -> Iterator[tuple]:
        u, v, w, offsets = extract_trigrams(block)
        trigrams, inverse = distinct_rows([v, w, u])
        ngram_counts = np.empty((2, len(trigrams[0])), np.int64)
        response_order = argsort_by_receiver(
            word_freqs.partition(trigrams[0], hot_pairs.salt(*trigrams))
        )
        ngram_counts[0][response_order], ngram_counts[1][response_order] = (
            responses.columns
        )
        hot_rows, hot_idx = hot_pairs.find(*trigrams[:2])
        ngram_counts[1][hot_rows] = hot_pairs.counts[hot_idx]
        counts_per_token = ngram_counts[0][inverse], ngram_counts[1][inverse]
        totals, contexts = _evaluate_block(
            block, (u, v, w), offsets, *counts_per_token, discounts
        )
        yield block["block"], None, None, None, totals, None
        partition_ids = word_freqs.partition(*contexts[:2])
        yield from request_route.send(
            Mail.addressed(block["block"], partition_ids, contexts)
        )

    def lookup_weights(partition: dict | None, requests: Mail) -> Iterator[tuple]:
        if partition:
            *contexts, doc_idx = requests.columns
            context_idx = find_rows(contexts, decompress_columns(partition["rows"]))
            log_alphas = np.log10(
                np.append(np.frombuffer(partition["alphas"]), 1)[context_idx]
            )
            (block_ids, distinct_doc_idx), inverse = distinct_rows(
                [np.repeat(requests.senders, requests.sizes), doc_idx]
            )
            sums = [distinct_doc_idx, np.bincount(inverse, log_alphas)]
            yield from response_route.send(
                Mail.addressed(partition["bucket"], block_ids, sums)
            )

    def finalize_scores(block: dict, backoffs: Mail | None) -> Iterator[tuple]:
        totals = pa.ipc.open_stream(block["rows"]).read_all()
        score = totals["score"].to_numpy()
        if backoffs:
            score = score + np.bincount(*backoffs.columns, minlength=len(score))
        yield from zip(
            *totals.drop_columns("score").to_pydict().values(), score.tolist()
        )

    count_requests = sorted_request_route.delivered(
        _flat_map_messages(encoded, request_counts)
    )
    count_responses = _serve_lookups(
        model.counts.select("partition", "rows"), count_requests, lookup_counts
    )
    with temporary(response_route.delivered(count_responses)) as stored_responses:
        evaluated = store(
            _apply_with_responses(
                encoded, stored_responses, compute_partial_scores, MESSAGE_SCHEMA
            )
        )
    partial_scores = evaluated.filter("size IS NULL").selectExpr(
        "bucket AS block", "rows"
    )
    weight_requests = request_route.delivered(evaluated.filter("size IS NOT NULL"))
    weight_responses = store(
        response_route.delivered(
            _serve_lookups(model.weights, weight_requests, lookup_weights)
        )
    )
    return _apply_with_responses(
        partial_scores, weight_responses, finalize_scores, SCORES_SCHEMA
    )


def _evaluate_block(
    block: dict,
    tokens: tuple[np.ndarray, ...],
    offsets: np.ndarray,
    trigram_count: np.ndarray,
    bigram_count: np.ndarray,
    discounts: Discounts,
) -> tuple[bytes, list[np.ndarray]]:
    """Score a block's documents without applying the backoff weights.

    Returns the per-document totals as an Arrow stream, along with v, u and the document index for
    each alpha that still has to be looked up.
    """
    (u, v, w), word_freqs = tokens, discounts.words
    unigram_count = word_freqs.count(w)
    # A token's context is the n-gram that ends at the previous token.
    prev_bigram_count = np.roll(bigram_count, 1)
    prev_unigram_count = np.roll(unigram_count, 1)
    prev_bigram_count[offsets[:-1]] = word_freqs.counts[END]
    no_context = np.full_like(u, NO_CONTEXT_ID)
    columns_by_order = {
        3: (trigram_count, prev_bigram_count, u),
        2: (bigram_count, prev_unigram_count, no_context),
    }
    backoff_contexts = []

    def compute_probabilities(order: int, positions: np.ndarray) -> np.ndarray:
        """Return token probabilities, backing off from this order and omitting the alphas."""
        if order == 1:
            return discounts.unigram(w[positions])
        count, context_count, context = (
            column[positions] for column in columns_by_order[order]
        )
        seen = count > 0
        has_alpha = (count == 0) & (context_count > 0)
        backoff_contexts.append(
            np.stack([v[positions], context, positions])[:, has_alpha]
        )
        probs = np.empty(len(positions))
        probs[seen] = discounts.kept(order, count[seen]) / context_count[seen]
        probs[~seen] = compute_probabilities(order - 1, positions[~seen])
        return probs

    vocab_size = int(word_freqs.n_ids[word_freqs.counts > 0].sum())
    base_probs = (unigram_count + PSEUDOCOUNT) / (
        word_freqs.n_tokens + PSEUDOCOUNT * (vocab_size + 1)
    )
    totals = {
        "doc_id": pa.array(block["doc_ids"], pa.int64()),
        "trained": block["trains"],
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(unigram_count > 0, offsets),
        "base_score": segment_sums(np.log10(base_probs), offsets),
        "score": segment_sums(
            np.log10(compute_probabilities(3, np.arange(len(w)))), offsets
        ),
    }
    sink = pa.BufferOutputStream()
    table = pa.table(totals)
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    v, u, token_idx = np.concatenate(backoff_contexts, axis=1)
    return sink.getvalue().to_pybytes(), [
        v,
        u,
        np.searchsorted(offsets, token_idx, side="right") - 1,
    ]


def _counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    n_bins = MAX_DISCOUNTED_COUNT + 2
    return np.bincount(np.minimum(counts, n_bins), weights, n_bins)[:n_bins].astype(
        np.int64
    )


def _sum_by_key(
    chunks: Iterable[list[np.ndarray]], n_keys: int, batch_size: int
) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the rest, merging chunks incrementally."""

    def merge_chunks(buffer: list[list[np.ndarray]]) -> list[np.ndarray]:
        columns = list(map(np.concatenate, zip(*buffer)))
        keys, inverse = distinct_rows(columns[:n_keys])
        return keys + [
            np.bincount(inverse, column).astype(column.dtype)
            for column in columns[n_keys:]
        ]

    buffer, n_unmerged_rows = [], 0
    for chunk in chunks:
        if n_unmerged_rows > 2 * batch_size:
            buffer, n_unmerged_rows = [merge_chunks(buffer)], 0
        buffer.append(chunk)
        n_unmerged_rows += len(chunk[0])
    return merge_chunks(buffer)


def _iter_message_columns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    return (chunk.columns for chunk in unpack_in_chunks(iter_rows(batches)))


def _flat_map_messages(
    df: DataFrame, emit_fn: Callable[[dict], Iterator[tuple]]
) -> DataFrame:
    """Apply ``emit_fn`` to each row (a block or a partition) and return the emitted messages."""
    schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(emit_fn(row), schema) for row in iter_rows(batches))

    return df.mapInArrow(map_batches, MESSAGE_SCHEMA)


def _serve_lookups(
    partitions_df: DataFrame,
    requests_df: DataFrame,
    lookup_fn: Callable[[dict | None, Mail], Iterator[tuple]],
) -> DataFrame:
    """Run each partition's lookup requests in chunks and return the response messages."""
    schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("bucket")):
            first_row = next(rows)
            partition, requests = (
                (None, chain([first_row], rows))
                if first_row["size"]
                else (first_row, rows)
            )
            yield from (
                to_record_batch(lookup_fn(partition, chunk), schema)
                for chunk in unpack_in_chunks(requests)
            )

    # A partition's data row has a null size, so it sorts before that partition's requests.
    combined_df = partitions_df.withColumnRenamed("partition", "bucket").unionByName(
        requests_df, True
    )
    sorted_df = combined_df.repartition("bucket").sortWithinPartitions("bucket", "size")
    return sorted_df.mapInArrow(serve_requests, MESSAGE_SCHEMA)


def _apply_with_responses(
    blocks: DataFrame,
    responses_df: DataFrame,
    handler: Callable[[dict, Mail | None], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to each block and its responses, which are bounded by its token count."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_block(block: pa.Table, response_table: pa.Table) -> pa.Table:
        responses = (
            Mail.opened(response_table.to_pylist()) if len(response_table) else None
        )
        rows = handler(
            block.to_pylist()[0], responses and responses.sorted_by(responses.senders)
        )
        return pa.table(to_record_batch(rows, arrow_schema))

    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("bucket"))
        .applyInArrow(process_block, schema)
    )
