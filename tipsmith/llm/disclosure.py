"""Detection of corpus terms that can re-identify protected entities.

Masking an address is not enough if a word that always co-occurs with it remains. Following
Sánchez and Batet (C-sanitized, 2016), a term t discloses an entity c if
PMI(c; t) >= IC(c) / strictness, meaning that t carries nearly as much information as c itself.
Probabilities are fractions of the corpus's word positions, where a position belongs to c if it is
near a mention of c.

Entity-term pairs come only from the windows around mentions, so their count is linear in the corpus
size. Entities are represented by hashes, and the intermediate context and term tables are deleted
afterwards.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    log2,
    min_by,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from tipsmith.llm.batches import (
    TokenizedTexts,
    build_translation_table,
    split_words,
    iter_text_chunks,
)
from tipsmith.llm.identifiers import Mention, find_mentions
from tipsmith.llm.tables import Materializer, scratch_tables, broadcast_if_small, store
from tipsmith.llm.text import text_or_empty
from tipsmith.operators.lookups import join_lookup

CHUNK_BYTES = 4 * 2**20
# A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
TERM_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def prefixes(term: Column) -> Column:
    """Generalize a term by prefix, without a taxonomy: springfield becomes spri*, sp* and s*."""
    truncated = (
        when(length(term) > n, concat(term.substr(1, n), lit("*"))) for n in (4, 2, 1)
    )
    return array(*truncated)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Defines the protected entities and the thresholds for disclosure.

    Every email address, IP address, card number and phone number is an entity, as is each of the
    ``names``. A mention's context is the ``window`` terms on either side. A term that occurs only
    in one entity's contexts, such as a rare surname next to an address, fully discloses it. A
    ``strictness`` above 1 also flags weaker associations that occur in at least ``min_wordings``
    distinct contexts. ``broader`` returns a term's generalizations, most specific first; nulls are
    skipped.
    """

    names: Sequence[str] = ()
    window: int = 10
    strictness: float = 1.1
    min_wordings: int = 3
    broader: Callable[[Column], Column] = prefixes


def learn_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each disclosing ``term`` with its ``disclosure`` score (PMI / IC) and ``replacement``.

    The replacement is the term's most specific generalization that discloses no entity, based on
    the combined counts of all terms it covers, or null if there is none. Every row is counted in
    full, including duplicates. Null and empty texts contribute nothing, and an empty input gives an
    empty result.
    """
    texts = docs.select(text_or_empty())
    with scratch_tables() as materialize:
        contexts = materialize(_extract_entity_contexts(texts, policy))
        vocabulary = materialize(_count_terms(texts))
        disclosing_terms = materialize(
            _find_disclosing_terms(contexts, vocabulary, policy, array, materialize)
        )
        unsafe_generalizations = _find_disclosing_terms(
            contexts, vocabulary, policy, policy.broader, materialize
        )
        generalizations = posexplode(policy.broader(col("term"))).alias(
            "step", "broader"
        )
        candidates = disclosing_terms.select("term", generalizations).filter(
            col("broader").isNotNull()
        )
        replacements = (
            join_lookup(
                candidates,
                materialize(unsafe_generalizations).toDF("broader", "unsafe"),
                ["broader"],
            )
            .filter(col("unsafe").isNull())
            .groupBy("term")
            .agg(min_by("broader", "step").alias("replacement"))
        )
        return store(disclosing_terms.join(replacements, "term", "left"))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, build_translation_table(SEPARATORS, lower=True))


def term_hash(term: str) -> int:
    """Hash a term like Spark's ``xxhash64``, after lowercasing A-Z."""
    return int.from_bytes(xxhash.xxh64_digest(term.encode().lower(), 42), signed=True)


def tokenize_with_mentions(
    text: str, mentions: Sequence[Mention]
) -> tuple[list[re.Match | None], list[range]]:
    """Return the text's terms (None where a mention overlaps) and each mention's term index range."""
    terms = list(TERM_PATTERN.finditer(text))
    mention_ranges = [
        range(
            bisect_right(terms, mention.start, key=re.Match.end),
            bisect_left(terms, mention.end, key=re.Match.start),
        )
        for mention in mentions
    ]
    for pos in chain(*mention_ranges):
        terms[pos] = None
    return terms, mention_ranges


def _extract_entity_contexts(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one ``entity``, ``term``, ``wording`` (context hash) row per position near an entity."""
    names, window = tuple(policy.names), policy.window
    schema = pa.schema(
        {"entity": pa.int64(), "term": pa.string(), "wording": pa.int64()}
    )

    def iter_context_rows(text: str) -> Iterator[tuple]:
        mentions = find_mentions(text, names)
        terms, mention_ranges = (
            tokenize_with_mentions(text, mentions) if mentions else ([], [])
        )
        seen = set()
        for mention, span in zip(mentions, mention_ranges):
            context_range = range(
                max(span.start - window, 0), min(span.stop + window, len(terms))
            )
            context = {
                pos: terms[pos][0].encode().lower().decode()
                for pos in context_range
                if terms[pos]
            }
            entity = term_hash(f"{mention.kind} {mention.value}")
            context_hash = term_hash(" ".join(context.values()))
            yield from (
                (entity, context[pos], context_hash)
                for pos in context
                if (entity, pos) not in seen
            )
            seen.update((entity, pos) for pos in context)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            if rows := [
                row
                for text in chunk["text"].to_pylist()
                for row in iter_context_rows(text)
            ]:
                yield pa.record_batch(list(zip(*rows)), schema)

    return texts.mapInArrow(extract_contexts, "entity long, term string, wording long")


def _count_terms(texts: DataFrame) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            terms = split_terms(chunk["text"])
            yield pa.record_batch(
                {"term": terms.distinct, "n_term": np.bincount(terms.codes)}
            )

    partial_counts = texts.mapInArrow(count_per_chunk, "term string, n_term long")
    return partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))


def _find_disclosing_terms(
    contexts: DataFrame,
    vocabulary: DataFrame,
    policy: DisclosurePolicy,
    term_classes: Callable[[Column], Column],
    materialize: Materializer,
) -> DataFrame:
    """Return each term class that discloses an entity, as ``term`` and its maximum ``disclosure``."""

    def explode_classes(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("term", explode(term_classes(col("term"))))
        return exploded.filter(col("term").isNotNull())

    pairs = materialize(
        explode_classes(contexts)
        .groupBy("entity", "term")
        .agg(count("*").alias("n_both"), count_distinct("wording").alias("n_wordings"))
    )

    def compute_totals(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
        key_hashes = broadcast_if_small(
            materialize(pairs.select(xxhash64(key).alias("wanted")).distinct())
        )
        filtered = df.join(key_hashes, xxhash64(key) == col("wanted"), "left_semi")
        return materialize(filtered.groupBy(key).agg(agg_expr.alias(f"n_{key}")))

    counts = join_lookup(
        pairs, compute_totals(contexts, "entity", count("*")), ["entity"]
    )
    counts = join_lookup(
        counts,
        compute_totals(explode_classes(vocabulary), "term", F.sum("n_term")),
        ["term"],
    )
    n_positions = float(vocabulary.agg(F.sum("n_term")).first()[0] or 0)
    information_content = log2(n_positions / col("n_entity"))
    pmi = information_content + log2(col("n_both") / col("n_term"))
    has_support = (col("n_both") == col("n_term")) | (
        col("n_wordings") >= policy.min_wordings
    )
    return (
        counts.filter(has_support)
        .groupBy("term")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .filter(col("disclosure") >= 1 / policy.strictness)
    )
