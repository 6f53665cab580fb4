"""PII redaction: mask identifiers, and generalize or remove the terms that could disclose them.

The table of disclosing terms can be arbitrarily large, so it is joined rather than sent to every
task. Only a size-bounded Bloom filter is broadcast, which drops nearly all non-disclosing terms
before the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tipsmith.llm.batches import iter_text_chunks
from tipsmith.llm.disclosure import (
    CHUNK_BYTES,
    DisclosurePolicy,
    split_terms,
    term_hash,
    tokenize_with_mentions,
)
from tipsmith.llm.identifiers import find_mentions
from tipsmith.llm.tables import (
    join_with_auto_broadcast,
    store,
    temporary,
    row_as_struct,
)
from tipsmith.llm.text import DOC_KEY_COLUMNS, doc_key_exprs, text_or_empty
from tipsmith.operators.lookups import join_lookup

# Span kind for a term that is not an identifier itself but discloses one.
DISCLOSING_TERM_KIND = "term"
OUTPUT_COLUMNS = ("spans", "sanitized")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
FILTER_BITS_PER_TERM = 256
MAX_FILTER_WORDS = 2**21


def sanitize(
    docs: DataFrame,
    disclosures: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add redaction ``spans`` and ``sanitized`` text, replacing columns of the same names.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``:
    a mask such as ``[email]``, a broader term, or an empty string. Spans are sorted by start, with
    ties in the order of the kinds. Overlapping spans are masked together. A disclosing term is
    replaced wherever it occurs, since it identifies its entity even in a text that does not
    mention that entity.

    A null text is treated as empty and has no spans. Each row is processed on its full text alone,
    so null ids and duplicate rows need no special handling. Empty input returns an empty result.
    """
    names = tuple(policy.names)
    result_schema = DataType.fromDDL(f"spans {SPANS_SCHEMA}, changed string")
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def redact(texts: pa.Array, terms: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), doc_terms.as_py() or ())
            for text, doc_terms in zip(texts, terms)
        )
        return pa.array(
            (_redact_text(text, doc_terms, names) for text, doc_terms in rows),
            arrow_type,
        )

    postings = _find_disclosing_terms(docs, disclosures)
    terms_by_doc = postings.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("hash", "replacement")).alias("terms")
    )
    keyed_docs = docs.select(row_as_struct(docs, OUTPUT_COLUMNS), *doc_key_exprs())
    text = coalesce(col("row.text").cast("string"), lit(""))
    return (
        join_with_auto_broadcast(
            keyed_docs, terms_by_doc, DOC_KEY_COLUMNS, "left", postings.count()
        )
        .withColumn("found", redact(text, "terms"))
        .select(
            "row.*", "found.spans", coalesce("found.changed", text).alias("sanitized")
        )
    )


def _find_disclosing_terms(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``hash`` and ``replacement`` for each document's disclosing terms."""
    replacements = disclosures.select(xxhash64("term").alias("hash"), "replacement")
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(replacements)
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = bloom_broadcast.value
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            vocab, codes, offsets = split_terms(chunk["text"])
            hashes = np.fromiter(
                map(term_hash, vocab.to_numpy(False)), np.int64, len(vocab)
            )
            is_candidate = bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1 == 1
            positions = np.flatnonzero(is_candidate[codes])
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            row_indices, term_codes = np.divmod(
                np.unique(row_indices * 2**32 + codes[positions]), 2**32
            )
            yield chunk.select(DOC_KEY_COLUMNS).take(row_indices).append_column(
                "hash", pa.array(hashes[term_codes])
            )

    texts = docs.select(*doc_key_exprs(), text_or_empty())
    with temporary(
        texts.mapInArrow(find_candidates, "doc_id long, text_hash long, hash long")
    ) as candidates_df:
        return store(join_lookup(candidates_df, replacements, ["hash"], "inner"))


def _build_bloom_filter(terms: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most ``MAX_FILTER_WORDS`` longs, setting one bit per term ``hash``."""
    n_words = min(terms.count() * FILTER_BITS_PER_TERM // 64 + 1, MAX_FILTER_WORDS)
    nonzero_words = (
        terms.groupBy(pmod(shiftright("hash", 6), n_words).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _redact_text(
    text: str, terms: Sequence[dict], names: Sequence[str]
) -> tuple[list, str | None]:
    """Return the redaction spans and the redacted text, which is None if there are no spans."""
    mentions = find_mentions(text, names)
    spans = [(kind, start, end, f"[{kind}]") for kind, start, end, _ in mentions]
    if terms:
        replacements = {term["hash"]: term["replacement"] or "" for term in terms}
        for term in filter(None, tokenize_with_mentions(text, mentions)[0]):
            if (hash_value := term_hash(term[0])) in replacements:
                spans.append(
                    (DISCLOSING_TERM_KIND, *term.span(), replacements[hash_value])
                )
        spans.sort(key=lambda span: span[1])
    parts, cursor = [], 0
    for _, start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return spans, "".join([*parts, text[cursor:]]) if spans else None
