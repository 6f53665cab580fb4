import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries
from tipsmith.llm.decontamination import (
    build_index,
    compute_contamination,
    drop_contaminated,
    find_matches,
)
from tipsmith.sources.inputs import create_local_df

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(plainly.ASCII_LOWERCASE_TABLE),
    )


def compute_expected_overlaps(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            plainly.make_ngrams(words(text), min(window, len(words(text))))
            if words(text)
            else ()
        ):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = words(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(plainly.make_ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(hit_positions), sorted(
            str(matched_id) for matched_id in item_ids - {None}
        )


def test_query_matches_sliding_window_reference(spark, larger_dir):
    items = corpus.read_fixture_rows(larger_dir, "benchmark", ["item_id", "text"])
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in compute_expected_overlaps(
            corpus.read_fixture_rows(larger_dir), items
        )
    ]
    assert sum(row[-1] for row in expected) > 10
    assert_same_rows(queries.benchmark_overlap(spark, larger_dir).collect(), expected)


def test_handles_edge_case_rows_across_segments_and_blocks(spark):
    passage = corpus.generate_text(1, 25)
    first = " ".join(passage.split()[:6])
    second = " ".join(passage.split()[6:12])
    rows = [
        (1, f"So: {passage.replace("a", "A")}!"),
        (2, first),
        (3, second),
        *corpus.make_edge_case_rows(),
    ]
    items = [
        (10, passage),
        (9, passage.replace(" ", ", ")),
        (9, "la la la"),
        (2, "TWO words"),
        (3, "one"),
        (4, "..."),
        (5, None),
        (None, corpus.generate_text(909, 12)),
        (6, " ".join(corpus.generate_text(906, 30_000).split()[-10:])),
    ]
    docs = corpus.make_docs_df(spark, rows)
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
    index = build_index(docs, segment_bytes=700)
    result_df = compute_contamination(
        index, find_matches(index, benchmark_df, block_bytes=400)
    )
    expected = list(compute_expected_overlaps(rows, items))
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(), expected
    )
    assert result_df.filter("doc_id = 1").first().matches == [
        (1, 26, "10"),
        (1, 26, "9"),
    ]

    clean_df = drop_contaminated(docs, benchmark_df)
    expected_clean = [row for row, (_, _, n_hit, _) in zip(rows, expected) if not n_hit]
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected_clean)
    corpus.assert_extra_columns_preserved(clean_df)


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_matches_respect_word_order_and_slop(spark, slop):
    rng = random.Random(slop)
    rows = [(i, " ".join(rng.choices("abcdef", k=12))) for i in range(150)]
    items = [(i, " ".join(rng.choices("abcdef", k=4))) for i in range(12)]

    def matches_within_slop(item, text):
        pattern = re.compile(".*?".join(item.split()))
        spans = (pattern.match(text.replace(" ", ""), start) for start in range(12))
        return any(span and len(span[0]) <= 4 + slop for span in spans)

    index = build_index(corpus.make_docs_df(spark, rows))
    matches = find_matches(
        index, create_local_df(spark, items, BENCHMARK_SCHEMA), slop=slop
    ).collect()
    expected = {
        (i, str(j))
        for i, text in rows
        for j, item in items
        if matches_within_slop(item, text)
    }
    assert {(row.doc_id, row.item_id) for row in matches} == expected
    for doc_id, _, item_id, start, end in matches:
        assert matches_within_slop(
            items[int(item_id)][1], rows[doc_id][1][2 * start : 2 * end]
        )


def test_handles_empty_documents_or_benchmark(spark):
    benchmark_df = create_local_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    empty_df = create_local_df(spark, [], BENCHMARK_SCHEMA)
    assert (
        drop_contaminated(corpus.make_docs_df(spark, []), benchmark_df).collect() == []
    )
    index = build_index(corpus.make_docs_df(spark, [(1, "a b"), (2, None)]))
    result_df = compute_contamination(index, find_matches(index, empty_df)).select(
        "n_words", "n_hit"
    )
    assert sorted(result_df.collect()) == [(0, 0), (2, 0)]
