import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries, tables
from tipsmith.llm.components import connected_components
from tipsmith.llm.fingerprints import pigeonhole_masks, to_signed_long
from tipsmith.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tipsmith.sources.inputs import create_local_df


def compute_expected_fingerprint(text):
    words = plainly.words(text, lower=True)
    return plainly.simhash(
        map(" ".join, plainly.make_ngrams(words, 3) or [words] * bool(words))
    )


def cluster_by_hamming_distance(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return plainly.groups(fingerprints, edges)


def assign_canonical_rows(rows):
    """Yield each row with its fingerprint and its component's canonical (first by ID) row."""
    fingerprints = {row: compute_expected_fingerprint(row[1]) for row in rows}
    clusters = {
        fp: cluster
        for cluster in cluster_by_hamming_distance(set(fingerprints.values()))
        for fp in cluster
    }
    for row, fingerprint in fingerprints.items():
        members = (
            other
            for other in fingerprints
            if fingerprints[other] in clusters[fingerprint]
        )
        yield row, fingerprint, min(
            members, key=lambda member: plainly.id_sort_key(*member)
        )


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (row[0], f"{fingerprint:016x}", canonical[0], row == canonical)
        for row, fingerprint, canonical in assign_canonical_rows(
            corpus.read_fixture_rows(data_dir)
        )
    ]
    assert not all(row[-1] for row in expected)
    assert_same_rows(
        queries.near_duplicate_components(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("broadcast_entries", [0, 1000])
def test_handles_edge_cases_and_near_duplicates(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    rows = [
        *corpus.make_edge_case_rows(),
        *(
            (i, corpus.replace_random_words(corpus.generate_text(0, 900), i))
            for i in range(25)
        ),
    ]
    docs_df, expected = corpus.make_docs_df(spark, rows), list(
        assign_canonical_rows(rows)
    )
    if broadcast_entries:
        result_df = find_near_duplicates(docs_df).select(
            "doc_id", "fingerprint", "component_id"
        )
        expected = [
            (row[0], to_signed_long(fingerprint), canonical[0])
            for row, fingerprint, canonical in expected
        ]
        assert_same_rows(result_df.collect(), expected)
    else:
        deduped_df = drop_near_duplicates(docs_df)
        canonical_rows = {canonical for *_, canonical in expected}
        assert_same_rows(
            deduped_df.select("doc_id", "text").collect(),
            [r for r in rows if r in canonical_rows],
        )
        corpus.assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize(
    "distance, segment_bits, max_cell", [(2, 2, 999), (2, 4, 3), (3, 2, 8)]
)
def test_grid_and_midpoint_linking_match_brute_force_clusters(
    spark, distance, segment_bits, max_cell
):
    rng, fingerprints = random.Random(distance), set()
    for center in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))):
        for _ in range(50):
            bits = rng.sample(range(0, 64, 3), rng.randint(0, 5))
            fingerprints.add(to_signed_long(center ^ sum(1 << bit for bit in bits)))
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(
        fingerprints_df, distance, segment_bits, max_cell
    ).collect()
    assert plainly.groups(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, distance
    )


@pytest.mark.parametrize("n_items", [10, 10**7, 10**12])
def test_close_fingerprints_match_under_at_least_one_mask(n_items):
    rng = random.Random(0)
    masks = pigeonhole_masks(3, n_items)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *((i, i + 1) for i in range(150)),
        *((-1, -i) for i in range(1, 99)),
        (500, 500),
    ]
    edges_df = create_local_df(spark, edges, "a long, b long")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(-98, 0)),
        set(range(151)),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.make_docs_df(spark, [])).collect() == []
