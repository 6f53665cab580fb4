import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import assert_same_rows
from tipsmith.llm import packing, queries
from tipsmith.llm.packing import Tokenization, pack_documents
from tipsmith.llm.packing_plan import (
    OPTIMALITY_GAP,
    _complete_with_best_fit,
    solve_knapsack,
    plan_sequences,
    solve_lp_relaxation,
)


def pieces(rows, tokenizer_file=queries.TOKENIZER_FILE, capacity=2048):
    tokenizer = Tokenizer.from_str(Tokenization.from_file(tokenizer_file).definition)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece_tokens), piece_tokens.tobytes()


def assert_valid_packing(placements, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = np.array(sorted(spans)).T
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and lengths.sum() <= capacity
        )
    return len(sequences)


def test_query_packs_all_tokens_near_optimally(spark, larger_dir, many_partitions):
    actual = queries.packed_pieces(spark, larger_dir).collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in pieces(corpus.read_fixture_rows(larger_dir))
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert (
        assert_valid_packing(actual, 2048)
        <= math.ceil(sum(row.length for row in actual) / 2048) + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 500)
    monkeypatch.setattr(packing, "MAX_REMEMBERED_WORDS", 100)
    tokenization = Tokenization.from_file(name, word_by_word=by_word)
    packed = pack_documents(
        corpus.make_docs_df(spark, corpus.make_edge_case_rows()), tokenization, 128
    )
    expected = list(pieces(corpus.make_edge_case_rows(), name, 128))
    placements = packed.placed("ids").collect()
    assert_same_rows([(*row[:4], bytes(row.ids)) for row in placements], expected)
    assert assert_valid_packing(placements, 128) == packed.plan.total()
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * stop]))
        for row in packed.sequences().collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 128]
        )
    ]
    assert Counter(unpacked) == Counter((row[0], row[4]) for row in expected)


def test_handles_empty_input(spark):
    assert (
        queries.compute_piece_placements(corpus.make_docs_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("seed", range(20))
def test_lp_relaxation_and_plan_cover_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    demand = rng.integers(0, 10 ** rng.integers(1, 11), 41) * (rng.random(41) < 0.5)
    demand[0] = 0
    for solution in (solve_lp_relaxation(demand), plan_sequences(demand)):
        assert all(0 < sum(configuration) <= 40 for configuration in solution)
        covered = sum(
            n * np.bincount(configuration, minlength=41)
            for configuration, n in solution.items()
        )
        assert covered == pytest.approx(demand, rel=1e-8)
    assert list(covered) == list(demand)


def test_lp_plan_beats_best_fit_when_best_fit_wastes_capacity():
    demand = np.bincount(
        np.random.default_rng(0).integers(50, 125, 50_000), minlength=257
    )
    assert (
        plan_sequences(demand).total()
        < 0.98 * _complete_with_best_fit({}, demand).total()
    )


@pytest.mark.parametrize(
    "sequences",
    [[(1100, 512)] * 4, [(1200, 750, 50), (1700, 270, 50), (750, 600, 600)]],
    ids=["pairs", "triples"],
)
def test_lp_finds_packings_missed_by_greedy_filling(sequences):
    demand = 1000 * np.bincount(np.ravel(sequences), minlength=2049)
    assert sum(solve_lp_relaxation(demand).values()) <= (
        1 + OPTIMALITY_GAP
    ) * 1000 * len(sequences)
    assert plan_sequences(demand).total() == 1000 * len(sequences)


@cache
def fewest_sequences(pieces, capacity, room=0):
    """Return the minimum number of sequences, found by exhaustive search.

    Each piece goes into the current sequence if it fits in the remaining capacity (``room``),
    and otherwise starts a new one.
    """
    candidate_counts = []
    for length in set(pieces):
        idx, fits = pieces.index(length), length <= room
        remaining_pieces = pieces[:idx] + pieces[idx + 1 :]
        remaining_capacity = (room if fits else capacity) - length
        candidate_counts.append(
            (not fits)
            + fewest_sequences(remaining_pieces, capacity, remaining_capacity)
        )
    return min(candidate_counts, default=0)


@pytest.mark.parametrize("seed", range(20))
def test_small_histograms_are_within_optimality_gap_of_brute_force(seed, caplog):
    lengths = np.random.default_rng(seed).integers(8, 24, 12)
    demand = np.bincount(lengths, minlength=41)
    optimum = fewest_sequences(tuple(sorted(lengths)), 40)
    assert (
        math.ceil(sum(solve_lp_relaxation(demand).values()) / (1 + OPTIMALITY_GAP))
        == optimum
    )
    assert (
        plan_sequences(1000 * demand).total()
        <= (1 + OPTIMALITY_GAP) * 1000 * optimum + 1
    )
    assert not caplog.records


def test_knapsack_matches_brute_force():
    prices = np.array([0, 0, 3, 0, 0, 8, 0, 10, 0, 0, 0, 0.0])
    counts = [(a, b, c) for a in range(6) for b in range(3) for c in range(2)]
    expected = [
        max(
            3 * a + 8 * b + 10 * c
            for a, b, c in counts
            if 2 * a + 5 * b + 7 * c <= capacity
        )
        for capacity in range(12)
    ]
    assert list(solve_knapsack(prices)[0]) == expected
