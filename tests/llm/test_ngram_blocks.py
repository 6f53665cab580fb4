import numpy as np
import pytest

from tipsmith.llm.ngram_blocks import (
    WordFrequencies,
    distinct_sorted_rows,
    distinct_rows,
    find_rows,
)


def make_random_columns(size, bits, seed=0):
    """Return three columns of integers up to ``bits`` bits wide, with many duplicate rows."""
    values = np.random.default_rng(0).integers(0, 2**bits, 9)
    return list(np.random.default_rng(seed).choice(values, (3, size)))


def columns_to_tuples(columns):
    return list(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 3000])
@pytest.mark.parametrize("bits", [0, 3, 22, 45])
def test_deduplicates_and_looks_up_rows_of_any_bit_width(size, bits):
    columns = make_random_columns(size, bits)
    lookup_keys = make_random_columns(500, bits, seed=1)
    distinct, inverse = distinct_rows(columns)
    expected = sorted(set(columns_to_tuples(columns)))
    assert columns_to_tuples(distinct) == expected
    assert [expected[idx] for idx in inverse] == columns_to_tuples(columns)

    pairs, inverse = distinct_sorted_rows(distinct[:2])
    assert columns_to_tuples(pairs) == sorted({row[:2] for row in expected})
    assert columns_to_tuples(column[inverse] for column in pairs) == [
        row[:2] for row in expected
    ]

    index_by_row = {row: idx for idx, row in enumerate(expected)}
    assert find_rows(lookup_keys, distinct).tolist() == [
        index_by_row.get(row, -1) for row in columns_to_tuples(lookup_keys)
    ]


@pytest.mark.parametrize("size", [0, 1, 5, 100])
def test_looks_up_word_counts_for_small_and_large_ids(size):
    counts = np.array([4, 0, 9, 2, 1])
    n_ids = np.array([1, 1, 1, 3, 20])
    frequencies = WordFrequencies(np.array([0, 1, 2, 3, 6]), counts, n_ids, 10)
    ids = np.random.default_rng(0).integers(0, n_ids.sum(), size)
    assert frequencies.count(ids).tolist() == np.repeat(counts, n_ids)[ids].tolist()
