import random
import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from tests.llm import corpus
from tests.support import assert_same_rows
from tipsmith.llm import boundary_index, queries
from tipsmith.llm.boundary_index import RESIDUAL_BIAS, byte_offset, fit_indexes, n_units
from tipsmith.llm.infilling import (
    FimConfig,
    fill_in_middle,
    index_boundaries,
    restore_original_text,
)

UNIT_PATTERNS = {
    boundary_index.code_points: r"(?s).",
    boundary_index.words: r"(?a)^\s+|\S+\s*",
    boundary_index.lines: r"[^\n]*\n|[^\n]+",
}


def generate_mixed_script_text(seed, n_runs):
    """Generate synthetic text whose runs use one to four UTF-8 bytes per code point."""
    rng = random.Random(seed)
    alphabets = (rng.choice(["ab c", "aé ñ", "日本\n", "😀 a"]) for _ in range(n_runs))
    return "".join(
        "".join(rng.choices(alphabet, k=rng.randrange(1, 90))) for alphabet in alphabets
    )


def compute_expected_infilling(doc_id, text, seed=1, pattern=r"(?s)."):
    text = text or ""
    units = re.findall(pattern, text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, stop = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_query_matches_string_slicing_reference(spark, larger_dir):
    expected = []
    for doc_id, text in corpus.read_fixture_rows(larger_dir):
        *metadata, output = compute_expected_infilling(doc_id, text)
        expected.append(
            (
                doc_id,
                *metadata,
                *(sha256(t.encode()).hexdigest() for t in (output, text)),
            )
        )
    assert_same_rows(queries.infilling_examples(spark, larger_dir).collect(), expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("units", UNIT_PATTERNS)
def test_edge_case_rows_split_at_unit_boundaries_and_round_trip(
    spark, monkeypatch, units
):
    monkeypatch.setattr(boundary_index, "CHUNK_BYTES", 700)
    rows = [
        *corpus.make_edge_case_rows(),
        (1, "a <M> b"),
        (2, generate_mixed_script_text(2, 20_000)),
    ]
    rows += [(i, generate_mixed_script_text(i, i % 9)) for i in range(3, 60)]
    rows += [(i, "<<S<M<P>>"[i % 3 : 6] * 2) for i in range(60, 120)]
    result_df = fill_in_middle(
        index_boundaries(corpus.make_docs_df(spark, rows), units, 3), FimConfig(seed=7)
    )
    restored_text = restore_original_text(col("output"), col("form"))
    columns = "n_units", "form", "prefix_chars", "middle_chars", "output"
    expected = [
        (i, *compute_expected_infilling(i, text, 7, UNIT_PATTERNS[units]), text or "")
        for i, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *columns, restored_text).collect(), expected
    )
    corpus.assert_extra_columns_preserved(result_df)


def test_byte_offsets_are_exact_for_every_boundary(spark):
    rows = [(seed, generate_mixed_script_text(seed, seed)) for seed in range(12)]
    index = col("boundaries")
    offsets = transform(
        sequence(lit(0), n_units(index)), lambda n: byte_offset(index, n)
    )
    indexed_df = index_boundaries(corpus.make_docs_df(spark, rows))
    for text, actual in indexed_df.select("text", offsets).collect():
        assert actual == list(
            accumulate((len(char.encode()) for char in text), initial=0)
        )


@pytest.mark.parametrize("max_error", [0, 4, 127])
def test_segments_respect_error_bound_and_fixed_width_texts_use_one_segment(max_error):
    texts = [generate_mixed_script_text(0, 200), "", "plain " * 500, "日本語" * 500]
    mixed_index, *fixed_width_indexes = fit_indexes(
        pa.array(texts), boundary_index.code_points, max_error
    ).to_pylist()
    errors = (
        np.frombuffer(mixed_index["residuals"], np.uint8).astype(int) - RESIDUAL_BIAS
    )
    assert max_error / 2 <= np.abs(errors).max() <= max_error
    assert len(mixed_index["units"]) <= len(errors) / (1 + max_error)
    assert [index["units"] for index in fixed_width_indexes] == [
        [0],
        [0, 3000],
        [0, 1500],
    ]


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("@@", "<S>", "<M>"), ("", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinel_tokens(marks):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(1, 90, 20, *marks)


def test_handles_empty_input(spark):
    assert (
        fill_in_middle(index_boundaries(corpus.make_docs_df(spark, []))).collect() == []
    )
