import random
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import line_dedup, queries, tables
from tipsmith.llm.line_dedup import OUTPUT_COLUMNS, dedup_lines
from tipsmith.llm.line_likeness import (
    BLOCK_BITS,
    SimilarityConfig,
    fingerprint_lines,
    similar,
    sketch,
)
from tipsmith.llm.text import normalize_text
from tipsmith.sources.inputs import create_local_df

HIGH_RECALL_CONFIG = SimilarityConfig(blocks=16, voters=3, max_differing=0.3)


@cache
def places_of(line):
    return {
        char: sum(1 << pos for pos, c in enumerate(line) if c == char)
        for char in set(line)
    }


def edit_distance(one, other):
    """Compute Levenshtein distance with Myers' algorithm, storing DP column deltas as bit vectors."""
    char_masks = places_of(one)
    full_mask = 2 ** len(one) - 1
    v_pos, v_neg = full_mask, 0
    for char in other:
        diag_zero = char_masks.get(char, 0) | v_neg
        diag_zero |= ((diag_zero & v_pos) + v_pos) ^ v_pos
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(other) + v_pos.bit_count() - v_neg.bit_count()


@cache
def triples(line):
    return Counter(plainly.make_ngrams(line, 3))


def is_similar(one, other):
    return 5 * edit_distance(one, other) <= max(len(one), len(other))


def may_be_similar(one, other):
    """Prefilter a pair by length and shared trigrams, with no false negatives.

    A single edit changes the length by at most one and affects at most three trigrams.
    """
    max_length = max(len(one), len(other))
    if abs(len(one) - len(other)) > max_length // 5:
        return False
    return (triples(one) & triples(other)).total() >= max_length - 2 - 3 * (
        max_length // 5
    )


@cache
def like_pairs(*texts):
    return [
        pair
        for pair in combinations(texts, 2)
        if may_be_similar(*pair) and is_similar(*pair)
    ]


@cache
def fingerprint(line, likeness=SimilarityConfig()):
    features = set(line.split())
    if len(features) <= likeness.voters or len(line.encode()) > 16 * len(line.split()):
        features = set(map("".join, plainly.make_ngrams(f"  {line}  ", 3)))
    blocks = []
    for block_idx in range(likeness.blocks):
        ring_offset = 2**63 + 2**64 * block_idx // likeness.blocks
        ring = sorted(
            features, key=lambda feature: (plainly.xxh64(feature) - ring_offset) % 2**64
        )
        blocks.append(plainly.simhash((ring * 2)[: likeness.voters]) % 2**BLOCK_BITS)
    return blocks


def have_close_fingerprints(one, other):
    one, other = fingerprint(one), fingerprint(other)
    distance = sum((a ^ b).bit_count() for a, b in zip(one, other))
    return set(one) & set(other) and distance <= SimilarityConfig().max_distance


def compute_expected_dedup(rows, is_candidate=lambda one, other: True):
    """Yield each row's ID, deduplicated text and removed line numbers by comparing all line pairs."""
    first_seen = {}
    for row in sorted(set(rows), key=lambda row: plainly.id_sort_key(*row)):
        for line_no, line in enumerate((row[1] or "").split("\n")):
            first_seen.setdefault(
                " ".join(plainly.tokenize_words(line)), (len(first_seen), row, line_no)
            )
    texts = [line for line in first_seen if line]
    clusters = plainly.groups(
        texts, (pair for pair in like_pairs(*texts) if is_candidate(*pair))
    )
    retained = {min(first_seen[line] for line in cluster)[1:] for cluster in clusters}
    for row in rows:
        lines = dict(enumerate((row[1] or "").split("\n")))
        removed = [
            n
            for n in lines
            if plainly.tokenize_words(lines[n]) and (row, n) not in retained
        ]
        text = row[1] and "\n".join(lines[n] for n in lines if n not in removed)
        yield row[0], text, removed


def get_removed_positions(results):
    return {(doc_id, line_no) for doc_id, _, removed in results for line_no in removed}


def test_query_links_all_similar_pairs_with_close_fingerprints(spark, data_dir):
    actual = queries.texts_without_repeated_lines(spark, data_dir)
    actual = actual.select("doc_id", "text", "removed_lines").collect()
    rows = corpus.read_fixture_rows(data_dir)
    assert_same_rows(actual, compute_expected_dedup(rows, have_close_fingerprints))

    all_duplicates = get_removed_positions(compute_expected_dedup(rows))
    exact_duplicates = get_removed_positions(
        compute_expected_dedup(rows, lambda one, other: False)
    )
    assert exact_duplicates < get_removed_positions(actual) <= all_duplicates
    assert len(get_removed_positions(actual) - exact_duplicates) >= 0.9 * len(
        all_duplicates - exact_duplicates
    )


def test_high_recall_config_matches_brute_force(spark, data_dir):
    rows = corpus.read_fixture_rows(data_dir)
    result_df = dedup_lines(corpus.make_docs_df(spark, rows), HIGH_RECALL_CONFIG)
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines").collect(),
        compute_expected_dedup(rows),
    )


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_TILE", 7)
    monkeypatch.setattr(line_dedup, "FEW_PAIRS_PER_LINE", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", 0)
    line = corpus.generate_text(0, 90)
    reordered = " ".join(sorted(line.split()))
    rows = [
        (i, f"{corpus.replace_random_words(line, i, 1 + i % 3)}\nown line {i}")
        for i in range(1, 70)
    ]
    rows += [
        (70, reordered),
        (71, corpus.replace_random_words(reordered, 1)),
        (72, "Accept  COOKIES!\n---\n---"),
    ]
    rows += [(73, "x\naccept cookies.\ny"), *corpus.make_edge_case_rows()]
    result_df = dedup_lines(corpus.make_docs_df(spark, rows), HIGH_RECALL_CONFIG)
    actual = result_df.select("doc_id", "text", "removed_lines").collect()
    assert_same_rows(actual, compute_expected_dedup(rows))
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[70], texts[73], texts[900], texts[910]) == (
        reordered,
        "x\ny",
        None,
        "",
    )
    corpus.assert_extra_columns_preserved(result_df, OUTPUT_COLUMNS)


def test_lines_sharing_multiple_blocks_are_paired_once(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_TILE", 7)
    blocks = [5, 3, 8]
    shared_sketch = (40, *[0] * SimilarityConfig().blocks)
    fields = ", ".join(f"{name}: long" for name in SimilarityConfig().block_names)
    members_df = create_local_df(
        spark,
        [
            (block, node, min(node, 4), shared_sketch, blocks)
            for block in blocks
            for node in range(20)
        ],
        f"block long, node long, component long, sketch struct<length: int, {fields}>,"
        " blocks array<long>",
    )
    members_df = members_df.join(
        line_dedup._find_multi_component_blocks(members_df), "block"
    )
    pairs_df = line_dedup._generate_candidate_pairs(
        members_df, SimilarityConfig(), leader_only=False
    )
    expected = [(one, other) for one, other in combinations(range(20), 2) if one < 4]
    assert_same_rows(pairs_df.select("one.node", "other.node").collect(), expected)
    # The plan has no final deduplication step, so the join itself emitted each pair exactly once.
    assert (
        not pairs_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .startswith("Aggregate")
    )


def test_probing_skips_remaining_pairs_only_when_components_are_linked(
    spark, monkeypatch
):
    compared_pairs = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        compared_pairs.extend(pairs.select("one.node", "other.node").collect())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    # Synthetic lines: 100 matches the whole component, 101 only its most distant member, 102 none.
    texts = {node: f"aaaa bbbb cccc {node}" for node in range(39)}
    texts |= {
        39: "aaaa bbbb cccc xxx",
        100: "aaaa bbbb cccc",
        101: "aaaa bbbb cccc xxxxxx",
    }
    texts[102] = "something else"
    endpoint_type = "struct<node: long, component: long>"
    pairs = [
        ((node, 0), (other, other), node)
        for node in range(40)
        for other in (100, 101, 102)
    ]
    with tables.scratch_tables() as scratch:
        edges_df = line_dedup._verify_pairs_with_probing(
            create_local_df(
                spark,
                pairs,
                f"one {endpoint_type}, other {endpoint_type}, distance int",
            ),
            create_local_df(spark, texts.items(), "node long, line string"),
            SimilarityConfig(),
            scratch,
        )
        assert set(edges_df.collect()) == {(0, 100), (0, 101)}
    comparisons_per_line = Counter(other for _, other in compared_pairs)
    assert comparisons_per_line == {100: line_dedup.MAX_PROBE_PAIRS, 101: 40, 102: 40}


def test_high_recall_search_removes_near_duplicates_of_any_length_and_script(spark):
    # Synthetic lines paired with deliberately corrupted copies.
    rng, pairs = random.Random(0), []
    for seed, n_words in enumerate([6, 12, 25, 50, 100, 200] * 5):
        line, other = corpus.generate_text(seed, n_words), corpus.generate_text(
            seed + 100, n_words
        )
        cjk_line = "".join(
            chr(0x4E00 + rng.randrange(2000)) for _ in range(3 * n_words)
        )
        pairs.append(
            (line, corpus.replace_random_words(line, seed, max(n_words // 12, 1)))
        )
        for text in (other, cjk_line):
            typos = set(rng.sample(range(len(text)), len(text) // 16))
            pairs.append(
                (text, "".join("z" if i in typos else c for i, c in enumerate(text)))
            )
    for length in [5, 7, 9, 10, 12] * 20:
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=length))
        pairs.append(
            (text, "".join("z" if i % 6 == 3 else c for i, c in enumerate(text)))
        )
    pairs.append(("note", "notes"))
    assert all(one != other and is_similar(one, other) for one, other in pairs)
    rows = list(enumerate("\n".join(side) for side in zip(*pairs)))
    config = SimilarityConfig(
        blocks=24, voters=1, by_characters=True, max_differing=0.5
    )
    actual = (
        dedup_lines(corpus.make_docs_df(spark, rows), config)
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert dict(actual) == {0: [], 1: list(range(len(pairs)))}


def measure_removal_rate(spark, pairs):
    """Return the fraction of pairs whose second line is removed, asserting all first lines remain."""
    assert all(one != other and is_similar(one, other) for one, other in pairs)
    rows = list(enumerate("\n".join(side) for side in zip(*pairs)))
    removed_by_doc = dict(
        dedup_lines(corpus.make_docs_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert removed_by_doc[0] == []
    return len(removed_by_doc[1]) / len(pairs)


def test_default_config_reaches_90_percent_recall_on_word_substitutions(spark):
    # Synthetic lines paired with copies that replace 1 in 16 words or 1 in 30 CJK characters.
    rng, pairs = random.Random(0), []
    for seed, n_words in enumerate([16, 25, 50, 100, 200] * 30):
        line = corpus.generate_text(seed, n_words)
        pairs.append((line, corpus.replace_random_words(line, seed, n_words // 16)))
        cjk_line = "".join(
            chr(0x4E00 + rng.randrange(2000)) for _ in range(3 * n_words)
        )
        pairs.append(
            (
                cjk_line,
                "".join("z" if i % 30 == 9 else c for i, c in enumerate(cjk_line)),
            )
        )
    assert measure_removal_rate(spark, pairs) >= 0.9


def test_links_very_long_near_duplicates_without_quadratic_edit_distance(spark):
    line = corpus.generate_text(1, 150_000)
    periodic_line = f"{corpus.generate_text(2, 40)} " * 2000
    words = corpus.replace_random_words(line, 1, 20).split()
    del words[70_000:70_010]
    words[9000:9000] = corpus.generate_text(3, 500).split()
    rows = [
        (1, line),
        (2, " ".join(words)),
        (3, periodic_line),
        (4, f"new {corpus.replace_random_words(periodic_line, 4)}"),
    ]
    actual = (
        dedup_lines(corpus.make_docs_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert dict(actual) == {1: [], 2: [0], 3: [], 4: [0]}


def test_each_block_is_simhash_of_features_after_its_ring_offset(spark):
    lines = [
        "a",
        "日本語" * 9,
        *(corpus.generate_text(seed, 1 + seed**2) for seed in range(12)),
    ]
    result_df = fingerprint_lines(
        create_local_df(spark, zip(lines), "line string"), SimilarityConfig()
    )
    for row in result_df.select("line", sketch(SimilarityConfig())).collect():
        assert list(row.sketch) == [len(row.line), *fingerprint(row.line)]


def test_normalizes_lines_to_letters_and_digits(spark):
    rng = random.Random(0)
    characters = "aZ é\u0301\t,.|7日😀\U00020000\u00a0 "
    texts = ["".join(rng.choices(characters, k=12)) for _ in range(500)]
    result_df = create_local_df(spark, zip(texts), "text string").select(
        normalize_text(col("text"))
    )
    assert result_df.collect() == [
        (" ".join(plainly.tokenize_words(text)),) for text in texts
    ]


def test_config_derives_max_hamming_distance_and_rejects_even_voters():
    assert [
        SimilarityConfig(threshold).max_distance for threshold in (1, 0.9, 0.8, 0.5)
    ] == [0, 55, 78, 128]
    with pytest.raises(ValueError, match="odd voters"):
        SimilarityConfig(voters=4)


def test_only_result_remains_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("tipsmith-*"))
    line = corpus.generate_text(0, 50)
    dedup_lines(
        corpus.make_docs_df(
            spark, [(1, line), (2, corpus.replace_random_words(line, 0))]
        )
    )
    assert len(set(checkpoint_dir.glob("tipsmith-*")) - existing_paths) == 1


def test_distance_bounds_do_not_change_edit_similarity(spark):
    rng, pairs = random.Random(0), []
    for seed in range(120):
        words = corpus.generate_text(seed, rng.randint(1, 60)).split()
        sampled_words = [word for word in words if rng.random() > 0.1] or words
        pairs.append(
            (
                " ".join(words),
                corpus.replace_random_words(
                    " ".join(sampled_words), seed, rng.randint(0, 5)
                ),
            )
        )
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    actual = pairs_df.select("a", "b", similar(col("a"), col("b"), 0.8)).collect()
    assert_same_rows(actual, [(a, b, bool(is_similar(a, b))) for a, b in pairs])
    assert {row[2] for row in actual} == {True, False}


def test_edit_distance_threshold_is_inclusive(spark):
    # Synthetic 20-character line, for which the threshold is 4 edits.
    line = "aaaa bbbb cc d é\U00020000éé\U00020000"
    matches = [line.replace("aaaa", "xxxx"), line.replace("bbbb", "x"), f"{line} xxxx"]
    matches += [line.replace("cc d", "xx y"), line.replace("cc d", "x")]
    non_matches = [line.replace("aaaa b", "xxxx x"), f"{line} xxxxx", f"{line} x x x"]
    non_matches += [
        line.replace("aaaa", "x").replace("d", "x"),
        f"{line[:15]}x",
        line[:14],
    ]
    pairs = [(line, other) for other in matches + non_matches]
    pairs += [(other, one) for one, other in pairs]
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    actual = pairs_df.select("a", "b", similar(col("a"), col("b"), 0.8)).collect()
    assert_same_rows(actual, [(a, b, a in matches or b in matches) for a, b in pairs])
    assert all(
        is_similar(line, other) == (other in matches) for other in matches + non_matches
    )


def test_edit_similarity_matches_reference_with_common_prefix_and_suffix(spark):
    # Synthetic lines over a small alphabet, so the common prefix and suffix often overlap.
    rng = random.Random(0)

    def make_random_string(max_length):
        return "".join(rng.choices("aé\U00020000", k=rng.randint(0, max_length)))

    affixes = [
        (make_random_string(12), f"a{make_random_string(12)}") for _ in range(600)
    ]
    pairs = [
        tuple(f"{prefix}{make_random_string(8)}{suffix}" for _ in range(2))
        for prefix, suffix in affixes
    ]
    pairs += [(one.replace("aa", "a a"), other) for one, other in pairs]
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    actual = pairs_df.select("a", "b", similar(col("a"), col("b"), 0.8)).collect()
    assert_same_rows(actual, [(a, b, bool(is_similar(a, b))) for a, b in pairs])
    assert {row[2] for row in actual} == {True, False}


def test_handles_empty_input(spark):
    assert dedup_lines(corpus.make_docs_df(spark, [])).collect() == []
