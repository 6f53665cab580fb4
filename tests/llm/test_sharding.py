import math
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash

from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries
from tipsmith.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    assign_slots,
    write_shards,
)

TREE = ShardTree.even(2, 2, 2)


def get_shard_assignments(spark, tree, n=20_000):
    rows = assign_shards(spark.range(n).toDF("doc_id"), tree).collect()
    return {doc_id: tuple(shard_path) for doc_id, *shard_path in rows}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def compute_expected_shard_path(doc_id, shards):
    """Return the shard path by weighted rendezvous hashing, taking the lowest score per level."""

    def compute_score(path):
        digest = xxhash.xxh64_intdigest(
            struct.pack("<Q", plainly.xxh64(str(doc_id))), 42
        )
        for node_id in path:
            digest = xxhash.xxh64_intdigest(struct.pack("<i", node_id), digest)
        weight = sum(shard[-1] for shard in shards if shard[: len(path)] == path)
        return -math.log(((digest >> 12) + 0.5) / 2**52) / weight

    path = ()
    for depth in range(3):
        path = min(
            {shard[: depth + 1] for shard in shards if shard[:depth] == path},
            key=compute_score,
        )
    return path


def test_shard_assignments_match_reference_implementation(spark):
    shards = [
        (number // 6, number // 2 % 3, number, 1.0 + number % 5) for number in range(15)
    ]
    actual = get_shard_assignments(
        spark, ShardTree(tuple(Shard(*spec) for spec in shards)), 2000
    )
    assert actual == {
        doc_id: compute_expected_shard_path(doc_id, shards) for doc_id in range(2000)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [(0, 0, 0, 1), (0, 0, 1, 2), (0, 1, 2, 3), (1, 0, 3, 4), (1, 0, 4, 0)]
    tree = ShardTree(tuple(Shard(*spec) for spec in shards))
    counts = Counter(shard for *_, shard in get_shard_assignments(spark, tree).values())
    assert counts == pytest.approx({0: 2000, 1: 4000, 2: 6000, 3: 8000}, rel=0.06)


def test_rows_are_reassigned_only_where_weights_change(spark):
    before = get_shard_assignments(spark, TREE)

    def get_moves(weights):
        shards = (
            replace(shard, weight=weights.get(shard.number, 1)) for shard in TREE.shards
        )
        after = get_shard_assignments(spark, ShardTree(tuple(shards)))
        return {
            (before[key][-1], after[key][-1])
            for key in before
            if before[key] != after[key]
        }

    assert get_moves({0: 1.5, 1: 0.5}) == {(1, 0)}
    assert {target for _, target in get_moves({0: 3})} <= {0, 1, 2, 3}
    assert not any(
        source in (0, 1) and target != 0 for source, target in get_moves({0: 3})
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    before = get_shard_assignments(spark, TREE)
    after = get_shard_assignments(spark, TREE.grown())
    targets = [after[key][-1] for key in before if before[key] != after[key]]
    assert set(targets) == {8} and len(targets) == pytest.approx(20_000 / 9, rel=0.06)


def test_shard_places_query(spark, larger_dir, many_partitions):
    actual = queries.shard_places(spark, larger_dir).collect()
    texts = [(i, text.encode()) for i, text in corpus.read_fixture_rows(larger_dir)]
    expected = [(i, len(text) + 16, zlib.crc32(text), "key") for i, text in texts]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row.shard for row in actual} == set(range(40))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(actual)


def test_edge_case_rows_are_sharded_by_key_only(spark, tmp_path):
    docs_df = corpus.make_docs_df(spark, corpus.make_edge_case_rows())
    sharded_df = assign_slots(assign_shards(docs_df, TREE))
    rows = sharded_df.collect()
    assert_same_rows([row[:2] for row in rows], corpus.make_edge_case_rows())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    corpus.assert_extra_columns_preserved(sharded_df, ["shard", "slot"])

    write_shards(docs_df.select("doc_id", "text"), TREE, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "shard"
    )
    assert_same_rows(
        stored_df.collect(), [(row.doc_id, row.text, row.shard) for row in rows]
    )
    assert (
        assign_slots(assign_shards(corpus.make_docs_df(spark, []), TREE)).collect()
        == []
    )


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0, 0, -1),), (Shard(0, 0, 0), Shard(1, 0, 0))]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
