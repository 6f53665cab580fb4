"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from a hash of the row's
key and the child's id, with a rate equal to its weight, and the lowest score is selected. A child's
score is independent of its siblings, so when weights change, a row moves only out of or into a
subtree whose weight changed. Everything runs in the JVM.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tipsmith.llm.tables import row_as_struct
from tipsmith.operators.ranking import running_totals
from tipsmith.sources.inputs import create_local_df

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack numbers are local to a region; shard numbers are global."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. Rack and region weights sum their shards'; weight 0 drains a shard."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number.")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build a uniform tree with ``racks`` per region and ``shards`` per rack, numbered from 0."""
        shard_ids = range(regions * racks * shards)
        return cls(
            tuple(
                Shard(n // (racks * shards), n // shards % racks, n) for n in shard_ids
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy of the tree with one additional shard in a new region.

        Existing subtrees keep their weights, so rows only move to the new shard.
        """
        region = max(shard.region for shard in self.shards) + 1
        shard_id = max(shard.number for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(region, 0, shard_id, weight)))

    def children(self, depth: int) -> list[tuple]:
        """Return ``(*parent_path, child_ids, child_weights)`` for each parent of level ``depth``."""
        weights = defaultdict(lambda: defaultdict(float))
        for shard in self.shards:
            path = (shard.region, shard.rack, shard.number)
            if shard.weight:
                weights[path[:depth]][path[depth]] += shard.weight
        return [
            (*path, list(child_weights), list(child_weights.values()))
            for path, child_weights in weights.items()
        ]


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` to each row, replacing columns of the same names.

    The assignment depends only on the key's string value and the tree, and needs no shuffle. Rows
    with equal keys, including null, go to the same shard. Empty input returns an empty result.
    """
    key_hash = xxhash64(col(key).cast("string")).alias("key")
    assigned_df = df.select(row_as_struct(df, LEVELS), key_hash)
    for depth, level in enumerate(LEVELS):
        parent_levels = list(LEVELS[:depth])
        children = tree.children(depth)
        if parent_levels:
            parent_schema = "".join(f"{name} int, " for name in parent_levels)
            children_df = create_local_df(
                df.sparkSession,
                children,
                f"{parent_schema}names array<int>, weights array<double>",
            )
            assigned_df = assigned_df.join(
                broadcast(children_df), parent_levels, "left"
            )
        else:
            child_ids, weights = children[0]
            assigned_df = assigned_df.withColumns(
                {"names": lit(child_ids), "weights": lit(weights)}
            )
        assigned_df = assigned_df.select(
            "row",
            "key",
            *parent_levels,
            _select_rendezvous_child(parent_levels).alias(level),
        )
    return assigned_df.select("row.*", *LEVELS)


def assign_slots(sharded_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each shard, ordered by key hash.

    Ordering by hash interleaves the sources within a shard. Rows with equal keys get adjacent slots
    in arbitrary order. Numbering is distributed, so a shard does not have to fit in a single task.
    """
    keyed_df = sharded_df.select(
        row_as_struct(sharded_df, ["slot"]),
        "shard",
        xxhash64(lit("slot"), key).alias("mixed"),
        col(key).alias("key"),
        lit(1).alias("one"),
    )
    numbered_df = running_totals(keyed_df, ["shard"], ["mixed", "key"], "one")
    return numbered_df.select("row.*", col("before").alias("slot"))


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write evenly sized Parquet files, partitioned by ``region``, ``rack`` and ``shard``."""
    sharded_df = assign_shards(df, tree, key).hint("rebalance", *LEVELS)
    sharded_df.write.partitionBy(*LEVELS).parquet(path)


def _select_rendezvous_child(parent_levels: list[str]) -> Column:
    def score_child(child_id: Column, weight: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64("key", *parent_levels, child_id), 12)
        return struct(
            (-log((hash_bits + 0.5) / 2**52) / weight).alias("wait"),
            child_id.alias("name"),
        )

    return array_min(zip_with("names", "weights", score_child))["name"]
