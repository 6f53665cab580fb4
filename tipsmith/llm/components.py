"""Connected components by randomized contraction, entirely in Spark SQL."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from tipsmith.llm.tables import Materializer, scratch_tables, broadcast_if_small, store

EDGES_PER_TASK = 1_000_000
UNHASHED_ROUNDS = 4


def connected_components(
    edges: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to a different node.

    ``edges`` has the long columns ``a`` and ``b``. A component's ID is one of its node IDs. In each
    round, every node merges into the highest-priority node among itself and its neighbors. Early
    rounds use the node ID as the priority, which immediately collapses stars centered on the
    largest ID. Later rounds use a new hash each time, which removes a constant fraction of the
    nodes for any topology, so the number of rounds is logarithmic. Partial aggregation reduces the
    edges of high-degree nodes, so no task holds all of them. Intermediate tables are dropped on
    return; only the result is persisted, using ``materialize``.
    """
    with scratch_tables() as store_temp:
        a, b = col("a"), col("b")
        edges, rounds = store_temp(edges.select(a, b).filter(a != b)), []
        while n_edges := edges.count():
            n_partitions, priority = math.ceil(n_edges / EDGES_PER_TASK), partial(
                _node_priority, len(rounds)
            )
            preferred_node = (
                when(priority(a) > priority(b), a).otherwise(b).alias("first")
            )
            merges = store_temp(
                edges.select(explode(array(a, b)).alias("node"), preferred_node)
                .groupBy("node")
                .agg(max_by("first", priority(col("first"))).alias("component"))
                .coalesce(n_partitions)
            )
            rounds.append((merges, 2 * n_edges))
            node_mapping = broadcast_if_small(*rounds[-1])
            new_columns = "new_a", "new_b"
            edges = store_temp(
                edges.join(node_mapping.toDF("a", "new_a"), "a")
                .join(node_mapping.toDF("b", "new_b"), "b")
                .select(
                    least(*new_columns).alias("a"), greatest(*new_columns).alias("b")
                )
                .filter(a != b)
                .distinct()
                .coalesce(n_partitions)
            )
        components, max_rows = (
            rounds.pop() if rounds else (edges.toDF("node", "component"), 0)
        )
        for merges, max_merge_rows in reversed(rounds):
            components, max_rows = (
                apply_component_merges(
                    merges, broadcast_if_small(components, max_rows)
                ),
                max_merge_rows,
            )
        return materialize(components)


def apply_component_merges(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, which maps old component IDs to new ones."""
    return components.join(
        merges.toDF("component", "merged"), "component", "left"
    ).select("node", coalesce("merged", "component").alias("component"))


def get_group_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``first`` in its component, excluding singletons.

    ``nodes`` has the columns ``node``, ``first`` and ``copies``. A node missing from ``components``
    forms its own group, and is a singleton if it has only one copy.
    """
    grouped_nodes = store(
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("node", "first", coalesce("component", "node").alias("component"))
    )
    representatives = grouped_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return store(
        grouped_nodes.drop("first")
        .join(store(representatives), "component")
        .select("node", "first")
    )


def _node_priority(round_number: int, node: Column) -> Column:
    return (
        node
        if round_number < UNHASHED_ROUNDS
        else xxhash64(lit(str(round_number)), node)
    )
