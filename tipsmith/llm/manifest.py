"""Merkle manifests: a root hash that commits to a dataset, and an inclusion proof for each row.

Each group of rows, such as a source, has its own tree, and a top-level tree combines their
subroots. Changing a row changes its group's subroot, and any row can be verified against the root
using only its proof. Digests are lowercase hex SHA-256, and a parent hashes its children's hex text.

Each tree level is a DataFrame of numbered nodes. Nodes get their siblings' digests through lag and
lead, and the first sibling computes the parent digest. Windows are partitioned into tiles that keep
siblings together, so a large group is never collected in one task. Proofs are propagated top-down
by joining each parent to its few children.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tipsmith.llm.tables import store, temporary, row_as_struct
from tipsmith.operators.lookups import join_lookup, join_null_safe
from tipsmith.operators.ranking import running_totals

RUNS_PER_TILE = 64
OUTPUT_COLUMNS = ("subroot", "root", "proof")
# Each proof step holds the concatenated digests of a node's left and right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root``, each group's ``subroot`` and ``n_rows``, and the rows with proofs."""

    root: str | None
    groups: DataFrame
    rows: DataFrame


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if null.

    The length prefix prevents different rows from serializing to the same string.
    """

    def encode_field(field: str | Column) -> Column:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        n_bytes = octet_length(text).cast("string")
        return coalesce(concat(n_bytes, lit(":"), text), lit("-"))

    return _digest(*map(encode_field, fields))


def build_manifest(
    rows: DataFrame, group: str = "source", key: str = "doc_id", arity: int = 3
) -> Manifest:
    """Build a Merkle manifest from rows that have a ``leaf`` digest column.

    Every input column is carried through, so drop text columns first. Leaves are sorted by ``key``
    and subroots by ``group``, both ascending with nulls first. Every ``arity`` consecutive nodes
    are hashed into a parent, as is a shorter final batch, until one node remains. The output rows
    gain ``subroot``, ``root`` and ``proof``, overwriting existing columns with those names.

    Ties on ``key`` are broken by leaf digest, and duplicate rows become adjacent leaves. Null,
    empty and very long texts are treated like any other. Empty input gives no rows and a None root.
    """
    if arity < 2:
        raise ValueError(f"A tree needs an arity of 2 or more, not {arity}.")
    leaf_columns = {"group": col(group), "key": col(key), "digest": col("leaf")}
    leaves = rows.select(
        row_as_struct(rows, OUTPUT_COLUMNS),
        *(c.alias(name) for name, c in leaf_columns.items()),
    )
    group_levels = _build_tree_levels(leaves, arity)

    roots_by_level = [
        level.filter("width = 1").select("group", "digest", "n_leaves")
        for level in group_levels
    ]
    group_summary = struct(
        "group", col("digest").alias("subroot"), col("n_leaves").alias("n_rows")
    )
    subroots = reduce(DataFrame.union, roots_by_level).select(
        group_summary.alias("row"),
        lit(0).alias("group"),
        col("group").alias("key"),
        "digest",
    )
    groups = store(
        _attach_proofs(_build_tree_levels(subroots, arity), arity).select(
            "row.*", "top", "proof"
        )
    )
    root = next((row.top for row in groups.select("top").take(1)), None)

    subroot_proofs = groups.select("group", col("proof").alias("to_root"))
    rows_with_proofs = join_lookup(
        _attach_proofs(group_levels, arity), subroot_proofs, ["group"]
    ).select(
        "row.*",
        col("top").alias("subroot"),
        lit(root).cast("string").alias("root"),
        concat("proof", "to_root").alias("proof"),
    )
    return Manifest(root, groups.select("group", "subroot", "n_rows"), rows_with_proofs)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and proof. It matches the manifest iff the row is intact."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return _digest(concat_ws("", siblings))


def find_changed_groups(old: Manifest, new: Manifest) -> DataFrame:
    """Return the ``group`` values that differ between two manifests, without scanning the rows."""
    subroot_counts = old.groups.union(new.groups).groupBy("group", "subroot").count()
    return subroot_counts.filter("count = 1").select("group").distinct()


def _digest(*parts: str | Column) -> Column:
    return sha2(concat(*parts), 256)


def _build_tree_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Materialize the levels of each group's tree, from the leaves up until ``width`` is 1."""
    with temporary(leaves.withColumn("one", lit(1))) as materialized_leaves:
        numbered_leaves = running_totals(
            materialized_leaves, ["group"], ["key", "digest"], "one"
        )
    nodes = numbered_leaves.selectExpr(
        "row",
        "group",
        "digest",
        "before AS position",
        "total AS width",
        "total AS n_leaves",
    )
    levels = [store(_with_siblings(nodes, arity))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        levels.append(
            store(_with_siblings(_build_parent_level(levels[-1], arity), arity))
        )
        max_width = -(-max_width // arity)
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    position = col("position")
    child_index = position % arity
    n_children = least(col("width") - position + child_index, lit(arity))
    tile = expr(f"position div {arity * RUNS_PER_TILE}")
    window = Window.partitionBy("group", tile).orderBy(position)
    offsets = range(1, arity)
    left_siblings = (
        when(child_index >= n, lag("digest", n).over(window)) for n in reversed(offsets)
    )
    right_siblings = (
        when(child_index + n < n_children, lead("digest", n).over(window))
        for n in offsets
    )
    return nodes.withColumns(
        {
            "before": concat_ws("", *left_siblings),
            "after": concat_ws("", *right_siblings),
        }
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    return level.filter(f"width > 1 AND position % {arity} = 0").select(
        "group",
        _digest("before", "digest", "after").alias("digest"),
        expr(f"position div {arity} AS position"),
        expr(f"(width + {arity - 1}) div {arity} AS width"),
        "n_leaves",
    )


def _attach_proofs(levels: Sequence[DataFrame], arity: int) -> DataFrame:
    """Return the leaf level with each node's ``proof`` and its tree's root digest, ``top``."""
    empty_proof = array().cast(PROOF_SCHEMA)
    nodes_with_proofs = levels[-1].withColumns(
        {"top": col("digest"), "proof": empty_proof}
    )
    for level in reversed(levels[:-1]):
        parents = nodes_with_proofs.select(
            "group", col("position").alias("parent"), "top", "proof"
        )
        children = level.withColumn("parent", expr(f"position div {arity}"))
        extended_proof = concat(array(struct("before", "after")), "proof")
        # A node without a parent is the root of a group whose tree ends at this level.
        nodes_with_proofs = join_null_safe(
            children, parents, ["group", "parent"], "left"
        ).withColumns(
            {
                "top": coalesce("top", "digest"),
                "proof": coalesce(extended_proof, empty_proof),
            }
        )
    return nodes_with_proofs
