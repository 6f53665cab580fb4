"""Exact and near-duplicate line removal across a corpus.

Each line is normalized to lowercase letters and digits and fingerprinted within its partition, so
candidate generation shuffles no text. Exact duplicates are grouped by a 128-bit digest. Distinct
lines are bucketed by their SimHash blocks and linked if their edit similarity meets the threshold.
The first occurrence in each connected component is kept. Everything runs in the JVM.

Lines below the threshold are never linked directly. Similar lines are missed if their edits affect
every block, as happens when most words have typos; tune ``SimilarityConfig`` for higher recall.
The search within a block is exhaustive, but a pair is compared only if its lines are not already
known to be connected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tipsmith.llm.components import connected_components, apply_component_merges
from tipsmith.llm.line_likeness import (
    SimilarityConfig,
    is_candidate_pair,
    hamming_distance,
    fingerprint_lines,
    similar,
    sketch,
)
from tipsmith.llm.tables import (
    FAST_PARQUET_OPTIONS,
    Materializer,
    join_with_auto_broadcast,
    scratch_tables,
    select_once,
    broadcast_if_small,
    store,
    row_as_struct,
)
from tipsmith.llm.text import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    normalize_text,
    text_or_empty,
)

POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "line_number")
DIGEST_COLUMNS = ("digest_high", "digest_low")
OUTPUT_COLUMNS = ("n_lines", "removed_lines")
LINES_PER_TILE = 1000
# Maximum number of leader-only comparison rounds before the final all-pairs round.
LEADER_ROUNDS = 2
# At or below this many remaining pairs per line, another leader round costs more than it saves.
FEW_PAIRS_PER_LINE = 64
# Maximum number of pairs between two components to verify first, before the remaining pairs.
MAX_PROBE_PAIRS = 4


def find_duplicate_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``POSITION_COLUMNS`` for all but each group's first line. Line numbers are 0-based."""
    with scratch_tables(FAST_PARQUET_OPTIONS) as scratch:
        occurrences = scratch(_explode_lines(docs, likeness)).filter("n_bytes > 0")
        lines = scratch(_find_candidate_lines(occurrences, likeness, scratch))
        components = _find_line_components(lines, likeness, scratch)
        linked_lines = scratch(
            lines.join(broadcast_if_small(components), "node").select(
                *DIGEST_COLUMNS, "component"
            )
        )
        return store(_find_duplicate_occurrences(occurrences, linked_lines, scratch))


def dedup_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``removed_lines``.

    ``n_lines`` is the original line count. Existing columns with these names are overwritten. The
    first occurrence is kept, ordered by document id (nulls last), text hash, then line number.

    Lines without letters or digits are always kept, so null and empty texts are unchanged. A text
    whose lines are all removed becomes empty. Duplicate rows count as one document and get the same
    result. Long lines are compared without truncation. Empty input produces empty output.
    """
    duplicates = find_duplicate_lines(docs, likeness)
    removals = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("line_number")).alias("removed")
    )
    lines = col("lines")
    removed_indices = coalesce("removed", array().cast("array<int>"))
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    original_text = col("row.text").cast("string")
    deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    text = when(col("removed").isNull(), original_text).otherwise(deduped_text)
    rows = docs.select(row_as_struct(docs, OUTPUT_COLUMNS), *doc_key_exprs())
    return (
        join_with_auto_broadcast(
            rows, removals, DOC_KEY_COLUMNS, "left", duplicates.count()
        )
        .withColumn("lines", split(original_text, "\n"))
        .select(
            col("row").withField("text", text).alias("row"),
            coalesce(size(lines), lit(1)).alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )
        .select("row.*", *OUTPUT_COLUMNS)
    )


def _explode_lines(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per normalized line, with its position, blocks, digest and ``node`` id."""
    lines = posexplode(split("text", "\n")).alias("line_number", "line")
    normalized = (
        select_once(docs, *doc_key_exprs(), text_or_empty())
        .select(*DOC_KEY_COLUMNS, lines)
        .select(*POSITION_COLUMNS, normalize_text(col("line")).alias("line"))
    )
    return fingerprint_lines(normalized, likeness).select(
        "*",
        *(xxhash64(lit(name), "line").alias(name) for name in DIGEST_COLUMNS),
        octet_length("line").alias("n_bytes"),
        monotonically_increasing_id().alias("node"),
    )


def _find_candidate_lines(
    occurrences: DataFrame, likeness: SimilarityConfig, scratch: Materializer
) -> DataFrame:
    """Return one occurrence of each distinct line that shares a block with a different line.

    Similar lines share many blocks, so blocks with identical members are deduplicated.
    """
    exploded_blocks = posexplode(array(*likeness.block_names)).alias("number", "block")
    members = occurrences.select(*DIGEST_COLUMNS, "node", exploded_blocks)
    digest_high, digest_low = DIGEST_COLUMNS
    shared_blocks = (
        members.groupBy("block")
        .agg(
            F.min(digest_high).alias("least"),
            F.max(digest_high).alias("greatest"),
            F.sum(shiftright(digest_low, 36)).alias("checksum"),
        )
        .filter("least < greatest")
        .groupBy("least", "greatest", "checksum")
        .agg(F.min("block").alias("block"))
    )
    # Unlike collect_set, one numeric aggregate per block lets Spark aggregate without sorting.
    block_aggs = (
        F.max(when(col("number") == n, col("block"))) for n in range(likeness.blocks)
    )
    distinct_blocks = array_distinct(array_compact(array(*block_aggs)))
    candidate_nodes = scratch(
        members.join(
            broadcast_if_small(scratch(shared_blocks.select("block"))),
            "block",
            "left_semi",
        )
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min("node").alias("node"), distinct_blocks.alias("blocks"))
        .drop(*DIGEST_COLUMNS)
    )
    lines = occurrences.join(broadcast_if_small(candidate_nodes), "node")
    return lines.select("node", *DIGEST_COLUMNS, "line", sketch(likeness), "blocks")


def _find_duplicate_occurrences(
    occurrences: DataFrame, linked_lines: DataFrame, scratch: Materializer
) -> DataFrame:
    """Return all but the first position per component, or per digest for unlinked lines."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *POSITION_COLUMNS)
    is_unlinked = col("component").isNull()
    group_keys = {
        name: when(is_unlinked, col(name)).otherwise(col("component"))
        for name in DIGEST_COLUMNS
    }
    # Finding the first position requires a sort, so filter out the many unique lines beforehand.
    digest_high = DIGEST_COLUMNS[0]
    repeated_digests = occurrences.groupBy(digest_high).count().filter("count > 1")
    candidate_digests = scratch(
        repeated_digests.select(digest_high).union(linked_lines.select(digest_high))
    )
    grouped = scratch(
        occurrences.join(
            broadcast_if_small(candidate_digests), digest_high, "left_semi"
        )
        .join(broadcast_if_small(linked_lines), list(DIGEST_COLUMNS), "left")
        .withColumns(group_keys)
        .select(*DIGEST_COLUMNS, *POSITION_COLUMNS)
    )
    group_stats = grouped.groupBy(*DIGEST_COLUMNS).agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    duplicate_groups = broadcast_if_small(
        scratch(group_stats.filter("n > 1").drop("n"))
    )
    return (
        grouped.join(duplicate_groups, list(DIGEST_COLUMNS))
        .filter(col("first") != sort_key)
        .select(*POSITION_COLUMNS)
    )


def _find_line_components(
    lines: DataFrame, likeness: SimilarityConfig, scratch: Materializer
) -> DataFrame:
    """Find connected components of similar lines without comparing every pair in a block.

    Lines are first compared with their block's leader, a line from its largest component. This
    connects a large group in linear time. Only lines that remain outside that component are then
    compared with all other lines in the block.
    """
    singletons = lines.withColumn("component", col("node"))
    members = singletons.select(
        explode("blocks").alias("block"), "node", "component", "sketch", "blocks"
    )
    components = singletons.select("node", "component").limit(0)
    compared_pairs = []
    for round_index in range(LEADER_ROUNDS + 1):
        blocks = scratch(_find_multi_component_blocks(members))
        n_remaining_pairs = F.sum(
            (col("size") - col("largest.n")) * col("size").cast("double")
        )
        n_blocks, pairs_per_line = blocks.agg(
            count("*"), n_remaining_pairs / F.sum("size")
        ).first()
        if not n_blocks:
            break
        is_last_round = round_index == LEADER_ROUNDS or (
            round_index > 0 and pairs_per_line <= FEW_PAIRS_PER_LINE
        )
        members = members.join(broadcast_if_small(blocks, n_blocks), "block")
        candidates = _generate_candidate_pairs(
            members, likeness, leader_only=not is_last_round
        )
        compared_pairs.append(
            pairs := scratch(
                reduce(_exclude_compared_pairs, compared_pairs, candidates)
            )
        )
        edges = (_verify_pairs_with_probing if is_last_round else _verified)(
            pairs, lines, likeness, scratch
        )
        merges = connected_components(edges, scratch)
        components = scratch(
            apply_component_merges(components, merges).union(merges).distinct()
        )
        if is_last_round:
            break
        members = scratch(_get_remaining_members(members, merges))
    return components


def _find_multi_component_blocks(members: DataFrame) -> DataFrame:
    """Return the size, largest component and leader of each block with multiple components."""
    component_stats = members.groupBy("block", "component").agg(
        count("*").alias("n"), F.max("node").alias("leader")
    )
    return (
        component_stats.groupBy("block")
        .agg(
            F.sum("n").alias("size"),
            F.max(struct("n", "leader", "component")).alias("largest"),
        )
        .filter(col("size") > col("largest.n"))
    )


def _generate_candidate_pairs(
    members: DataFrame, likeness: SimilarityConfig, leader_only: bool
) -> DataFrame:
    """Generate candidate pairs for the lines outside their block's largest component.

    Each is paired with the block's leader if ``leader_only`` is set, otherwise with all its lines.
    Large blocks are salted into a grid of tiles, so no task gets more than two tiles of a block.
    In all-pairs mode, each unordered pair is emitted once, from its smallest shared block.
    """

    def count_tiles(n_lines: Column) -> Column:
        return ceil(n_lines / LINES_PER_TILE).cast("int")

    def assign_tiles(
        condition: Column, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return members.filter(condition).select(
            "block",
            pmod(F.hash("node"), grid_shape[hash_axis]).alias(hash_axis),
            explode(sequence(lit(0), grid_shape[replicate_axis] - 1)).alias(
                replicate_axis
            ),
            struct("node", "component", "sketch.*").alias(side),
            col("blocks").alias(f"{side}_blocks"),
            is_outside_largest.alias(f"{side}_outside"),
        )

    block_size = col("size")
    is_leader = col("node") == col("largest.leader")
    is_outside_largest = col("component") != col("largest.component")
    grid_shape = {
        "across": count_tiles(block_size - col("largest.n")),
        "down": lit(1) if leader_only else count_tiles(block_size),
    }
    left_df = assign_tiles(is_outside_largest, "one", "across", "down")
    right_df = assign_tiles(
        is_leader if leader_only else lit(True), "other", "down", "across"
    )
    endpoints = [
        struct(f"{side}.node", f"{side}.component") for side in ("one", "other")
    ]
    candidates = (
        left_df.join(right_df, ["block", "across", "down"])
        .filter(col("one.component") != col("other.component"))
        .filter(is_candidate_pair("one", "other", likeness))
    )
    length_diff = F.abs(col("one.length") - col("other.length"))
    distance = (hamming_distance("one", "other", likeness) + length_diff).alias(
        "distance"
    )
    pair_columns = (
        least(*endpoints).alias("one"),
        greatest(*endpoints).alias("other"),
        distance,
    )
    if leader_only:
        return candidates.select(*pair_columns).distinct()
    return (
        candidates.filter(~col("other_outside") | (col("one.node") < col("other.node")))
        .filter(
            col("block") == array_min(array_intersect("one_blocks", "other_blocks"))
        )
        .select(*pair_columns)
    )


def _exclude_compared_pairs(pairs: DataFrame, tried: DataFrame) -> DataFrame:
    """Drop pairs that have already been compared, for example in another block."""
    compared_nodes = tried.select(
        col("one.node").alias("a"), col("other.node").alias("b")
    )
    is_same_pair = (col("one.node") == col("a")) & (col("other.node") == col("b"))
    return pairs.join(broadcast_if_small(compared_nodes), is_same_pair, "left_anti")


def _verify_pairs_with_probing(
    pairs: DataFrame,
    lines: DataFrame,
    likeness: SimilarityConfig,
    scratch: Materializer,
) -> DataFrame:
    """Link the same components as ``_verified``, with fewer comparisons.

    One edge is enough to join two components, so a few of their nearest pairs are probed first.
    The remaining pairs are verified only if no probe matches.
    """
    pair_components = col("one.component"), col("other.component")
    min_component = least(*pair_components)
    max_component = greatest(*pair_components)
    probe_bucket = pmod(F.hash("one.node", "other.node"), lit(MAX_PROBE_PAIRS))
    nearest = F.min(struct("distance", "one", "other")).alias("nearest")
    probes = scratch(
        pairs.groupBy(min_component, max_component, probe_bucket)
        .agg(nearest)
        .select("nearest.*")
    )
    probe_edges = scratch(_verified(probes, lines, likeness, scratch))
    is_linked = (min_component == least("a", "b")) & (
        max_component == greatest("a", "b")
    )
    remaining_pairs = scratch(
        _exclude_compared_pairs(
            pairs.join(broadcast_if_small(probe_edges), is_linked, "left_anti"), probes
        )
    )
    return probe_edges.union(_verified(remaining_pairs, lines, likeness, scratch))


def _verified(
    pairs: DataFrame,
    lines: DataFrame,
    likeness: SimilarityConfig,
    scratch: Materializer,
) -> DataFrame:
    """Return component edges (``a``, ``b``) for pairs that meet the edit similarity threshold."""
    endpoints = pairs.select(explode(array("one.node", "other.node")).alias("node"))
    texts = lines.select("node", "line").join(
        broadcast_if_small(endpoints, 2 * pairs.count()), "node", "left_semi"
    )
    for side in ("one", "other"):
        pairs = pairs.withColumn("node", col(side)["node"])
        pairs = pairs.join(texts.toDF("node", f"{side}_line"), "node")
    # Pairs are small but expensive to compare, so stop Spark from coalescing their partitions.
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        scratch(pairs.repartition(n_partitions, "one", "other"))
        .filter(similar(col("one_line"), col("other_line"), likeness.min_similarity))
        .select(col("one.component").alias("a"), col("other.component").alias("b"))
    )


def _get_remaining_members(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Return members not yet compared with their whole block, with component merges applied."""
    pending = members.filter((col("size") > 2) & (col("node") != col("largest.leader")))
    return pending.join(
        broadcast_if_small(merges).toDF("component", "merged"), "component", "left"
    ).select(
        "block",
        "node",
        coalesce("merged", "component").alias("component"),
        "sketch",
        "blocks",
    )
