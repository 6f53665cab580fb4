"""Near-duplicate document detection using SimHash and a grid join on per-segment popcounts.

Each fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping
a bit moves the point by one unit, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Points within distance d differ along at most d
axes. They therefore share a cell in one of a few grids, each with cells of unit width along most
axes and unbounded along the others. Pairs within a cell are filtered by Manhattan distance, then by
exact Hamming distance. Fingerprints are deduplicated first, so exact duplicates generate no pairs.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tipsmith.llm.components import connected_components, get_group_representatives
from tipsmith.llm.fingerprints import (
    FINGERPRINT_BITS,
    hamming_distance,
    pigeonhole_masks,
    to_signed_long,
    simhash,
)
from tipsmith.llm.tables import (
    join_with_auto_broadcast,
    select_once,
    store,
    row_as_struct,
)
from tipsmith.llm.text import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    doc_key_exprs,
    ngram_to_string,
    long_array_literal,
    text_or_empty,
    word_ngrams,
    words,
)

# Maps segment size in bits to the collision entropy, in bits, of the resulting point.
POINT_ENTROPY_BITS = {2: 45, 4: 30, 8: 19}


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the SimHash of each document's shingles, including repeats.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words has fingerprint 0.
    """
    tokens, shingle = col("words"), col("run")
    n_shingles = greatest(size(tokens) - shingle_words + 1, lit(1))
    shingles = word_ngrams(tokens, shingle_words, n_shingles)
    features = (
        select_once(
            docs, *doc_key_exprs(), words(ascii_lower(text_or_empty())).alias("words")
        )
        .select(*DOC_KEY_COLUMNS, explode_outer(shingles).alias("run"))
        .withColumn(
            "feature",
            when(
                shingle.isNotNull(), xxhash64(ngram_to_string(shingle, shingle_words))
            ),
        )
    )
    return simhash(features, DOC_KEY_COLUMNS)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segment_bits: int = 2,
    max_cell_size: int = 64,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints within ``max_distance`` bits.

    The edges yield the same connected components as the full set of such pairs. Cells with more
    than ``max_cell_size`` points, as produced by large near-duplicate clusters, skip the self-join.
    Their fingerprints are linked through midpoints instead, which preserves connectivity.
    """
    masks = pigeonhole_masks(
        max_distance,
        fingerprints.count(),
        segment_bits,
        POINT_ENTROPY_BITS[segment_bits],
    )
    cells = (
        fingerprints.select(
            "fingerprint", _encode_segment_popcounts(segment_bits).alias("point")
        )
        .withColumn("grid", explode(long_array_literal(masks)))
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
        .drop("grid")
    )
    shared_cells = store(cells.groupBy("cell").count().filter(col("count") > 1))
    members = store(cells.join(shared_cells, "cell"))
    sparse_members = members.filter(col("count") <= max_cell_size).select(
        "cell", "fingerprint", "point"
    )
    pairs = (
        sparse_members.toDF("cell", "a", "point_a")
        .join(sparse_members.toDF("cell", "b", "point_b"), "cell")
        .filter(
            (col("a") < col("b"))
            & (hamming_distance("point_a", "point_b") <= max_distance)
        )
        .select("a", "b")
    )
    dense_members = (
        members.filter(col("count") > max_cell_size).select("fingerprint").distinct()
    )
    candidates = pairs.union(_link_via_midpoints(dense_members, max_distance))
    return candidates.filter(hamming_distance("a", "b") <= max_distance).distinct()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``fingerprint``, ``component_id`` and ``kept`` per document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows count as
    one document. Null ids sort last, and the text hash breaks ties between equal ids. Long texts
    are fingerprinted without truncation. Other columns are ignored, and empty input produces empty
    output.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    documents = store(fingerprint_documents(docs, shingle_words)).withColumnRenamed(
        "fingerprint", "node"
    )
    nodes = store(
        documents.groupBy("node").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )
    edges = link_fingerprints(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    representatives = get_group_representatives(nodes, connected_components(edges))
    representative_key = coalesce("first", sort_key)
    return join_with_auto_broadcast(
        documents, representatives, ["node"], "left"
    ).select(
        *DOC_KEY_COLUMNS,
        col("node").alias("fingerprint"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Duplicate rows of the same document are kept or dropped together.
    """
    labeled_docs = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_keys = store(labeled_docs.filter(~col("kept")).select(*DOC_KEY_COLUMNS))
    rows = docs.select(row_as_struct(docs), *doc_key_exprs())
    return join_with_auto_broadcast(
        rows, duplicate_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _encode_segment_popcounts(segment_bits: int) -> Column:
    """Replace each fingerprint segment with its popcount, encoded in unary.

    The Hamming distance between two encoded longs equals their points' Manhattan distance.
    """

    def encode_segment(point: Column, offset: Column) -> Column:
        segment = call_function("shiftrightunsigned", col("fingerprint"), offset)
        popcount = bit_count(segment.bitwiseAND(2**segment_bits - 1))
        unary = call_function("shiftleft", lit(1).cast("long"), popcount) - 1
        return point.bitwiseOR(call_function("shiftleft", unary, offset))

    offsets = sequence(lit(0), lit(FINGERPRINT_BITS - 1), lit(segment_bits))
    return aggregate(offsets, lit(0).cast("long"), encode_segment)


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect all pairs within ``max_distance``, at a cost linear in the number of fingerprints.

    Any such pair has a midpoint within half that distance of each fingerprint. All fingerprints
    around one midpoint are close to each other, so linking each to the smallest is sufficient.
    """

    def expand_hamming_ball(radius: int, column_name: str) -> DataFrame:
        flip_masks = [
            to_signed_long(sum(1 << bit for bit in bits))
            for n_flips in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n_flips)
        ]
        exploded = fingerprints.toDF(column_name).withColumn(
            "flip", explode(long_array_literal(flip_masks))
        )
        return exploded.select(
            column_name, col(column_name).bitwiseXOR(col("flip")).alias("midpoint")
        )

    representatives = (
        expand_hamming_ball(max_distance // 2, "a")
        .groupBy("midpoint")
        .agg(F.min("a").alias("a"))
    )
    edges = representatives.join(
        expand_hamming_ball(max_distance - max_distance // 2, "b"), "midpoint"
    )
    return edges.filter(col("a") != col("b")).select("a", "b")
