"""URL filtering with allow/block lists of hosts and path prefixes, stored as sorted digest arrays.

Spark hashes a list's entries, shards and sorts them by digest, and writes each shard as one flat
file. Executors fetch the files once and memory-map them, so their workers share one copy and read
only the pages that a binary search visits. Digest matches are verified against the stored string
to rule out hash collisions. URLs are evaluated without a shuffle, so a hot host causes no skew.
Lookup keys are built and hashed in the JVM, and only the search runs in NumPy.

Each list's size is checked first. Lists too large to copy to every executor's disk use a join.
"""

import math
import mmap
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    get,
    left,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    right,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tipsmith.llm.batches import lengths_to_offsets, concat_ranges, get_text_buffers
from tipsmith.llm.tables import select_once, store, row_as_struct
from tipsmith.llm.text import ascii_lower, indexes
from tipsmith.operators.lookups import join_lookup
from tipsmith.session import new_work_dir

ENTRIES_PER_SHARD = 1_000_000
# Per-entry overhead on top of the key text: a digest, a verdict code and an offset.
ENTRY_BYTES = 24
MAX_SHIPPED_BYTES = 4 * 2**30
# Verdict codes index into this tuple. Code 0 only marks a host that has entries with paths.
VERDICTS = (None, "allow", "block")
URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
OUTPUT_COLUMNS = ("host", "path", "rule", "list", "verdict")


@dataclass(frozen=True)
class DigestIndex:
    """A rule list's materialized ``keys`` and, if small enough to distribute, its shard ``files``.

    ``longest_host`` and ``path_lengths`` limit which host suffixes and path prefixes are probed.
    """

    keys: DataFrame
    files: tuple[str, ...] | None
    n_shards: int
    digest_mask: int
    longest_host: int
    path_lengths: tuple[int, ...]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercase host and the path that follow the first ``://``.

    Both are empty if the URL is null or does not contain ``://``.
    """
    url = coalesce(url.cast("string"), lit(""))
    return ascii_lower(regexp_extract(url, URL_PATTERN, 1)), regexp_extract(
        url, URL_PATTERN, 2
    )


def build_keyword_blocklist(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Build a blocklist of the crawled hosts whose name contains any of ``words`` as a whole token."""
    hosts = pages.select(parse_host_and_path(col("url"))[0].alias("host"))
    matched_hosts = hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))
    )
    return matched_hosts.distinct().withColumns(
        {"path": lit(""), "verdict": lit("block")}
    )


def build_index(
    entries: DataFrame,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    digest_bits: int = 64,
) -> DigestIndex:
    """Index a rule list with the columns ``host``, ``path`` and ``verdict`` (allow or block).

    A null path is treated as empty and matches every path. Entries with a null or empty host or an
    unknown verdict are dropped. If an entry appears with both verdicts, block takes precedence.
    """
    mask = -1 << (64 - digest_bits)
    verdict_code = array_position(lit(list(VERDICTS[1:])), col("verdict"))
    valid_entries = entries.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        verdict_code.alias("code"),
    ).filter((col("host") != "") & (col("code") > 0))
    valid_entries = store(valid_entries)
    max_host_length, path_lengths = valid_entries.agg(
        F.max(F.length("host")), sort_array(collect_set(F.length("path")))
    ).first()
    keys = store(
        valid_entries.select(concat("host", "path").alias("key"), "code")
        .union(valid_entries.select("host", lit(0)))
        .groupBy("key")
        .agg(F.max("code").alias("code"))
    )
    n_keys, n_bytes = keys.agg(
        count("*"), F.sum(octet_length("key") + ENTRY_BYTES)
    ).first()
    n_shards = math.ceil(n_keys / entries_per_shard) or 1
    files = (
        _distribute_shard_files(keys, n_shards, mask)
        if (n_bytes or 0) <= MAX_SHIPPED_BYTES
        else None
    )
    return DigestIndex(
        keys, files, n_shards, mask, max_host_length or 0, tuple(path_lengths)
    )


def _distribute_shard_files(
    keys: DataFrame, n_shards: int, mask: int
) -> tuple[str, ...]:
    """Write the shard files, distribute them to every executor, and return their names."""
    spark = keys.sparkSession
    digest = xxhash64("key").bitwiseAND(mask)
    output_dir = new_work_dir(spark)
    shards = (
        keys.withColumns({"digest": digest, "shard": pmod(digest, n_shards)})
        .groupBy("shard")
        .applyInArrow(_serialize_shard, "file binary")
    )
    # The text sink writes bytes unmodified and works with any storage that Spark can access.
    shards.select(col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(
        output_dir
    )
    paths = spark.read.text(output_dir).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return tuple(path.rpartition("/")[2] for path in paths)


def filter_urls(
    pages: DataFrame, rule_lists: Sequence[DigestIndex], default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, and the resulting ``verdict``.

    An entry matches a URL on its host or any subdomain if its path is a prefix of the URL's path.
    The first list with a match takes precedence. Within that list the longest entry is used, with
    ties broken by the longer host. ``rule`` is the matched entry and ``list`` is the index of its
    list; both are null when the default applies, as it does for a null URL or one without a host.

    Output columns replace any of the same names. Each row is evaluated independently on its full
    URL. Empty input returns an empty result.
    """
    host, path = parse_host_and_path(col("url"))
    rows = pages.select(
        row_as_struct(pages, OUTPUT_COLUMNS), host.alias("host"), path.alias("path")
    )
    match_columns = []
    for list_idx, index in enumerate(rule_lists):
        match_columns.append(f"found_{list_idx}")
        rows = _with_best_match(rows, index, list_idx, match_columns[-1])
    default_match = _rule_match_struct(
        expr("string(NULL)"), expr("int(NULL)"), lit(default)
    )
    verdicts_df = rows.withColumn("found", coalesce(*match_columns, default_match))
    return verdicts_df.select("row.*", "host", "path", "found.*")


def _rule_match_struct(rule: Column, place: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), place.alias("list"), verdict.alias("verdict"))


def _with_best_match(
    rows: DataFrame, index: DigestIndex, place: int, out: str
) -> DataFrame:
    """Add the list's most specific match as column ``out``, tagged with the list index ``place``.

    Path prefixes are probed only for hosts that appear in the list.
    """
    host_suffix = right(concat(lit("."), "host"), lit(index.longest_host + 1))
    domains = transform(
        indexes(F.size(split(host_suffix, r"\.")) - 1),
        lambda n: call_function("substring_index", host_suffix, lit("."), -1 - n),
    )
    path_lengths = array(*map(lit, index.path_lengths)).cast("array<int>")

    def expand_host(host: Column) -> Column:
        def to_candidate(length: Column) -> Column:
            key = concat(host["key"], left("path", length))
            return struct(F.length(key), F.length(host["key"]), key.alias("key"))

        return transform(
            F.filter(path_lengths, lambda length: length <= F.length("path")),
            to_candidate,
        )

    def to_match(entry: Column) -> Column:
        return _rule_match_struct(
            entry["key"], lit(place), lit(list(VERDICTS))[entry["code"]]
        )

    candidates = sort_array(flatten(transform("listed", expand_host)), asc=False)["key"]
    rows = _with_matching_keys(
        _with_matching_keys(rows, index, domains), index, candidates
    )
    matches = transform(F.filter("listed", lambda entry: entry["code"] > 0), to_match)
    return rows.withColumn(out, get(matches, 0)).drop("listed")


def _with_matching_keys(rows: DataFrame, index: DigestIndex, keys: Column) -> DataFrame:
    """Set ``listed`` to the row's keys found in the index, in order and with their verdict codes."""
    rows = rows.withColumn("key", keys)
    if index.files is None:
        probe_df = rows.select(col("key").alias("keys")).distinct()
        probe_df = store(
            probe_df.select("keys", posexplode("keys").alias("place", "key"))
        )
        codes = sort_array(collect_list(struct("place", "code")))["code"]
        codes_df = join_lookup(probe_df, index.keys, ["key"]).groupBy("keys").agg(codes)
        rows = join_lookup(rows, store(codes_df.toDF("key", "code")), ["key"])
    else:
        files, n_shards = index.files, index.n_shards

        @arrow_udf("array<long>")
        def probe(digests: pa.Array, key_lists: pa.Array) -> pa.Array:
            flat_codes = _lookup_digests(
                files, n_shards, digests.flatten().to_numpy(), key_lists.flatten()
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(digests.value_lengths().to_numpy()), flat_codes
            )

        digests = transform(
            "key", lambda key: xxhash64(key).bitwiseAND(index.digest_mask)
        )
        rows = select_once(rows, *rows.columns, digests.alias("code"))
        rows = rows.withColumn("code", probe("code", "key"))
    matches = F.filter(arrays_zip("key", "code"), lambda entry: entry["code"] >= 0)
    empty_matches = array().cast("array<struct<key: string, code: long>>")
    return rows.withColumn("listed", coalesce(matches, empty_matches)).drop(
        "key", "code"
    )


def _serialize_shard(entries: pa.Table) -> pa.Table:
    """Serialize a shard as int64s (shard id, size, digests, codes, key offsets), then key bytes."""
    entries = entries.sort_by("digest")
    key_bytes, offsets = get_text_buffers(entries["key"].combine_chunks())
    header = [entries["shard"][0].as_py(), entries.num_rows]
    int_fields = np.concatenate(
        [header, entries["digest"], entries["code"], offsets]
    ).astype("<i8")
    return pa.table({"file": [int_fields.tobytes() + key_bytes.tobytes()]})


def _lookup_digests(
    files: Sequence[str], n_shards: int, probe_digests: np.ndarray, probe_keys: pa.Array
) -> np.ndarray:
    """Return the verdict code for each digest whose stored key equals its probe key, otherwise -1."""
    result = np.full(len(probe_digests), -1)
    shard_ids = probe_digests % n_shards
    for name in files:
        with open(SparkFiles.get(name), "rb") as file:
            if not file.read(1):
                continue
            shard_buffer = pa.py_buffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            )
        shard_id, size = np.frombuffer(shard_buffer, "<i8", 2).tolist()
        digests, codes = np.frombuffer(shard_buffer, "<i8", 2 * size, 16).reshape(
            2, size
        )
        key_buffers = [
            None,
            shard_buffer[16 + 16 * size :],
            shard_buffer[24 + 24 * size :],
        ]
        stored_keys = pa.Array.from_buffers(pa.large_string(), size, key_buffers)

        rows = np.flatnonzero(shard_ids == shard_id)
        start, stop = (
            digests.searchsorted(probe_digests[rows], side)
            for side in ("left", "right")
        )
        rows, positions = np.repeat(rows, stop - start), concat_ranges(
            start, stop - start
        )
        is_match = pc.equal(
            stored_keys.take(positions), probe_keys.take(rows)
        ).to_numpy(zero_copy_only=False)
        result[rows[is_match]] = codes[positions[is_match]]
    return result
