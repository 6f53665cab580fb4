"""Tests for ranking, quantiles and lookups on the code paths used for large inputs."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.made_up import EDGE_CASE_CODES
from tests.support import assert_same_rows
from tipsmith.errors import TooManyValuesError
from tipsmith.operators import encoding, labels, lookups
from tipsmith.operators.quantiles import exact_quantiles
from tipsmith.operators.ranking import order_by_category, running_totals
from tipsmith.sources.inputs import create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_accumulate_across_partitions(spark):
    sizes = {"hot": 500, "small": 3, None: 40}
    rows = [(key, i, i % 4) for key, size in sizes.items() for i in range(size)]
    df = create_local_df(spark, rows, "key string, i int, weight long")
    expected = []
    for key, size in sizes.items():
        desc_rows = [(key, i, i % 4) for i in reversed(range(size))]
        *prefix_sums, total = accumulate(
            (weight for *_, weight in desc_rows), initial=0
        )
        expected += [
            (*row, prefix_sum, total) for row, prefix_sum in zip(desc_rows, prefix_sums)
        ]
    actual_df = running_totals(df, ["key"], [desc("i")], "weight")
    assert_same_rows(
        actual_df.select(*df.columns, "before", "total").collect(), expected
    )


def test_running_totals_spread_skewed_group_across_partitions(spark):
    skewed_df = spark.range(7000).selectExpr("0 AS key", "id", "1L AS weight")
    partition_counts = (
        running_totals(skewed_df, ["key"], ["id"], "weight")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row_count for _, row_count in partition_counts.collect()) < 5000


@pytest.mark.parametrize("mostly_distinct", [False, True])
def test_exact_quantiles_match_numpy(spark, mostly_distinct):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.standard_cauchy(999),
        "ties": rng.integers(-2, 3, 400).astype(float),
        "one cell": 5 + rng.random(300) * 1e-9,
        "extreme": [-1e300, -0.0, 0.0, 5e-324, 1e200, 1e300],
        "single": [2.5],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = create_local_df(spark, [*rows, ("empty", None)], "key string, value double")
    probabilities = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "greatest": 1.0}
    actual = exact_quantiles(
        df, ["key"], "value", probabilities, mostly_distinct
    ).collect()
    expected = [
        (key, *np.quantile(v, list(probabilities.values())).tolist())
        for key, v in groups.items()
    ]
    assert_same_rows(actual, expected, 1e-14)


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES", None])
def test_join_lookup_broadcasts_only_small_tables_with_same_result(
    spark, monkeypatch, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    if limit:
        monkeypatch.setattr(lookups, limit, 2)
    df = spark.range(60, numPartitions=6).selectExpr(
        "id", "nullif(least(id, 9), 3) AS key"
    )
    names = {None: "none", 1: "one", 9: "hot", 77: "unused"}
    lookup_df = create_local_df(spark, names.items(), "key long, name string")
    joined_df = lookups.join_lookup(df, lookup_df, ["key"])
    assert_same_rows(
        joined_df.collect(), [(*row, names.get(row.key)) for row in df.collect()]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (limit is None)
    if limit:
        assert (
            joined_df.filter("key = 9").select(spark_partition_id()).distinct().count()
            > 1
        )


def test_grouped_join_keeps_one_group_per_partition_and_spreads_skewed_key(
    spark, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000 * 3 * 8})
    df = spark.range(10_000, numPartitions=20).selectExpr(
        "id",
        "if(id < 2000, 'small', 'large') AS part",
        "nullif(least(id, 6000), 3) AS key",
    )
    lookup_df = (
        df.selectExpr("part", "key", "nvl(key, -1) AS found")
        .distinct()
        .filter("found <> 5")
    )
    joined_df = lookups.join_lookup(df, lookup_df, ["part", "key"], grouped_by="part")
    assert joined_df.columns == ["id", "part", "key", "found"]
    expected_df = df.selectExpr("*", "nullif(nvl(key, -1), 5)")
    assert_same_rows(joined_df.collect(), expected_df.collect())
    partition_counts = (
        joined_df.groupBy(spark_partition_id().alias("task"), "part").count().collect()
    )
    assert len({row.task for row in partition_counts}) == len(partition_counts) >= 10
    assert max(row["count"] for row in partition_counts) < 2500


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle_join(
    spark,
):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS a", "string(id % 7) AS b")
    keys_df = df.filter("a IS NULL OR a % 100 = 0")
    filtered_df = lookups.bloom_prefilter(df, keys_df)
    assert set(keys_df.collect()) <= set(filtered_df.collect())
    assert filtered_df.count() < 510
    assert (
        "SortMergeJoin"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(lookups.collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyValuesError, match="at most 3 ids"):
        lookups.collect_at_most(spark.range(4), 3, "ids")


def test_order_by_category_adds_null_row_for_missing_category(spark):
    df = create_local_df(
        spark, [(1, "c"), (2, "other"), (3, "a")], "n int, name string"
    )
    ordered = order_by_category(df, "name", ["c", "b", "a"]).collect()
    assert ordered == [(1, "c", 1), (2, "b", None), (3, "a", 3)]


@pytest.fixture(params=["inline", "joined", "ranked by spark"])
def vocabulary_size(request, monkeypatch):
    if request.param != "inline":
        monkeypatch.setattr(labels, "MAX_INLINE_LABELS", 2)
    if request.param == "ranked by spark":
        monkeypatch.setattr(labels, "MAX_COLLECTED_LABELS", 2)


def test_labels_are_indexed_by_frequency_then_code_point(spark, vocabulary_size):
    train_df = create_local_df(
        spark, ([code] for code in (*EDGE_CASE_CODES, "z", "z", None)), "code string"
    )
    test_df = create_local_df(
        spark, ([code] for code in (*EDGE_CASE_CODES, "z", "new", None)), "code string"
    )
    ranks = {code: float(i) for i, code in enumerate(["z", *sorted(EDGE_CASE_CODES)])}
    actual = (
        labels.index_strings(train_df, "code").apply(test_df, "code", "index").collect()
    )
    assert dict(actual) == {**ranks, "new": len(ranks), None: len(ranks)}


def test_each_group_subset_gets_its_own_frequency_index(spark, vocabulary_size):
    rows = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (1, "d"),
        (2, None),
    ]
    df = create_local_df(spark, rows, "part int, code string")
    indexes = labels.build_frequency_indexes(df, "code", col("part"), [{0}, {1}, {2}])
    actual_df = labels.apply_selected_index(
        indexes, df.distinct(), "code", col("part"), "index"
    )
    expected = [
        (0, "a", 0),
        (0, "b", 1),
        (1, "b", 0),
        (1, "c", 1),
        (1, "d", 2),
        (2, None, 0),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_compact_one_hot_has_one_slot_per_distinct_value(spark, vocabulary_size):
    rows = [("b", 2**40, 1), ("a", -5, None), (None, 10, 1), ("", 10, 1)]
    df = create_local_df(spark, rows, "code string, zone long, day int")
    encoded_df = encoding.one_hot(df, df.columns, compact=True).encode(df)
    active_slots = [[2, 5, 6], [1, 3], [4, 6], [0, 4, 6]]
    assert_same_rows(
        encoded_df.collect(),
        [(*row, 7, slots) for row, slots in zip(rows, active_slots)],
    )


def test_one_hot_uses_value_as_slot_index_when_in_range(spark):
    encoder = encoding.one_hot(
        create_local_df(spark, [(1, -2), (3, None)], "a int, b int"), ["a", "b"]
    )
    test_df = create_local_df(
        spark, [(a, 0) for a in (2, 3, 4, -1, None)], "a int, b int"
    )
    assert encoder.widths == {"a": 4, "b": 0}
    assert [row.active for row in encoder.encode(test_df).collect()] == [
        [2],
        [3],
        [],
        [],
        [],
    ]
    with pytest.raises(TooManyValuesError):
        encoding.OneHot({"a": 2**31}).encode(test_df)
