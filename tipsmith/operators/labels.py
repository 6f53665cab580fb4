"""Label encoding for categorical columns of any cardinality.

Small indexes are built on the driver and inlined into the query, so applying them needs no join.
Large indexes are built by Spark and kept as DataFrames.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tipsmith.functions.sql_text import (
    array_literal,
    build_choice_expr,
    build_index_expr,
    build_lookup_expr,
)
from tipsmith.operators.columns import COLUMN_NAME, columns_of_type
from tipsmith.operators.lookups import join_lookup
from tipsmith.operators.profiling import value_counts
from tipsmith.operators.ranking import running_totals
from tipsmith.session import checkpoint
from tipsmith.sources.inputs import create_local_df

MAX_INLINE_LABELS = 512
MAX_COLLECTED_LABELS = 20_000

Label = str | int


@dataclass(frozen=True, eq=False)
class LabelIndex:
    """An index of ``size`` labels: a small mapping, or a DataFrame of ``label`` and ``index``."""

    size: int
    labels: Mapping[Label, int] | DataFrame

    @classmethod
    def of(cls, spark: SparkSession, labels: Mapping[Label, int]) -> "LabelIndex":
        if len(labels) <= MAX_INLINE_LABELS:
            return cls(len(labels), labels)
        dtype = "string" if isinstance(next(iter(labels)), str) else "bigint"
        return cls(
            len(labels),
            create_local_df(spark, labels.items(), f"label {dtype}, index int"),
        )

    @classmethod
    def in_order(cls, spark: SparkSession, labels: Iterable[Label]) -> "LabelIndex":
        return cls.of(spark, {label: index for index, label in enumerate(labels)})

    @classmethod
    def ranking(
        cls, labels: DataFrame, order_by: Sequence[str | Column]
    ) -> "LabelIndex":
        """Index any number of distinct ``label`` values in the given order."""
        ranked_df = running_totals(
            labels.withColumn("_one", lit(1)), [], order_by, "_one"
        )
        index_df = checkpoint(ranked_df.selectExpr("label", "int(before) AS index"))
        return cls(index_df.count(), index_df)

    def look_up(self, df: DataFrame, name: str, out: str) -> DataFrame:
        """Add the label index of column ``name`` as ``out``. Null and unseen labels get null."""
        if isinstance(self.labels, DataFrame):
            return join_lookup(df, self.labels.toDF(name, out), [name])
        return df.withColumn(out, expr(f"int({build_lookup_expr(name, self.labels)})"))

    def apply(self, df: DataFrame, name: str, out: str) -> DataFrame:
        """Add the label index as a double. Null and unseen labels get the index ``size``."""
        return apply_selected_index([self], df, name, lit(0), out)


def apply_selected_index(
    indexes: Sequence[LabelIndex], df: DataFrame, name: str, selector: Column, out: str
) -> DataFrame:
    """Encode each row as in ``LabelIndex.apply``, using the index at position ``selector``."""
    enriched_df = df.withColumn("_which", selector.cast("int"))
    index_cols = []
    if any(isinstance(index.labels, DataFrame) for index in indexes):
        for i, index in enumerate(indexes):
            index_cols.append(f"_index_{i}")
            enriched_df = index.look_up(enriched_df, name, index_cols[-1])
        lookup_sql = build_choice_expr(index_cols, "_which")
    else:
        all_labels = dict.fromkeys(label for index in indexes for label in index.labels)
        position_sql, labels = build_index_expr(name, all_labels)
        index_arrays = [
            array_literal(map(index.labels.get, labels)) for index in indexes
        ]
        lookup_sql = f"get({build_choice_expr(index_arrays, '_which')}, {position_sql})"
    fallback_sql = build_choice_expr([str(index.size) for index in indexes], "_which")
    indexed_df = enriched_df.withColumn(
        out, expr(f"double(coalesce({lookup_sql}, {fallback_sql}))")
    )
    return indexed_df.drop("_which", *index_cols)


def index_strings(df: DataFrame, name: str) -> LabelIndex:
    """Index a column's labels from 0 by descending frequency, breaking ties by code point."""
    return build_frequency_indexes(df, name, lit("all"), [{"all"}])[0]


def build_frequency_indexes(
    df: DataFrame, name: str, group: Column, subsets: Sequence[Collection[Hashable]]
) -> list[LabelIndex]:
    """Build an index as in ``index_strings`` for each subset of groups, in a single scan."""
    labels_df = df.select(group.alias("_group"), col(name).alias("label"))
    counts_df = labels_df.filter("label IS NOT NULL").groupBy("_group", "label").count()
    count_rows = counts_df.take(MAX_COLLECTED_LABELS + 1)
    if len(count_rows) > MAX_COLLECTED_LABELS:
        counts_df = checkpoint(counts_df)
        subset_dfs = (
            counts_df.filter(col("_group").isin(*groups)) for groups in subsets
        )
        total_dfs = (
            subset_df.groupBy("label").agg(F.sum("count").alias("n"))
            for subset_df in subset_dfs
        )
        return [
            LabelIndex.ranking(total_df, [desc("n"), "label"]) for total_df in total_dfs
        ]

    def sort_labels_by_frequency(groups: Collection[Hashable]) -> list[Label]:
        label_counts = Counter()
        for group_value, label, count in count_rows:
            if group_value in groups:
                label_counts[label] += count
        return sorted(label_counts, key=lambda label: (-label_counts[label], label))

    return [
        LabelIndex.in_order(df.sparkSession, sort_labels_by_frequency(groups))
        for groups in subsets
    ]


def build_ascending_indexes(
    df: DataFrame, names: Sequence[str]
) -> dict[str, LabelIndex]:
    """Index the values of each string or integer column from 0 in ascending order."""
    counts_df = value_counts(df, names).filter("text IS NOT NULL OR number IS NOT NULL")
    count_rows = counts_df.take(MAX_COLLECTED_LABELS + 1)
    if len(count_rows) <= MAX_COLLECTED_LABELS:
        labels_by_column = defaultdict(list)
        for name, text, number, _ in count_rows:
            labels_by_column[name].append(number if text is None else text)
        return {
            name: LabelIndex.in_order(df.sparkSession, sorted(labels_by_column[name]))
            for name in names
        }

    counts_df, string_cols = checkpoint(counts_df), columns_of_type(df, ["string"])

    def build_column_index(name: str) -> LabelIndex:
        label = col("text" if name in string_cols else "number").alias("label")
        labels_df = counts_df.filter(col(COLUMN_NAME) == name).select(label)
        label_rows = labels_df.take(MAX_INLINE_LABELS + 1)
        if len(label_rows) > MAX_INLINE_LABELS:
            return LabelIndex.ranking(labels_df, ["label"])
        return LabelIndex.in_order(
            df.sparkSession, sorted(row.label for row in label_rows)
        )

    return {name: build_column_index(name) for name in names}
