"""Column-level data profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat_ws, count, expr, lit

from tipsmith.functions.numbers import finite_or_null, finite_sql
from tipsmith.functions.sql_text import array_literal, literal, quoted
from tipsmith.operators import sketches
from tipsmith.operators.columns import (
    COLUMN_NAME,
    COLUMN_NUMBER,
    NUMERIC_TYPES,
    VALUE,
    aggregate_columns,
    columns_of_type,
    name_columns,
    stack,
)
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most, join_null_safe
from tipsmith.operators.quantiles import exact_quantiles
from tipsmith.operators.sampling import sample_rows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def content_digests(df: DataFrame, by: str) -> dict[str, str]:
    """Compute a checksum of the rows for each value of the low-cardinality key ``by``.

    The checksum ignores row order and column order, and treats an all-null column as absent.
    """
    columns = map(quoted, df.columns)
    hashes = (
        f"if({name} IS NULL, 0L, xxhash64({literal(name)}, {name}))" for name in columns
    )
    row_hash = expr(f"xxhash64({' ^ '.join(hashes)})").cast("decimal(38, 0)")
    digests_df = df.groupBy(by).agg(concat_ws(":", count("*"), F.sum(row_hash)))
    return dict(collect_at_most(digests_df, MAX_MONTHS, f"values of {by}"))


def null_count_aggregates(df: DataFrame) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to its name. NaN is not null."""
    return [
        expr(f"count(*) - count({name}) AS {name}") for name in map(quoted, df.columns)
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with the null count of every column."""
    return df.agg(*null_count_aggregates(df))


def missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``n_nan`` per group and column."""
    float_cols = columns_of_type(df, ["float", "double"])

    def build_count_exprs(name: str) -> dict[str, str]:
        n_nan = f"count_if(isnan({quoted(name)}))" if name in float_cols else "0L"
        return {**_row_and_null_counts(name), "n_nan": n_nan}

    return aggregate_columns(df, columns, by, build_count_exprs)


def summary_stats(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exact: bool = False,
    text_range: bool = False,
) -> DataFrame:
    """Compute counts, mean, standard deviation, range and quartiles per group and column.

    Numeric statistics use finite values only. String and datetime columns get only ``n_rows`` and
    ``n_null``. ``text_range`` adds ``min_text`` and ``max_text``, the min and max of a string
    column in code point order. Unless ``exact`` is set, quartiles are approximated from a sketch
    built in the same scan as the other statistics.
    """
    columns = (
        [name for name in df.columns if name not in by] if columns is None else columns
    )
    numeric_cols = [
        name for name in columns_of_type(df, NUMERIC_TYPES) if name in columns
    ]
    string_cols = columns_of_type(df, ["string"])
    bounds = ("min", "max") if text_range else ()

    def build_stat_exprs(name: str) -> dict[str, str]:
        value = finite_sql(name) if name in numeric_cols else "double(NULL)"
        text = quoted(name) if name in string_cols else "string(NULL)"
        return {
            **_row_and_null_counts(name),
            "n_values": f"count({value})" if name in numeric_cols else "bigint(NULL)",
            "mean": f"avg({value})",
            "stddev": f"stddev_samp({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            **{f"{bound}_text": f"{bound}({text})" for bound in bounds},
        }

    def with_sketch(name: str) -> dict[str, str]:
        sketch = (
            sketches.quantile_sketch_sql(name)
            if name in numeric_cols
            else "binary(NULL)"
        )
        return {**build_stat_exprs(name), "sketch": sketch}

    keys = [*by, COLUMN_NAME]
    out_cols = [*keys, "n_rows", "n_null", "n_values", "mean", "stddev", "min_value"]
    out_cols += [*QUARTILES, "max_value", *(f"{bound}_text" for bound in bounds)]
    if not exact:
        partial_df = sketches.partial_aggregate(df, columns, by, with_sketch)
        if not by:
            # An empty table yields no partial aggregates but still needs one row per column.
            partial_df = partial_df.union(
                aggregate_columns(df.limit(0), columns, by, with_sketch)
            )
        position = expr(f"array_position({array_literal(columns)}, {COLUMN_NAME})")
        text_aggs = [expr(f"{bound}({bound}_text) AS {bound}_text") for bound in bounds]
        merged_df = _merge_partial_statistics(partial_df, keys, text_aggs).select(
            out_cols
        )
        return (
            merged_df if by else merged_df.repartition(1).sortWithinPartitions(position)
        )
    stats_df = aggregate_columns(df, columns, by, build_stat_exprs)
    if not numeric_cols:
        return stats_df.withColumns(
            dict.fromkeys(QUARTILES, expr("double(NULL)"))
        ).select(out_cols)
    values_df = stack(df, by, map(finite_sql, numeric_cols))
    quartiles = exact_quantiles(values_df, [*by, COLUMN_NUMBER], VALUE, QUARTILES)
    return join_null_safe(
        stats_df, name_columns(quartiles, numeric_cols), keys, "left"
    ).select(out_cols)


def sampled_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Compute ``summary_stats`` on a sample. On Parquet this is one scan with no row shuffle."""
    selected_df = df if columns is None else df.select(*map(quoted, columns))
    return summary_stats(sample_rows(selected_df, fraction, seed))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and value for string and integer columns.

    Nulls are counted too. The value is in ``text`` or ``number``, depending on the column type.
    """

    def count_values(cols: Sequence[str], text: str, number: str) -> DataFrame:
        counts_df = (
            stack(df, [], map(quoted, cols)).groupBy(COLUMN_NUMBER, VALUE).count()
        )
        return name_columns(counts_df, cols).selectExpr(
            COLUMN_NAME,
            f"string({text}) AS text",
            f"bigint({number}) AS number",
            "count AS n_rows",
        )

    string_cols = [name for name in columns_of_type(df, ["string"]) if name in columns]
    integer_cols = [name for name in columns if name not in string_cols]
    type_specs = [(string_cols, VALUE, "NULL"), (integer_cols, "NULL", VALUE)]
    return reduce(
        DataFrame.union, (count_values(*spec) for spec in type_specs if spec[0])
    )


def means_by_value(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Return the row count, share of rows and mean ``measure`` per string column and value.

    Null is treated as a value of its own.
    """
    n_rows = df.count()
    return (
        stack(df, [measure], map(quoted, columns))
        .groupBy(COLUMN_NUMBER, VALUE)
        .agg(
            count("*").alias("n_trips"),
            (count("*") / float(n_rows)).alias("share"),
            avg(finite_or_null(measure)).alias(f"mean_{measure}"),
        )
        .transform(name_columns, columns)
    )


def _merge_partial_statistics(
    partial_df: DataFrame, keys: Sequence[str], extra_aggs: list[Column]
) -> DataFrame:
    """Merge the partial aggregates per key and compute quartiles from the merged sketches."""
    part_sql = "struct(n_values AS n, mean, coalesce(stddev * stddev, 0) * (n_values - 1) AS squares)"
    merged_df = partial_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_null", "n_values")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.min("mean").alias("origin"),
        expr(f"collect_list(if(n_values > 0, {part_sql}, NULL)) AS parts"),
        sketches.merged_quantile_sketch(),
        *extra_aggs,
    )
    mean_offset = (
        "aggregate(parts, 0D, (sum, p) -> sum + (p.mean - origin) * p.n / n_values)"
    )
    sum_sq = "aggregate(parts, 0D, (sum, p) -> sum + p.squares + p.n * pow(p.mean - overall, 2))"
    return merged_df.withColumn("overall", expr(f"origin + {mean_offset}")).selectExpr(
        "*",
        "overall AS mean",
        f"if(n_values > 1, sqrt({sum_sq} / (n_values - 1)), NULL) AS stddev",
        *sketches.sketch_quantiles_sql(QUARTILES),
    )


def _row_and_null_counts(name: str) -> dict[str, str]:
    return {"n_rows": "count(*)", "n_null": f"count(*) - count({quoted(name)})"}
