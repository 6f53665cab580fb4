"""Means and ratios per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from tipsmith.functions.numbers import finite_mean, safe_divide
from tipsmith.operators.columns import NUMERIC_TYPES, columns_of_type
from tipsmith.sources.inputs import create_local_df


def group_means(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Compute ``n_trips`` and ``mean_<name>`` per group for ``columns`` (default: all numeric).

    Missing values are ignored. Rows with a null key are dropped unless ``keep_null_keys`` is set.
    """
    columns = (
        columns_of_type(df, NUMERIC_TYPES, exclude=keys) if columns is None else columns
    )
    filtered_df = df if keep_null_keys else df.dropna(subset=list(keys))
    mean_exprs = (finite_mean(name).alias(f"mean_{name}") for name in columns)
    return filtered_df.groupBy(*keys).agg(count("*").alias("n_trips"), *mean_exprs)


def ratio_of_means(
    means_df: DataFrame,
    numerators: Mapping[str, str],
    denominator: str,
    zero_tolerance: float = 0.0,
) -> DataFrame:
    """Add ratios of means to the output of ``group_means``. A zero denominator gives null.

    Unlike a mean of ratios, a ratio of means weights each trip by its denominator.
    """
    denominator_mean = col(f"mean_{denominator}")
    return means_df.withColumns(
        {
            output_col: safe_divide(
                col(f"mean_{name}"), denominator_mean, zero_tolerance
            )
            for output_col, name in numerators.items()
        }
    )


def with_overall_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row twice: once in its own group and once in an overall group with null keys.

    An all-null placeholder row ensures the overall group exists even for empty input, where a
    rollup would omit it. Count a column of the result rather than ``*`` to exclude that row.
    """
    exploded_df = df.withColumn("_own", explode(array(lit(True), lit(False))))
    rekeyed_df = exploded_df.withColumns(
        {key: when(col("_own"), col(key)) for key in keys}
    )
    placeholder_df = create_local_df(
        df.sparkSession, [[None] * len(df.columns)], df.schema.toNullable()
    )
    return rekeyed_df.drop("_own").unionByName(placeholder_df)
