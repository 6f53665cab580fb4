"""Impute missing values in numeric columns with exact per-group medians.

Null, NaN and infinite values are treated as missing. The fitted medians are a DataFrame rather than
a driver-side model, so any number of groups is supported, and the groups may be heavily skewed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tipsmith.functions.numbers import is_finite
from tipsmith.layout import FILLED_COLUMNS
from tipsmith.operators.columns import COLUMN_NAME, COLUMN_NUMBER, VALUE
from tipsmith.operators.lookups import join_lookup
from tipsmith.operators.quantiles import values_at_ranks


def fit_medians(
    train_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's median per group, plus an overall row with null keys.

    Medians count duplicates, use the lower of two middle values, and preserve the column type. A
    group with no finite values gets null. Rows with a null key only affect the overall median.
    """
    group_key = when(_all_keys_not_null(keys), struct(*keys))
    overall_key = struct(*(when(lit(False), col(key)).alias(key) for key in keys))
    keyed_df = train_df.select(
        explode(array(group_key, overall_key)).alias("_group"), *columns
    )
    keyed_df = keyed_df.filter(col("_group").isNotNull())

    def compute_medians_for_type(dtype: str) -> DataFrame:
        """Compute medians, unpivoting one type at a time since a double cannot hold every long."""
        typed_cols = [name for name in columns if dtypes[name] == dtype]
        finite_values = array(
            *(when(is_finite(name), col(name)) for name in typed_cols)
        )
        unpivoted_df = keyed_df.select(
            "_group.*", posexplode(finite_values).alias(COLUMN_NUMBER, VALUE)
        )
        column_medians_df = values_at_ranks(
            unpivoted_df, [*keys, COLUMN_NUMBER], VALUE, _lower_median_rank
        )
        pivot_exprs = (
            when(col(COLUMN_NUMBER) == i, col("median")) for i in range(len(typed_cols))
        )
        return column_medians_df.select(*keys, *pivot_exprs).toDF(*keys, *typed_cols)

    dtypes = dict(train_df.select(*columns).dtypes)
    per_type_dfs = map(compute_medians_for_type, sorted(set(dtypes.values())))
    medians_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_type_dfs
    )
    return medians_df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))


def impute_missing(
    df: DataFrame, medians_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Impute missing values with the group median, falling back to the overall median, then 0.

    ``medians_df`` is a persisted result of ``fit_medians``. Each row's imputed columns are listed
    in ``filled_columns``. All other values are unchanged.
    """
    columns = [name for name in medians_df.columns if name not in keys]
    overall_medians = medians_df.filter(
        ~_all_keys_not_null(keys)
    ).first() or dict.fromkeys(columns)
    group_medians_df = medians_df.filter(_all_keys_not_null(keys)).select(
        *keys, struct(*columns).alias("_medians")
    )

    def impute_column(name: str) -> Column:
        fallback = lit(overall_medians[name] or 0).cast(df.schema[name].dataType)
        return coalesce(
            when(is_finite(name), col(name)), col("_medians")[name], fallback
        )

    imputed_names = array_remove(
        array(*(when(is_finite(name), "").otherwise(name) for name in columns)), ""
    )
    updates = {name: impute_column(name) for name in columns} | {
        FILLED_COLUMNS: imputed_names
    }
    return join_lookup(df, group_medians_df, keys).withColumns(updates).drop("_medians")


def imputed_counts(imputed_df: DataFrame, group_col: str) -> DataFrame:
    """Count imputed values as ``n_filled`` per group and ``column_name``, omitting zero counts."""
    exploded_df = imputed_df.select(
        group_col, explode(FILLED_COLUMNS).alias(COLUMN_NAME)
    )
    return exploded_df.groupBy(group_col, COLUMN_NAME).agg(count("*").alias("n_filled"))


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def _lower_median_rank(total: Column) -> dict[str, Column]:
    return {"median": shiftright(total - 1, 1)}
