"""Helpers for selecting, filling, unpivoting and aggregating columns."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, inline, lit

from tipsmith.functions.sql_text import array_literal, literal, quoted
from tipsmith.sources.conform import require_columns

COLUMN_NAME = "column_name"
COLUMN_NUMBER = "column_number"
VALUE = "value"

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, or raise an error listing all missing columns."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def columns_of_type(
    df: DataFrame, types: Collection[str], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns whose data type is in ``types``, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in types and name not in exclude]


def select_by_type(
    df: DataFrame, types: Collection[str], exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns whose data type is in ``types``, in schema order."""
    return select_columns(df, columns_of_type(df, types, exclude))


def fill_nulls(df: DataFrame, defaults: Mapping[str, float | int | str]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def stack(
    df: DataFrame, id_cols: Sequence[str], value_exprs: Iterable[str]
) -> DataFrame:
    """Unpivot SQL expressions into rows of ``id_cols``, ``column_number`` and ``value``.

    Grouping by number is about twice as fast as by name, so call ``name_columns`` after aggregating.
    """
    unpivot_sql = (
        f"posexplode(array({', '.join(value_exprs)})) AS ({COLUMN_NUMBER}, {VALUE})"
    )
    return df.selectExpr(*map(quoted, id_cols), unpivot_sql)


def name_columns(
    df: DataFrame, names: Iterable[str], out: str = COLUMN_NAME
) -> DataFrame:
    """Replace the ``column_number`` produced by ``stack`` with the corresponding column name."""
    named_df = df.withColumn(
        COLUMN_NUMBER, expr(f"get({array_literal(names)}, {COLUMN_NUMBER})")
    )
    return named_df.withColumnRenamed(COLUMN_NUMBER, out)


def aggregate_columns(
    df: DataFrame,
    names: Sequence[str],
    group_cols: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and column, with ``column_name`` and the named SQL aggregates.

    All columns are aggregated in a single scan, and only the results are unpivoted.
    """

    def build_struct_sql(name: str) -> str:
        fields = {COLUMN_NAME: literal(name), **build_aggregates(name)}
        return (
            f"struct({', '.join(f'{sql} AS {field}' for field, sql in fields.items())})"
        )

    structs = expr(f"array({', '.join(map(build_struct_sql, names))})").alias("_rows")
    return df.groupBy(*group_cols).agg(structs).select(*group_cols, inline("_rows"))
