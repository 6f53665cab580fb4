"""Numeric expressions that treat null, NaN and infinity as missing values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tipsmith.functions.sql_text import quoted


def is_finite_sql(name: str) -> str:
    """Build a SQL predicate for finite values. Spark sorts NaN above infinity, so NaN fails too."""
    return (
        f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf'))"
    )


def finite_sql(name: str) -> str:
    """Build SQL that casts the column to double and replaces non-finite values with null."""
    return (
        f"if(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), NULL)"
    )


def is_finite(*names: str) -> Column:
    """Return whether all the columns are finite. The result is never null."""
    return expr(" AND ".join(map(is_finite_sql, names)) or "true")


def finite_or_null(name: str) -> Column:
    """Cast the column to double and replace non-finite values with null."""
    return expr(finite_sql(name))


def row_total(names: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, treating missing values as 0."""
    return expr(" + ".join(f"coalesce({finite_sql(name)}, 0D)" for name in names))


def finite_sum(name: str) -> Column:
    """Aggregate: return the sum of a column's finite values, or 0 if there are none."""
    return expr(f"coalesce(sum({finite_sql(name)}), 0D)")


def finite_mean(name: str) -> Column:
    """Aggregate: return the mean of a column's finite values. Exact if they are all equal."""
    value = finite_sql(name)
    return expr(f"if(min({value}) = max({value}), min({value}), avg({value}))")


def has_multiple_values(name: str) -> Column:
    """Aggregate: return whether a column has at least two distinct values.

    Unlike a variance check, this is not affected by floating-point error.
    """
    return expr(f"min({quoted(name)}) < max({quoted(name)})")


def safe_divide(
    numerator: Column, denominator: Column, zero_within: float = 0.0
) -> Column:
    """Divide two columns, returning null if the denominator is within ``zero_within`` of 0."""
    return when(F.abs(denominator) > zero_within, numerator / denominator)
