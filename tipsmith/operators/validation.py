"""Feature column selection and training row validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, split
from pyspark.sql.types import DoubleType

from tipsmith.functions.numbers import is_finite_sql
from tipsmith.functions.sql_text import literal, quoted
from tipsmith.layout import (
    CALENDAR_FIELDS,
    CLEANED_SCHEMA,
    LICENSE_INDEX,
    PREDICTION,
    TIPS,
)
from tipsmith.operators.columns import COLUMN_NAME, columns_of_type

BAD_COLUMNS = "bad_columns"


@dataclass(frozen=True)
class Features:
    """The model's categorical (integer) and continuous feature columns, excluding the license."""

    categorical: tuple[str, ...]
    continuous: tuple[str, ...]

    @classmethod
    def by_type(cls, trips: DataFrame) -> "Features":
        """Infer features from the schema: ``int`` is categorical and ``double`` is continuous.

        This excludes IDs, zones and the trip time, which are ``bigint``.
        """
        return cls(
            tuple(columns_of_type(trips, ["int"], exclude=[LICENSE_INDEX])),
            tuple(
                columns_of_type(
                    trips, ["double"], exclude=[TIPS, PREDICTION, LICENSE_INDEX]
                )
            ),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.categorical, *self.continuous)


# The features that ``Features.by_type`` infers from the cleaned schema.
STANDARD_FEATURES = Features(
    CALENDAR_FIELDS,
    tuple(
        field.name
        for field in CLEANED_SCHEMA
        if field.dataType == DoubleType() and field.name != TIPS
    ),
)


def is_usable(features: Features) -> Column:
    """Return a predicate that is true when the tip and all features are non-null and finite.

    Outliers and negative amounts are considered valid.
    """
    return expr(" AND ".join(_validation_rules(features).values()))


def filter_usable_rows(trips: DataFrame, features: Features | None = None) -> DataFrame:
    """Return the rows that are valid for training."""
    return trips.filter(is_usable(features or Features.by_type(trips)))


def filter_unusable_rows(
    trips: DataFrame, features: Features | None = None
) -> DataFrame:
    """Return the invalid rows, listing their failed columns in schema order in ``bad_columns``."""
    features = features or Features.by_type(trips)
    rules = _validation_rules(features)
    failure_exprs = (
        f"if({rules[c]}, NULL, {literal(c)})" for c in trips.columns if c in rules
    )
    bad_columns_sql = (
        f"array_join(array_compact(array({', '.join(failure_exprs)})), ',')"
    )
    return trips.filter(~is_usable(features)).withColumn(
        BAD_COLUMNS, expr(bad_columns_sql)
    )


def bad_column_counts(invalid_df: DataFrame, group_col: str) -> DataFrame:
    """Count the rows that failed validation per group and column."""
    failures = invalid_df.select(
        group_col, explode(split(BAD_COLUMNS, ",")).alias(COLUMN_NAME)
    )
    return failures.groupBy(group_col, COLUMN_NAME).agg(count("*").alias("n_rows"))


def _validation_rules(features: Features) -> dict[str, str]:
    not_null_rules = {
        name: f"{quoted(name)} IS NOT NULL" for name in features.categorical
    }
    return not_null_rules | {
        name: is_finite_sql(name) for name in (*features.continuous, TIPS)
    }
