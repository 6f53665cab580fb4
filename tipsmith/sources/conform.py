"""Detect schema drift and conform inputs to a declared schema.

The model selects features by type, so a trip time that arrives as ``int`` instead of ``bigint``
would otherwise be treated as a categorical feature with thousands of values.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tipsmith.errors import SchemaError
from tipsmith.functions.sql_text import quoted

log = logging.getLogger(__name__)

# Maps each target type to the source types that cast to it losslessly. Casting a timestamp to
# timestamp_ntz gives the local time in the session time zone.
_WIDENING_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between an input schema and the declared schema."""

    absent: tuple[str, ...]
    extra: tuple[str, ...]
    widened: tuple[str, ...]


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The input"
) -> None:
    """Fail fast with a ``SchemaError`` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the needed columns {', '.join(missing)}.")


def check_schema(
    df: DataFrame, schema: StructType, source: str = "The input"
) -> SchemaDrift:
    """Log and return the drift from ``schema``. Raise if a column's type cannot be widened."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatched = [
        name for name in expected if actual.get(name, expected[name]) != expected[name]
    ]
    type_errors = [
        f"{name} is {actual[name]}, not {expected[name]}"
        for name in mismatched
        if actual[name] != "void"
        and actual[name] not in _WIDENING_SOURCE_TYPES.get(expected[name], ())
    ]
    if type_errors:
        raise SchemaError(
            f"{source} has types that cannot be widened: {'; '.join(type_errors)}."
        )
    drift = SchemaDrift(
        absent=tuple(name for name in expected if name not in actual),
        extra=tuple(name for name in actual if name not in expected),
        widened=tuple(mismatched),
    )
    if drift.absent or drift.extra or drift.widened:
        log.info("%s differs from the declared schema: %s", source, drift)
    return drift


def widen_types(
    df: DataFrame, schema: StructType, source: str = "The input"
) -> DataFrame:
    """Upcast columns to their types in ``schema``, leaving all other columns unchanged."""
    widened = check_schema(df, schema, source).widened
    if not widened:
        return df
    return df.withColumns(
        {name: df[name].cast(schema[name].dataType) for name in widened}
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source: str = "The input",
    keep_extra: bool = False,
) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with nulls.

    With ``keep_extra``, undeclared columns are retained after the declared ones.
    """
    drift = check_schema(df, schema, source)
    return df.selectExpr(
        *(
            f"CAST({'NULL' if field.name in drift.absent else quoted(field.name)}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ),
        *map(quoted, drift.extra if keep_extra else ()),
    )
