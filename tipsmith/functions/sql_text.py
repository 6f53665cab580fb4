"""Helpers for building Spark SQL expression strings.

Expressions with hundreds of operands, such as a model's weights, are built as strings and parsed
in one call. Building them from Column objects costs one JVM round trip per operand.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from numbers import Integral

Scalar = str | int | float | None

MAX_DENSE_SPAN = 1024


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Build an exact SQL literal. Strings are hex-encoded so parser settings cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[Scalar]) -> str:
    """Build a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def build_index_expr(name: str, values: Collection[str | int]) -> tuple[str, list]:
    """Build an expression for the index of a column's value in a small list.

    Returns the expression and the list that it indexes. Integers in a narrow range are indexed
    directly or by an offset, so the list then also includes the integers between them.
    A value not in the list gets a null or out-of-bounds index, where Spark's ``get`` returns null.
    """
    column = quoted(name)
    if not values:
        return "int(NULL)", []
    low, high = min(values), max(values)
    if not isinstance(low, Integral) or high - low >= MAX_DENSE_SPAN:
        return f"int(array_position({array_literal(values)}, {column}) - 1)", list(
            values
        )
    if low in (0, 1):
        return f"try_cast({column} AS int)", list(range(high + 1))
    in_range = f"{column} >= {low} AND {column} <= {high}"
    return f"if({in_range}, int({column} - {low}), NULL)", list(range(low, high + 1))


def build_lookup_expr(name: str, mapping: Mapping[str | int, Scalar]) -> str:
    """Build a lookup of a column's value in a small mapping. Missing keys yield null."""
    index_expr, keys = build_index_expr(name, mapping)
    return f"get({array_literal(mapping.get(key) for key in keys)}, {index_expr})"


def build_choice_expr(options: Sequence[str], index_expr: str) -> str:
    """Build SQL that selects the option at ``index_expr``. A single option is always selected."""
    return (
        options[0]
        if len(options) == 1
        else f"get(array({', '.join(options)}), {index_expr})"
    )
