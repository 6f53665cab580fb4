"""Helpers for locating test tables and comparing results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "trips",
    "reissued_trips",
    "cleaned_trips",
    "scored_trips",
    "taxi_zones",
    "model_weights",
    "model_licenses",
)


def get_fixture_dir(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_file_mtimes(root: str, pattern: str) -> dict[Path, int]:
    """Return the modification time of each matching file, asserting that at least one matches."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob(pattern)
        if path.is_file()
    }
    assert mtimes
    return mtimes


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` loaded by name."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, with NaN equal to NaN and floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"{data_type.value_type}[]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point noise rarely affects the order."""

    def value_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (3, round(value, 6))
        return (0, "") if value is None else (1, str(value))

    keys = [value_key(value) for value in row]
    return [key for key in keys if key[0] == 1], keys


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
