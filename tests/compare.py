"""Helpers for comparing Spark results with expected rows or DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "loads",
    "fuel_stops",
    "expenses",
    "load_sheet",
    "fuel_sheet",
    "expense_sheet",
    "tab_exports",
)
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the result as a sorted list of tuples."""
    return sorted(
        map(tuple, (result.select(*columns) if columns else result).collect()),
        key=_sort_key,
    )


def assert_same_rows(result: DataFrame | list, expected: list) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sorted(map(tuple, result), key=_sort_key)
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as `sql` returns in DuckDB."""
    cursor = connect_duckdb(data_dir).execute(sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    ]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_same_rows(result, cursor.fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]
