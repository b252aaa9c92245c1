"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from importlib import import_module

import pytest

from haulbook.cli import discover_queries
from tests.compare import assert_matches_sql

PACKAGES = ("plans", "ingest", "quality", "reports", "analytics", "streaming")
SQL_BY_MODULE = {
    f"haulbook.{name}.queries": vars(import_module(f"haulbook.{name}.duckdb_sql"))
    for name in PACKAGES
}
QUERIES = {
    name: (query, SQL_BY_MODULE.get(query.__module__, {}).get(name.upper()))
    for name, query in discover_queries().items()
}

parametrize_with_sql = pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(query, sql, id=name)
        for name, (query, sql) in QUERIES.items()
        if sql
    ],
)
parametrize_without_sql = pytest.mark.parametrize(
    "query",
    [pytest.param(query, id=name) for name, (query, sql) in QUERIES.items() if not sql],
)


@parametrize_with_sql
def test_matches_sql_on_sample_data(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


@parametrize_with_sql
def test_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, odd_dir, without_broadcasts, query, sql
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@parametrize_with_sql
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)


@parametrize_without_sql
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
