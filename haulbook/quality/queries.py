"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.joins import union_all
from haulbook.quality import places, receipts
from haulbook.reports.profit import compute_load_metrics
from haulbook.reports.standard import route_performance
from haulbook.schema import EXPENSES, LOADS, RECEIPT_TABLES
from haulbook.sources.tables import read_books, read_table, read_tables


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel stops and expenses that were entered more than once."""
    return union_all(
        map(
            receipts.duplicate_receipts,
            read_tables(spark, data_dir, *RECEIPT_TABLES),
            RECEIPT_TABLES,
        )
    )


def receipt_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts dated before their load date or more than 14 days after it."""
    return receipts.find_misdated_receipts(read_books(spark, data_dir))


def receipt_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of expense receipts, stratified by category."""
    return receipts.sample_receipts_for_audit(read_table(spark, data_dir, EXPENSES))


def location_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location spelling with its canonical name."""
    return places.resolve_places(read_table(spark, data_dir, LOADS))


def resolved_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route performance report grouped by canonical location names."""
    books = read_books(spark, data_dir)
    loads = places.with_resolved_places(
        books.loads.drop("notes"), places.resolve_places(books.loads)
    )
    return route_performance(compute_load_metrics(books._replace(loads=loads)))
