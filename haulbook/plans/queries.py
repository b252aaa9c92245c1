"""Wrappers that run each job once on a data directory, writing to a new store in the shared scratch directory.

Each function reads back and returns its job's output. To persist the tables, call the job with your
own store or use the CLI.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.joins import union_all
from haulbook.plans import incremental, reporting
from haulbook.reports.profit import CostMode
from haulbook.reports.queries import DRILLDOWN_DAY, DRILLDOWN_DESTINATION
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS, TableSpec
from haulbook.sources.addresses import read_published_table
from haulbook.sources.csv_exports import land_exports
from haulbook.sources.scratch import create_scratch_path, create_scratch_store, stage
from haulbook.sources.tables import (
    read_books,
    read_sheet,
    read_tab_exports,
    read_table,
    read_tables,
    read_workbook,
)


def monthly_expenses_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly expense report after overwriting the months covered by the workbook."""
    report_store = create_scratch_store(spark, "reports")
    incremental.write_monthly_expenses(
        read_table(spark, data_dir, EXPENSES), report_store
    )
    sheets = (read_sheet(spark, data_dir, spec) for spec in (LOADS, EXPENSES))
    return incremental.refresh_monthly_expenses(*sheets, report_store).read(
        incremental.MONTHLY_EXPENSES
    )


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full analysis and return the control totals of the four standard reports."""
    trip = reporting.Trip(DRILLDOWN_DESTINATION, DRILLDOWN_DAY)
    snapshot = reporting.run_reports(
        read_books(spark, data_dir),
        create_scratch_store(spark, "reports"),
        drilldown=trip,
    )
    return reporting.compute_control_totals(snapshot.read)


def sheets_to_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the warehouse from the sheets, write the four standard reports and return each load's profit."""
    stores = create_scratch_store(spark, "warehouse"), create_scratch_store(
        spark, "reports"
    )
    snapshot = reporting.reload_and_report(
        read_workbook(spark, data_dir), *stores, analysis=False
    )
    return snapshot.read("load_profitability")


def trip_comparison_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the key trip comparison and return its summary."""
    snapshot = reporting.export_trip_comparison(
        read_books(spark, data_dir), create_scratch_store(spark, "reports")
    )
    return snapshot.read(reporting.TRIP_SUMMARY)


def trip_comparison_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy comparison summary, which selects and reports trips using costs inflated by join fan-out."""
    books = read_books(spark, data_dir)
    snapshot = reporting.export_trip_comparison(
        books, create_scratch_store(spark, "reports"), CostMode.FANOUT
    )
    return snapshot.read(reporting.TRIP_SUMMARY)


def key_trip_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the key trip comparison and return its trip-by-category matrix in long format."""
    snapshot = reporting.export_trip_comparison(
        read_books(spark, data_dir), create_scratch_store(spark, "reports")
    )
    return snapshot.read(reporting.TRIP_CATEGORIES)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's summary table, including all subtotals."""
    snapshot = reporting.write_dashboard(
        read_books(spark, data_dir), create_scratch_store(spark, "reports")
    )
    return snapshot.read(reporting.DASHBOARD)
