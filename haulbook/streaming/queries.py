"""Run each streaming job over all available data in a directory, using a new store in the shared scratch directory.

Each function returns the job's output table once that data has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS, RECEIPT_TABLES
from haulbook.sources.scratch import create_scratch_store
from haulbook.sources.tables import read_sheet, read_table, stream_sheet, stream_table
from haulbook.streaming import intake, links, totals


def stream_expense_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expense sheet row as accepted, orphan or invalid."""
    sheets = stream_sheet(spark, data_dir, EXPENSES), read_sheet(spark, data_dir, LOADS)
    return intake.intake_status(
        intake.expense_intake(*sheets, create_scratch_store(spark, "stream")).catch_up()
    )


def stream_trip_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each valid fuel row to its load's sheet row, reading both sheets as streams."""
    sheets = stream_sheet(spark, data_dir, LOADS), stream_sheet(
        spark, data_dir, FUEL_STOPS
    )
    return (
        links.trip_linking(*sheets, create_scratch_store(spark, "stream"))
        .catch_up()
        .read(links.FUEL_LINKS)
    )


def stream_receipt_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate expenses, keeping the first occurrence of each."""
    job = intake.receipt_dedup(
        stream_table(spark, data_dir, EXPENSES), create_scratch_store(spark, "stream")
    )
    return job.catch_up().read(intake.DISTINCT_EXPENSES)


def stream_monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly expense report, including late-arriving receipts."""
    job = totals.monthly_expenses(
        stream_table(spark, data_dir, EXPENSES), create_scratch_store(spark, "stream")
    )
    return job.catch_up().read(totals.MONTHLY_EXPENSES)


def stream_load_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's profit and loss flag, based on the receipts processed so far."""
    receipts = (stream_table(spark, data_dir, spec) for spec in RECEIPT_TABLES)
    job = totals.load_profit(
        read_table(spark, data_dir, LOADS),
        *receipts,
        create_scratch_store(spark, "stream"),
    )
    return totals.current_load_profit(job.catch_up())


def stream_fuel_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling four-week fuel price for each station."""
    job = totals.fuel_price_windows(
        stream_table(spark, data_dir, FUEL_STOPS), create_scratch_store(spark, "stream")
    )
    return job.catch_up().read(totals.FUEL_PRICE_WINDOWS)
