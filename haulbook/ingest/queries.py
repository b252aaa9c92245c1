"""Standalone queries for each reload step, run on the sheets and CSV exports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.ingest import audit, changes, linking, recovery, rows
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS, TableSpec
from haulbook.sources import csv_exports
from haulbook.sources.scratch import stage
from haulbook.sources.tables import (
    read_sheet,
    read_tab_exports,
    read_table,
    read_workbook,
)


def ingest_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of the CSV exports with their file, position and header."""
    return csv_exports.parse_export_cells(read_tab_exports(spark, data_dir))


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export's header against the expected columns for its tab."""
    return csv_exports.check_export_headers(read_tab_exports(spark, data_dir))


def clean_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty cells in the expense sheet to null and drop blank rows."""
    return rows.clean_blanks(read_sheet(spark, data_dir, EXPENSES), EXPENSES)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load sheet's cells as dates, numbers and booleans."""
    return rows.coerce_types(read_sheet(spark, data_dir, LOADS), LOADS)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the valid load rows in sheet order."""
    return linking.assign_ids(
        stage(rows.get_valid_rows(read_sheet(spark, data_dir, LOADS), LOADS)), LOADS
    )


def trip_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trip key to the load that its receipts link to."""
    return linking.build_trip_key_map(assign_ids(spark, data_dir))


def link_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fuel rows that match a load, with their assigned id and `load_id`."""
    return _build_linked_receipts(spark, data_dir, FUEL_STOPS)


def link_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid expense rows that match a load, with their assigned id and `load_id`."""
    return _build_linked_receipts(spark, data_dir, EXPENSES)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that a reload skips because their trip matches no load."""
    return audit.find_orphan_rows(read_workbook(spark, data_dir))


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that would fail a strict reload."""
    return audit.find_row_violations(read_workbook(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tab's rows by reload outcome."""
    return audit.build_ingest_audit(read_workbook(spark, data_dir))


def orphan_trip_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely load for each mistyped trip."""
    return recovery.suggest_orphan_trip_matches(read_workbook(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that a reload would add, remove or change."""
    sheet_loads_df = rows.get_valid_rows(read_sheet(spark, data_dir, LOADS), LOADS)
    return changes.reload_diff(read_table(spark, data_dir, LOADS), sheet_loads_df)


def _build_linked_receipts(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    load_lookup_df = stage(linking.build_load_id_lookup(assign_ids(spark, data_dir)))
    linked_df = rows.get_valid_rows(
        linking.link_receipts(read_sheet(spark, data_dir, spec), load_lookup_df), spec
    )
    return linking.assign_ids(stage(linked_df), spec)
