"""Audit the rows that a reload rejects and the reasons for rejecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from haulbook.functions.labels import trip_key
from haulbook.ingest.linking import link_receipts, build_load_row_lookup
from haulbook.ingest.rows import validate_rows, clean_blanks
from haulbook.operators.joins import union_all
from haulbook.operators.partitioning import is_broadcastable
from haulbook.schema import LOADS, RECEIPT_TABLES, TABLES, TableSpec, Workbook
from haulbook.sources.scratch import checkpoint

# `source_file` and `record_no` are only present on rows from CSV exports.
LINEAGE_COLUMNS = ("sheet_row", "source_file", "record_no")
ORPHAN_REASON_SQL = "if(trip IS NULL, 'blank_trip', 'unknown_trip')"


def invalid_reason_sql(spec: TableSpec) -> str:
    """Return SQL listing a `validate_rows` row's violations, e.g. 'total_miles: range; revenue: unreadable'."""
    violation_exprs = ", ".join(
        f"'{name}: ' || rules.{name}" for name in spec.value_columns
    )
    return f"concat_ws('; ', {violation_exprs})"


def to_rejected_rows(
    validated_df: DataFrame, spec: TableSpec, reason_sql: str
) -> DataFrame:
    """Project `validate_rows` output to the schema shared by all tabs: tab, lineage, trip, reason and raw cells."""
    trip_expr = "trip" if spec.is_receipt else "cast(NULL AS string) AS trip"
    cell_entries = ", ".join(f"'{name}', cells.{name}" for name in spec.headers)
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in validated_df.columns]
    return validated_df.selectExpr(
        f"'{spec.tab}' AS tab",
        *lineage_cols,
        trip_expr,
        f"{reason_sql} AS reason",
        f"map({cell_entries}) AS cells",
    )


def get_invalid_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows to quarantine because they failed validation."""
    return to_rejected_rows(
        validated_df.filter("NOT is_valid"), spec, invalid_reason_sql(spec)
    )


def get_unmatched_receipts(linked_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the receipts from `validate_and_link_rows` that have no matching load."""
    return to_rejected_rows(
        linked_df.filter("load_id IS NULL"), spec, ORPHAN_REASON_SQL
    )


def find_cell_violations(
    validated_df: DataFrame, spec: TableSpec, load_col: str = "load_id"
) -> DataFrame:
    """Return each cell in `validate_rows` output that would fail a strict reload, with the rule it violates.

    A receipt with a null `load_col` is never stored, so only its 'unreadable' violations are reported.
    """
    stack_args = ", ".join(
        f"'{name}', cells.{name}, rules.{name}" for name in spec.value_columns
    )
    would_be_stored = f"{load_col} IS NOT NULL" if spec.is_receipt else "true"
    return (
        validated_df.filter("NOT is_valid")
        .selectExpr(
            "*", f"stack({len(spec.fields)}, {stack_args}) AS (column_name, cell, rule)"
        )
        .filter(f"rule = 'unreadable' OR rule IS NOT NULL AND {would_be_stored}")
        .selectExpr(f"'{spec.tab}' AS tab", "sheet_row", "column_name", "cell", "rule")
    )


def find_orphan_rows(workbook: Workbook) -> DataFrame:
    """Return the fuel and expense rows whose trip matches no valid load, regardless of their other cells."""
    receipts_df = union_all(
        clean_blanks(workbook.sheet(spec), spec).selectExpr(
            f"'{spec.tab}' AS tab", "sheet_row", "trip"
        )
        for spec in RECEIPT_TABLES
    )
    return link_receipts(
        receipts_df, build_load_row_lookup(workbook.load_sheet), "left_anti"
    ).selectExpr("*", f"{ORPHAN_REASON_SQL} AS reason")


def find_row_violations(workbook: Workbook) -> DataFrame:
    """Run `find_cell_violations` on every tab without reloading. Only the few invalid receipts are joined to loads."""
    load_lookup_df = build_load_row_lookup(workbook.load_sheet)

    def find_receipt_violations(spec: TableSpec) -> DataFrame:
        invalid_df = validate_rows(workbook.sheet(spec), spec).filter("NOT is_valid")
        # Joining to a lookup too large to broadcast scans the rows twice, so checkpoint to avoid reparsing the tab.
        invalid_df = (
            invalid_df if is_broadcastable(load_lookup_df) else checkpoint(invalid_df)
        )
        return find_cell_violations(
            link_receipts(invalid_df, load_lookup_df, "left"), spec, "load_row"
        )

    load_violations_df = find_cell_violations(
        validate_rows(workbook.load_sheet, LOADS), LOADS
    )
    return union_all(
        [load_violations_df, *map(find_receipt_violations, RECEIPT_TABLES)]
    )


def build_ingest_audit(workbook: Workbook) -> DataFrame:
    """Count the read, blank, orphaned, invalid and loaded rows and the distinct loaded trips for each tab.

    All three tabs are unioned and grouped by trip in one aggregation, which matches receipts to their
    loads without a join.
    """
    tabs = [spec.tab for spec in TABLES]
    validated_df = union_all(
        validate_rows(workbook.sheet(spec), spec).select(
            lit(spec.tab).alias("tab"),
            "trip" if spec.is_receipt else trip_key().alias("trip"),
            "is_valid",
        )
        for spec in TABLES
    )
    trip_counts_df = validated_df.groupBy("trip").agg(
        *(expr(f"count_if(tab = '{tab}') AS filled_{tab}") for tab in tabs),
        *(expr(f"count_if(tab = '{tab}' AND is_valid) AS valid_{tab}") for tab in tabs),
    )
    stack_args = ", ".join(f"'{tab}', filled_{tab}, valid_{tab}" for tab in tabs)
    unpivoted_df = trip_counts_df.selectExpr(
        "trip",
        f"trip IS NOT NULL AND valid_{LOADS.tab} > 0 AS has_load",
        f"stack({len(tabs)}, {stack_args}) AS (tab, filled, valid)",
    ).selectExpr("*", f"has_load OR tab = '{LOADS.tab}' AS is_placed")
    row_count_dfs = [
        workbook.sheet(spec).selectExpr(f"'{spec.tab}' AS tab", "count(*) AS size")
        for spec in TABLES
    ]
    return (
        union_all([unpivoted_df, *row_count_dfs])
        .groupBy("tab")
        .agg(
            F.sum("size").alias("rows_read"),
            expr("sum(size) - coalesce(sum(filled), 0) AS rows_blank"),
            expr("sum(if(NOT is_placed, filled, 0)) AS rows_orphaned"),
            expr("sum(if(is_placed, filled - valid, 0)) AS rows_invalid"),
            expr("sum(if(is_placed, valid, 0)) AS rows_loaded"),
            expr("count_if(has_load AND valid > 0) AS distinct_trips"),
        )
    )
