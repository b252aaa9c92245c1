"""Incremental updates of stored tables from a workbook that covers only recent months.

Unlike a full reload, these jobs preserve history and existing ids. Each job is idempotent, and a
failure partway through leaves the previous tables in place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulbook.ingest.audit import (
    invalid_reason_sql,
    get_invalid_rows,
    to_rejected_rows,
    get_unmatched_receipts,
)
from haulbook.ingest.changes import filter_by_sheet_dates, diff_trips, find_new_receipts
from haulbook.ingest.linking import (
    assign_ids,
    is_loadable_sql,
    link_receipts,
    validate_and_link_rows,
    build_load_id_lookup,
    build_load_row_lookup,
)
from haulbook.ingest.rows import validate_rows, get_valid_rows, drop_validation_columns
from haulbook.operators.joins import union_all
from haulbook.reports.standard import monthly_expenses
from haulbook.schema import EXPENSES, LOADS, RECEIPT_TABLES, TABLES, TableSpec, Workbook
from haulbook.session import run_concurrently
from haulbook.sources.scratch import checkpoint, scratch_scope
from haulbook.sources.store import Draft, Snapshot, TableStore

LOAD_CHANGES = "load_changes"
# Tables holding the sheet rows rejected by the latest merge.
QUARANTINE_TABLES = {spec: f"{spec.name}_held_back" for spec in TABLES}
MERGE_REPORTS = (LOAD_CHANGES, *QUARANTINE_TABLES.values())
MONTHLY_EXPENSES = "monthly_expenses_by_month"

ProgressCallback = Callable[[str], None]


@scratch_scope()
def merge_workbook(
    workbook: Workbook,
    warehouse: TableStore,
    on_written: ProgressCallback | None = None,
) -> Snapshot:
    """Upsert the loads, append new receipts against the merged loads, and publish the result as one version.

    `on_written` is called with each table's name after that table is written.
    """
    report_progress = on_written or (lambda name: None)
    with warehouse.publishing() as draft:

        def append_table(spec: TableSpec) -> None:
            _append_receipts(workbook.sheet(spec), spec, draft)
            report_progress(spec.name)

        _upsert_loads(workbook.load_sheet, draft)
        report_progress(LOADS.name)
        run_concurrently(
            warehouse.spark, [partial(append_table, spec) for spec in RECEIPT_TABLES]
        )
    return draft.pending


@scratch_scope()
def upsert_loads(load_sheet: DataFrame, warehouse: TableStore) -> Snapshot:
    """Upsert the load sheet into the stored loads by trip key.

    The last valid row for each key overwrites that key's last stored load, or is inserted with a new id. The
    `load_changes` table records the inserts and updates. Invalid rows and rows without a key are quarantined.
    """
    with warehouse.publishing() as draft:
        _upsert_loads(load_sheet, draft)
    return draft.pending


def merged_loads(warehouse: Snapshot) -> DataFrame:
    """Return the loads after `upsert_loads`, each with its `action`: 'inserted', 'updated' or 'kept'."""
    actions = warehouse.read(LOAD_CHANGES).select("load_id", "action")
    return (
        warehouse.read(LOADS.name)
        .join(actions, "load_id", "left")
        .fillna("kept", "action")
    )


@scratch_scope()
def append_receipts(
    sheet: DataFrame, spec: TableSpec, warehouse: TableStore
) -> DataFrame:
    """Append the sheet's new receipts that match a stored load, and return the appended rows.

    Existing files aren't rewritten. Invalid rows and rows without a matching load are quarantined.
    """
    with warehouse.publishing() as draft:
        return _append_receipts(sheet, spec, draft)


def write_monthly_expenses(
    expenses: DataFrame, report_store: TableStore, source: str = "stored"
) -> Snapshot:
    """Overwrite the monthly expense report's partitions for the months in `expenses`, leaving the others unchanged."""
    with report_store.publishing() as draft:
        monthly_df = monthly_expenses(expenses).withColumn("source", lit(source))
        draft.replace_partitions(MONTHLY_EXPENSES, monthly_df, col("month"))
    return draft.pending


def refresh_monthly_expenses(
    load_sheet: DataFrame, expense_sheet: DataFrame, report_store: TableStore
) -> Snapshot:
    """Fully overwrite each month of the report for which the workbook has valid expenses linked to a load."""
    linked_df = get_valid_rows(
        link_receipts(expense_sheet, build_load_row_lookup(load_sheet), "left_semi"),
        EXPENSES,
    )
    return write_monthly_expenses(linked_df, report_store, source="sheet")


def _upsert_loads(load_sheet: DataFrame, draft: Draft) -> None:
    validated_df = checkpoint(validate_rows(load_sheet, LOADS))
    stored_df = draft.base.read(LOADS.name)
    valid_df = validated_df.filter("is_valid")
    rejected_df = validated_df.filter("NOT is_valid OR dropoff_location IS NULL")
    changes_df = diff_trips(
        filter_by_sheet_dates(stored_df, valid_df, LOADS), valid_df
    ).filter("change != 'removed'")
    changes_df = checkpoint(changes_df.select("stored.load_id", "typed.*"))
    updates_df = changes_df.filter("load_id IS NOT NULL").withColumn(
        "action", lit("updated")
    )
    inserts_df = assign_ids(
        changes_df.filter("load_id IS NULL"), LOADS, after=_get_max_id(stored_df, LOADS)
    )
    draft.replace(
        LOAD_CHANGES,
        updates_df.unionByName(inserts_df.withColumn("action", lit("inserted"))),
    )

    other_dates_df = filter_by_sheet_dates(stored_df, updates_df, LOADS, "left_anti")
    unchanged_df = filter_by_sheet_dates(stored_df, updates_df, LOADS).join(
        updates_df.select("load_id"), "load_id", "left_anti"
    )
    tables = {
        LOADS.name: union_all(
            [
                other_dates_df,
                unchanged_df,
                draft.pending.read(LOAD_CHANGES).select(LOADS.columns),
            ]
        ),
        QUARANTINE_TABLES[LOADS]: to_rejected_rows(
            rejected_df,
            LOADS,
            f"if(is_valid, 'no_trip_key', {invalid_reason_sql(LOADS)})",
        ),
    }
    run_concurrently(
        stored_df.sparkSession,
        [partial(draft.replace, name, df) for name, df in tables.items()],
    )


def _append_receipts(sheet: DataFrame, spec: TableSpec, draft: Draft) -> DataFrame:
    stored_df = draft.base.read(spec.name)
    validated_df = checkpoint(
        validate_and_link_rows(
            sheet, spec, build_load_id_lookup(draft.pending.read(LOADS.name))
        )
    )
    rejected_df = get_invalid_rows(validated_df, spec).unionByName(
        get_unmatched_receipts(validated_df.filter("is_valid"), spec)
    )

    def append_new_receipts() -> DataFrame:
        new_df = find_new_receipts(
            drop_validation_columns(validated_df.filter(is_loadable_sql(spec))),
            stored_df,
            spec,
        )
        return draft.append(
            spec.name,
            assign_ids(new_df, spec, after=_get_max_id(stored_df, spec)).drop(
                "sheet_row"
            ),
        )

    return run_concurrently(
        stored_df.sparkSession,
        [
            append_new_receipts,
            partial(draft.replace, QUARANTINE_TABLES[spec], rejected_df),
        ],
    )[0]


def _get_max_id(stored_df: DataFrame, spec: TableSpec) -> int:
    return stored_df.selectExpr(f"coalesce(max({spec.id_column}), 0)").first()[0]
