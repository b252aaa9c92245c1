"""Streaming ingestion: validation, linking and deduplication. There is no watermark, so late rows are never dropped."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, sha2, struct, to_json, unhex

from haulbook.functions.cells import parse_date_sql
from haulbook.ingest.audit import ORPHAN_REASON_SQL, invalid_reason_sql
from haulbook.ingest.linking import (
    assign_ids,
    is_loadable_sql,
    validate_and_link_rows,
    build_load_id_lookup,
)
from haulbook.ingest.rows import validate_rows, get_valid_rows
from haulbook.operators.joins import union_all
from haulbook.operators.partitioning import is_broadcastable
from haulbook.schema import EXPENSES, LOADS
from haulbook.session import run_concurrently
from haulbook.sources.scratch import stage
from haulbook.sources.store import Draft, Snapshot, TableStore
from haulbook.streaming.sinks import StreamJob, create_store_sink, materialize_batch

ACCEPTED_TABLE = "accepted_expenses"
REJECTED_TABLE = "rejected_expenses"
DISTINCT_EXPENSES = "distinct_expenses"


def expense_intake(
    expense_sheet: DataFrame, load_sheet: DataFrame, store: TableStore
) -> StreamJob:
    """Parse and validate a stream of expense rows, and link them to the static load sheet.

    Valid, linked rows are appended to `accepted_expenses`. Orphaned and invalid rows go to
    `rejected_expenses`, with the rejection reason and their raw cell values.
    """
    load_lookup = stage(
        build_load_id_lookup(assign_ids(get_valid_rows(load_sheet, LOADS), LOADS))
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch_lookup = (
            load_lookup
            if is_broadcastable(load_lookup)
            else _filter_to_batch_trip_dates(load_lookup, batch)
        )
        outputs = _split_accepted_rejected(
            materialize_batch(
                validate_and_link_rows(batch, EXPENSES, batch_lookup), draft
            )
        )
        run_concurrently(
            store.spark,
            [partial(draft.append, name, df) for name, df in outputs.items()],
        )

    schema_dfs = _split_accepted_rejected(
        validate_rows(expense_sheet, EXPENSES).withColumn(
            "load_id", lit(None).cast("bigint")
        )
    )
    store.declare({name: df.schema for name, df in schema_dfs.items()})
    return create_store_sink(expense_sheet, store, write_batch)


def intake_status(intake: Snapshot) -> DataFrame:
    """Return the status of each row processed by `expense_intake`, with the main columns of accepted rows."""
    status_df = union_all(
        [
            intake.read(ACCEPTED_TABLE).withColumn("status", lit("accepted")),
            intake.read(REJECTED_TABLE),
        ]
    )
    return status_df.select(
        "sheet_row", "status", "load_id", "expense_date", "category", "amount"
    )


def receipt_dedup(expenses: DataFrame, store: TableStore) -> StreamJob:
    """Append the first occurrence of each expense to `distinct_expenses`, dropping duplicates however late they arrive.

    The state holds one SHA-256 digest per receipt. Streaming deduplication shuffles every row by key, so
    a stateless map-side pass first removes duplicates within each Arrow batch.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
            for batch in batches
        )

    digest = unhex(sha2(to_json(struct(*EXPENSES.alike_columns)), 256))
    hashed_df = expenses.select(
        *EXPENSES.alike_columns, "expense_id", digest.alias("digest")
    )
    deduplicated_df = (
        hashed_df.mapInArrow(deduplicate_arrow_batches, hashed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        draft.append(DISTINCT_EXPENSES, batch)

    store.declare({DISTINCT_EXPENSES: deduplicated_df.schema})
    return create_store_sink(deduplicated_df, store, write_batch)


def _filter_to_batch_trip_dates(load_lookup: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the lookup to the batch's trip dates, to avoid shuffling all trips on every batch.

    The number of distinct dates is bounded by the calendar, so they are safe to broadcast.
    """
    trip_date = expr(parse_date_sql("left(trip, 10)"))
    batch_dates = batch.select(trip_date.alias("day")).distinct()
    return (
        load_lookup.withColumn("day", trip_date)
        .join(broadcast(batch_dates), "day", "left_semi")
        .drop("day")
    )


def _split_accepted_rejected(linked_df: DataFrame) -> dict[str, DataFrame]:
    return {
        ACCEPTED_TABLE: linked_df.filter(is_loadable_sql(EXPENSES)).select(
            "sheet_row", "load_id", *EXPENSES.value_columns
        ),
        REJECTED_TABLE: linked_df.filter(f"NOT {is_loadable_sql(EXPENSES)}").selectExpr(
            "sheet_row",
            "if(load_id IS NULL, 'orphan', 'invalid') AS status",
            "load_id",
            f"if(load_id IS NULL, {ORPHAN_REASON_SQL}, {invalid_reason_sql(EXPENSES)}) AS reason",
            "cells",
        ),
    }
