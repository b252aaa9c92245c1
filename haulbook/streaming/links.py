"""Link a stream of fuel receipts to a stream of loads.

A receipt may arrive before its load, and must be relinked when a later load has the same trip key. A
stream-stream join can't retract a match, and per-key state would put all receipts of a hot key in one
task. The output tables therefore serve as the state, partitioned by trip month.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from haulbook.functions.labels import trip_key
from haulbook.ingest.linking import link_receipts
from haulbook.ingest.rows import get_valid_rows
from haulbook.operators.joins import union_all
from haulbook.schema import FUEL_STOPS, LOADS
from haulbook.session import run_concurrently
from haulbook.sources.store import Draft, Snapshot, TableStore
from haulbook.streaming.sinks import (
    StreamJob,
    create_store_sink,
    materialize_batch,
    get_affected_partitions,
)

FUEL_LINKS = "fuel_links"
TRIP_LOADS = "trip_loads"
TRIP_MONTH = r"if(trip RLIKE r'^\d{4}-(0[1-9]|1[0-2])', left(trip, 7), 'undated')"


def trip_linking(
    load_sheet: DataFrame, fuel_sheet: DataFrame, store: TableStore
) -> StreamJob:
    """Maintain the `fuel_links` table: each valid fuel row with `load_row`, the latest load with the same trip key."""
    loads = get_valid_rows(load_sheet, LOADS).filter("dropoff_location IS NOT NULL")
    trip_keys = loads.select(
        trip_key().alias("trip"), col("sheet_row").alias("load_row")
    )
    receipts = get_valid_rows(fuel_sheet, FUEL_STOPS).select(
        "sheet_row", "trip", "total_cost"
    )
    combined_stream = union_all([receipts, trip_keys])
    store.declare({TRIP_LOADS: trip_keys.schema, FUEL_LINKS: combined_stream.schema})
    return create_store_sink(combined_stream, store, _link_batch)


def _link_batch(batch: DataFrame, draft: Draft) -> None:
    """Append new receipts to their month partitions, rewriting only those in which a stored receipt is relinked.

    The catch-all trip gets receipts in every batch, so this avoids repeatedly rewriting its long history.
    """
    batch = materialize_batch(batch, draft)
    month = expr(TRIP_MONTH)
    new_keys = batch.filter("load_row IS NOT NULL").select("trip", "load_row")
    new_receipts = batch.filter("load_row IS NULL")
    key_months = get_affected_partitions(new_keys, month)
    receipt_months = get_affected_partitions(new_receipts, month)
    relink_months = _find_months_to_relink(
        draft.base, _get_latest_load_per_trip(new_keys), key_months
    )

    def get_latest_loads(months: list[str]) -> DataFrame:
        return _get_latest_load_per_trip(
            new_keys.unionByName(draft.base.read(TRIP_LOADS, months))
        )

    receipts = new_receipts.unionByName(
        draft.base.read(FUEL_LINKS, relink_months)
    ).drop("load_row")
    links = link_receipts(
        receipts, get_latest_loads(sorted({*receipt_months, *relink_months})), "left"
    )
    writes = [
        partial(
            draft.replace_partitions, TRIP_LOADS, get_latest_loads(key_months), month
        ),
        partial(
            draft.replace_partitions,
            FUEL_LINKS,
            links,
            month,
            keeping=set(receipt_months) - set(relink_months),
        ),
    ]
    run_concurrently(batch.sparkSession, writes)


def _find_months_to_relink(
    snapshot: Snapshot, new_trip_loads: DataFrame, months: list[str]
) -> list[str]:
    if not snapshot.paths(FUEL_LINKS, months):
        return []
    candidates = link_receipts(
        snapshot.read(FUEL_LINKS, months),
        new_trip_loads.withColumnRenamed("load_row", "new_row"),
    )
    return get_affected_partitions(
        candidates.filter("load_row IS NULL OR new_row > load_row"), expr(TRIP_MONTH)
    )


def _get_latest_load_per_trip(trip_keys: DataFrame) -> DataFrame:
    return trip_keys.groupBy("trip").agg(F.max("load_row").alias("load_row"))
