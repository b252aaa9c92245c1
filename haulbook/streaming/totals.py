"""Streaming aggregations that update reports as receipts arrive.

Receipts can arrive months late and must still be counted, so there is no watermark. The state holds one
row of aggregates per report row, and each batch writes only the rows it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from haulbook.functions.labels import format_month
from haulbook.functions.numbers import safe_divide
from haulbook.reports.profit import aggregate_receipts
from haulbook.schema import MONEY_TOTAL_TYPE
from haulbook.sources.store import Draft, Snapshot, TableStore
from haulbook.streaming.sinks import (
    StreamJob,
    create_store_sink,
    materialize_batch,
    upsert,
)

MONTHLY_EXPENSES = "monthly_expenses"
FUEL_PRICE_WINDOWS = "fuel_price_windows"
LOAD_PROFIT = "load_profit"
PROFIT_CHANGES = "load_profit_changes"

# Compact the change log into the base table once it reaches half that table's size, to bound write amplification.
FOLD_SHARE = 0.5
MIN_FOLD_BYTES = 2**20
ID_RANGES = 32


def monthly_expenses(expenses: DataFrame, store: TableStore) -> StreamJob:
    """Maintain the `monthly_expenses` table: receipt count and total spend per month and category."""
    totals = expenses.groupBy(
        format_month("expense_date").alias("month"), "category"
    ).agg(count("*").alias("receipt_count"), F.sum("amount").alias("total_spent"))

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        upsert(
            draft,
            MONTHLY_EXPENSES,
            materialize_batch(updates_df, draft),
            ["month", "category"],
            col("month"),
        )

    store.declare({MONTHLY_EXPENSES: totals.schema})
    return create_store_sink(totals, store, write_batch, "update")


def fuel_price_windows(
    fuel_stops: DataFrame, store: TableStore, weeks: int = 4
) -> StreamJob:
    """Maintain the `fuel_price_windows` table: each station's price over sliding windows of `weeks` weeks.

    A window starts every Monday. Windows use date arithmetic because Spark's time windows would shift with the time zone.
    """
    exploded_df = fuel_stops.selectExpr(
        "*", f"explode(sequence(0, {weeks - 1:d})) AS weeks_back"
    )
    window_start = expr(
        "date_sub(stop_date, weekday(stop_date) + 7 * weeks_back) AS window_start"
    )
    totals = exploded_df.groupBy(window_start, "location").agg(
        count("*").alias("stop_count"),
        expr("cast(sum(gallons) AS decimal(20,3)) AS gallons"),
        F.sum("total_cost").alias("total_cost"),
    )
    prices = totals.withColumn("price_per_gallon", safe_divide("total_cost", "gallons"))

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        keys = ["window_start", "location"]
        upsert(
            draft,
            FUEL_PRICE_WINDOWS,
            materialize_batch(updates_df, draft),
            keys,
            format_month("window_start"),
        )

    store.declare({FUEL_PRICE_WINDOWS: prices.schema})
    return create_store_sink(prices, store, write_batch, "update")


def load_profit(
    loads: DataFrame, fuel_stops: DataFrame, expenses: DataFrame, store: TableStore
) -> StreamJob:
    """Maintain running costs and a loss flag for each of the static `loads`. Read them with `current_load_profit`.

    Each batch appends only the changed loads to `load_profit_changes`, which is periodically compacted into
    `load_profit`. An ID range filter skips files of `loads` that cannot contain the batch's IDs.
    """
    initial_profit = _compute_running_profit(
        loads.selectExpr(
            "*",
            "0L AS fuel_rows",
            "0L AS expense_rows",
            "0 AS fuel_cost",
            "0 AS other_cost",
        )
    )
    if LOAD_PROFIT not in store.snapshot().tables:
        with store.publishing() as draft:
            draft.replace(LOAD_PROFIT, initial_profit)

    def write_batch(updates_df: DataFrame, draft: Draft) -> None:
        updates_df = materialize_batch(updates_df, draft)
        draft.append(
            PROFIT_CHANGES,
            _compute_running_profit(
                loads.filter(_build_id_range_filter(updates_df)).join(
                    updates_df, "load_id"
                )
            ),
        )
        table_bytes = {
            name: sum(map(store.files.size, draft.pending.paths(name)))
            for name in (LOAD_PROFIT, PROFIT_CHANGES)
        }
        if table_bytes[PROFIT_CHANGES] >= max(
            FOLD_SHARE * table_bytes[LOAD_PROFIT], MIN_FOLD_BYTES
        ):
            draft.replace(LOAD_PROFIT, current_load_profit(draft.pending))
            draft.drop(PROFIT_CHANGES)

    return create_store_sink(
        aggregate_receipts(fuel_stops, expenses).drop("gallons"),
        store,
        write_batch,
        "update",
    )


def current_load_profit(tables: Snapshot) -> DataFrame:
    """Return the latest profit record for each load.

    Receipts are append-only, so the latest record is the one with the highest `receipt_count`.
    """
    base_df = tables.read(LOAD_PROFIT)
    if PROFIT_CHANGES not in tables.tables:
        return base_df
    changes_df = tables.read(PROFIT_CHANGES)
    latest_df = (
        changes_df.groupBy("load_id")
        .agg(max_by(struct("*"), "receipt_count").alias("row"))
        .select("row.*")
    )
    return (
        base_df.join(changes_df.select("load_id"), "load_id", "left_anti")
        .select(latest_df.columns)
        .unionByName(latest_df)
    )


def _build_id_range_filter(updates_df: DataFrame) -> str:
    """Build a SQL predicate of at most `ID_RANGES` ranges that cover all updated load IDs.

    A single range would extend to the catch-all load's ID and prune poorly.
    """
    min_id, max_id = updates_df.selectExpr(
        "coalesce(min(load_id), 0)", "coalesce(max(load_id), 0)"
    ).first()
    bucket = expr(f"load_id div {(max_id - min_id) // (ID_RANGES - 1) + 1}")
    ranges = (
        updates_df.groupBy(bucket).agg(F.min("load_id"), F.max("load_id")).collect()
    )
    return (
        " OR ".join(
            f"load_id >= {lower} AND load_id <= {upper}" for _, lower, upper in ranges
        )
        or "false"
    )


def _compute_running_profit(loads: DataFrame) -> DataFrame:
    fuel_cost = "coalesce(fuel_cost, 0)"
    other_cost = "coalesce(other_cost, 0)"
    return loads.selectExpr(
        "load_id",
        "fuel_rows + expense_rows AS receipt_count",
        f"cast({fuel_cost} AS {MONEY_TOTAL_TYPE}) AS total_fuel_cost",
        f"cast({other_cost} AS {MONEY_TOTAL_TYPE}) AS total_other_expenses",
        f"cast(revenue - {fuel_cost} - {other_cost} AS {MONEY_TOTAL_TYPE}) AS net_profit",
        f"revenue < {fuel_cost} + {other_cost} AS is_loss",
    )
