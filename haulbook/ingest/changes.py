"""Change detection between a workbook and the warehouse: changed trips and new receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, struct

from haulbook.functions.labels import trip_key
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import number_rows
from haulbook.schema import LOADS, TableSpec
from haulbook.sources.scratch import stage

EDITABLE_COLUMNS = [
    name
    for name in LOADS.value_columns
    if name not in ("load_date", "dropoff_location")
]


def diff_trips(stored_loads_df: DataFrame, sheet_loads_df: DataFrame) -> DataFrame:
    """Return the latest stored load (`stored`) and latest valid sheet row (`typed`) for each trip key that differs.

    `change` is 'added', 'removed' or 'changed', and `changed_columns` lists the columns that differ.
    """
    joined_df = _get_latest_per_trip(stored_loads_df, "load_id", "stored").join(
        _get_latest_per_trip(sheet_loads_df, "sheet_row", "typed"), "trip_key", "full"
    )
    changed_column_exprs = ", ".join(
        f"if(stored.{name} <=> typed.{name}, NULL, '{name}')"
        for name in EDITABLE_COLUMNS
    )
    is_unchanged = " AND ".join(
        f"stored.{name} <=> typed.{name}" for name in LOADS.value_columns
    )
    return joined_df.filter(f"NOT ({is_unchanged})").selectExpr(
        "*",
        "CASE WHEN stored IS NULL THEN 'added' WHEN typed IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"if(stored IS NULL OR typed IS NULL, array(), split(concat_ws(',', {changed_column_exprs}), ',')) AS changed_columns",
    )


def reload_diff(stored_loads_df: DataFrame, sheet_loads_df: DataFrame) -> DataFrame:
    """Preview the trips that reloading the valid load rows in `sheet_loads_df` would add, remove or change."""
    diff_df = diff_trips(stored_loads_df, sheet_loads_df)
    return diff_df.select(
        "trip_key", "change", "stored.load_id", "typed.sheet_row", "changed_columns"
    )


def find_new_receipts(
    linked_df: DataFrame, stored_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the sheet rows in `linked_df` that are not yet in `stored_df`.

    Identical rows can be separate receipts, such as two meals at the same price, so they are counted
    rather than deduplicated. If the table has k copies, the sheet's first k are treated as already
    stored and the rest as new.
    """
    purchase_key = struct(*spec.alike_columns).alias("purchase")
    stored_counts_df = (
        filter_by_sheet_dates(stored_df, linked_df, spec)
        .groupBy(purchase_key)
        .agg(count("*").alias("stored_copies"))
    )
    joined_df = stage(
        lookup_join(
            linked_df.select("*", purchase_key), stored_counts_df, ["purchase"], "left"
        ).drop("purchase")
    )

    matched_df = joined_df.filter("stored_copies IS NOT NULL").select("*", purchase_key)
    extra_copies_df = number_rows(
        matched_df, "sheet_row", "copy_no", by=["purchase"]
    ).filter("copy_no > stored_copies")
    return (
        joined_df.filter("stored_copies IS NULL")
        .select(linked_df.columns)
        .unionByName(extra_copies_df.select(linked_df.columns))
    )


def filter_by_sheet_dates(
    stored_df: DataFrame, sheet_df: DataFrame, spec: TableSpec, how: str = "left_semi"
) -> DataFrame:
    """Return the stored rows whose date appears in `sheet_df`, or the remaining rows if `how` is 'left_anti'.

    A sheet only covers recent months, so this avoids shuffling years of history. Four-digit years
    bound the number of distinct dates, making them safe to broadcast.
    """
    dates_df = sheet_df.select(spec.date_column).distinct()
    return stored_df.join(broadcast(dates_df), spec.date_column, how).select(
        stored_df.columns
    )


def _get_latest_per_trip(loads_df: DataFrame, order_col: str, alias: str) -> DataFrame:
    grouped = loads_df.filter("dropoff_location IS NOT NULL").groupBy(
        trip_key().alias("trip_key")
    )
    return grouped.agg(
        expr(
            f"max_by(struct({order_col}, {', '.join(LOADS.value_columns)}), {order_col}) AS {alias}"
        )
    )
