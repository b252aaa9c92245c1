"""Assign surrogate ids and join receipts to their loads by trip key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from haulbook.functions.labels import trip_key
from haulbook.ingest.rows import validate_rows, get_valid_rows
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import number_rows
from haulbook.schema import LOADS, TableSpec


def assign_ids(df: DataFrame, spec: TableSpec, after: int = 0) -> DataFrame:
    """Assign consecutive ids in `sheet_row` order. `df` is evaluated twice."""
    numbered_df = number_rows(df, "sheet_row", spec.id_column, after=after)
    return numbered_df.selectExpr(spec.id_column, "sheet_row", *spec.columns[1:])


def build_trip_key_map(loads_df: DataFrame, id_column: str = "load_id") -> DataFrame:
    """Map each trip key to its last load, which its receipts link to, and count the loads sharing the key."""
    grouped = loads_df.filter("dropoff_location IS NOT NULL").groupBy(
        trip_key().alias("trip_key")
    )
    return grouped.agg(
        F.max(id_column).alias(id_column), count("*").alias("load_count")
    )


def build_load_id_lookup(loads_df: DataFrame) -> DataFrame:
    """Build the lookup from a receipt's `trip` to its `load_id`."""
    return build_trip_key_map(loads_df).selectExpr("trip_key AS trip", "load_id")


def build_load_row_lookup(load_sheet_df: DataFrame) -> DataFrame:
    """Build the lookup from a receipt's `trip` to its load's sheet row (`load_row`), without requiring ids."""
    trip_keys_df = build_trip_key_map(get_valid_rows(load_sheet_df, LOADS), "sheet_row")
    return trip_keys_df.selectExpr("trip_key AS trip", "sheet_row AS load_row")


def link_receipts(
    receipts_df: DataFrame, load_lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join receipts to `build_load_id_lookup` or `build_load_row_lookup` on exact `trip`. Blank trips never match.

    Call this before parsing the sheet, so that skewed key detection reads one column and parses nothing.
    """
    return lookup_join(receipts_df, load_lookup_df, ["trip"], how)


def is_loadable_sql(spec: TableSpec) -> str:
    """Return a SQL predicate for whether a `validate_and_link_rows` row can be written to the table."""
    return "(is_valid AND load_id IS NOT NULL)" if spec.is_receipt else "is_valid"


def validate_and_link_rows(
    sheet_df: DataFrame, spec: TableSpec, load_lookup_df: DataFrame | None = None
) -> DataFrame:
    """Run `validate_rows` and add each receipt's `load_id` from `load_lookup_df`, so rows can be stored or rejected.

    Jobs materialize the result for reuse, so `cells` and `rules` are kept only for rejected rows.
    """
    validated_df = validate_rows(
        (
            link_receipts(sheet_df, load_lookup_df, "left")
            if spec.is_receipt
            else sheet_df
        ),
        spec,
    )
    return validated_df.withColumns(
        {
            name: expr(f"if({is_loadable_sql(spec)}, NULL, {name})")
            for name in ("cells", "rules")
        }
    )
