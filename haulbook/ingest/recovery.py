"""Fuzzy-match mistyped trips to loads so that orphaned receipts can be recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from haulbook.functions.cells import parse_date_sql
from haulbook.functions.labels import normalize_text, trip_key
from haulbook.ingest.rows import get_valid_rows
from haulbook.operators.joins import union_all
from haulbook.operators.spelling import explode_edit_patterns
from haulbook.schema import LOADS, MAX_PLACE_LENGTH, RECEIPT_TABLES, Workbook
from haulbook.sources.scratch import stage

TRIP_DATE_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\d to "
PLACE_START_POS = len("yyyy-MM-dd to ") + 1
# Lowercasing at most doubles a valid dropoff's length, so longer strings cannot be within edit distance 1 of one.
MAX_NORMALIZED_LENGTH = 2 * MAX_PLACE_LENGTH + 1


def suggest_orphan_trip_matches(workbook: Workbook, max_day_gap: int = 2) -> DataFrame:
    """Return each trip string that matches no load, along with its most likely trip key.

    Candidates must be dated within `max_day_gap` days and have a dropoff within edit distance 1, ignoring
    case and surrounding spaces. They are ranked by fewest edits, then nearest date, then latest sheet row.

    Loads are deduplicated to the best candidate per blocking key and date before the join, so many
    same-day loads with similar dropoffs cannot cause join fan-out.
    """
    trips_df = stage(_get_distinct_trip_texts(workbook))
    loads_df = trips_df.filter("load_row IS NOT NULL")
    orphans_df = trips_df.filter("load_row IS NULL")
    blocking_keys_df = stage(_build_blocking_keys(trips_df))

    candidates_df = (
        loads_df.join(blocking_keys_df, "place")
        .groupBy("pattern", col("day").alias("load_date"))
        .agg(
            F.max("load_row").alias("load_row"),
            max_by("trip", "load_row").alias("suggested_key"),
        )
    )
    orphan_keys_df = (
        orphans_df.filter("day IS NOT NULL")
        .join(blocking_keys_df, "place")
        .selectExpr(
            "trip",
            "pattern",
            "edits",
            "day",
            f"explode(sequence(-{max_day_gap}, {max_day_gap})) AS shift",
        )
        .selectExpr(
            "trip",
            "pattern",
            "edits",
            "date_add(day, shift) AS load_date",
            "abs(shift) AS day_gap",
        )
    )
    best_matches_df = (
        orphan_keys_df.join(candidates_df, ["pattern", "load_date"])
        .groupBy("trip")
        .agg(
            expr(
                "min_by(struct(suggested_key, edits, day_gap), struct(edits, day_gap, ~load_row)) AS choice"
            )
        )
    )
    return orphans_df.join(best_matches_df, "trip", "left").select(
        "trip", "receipt_count", "choice.*"
    )


def _get_distinct_trip_texts(workbook: Workbook) -> DataFrame:
    """Return each distinct load or receipt trip with its receipt count, load row (if any), date and normalized place."""
    loads_df = get_valid_rows(workbook.load_sheet, LOADS)
    trip_keys_df = loads_df.select(
        trip_key().alias("trip"), col("sheet_row").alias("load_row")
    )
    receipt_dfs = [
        workbook.sheet(spec).filter("trip != ''").select("trip")
        for spec in RECEIPT_TABLES
    ]
    trips_df = (
        union_all([trip_keys_df, *receipt_dfs])
        .groupBy("trip")
        .agg(
            expr("count_if(load_row IS NULL) AS receipt_count"),
            F.max("load_row").alias("load_row"),
        )
    )

    has_date_prefix = (
        f"load_row IS NOT NULL OR text RLIKE r'{TRIP_DATE_PREFIX_PATTERN}'"
    )
    place_expr = f"substr(text, {PLACE_START_POS})"
    return trips_df.withColumn("text", normalize_text("trip")).selectExpr(
        *trips_df.columns,
        f"if({has_date_prefix}, {parse_date_sql('left(text, 10)')}, NULL) AS day",
        f"if(load_row IS NULL, {place_expr}, ltrim({place_expr})) AS place",
    )


def _build_blocking_keys(trips_df: DataFrame) -> DataFrame:
    """Build each place's blocking keys: an exact-match key and the edit patterns it shares with another spelling.

    Patterns that cannot match are pruned on distinct places, before the join to the much larger set of trips.
    """
    places_df = trips_df.filter(
        f"day IS NOT NULL AND length(place) <= {MAX_NORMALIZED_LENGTH}"
    ).groupBy("place")
    places_df = places_df.agg(
        expr("any(load_row IS NOT NULL) AS has_load"),
        expr("any(load_row IS NULL) AS has_orphan"),
    )
    edit_patterns_df = explode_edit_patterns(places_df, "place")
    pattern_flags_df = edit_patterns_df.groupBy("pattern").agg(
        expr("count(*) > 1 AND any(has_load) AND any(has_orphan) AS is_useful")
    )
    edit_patterns_df = edit_patterns_df.join(
        pattern_flags_df.filter("is_useful"), "pattern"
    ).selectExpr("place", "pattern", "1 AS edits")
    return edit_patterns_df.unionByName(
        places_df.selectExpr("place", "concat('=', place) AS pattern", "0 AS edits")
    )
