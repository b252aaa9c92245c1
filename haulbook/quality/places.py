"""Resolve manually entered location names to a canonical spelling, so variants do not split a lane."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)

from haulbook.functions.labels import LANE_COLUMNS
from haulbook.operators.joins import lookup_join
from haulbook.operators.spelling import explode_edit_patterns
from haulbook.sources.scratch import stage, stage_measuring

# Lowercase accented Latin letters and their ASCII equivalents.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED_LETTERS = "aaaaaaceeeeiiiinooooouuuuyy"


def resolve_places(
    loads: DataFrame, dominance: int = 8, min_length: int = 6
) -> DataFrame:
    """Map each pickup or dropoff spelling to its `canonical_name`, the most frequent spelling of that location.

    `match` describes the difference: 'canonical' (identical), 'format' (case, accents, whitespace or
    punctuation) or 'typo'. A name is a typo of another that is one edit away and at least `dominance`
    times as frequent; `dominance` must be greater than 1. Similar names are not merged if both are common
    or if their region codes or digits differ. Names shorter than `min_length` are never treated as typos,
    because a single edit to a short name often produces another valid name.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two names could each be a typo of the other"
        )
    spellings_df = stage(
        loads.select(explode(array(*LANE_COLUMNS)).alias("location"))
        .filter("location IS NOT NULL")
        .groupBy("location")
        .agg(count("*").alias("mentions"))
        .withColumn("name", _normalize_location())
    )
    names_df = spellings_df.groupBy("name").agg(
        expr("min_by(location, struct(-mentions, location)) AS spelling"),
        F.sum("mentions").alias("mentions"),
    )
    corrections_df = _resolve_correction_chains(
        _find_spelling_corrections(names_df, dominance, min_length)
    )

    match = "CASE WHEN location = place.spelling THEN 'canonical' WHEN name = place.name THEN 'format' ELSE 'typo' END"
    return spellings_df.join(corrections_df, "name").selectExpr(
        "location", "place.spelling AS canonical_name", f"{match} AS match", "mentions"
    )


def with_resolved_places(loads: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Replace the pickup and dropoff locations with their canonical names from `resolve_places`."""
    lookup_df = stage(resolved_df.select("location", "canonical_name"))
    for column in LANE_COLUMNS:
        loads = lookup_join(
            loads, lookup_df.withColumnRenamed("location", column), [column], "left"
        )
        loads = loads.withColumn(column, col("canonical_name")).drop("canonical_name")
    return loads


def _normalize_location() -> Column:
    """Normalize `location` to lowercase words without accents. Values with no letters or digits are unchanged."""
    unaccented = translate(
        lower("location"), ACCENTED_LETTERS + "'’", UNACCENTED_LETTERS
    )
    unaccented = regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")
    normalized = trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return coalesce(nullif(normalized, lit("")), col("location"))


def _find_spelling_corrections(
    names_df: DataFrame, dominance: int, min_length: int
) -> DataFrame:
    """Map each `name` to a `place`: the most frequent dominant name one edit away, or itself if there is none."""
    names_df = names_df.selectExpr(
        "name",
        "struct(mentions, name, spelling) AS place",
        r"concat(regexp_extract(name, r' \S\S$', 0), regexp_replace(name, r'\D', '')) AS fixed_part",
    )
    patterns_df = explode_edit_patterns(
        names_df.filter(length("name") >= min_length), "name"
    )
    most_frequent_df = patterns_df.groupBy("pattern", "fixed_part").agg(
        F.max("place").alias("rival"), count("*").alias("names")
    )
    typos_df = patterns_df.join(
        most_frequent_df.filter("names > 1"), ["pattern", "fixed_part"]
    )
    typos_df = typos_df.filter(
        f"rival.mentions >= {dominance} * place.mentions"
    ).selectExpr("name", "rival AS place")
    return (
        names_df.select("name", "place")
        .unionByName(typos_df)
        .groupBy("name")
        .agg(F.max("place").alias("place"))
    )


def _resolve_correction_chains(corrections_df: DataFrame) -> DataFrame:
    """Resolve transitive corrections to the canonical name by pointer jumping. Each iteration halves the chains."""
    corrections_df = stage(corrections_df)
    while True:
        next_hop_df = corrections_df.filter("name != place.name").selectExpr(
            "name AS target", "place AS further"
        )
        next_df = lookup_join(
            corrections_df.selectExpr("*", "place.name AS target"),
            next_hop_df,
            ["target"],
            "left",
        )
        next_df = next_df.selectExpr(
            "name", "coalesce(further, place) AS place", "further IS NOT NULL AS moved"
        )
        corrections_df, observed_metrics = stage_measuring(
            next_df, moved=count_if("moved")
        )
        if not observed_metrics["moved"]:
            return corrections_df.drop("moved")
