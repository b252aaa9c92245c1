"""Graph analytics on the lane network: connected components, shortest paths, best tours and place rate effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from haulbook.functions.numbers import as_sql, safe_divide, divide_half_even
from haulbook.operators.effects import fit_two_way_effects
from haulbook.operators.graphs import (
    find_max_gain_walks,
    connected_components,
    shortest_paths,
)
from haulbook.operators.joins import lookup_join, union_all
from haulbook.schema import MONEY_TOTAL_TYPE
from haulbook.sources.scratch import stage, stage_measuring

NON_NULL_EDGE_FILTER = "source IS NOT NULL AND target IS NOT NULL"


def find_lane_components(loads: DataFrame) -> DataFrame:
    """Assign each place to its connected component (`network`), labeled by the member that sorts first."""
    lanes = stage(_to_edges(loads).groupBy("source", "target").count())
    components = connected_components(
        lanes.filter(NON_NULL_EDGE_FILTER).select("source", "target")
    )

    # Count each load at only one endpoint; if both are present, they belong to the same component.
    places = (
        lanes.selectExpr(
            "stack(2, source, count, target, if(source IS NULL, count, 0)) AS (node, loads)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("loads").alias("loads"))
        .join(components, "node", "left")
        .selectExpr("node AS place", "loads", "coalesce(component, node) AS component")
    )
    component_stats = places.groupBy("component").agg(
        F.min("place").alias("network"),
        count("*").alias("place_count"),
        F.sum("loads").alias("load_count"),
    )
    return lookup_join(places, stage(component_stats), ["component"]).drop(
        "loads", "component"
    )


def compute_shortest_haul_miles(loads: DataFrame) -> DataFrame:
    """Compute shortest paths in loaded miles from the busiest pickup to every place reachable over existing lanes."""
    lanes = stage(
        _to_edges(loads)
        .filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.min("total_miles").alias("length"), count("*").alias("loads"))
    )
    pickup_counts = lanes.groupBy("source").agg(F.sum("loads").alias("loads"))
    origin = pickup_counts.selectExpr(
        "min_by(source, struct(-loads, source)) AS node"
    ).filter("node IS NOT NULL")

    paths = shortest_paths(lanes.filter(NON_NULL_EDGE_FILTER), origin)
    paths = paths.withColumn("origin", paths.filter("hops = 0").select("node").scalar())
    return paths.selectExpr(
        "node AS place", "origin", "length AS miles", "int(hops) AS legs"
    )


def find_best_lane_tours(
    load_metrics: DataFrame, max_legs: int = 5, min_trips: int = 3
) -> DataFrame:
    """Find the most profitable tour and its first stop for each start place and length from 1 to `max_legs`.

    Only lanes with at least `min_trips` loads are used, each weighted by its mean net profit rounded to the cent.
    """
    avg_profit = divide_half_even("profit", "trips", places=2).cast(MONEY_TOTAL_TYPE)
    lanes = stage(
        _to_edges(load_metrics)
        .filter(NON_NULL_EDGE_FILTER)
        .groupBy("source", "target")
        .agg(F.sum("net_profit").alias("profit"), count("*").alias("trips"))
        .filter(col("trips") >= min_trips)
        .select("source", "target", avg_profit.alias("gain"))
    )
    tours = find_max_gain_walks(lanes, max_legs)
    return tours.selectExpr(
        "source AS start_place",
        "hops AS legs",
        "gain AS best_profit",
        "target AS next_place",
    )


def fit_place_rate_effects(
    loads: DataFrame, penalty: float = 10, tolerance: float = 5e-4
) -> DataFrame:
    """Fit additive origin and destination effects on mean revenue per mile, each controlling for the other.

    `penalty` shrinks each effect towards 0, equivalent to adding that many loads at the mean rate, so places
    with few loads don't get extreme estimates.
    """
    lanes = (
        _to_edges(loads)
        .filter(NON_NULL_EDGE_FILTER)
        .groupBy("source", "target")
        .agg(
            count("*").alias("n"),
            F.sum(safe_divide("revenue", "total_miles")).alias("rates"),
        )
    )
    lanes, metrics = stage_measuring(
        lanes, mean=expr("coalesce(sum(rates) / sum(n), 0)")
    )
    mean_sql = as_sql(metrics["mean"])

    cells = lanes.selectExpr(
        "source AS row_level",
        "target AS column_level",
        "n",
        f"rates - n * {mean_sql} AS total",
    )
    effects_by_side = zip(
        ("pickup", "dropoff"), fit_two_way_effects(cells, penalty, tolerance)
    )
    return union_all(
        effects.toDF("place", "load_count", "effect").selectExpr(
            f"'{side}' AS side",
            "place",
            "load_count",
            f"{mean_sql} AS mean_rate",
            "effect",
        )
        for side, effects in effects_by_side
    )


def _to_edges(loads: DataFrame) -> DataFrame:
    return loads.withColumnsRenamed(
        {"pickup_location": "source", "dropoff_location": "target"}
    )
