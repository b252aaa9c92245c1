"""Lane analytics: profit consistency, tolls, rate trends and backhaul matching.

Window functions run over daily or monthly aggregates per lane or place, never over individual loads,
so partition size is bounded by the date range regardless of lane volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, stddev_samp

from haulbook.functions.labels import LANE_COLUMNS
from haulbook.functions.numbers import sum_money, safe_divide
from haulbook.operators.joins import lookup_join, null_safe_join
from haulbook.operators.medians import exact_medians
from haulbook.sources.scratch import checkpoint

PARTITION_BY_LANE = f"PARTITION BY {', '.join(LANE_COLUMNS)}"


def compute_lane_consistency(load_metrics: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute profit-per-mile statistics and the longest profitable streak for lanes with at least `min_trips`."""
    trips = checkpoint(
        load_metrics.select(
            *LANE_COLUMNS,
            "net_profit",
            expr("year(load_date) * 12 + month(load_date) AS month_no"),
            safe_divide("net_profit", "total_miles").alias("per_mile"),
        )
    )
    lane_stats = trips.groupBy(LANE_COLUMNS).agg(
        count("*").alias("number_of_trips"),
        expr("count_if(net_profit < 0) AS loss_trips"),
        stddev_samp("per_mile").alias("stddev_profit_per_mile"),
    )
    lanes = lane_stats.filter(col("number_of_trips") >= min_trips)
    lanes = null_safe_join(
        lanes,
        exact_medians(trips, LANE_COLUMNS, "per_mile", "median_profit_per_mile"),
        LANE_COLUMNS,
    )
    return null_safe_join(lanes, _compute_profit_streaks(trips), LANE_COLUMNS).select(
        *LANE_COLUMNS,
        "number_of_trips",
        "loss_trips",
        "median_profit_per_mile",
        "stddev_profit_per_mile",
        "months_run",
        "months_profitable",
        "longest_streak",
    )


def toll_heavy_lanes(
    loads: DataFrame, expenses: DataFrame, category: str = "Toll"
) -> DataFrame:
    """Compute toll cost per mile and as a share of revenue for each lane with tolls."""
    tolls = (
        expenses.filter(col("category") == category)
        .groupBy("load_id")
        .agg(F.sum("amount").alias("tolls"))
    )
    by_lane = loads.join(tolls, "load_id", "left").groupBy(LANE_COLUMNS)
    return by_lane.agg(
        count("*").alias("number_of_trips"),
        count("tolls").alias("tolled_trips"),
        sum_money("tolls").alias("toll_total"),
        safe_divide("sum(tolls)", "sum(total_miles)").alias("toll_per_mile"),
        safe_divide("sum(tolls)", "greatest(sum(revenue), 0)").alias("toll_share"),
    ).filter("tolled_trips > 0")


def compute_lane_rate_trend(loads: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compare each load's revenue per mile with its lane's rate over the preceding `lookback_days`."""
    lane_day_keys = [*LANE_COLUMNS, "load_date"]
    daily = loads.groupBy(lane_day_keys).agg(
        count("*").alias("trips"),
        F.sum("revenue").alias("pay"),
        F.sum("total_miles").alias("miles"),
    )

    def build_trailing_sum_sql(column: str) -> str:
        # Subtract two running totals: they update incrementally, whereas a sliding frame is recomputed for every row.
        sql_prefix = f"sum({column}) OVER ({PARTITION_BY_LANE} ORDER BY unix_date(load_date) RANGE BETWEEN UNBOUNDED PRECEDING AND"
        return f"coalesce({sql_prefix} 1 PRECEDING), 0) - coalesce({sql_prefix} {lookback_days + 1:d} PRECEDING), 0)"

    history = daily.select(
        *lane_day_keys,
        expr(build_trailing_sum_sql("trips")).alias("prior_trips"),
        safe_divide(
            build_trailing_sum_sql("pay"), build_trailing_sum_sql("miles")
        ).alias("prior_revenue_per_mile"),
    )
    rates = loads.select(
        *lane_day_keys,
        "load_id",
        safe_divide("revenue", "total_miles").alias("revenue_per_mile"),
    )
    joined = lookup_join(rates, history, lane_day_keys).drop(*lane_day_keys)
    return joined.withColumn(
        "rate_ratio",
        safe_divide("revenue_per_mile", "greatest(prior_revenue_per_mile, 0)"),
    )


def find_backhaul_matches(loads: DataFrame, lookahead_days: int = 7) -> DataFrame:
    """For each load, count the loads leaving its dropoff in the next `lookahead_days` and return the earliest.

    Same-day ties are broken by highest revenue, then lowest ID. Departures are pre-aggregated to one
    row per place and day to avoid a pairwise self-join of loads.
    """
    departure_sql = (
        "struct(load_date, -revenue AS pay_rank, load_id, revenue, dropoff_location)"
    )
    visits = loads.selectExpr(
        "load_date",
        f"stack(2, pickup_location, {departure_sql}, dropoff_location, NULL) AS (place, departure)",
    )
    daily = visits.filter("place IS NOT NULL").groupBy("place", "load_date")
    daily = daily.agg(
        count("departure").alias("departures"), F.min("departure").alias("departure")
    )

    lookahead_window = f"OVER (PARTITION BY place ORDER BY unix_date(load_date) RANGE BETWEEN 1 FOLLOWING AND {lookahead_days:d} FOLLOWING)"
    candidates = daily.selectExpr(
        "place AS dropoff_location",
        "load_date",
        f"sum(departures) {lookahead_window} AS options",
        f"min(departure) {lookahead_window} AS next",
    ).filter("options > 0")

    deliveries = loads.select("load_id", "load_date", *LANE_COLUMNS)
    return lookup_join(
        deliveries, candidates, ["dropoff_location", "load_date"], "left"
    ).selectExpr(
        "load_id",
        "coalesce(options, 0) AS option_count",
        "next.load_id AS next_load_id",
        "datediff(next.load_date, load_date) AS gap_days",
        "next.revenue AS next_revenue",
        "if(options IS NULL, NULL, (next.dropoff_location = pickup_location) IS TRUE) AS returns_to_origin",
    )


def _compute_profit_streaks(trips: DataFrame) -> DataFrame:
    """Count each lane's active months, profitable months and longest streak of consecutive profitable months.

    Uses gaps and islands: the month number minus the running count of profitable months is constant within a streak.
    """
    monthly = trips.groupBy(*LANE_COLUMNS, "month_no").agg(
        expr("int(sum(net_profit) > 0) AS profitable")
    )
    streak_id = expr(
        f"month_no - sum(profitable) OVER ({PARTITION_BY_LANE} ORDER BY month_no)"
    )
    streaks = monthly.withColumn("streak", streak_id).groupBy(*LANE_COLUMNS, "streak")
    streaks = streaks.agg(
        count("*").alias("months"), F.sum("profitable").alias("profitable")
    )
    return streaks.groupBy(LANE_COLUMNS).agg(
        expr("int(sum(months)) AS months_run"),
        expr("int(sum(profitable)) AS months_profitable"),
        expr("int(max(profitable)) AS longest_streak"),
    )
