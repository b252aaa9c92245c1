"""Cost analytics: expense mix, unplanned costs, overhead allocation, wait time and fuel overpayment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, trunc, when

from haulbook.functions.labels import format_month
from haulbook.functions.numbers import sum_money, safe_divide, divide_half_even
from haulbook.operators.joins import lookup_join, union_all
from haulbook.operators.medians import exact_medians
from haulbook.operators.numbering import rank_rows
from haulbook.reports.profit import (
    IS_OVERHEAD_LOAD,
    PROFIT_ORDER,
    union_receipts,
    compute_load_metrics,
)
from haulbook.schema import MONEY_TOTAL_TYPE, Books
from haulbook.session import run_concurrently
from haulbook.sources.scratch import checkpoint, stage

UNPLANNED_CATEGORIES = ("Maintenance", "Fine")
LOADS_PER_BLOCK = 2**16
WAIT_TIME_BUCKET_SQL = "CASE WHEN wait < 2 THEN 'under_2h' WHEN wait < 4 THEN '2h_to_4h' ELSE '4h_plus' END"


def profit_decile_expense_mix(
    load_metrics: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Break down spend by expense category for each profit decile, where decile 1 is the least profitable."""
    sort_cols = [expr(key) for key in PROFIT_ORDER]
    deciles = (
        rank_rows(
            load_metrics.select("load_id", "load_date", "net_profit"),
            sort_cols,
            "place",
            total="loads",
        )
        .withColumn("decile", expr("int(1 + 10 * (place - 1) div loads)"))
        .withColumn(
            "decile_loads",
            expr("(decile * loads + 9) div 10 - ((decile - 1) * loads + 9) div 10"),
        )
    )
    mix = checkpoint(
        expenses.groupBy("load_id", "category")
        .agg(F.sum("amount").alias("spent"))
        .join(deciles, "load_id")
        .groupBy("decile", "category", "decile_loads")
        .agg(
            count("*").alias("loads_with_category"),
            sum_money("spent").alias("total_spent"),
        )
    )
    decile_totals = broadcast(
        mix.groupBy("decile").agg(F.sum("total_spent").alias("decile_spent"))
    )
    return mix.join(decile_totals, "decile").select(
        *mix.columns, safe_divide("total_spent", "decile_spent").alias("share")
    )


def compute_unplanned_cost_losses(
    load_metrics: DataFrame,
    expenses: DataFrame,
    unplanned_categories: Sequence[str] = UNPLANNED_CATEGORIES,
) -> DataFrame:
    """Return each loss-making trip with its largest expense and whether `unplanned_categories` caused the loss.

    Few trips lose money, so they are filtered first and only their expenses are aggregated.
    """
    losses = stage(
        load_metrics.filter("net_profit < 0").select("load_id", "net_profit")
    )
    receipts = expenses.select("load_id", "expense_id", "category", "amount")
    expense_summary = (
        lookup_join(receipts, losses.select("load_id"), ["load_id"])
        .groupBy("load_id")
        .agg(
            F.sum(
                when(col("category").isin(*unplanned_categories), col("amount"))
            ).alias("unplanned"),
            expr(
                "min(struct(-amount AS size_rank, expense_id, category, amount)) AS top"
            ),
        )
    )
    return losses.join(expense_summary, "load_id", "left").selectExpr(
        "load_id",
        "net_profit",
        f"cast(coalesce(unplanned, 0) AS {MONEY_TOTAL_TYPE}) AS unplanned_cost",
        "net_profit + coalesce(unplanned, 0) >= 0 AS sunk_by_unplanned",
        "top.expense_id AS top_expense_id",
        "top.category AS top_category",
        "top.amount AS top_amount",
    )


def profit_after_overhead(books: Books) -> DataFrame:
    """Compute each real load's profit after allocating overhead, which the profit report keeps on a placeholder load.

    Overhead is assigned to its receipt's month or, if that month has no loads, to the nearest month that does
    (the earlier on a tie), then prorated across the month's loads by miles. Cumulative totals are rounded
    instead of individual shares, so the shares reconcile to the cent. The cumulative sums are partitioned by
    blocks of load IDs so that no task has to hold a whole month.
    """
    receipts = union_receipts(books).select(
        "load_id", trunc("receipt_date", "month").alias("month"), "money"
    )
    overhead = lookup_join(
        receipts,
        stage(books.loads.filter(IS_OVERHEAD_LOAD).select("load_id")),
        ["load_id"],
    )
    block_keys = {
        "month": trunc("load_date", "month"),
        "block": expr(f"load_id div {LOADS_PER_BLOCK}"),
    }
    is_haul = f"NOT ({IS_OVERHEAD_LOAD})"
    blocks = (
        books.loads.filter(is_haul)
        .withColumns(block_keys)
        .groupBy(*block_keys)
        .agg(F.sum("total_miles").alias("miles"))
    )
    blocks = stage(
        blocks.selectExpr(
            "*", "sum(miles) OVER (PARTITION BY month ORDER BY block) - miles AS before"
        )
    )
    blocks = lookup_join(
        blocks, stage(_compute_monthly_overhead(overhead, blocks)), ["month"]
    )

    hauls = compute_load_metrics(books).filter(is_haul).withColumns(block_keys)
    hauls = hauls.selectExpr(
        "*",
        "sum(total_miles) OVER (PARTITION BY month, block ORDER BY load_id) AS so_far",
    )
    cumulative_share, prev_cumulative_share = (
        divide_half_even(f"overhead * (before + {miles_sql})", "month_miles", places=2)
        for miles_sql in ("so_far", "so_far - total_miles")
    )
    share = (
        (cumulative_share - prev_cumulative_share)
        .cast(MONEY_TOTAL_TYPE)
        .alias("overhead_share")
    )
    return (
        hauls.join(blocks, list(block_keys))
        .select("load_id", format_month("month").alias("month"), "net_profit", share)
        .withColumn(
            "profit_after_overhead",
            expr(f"cast(net_profit - overhead_share AS {MONEY_TOTAL_TYPE})"),
        )
    )


def compute_wait_time_profit(load_metrics: DataFrame) -> DataFrame:
    """Aggregate expenses and profit by drop-and-hook flag and wait time bucket. Nulls default to false and 0 hours."""
    group_cols = ["is_drop_and_hook", "wait_band"]
    loads = load_metrics.select(
        expr("coalesce(is_drop_and_hook, false) AS is_drop_and_hook"),
        expr("coalesce(wait_time_hours, 0) AS wait"),
        "total_other_expenses",
        safe_divide("net_profit", "total_miles").alias("per_mile"),
    )
    loads = checkpoint(loads).withColumn("wait_band", expr(WAIT_TIME_BUCKET_SQL))
    bucket_stats = loads.groupBy(group_cols).agg(
        count("*").alias("load_count"),
        sum_money("wait").alias("wait_hours"),
        safe_divide("sum(total_other_expenses)", "count(*)").alias(
            "avg_other_expenses"
        ),
        avg("per_mile").alias("avg_profit_per_mile"),
    )
    return bucket_stats.join(
        exact_medians(loads, group_cols, "per_mile", "median_profit_per_mile"),
        group_cols,
    )


def fuel_overpayment(fuel_stops: DataFrame) -> DataFrame:
    """Compare each purchase's price per gallon with that month's station and fleet-wide medians."""
    stops = fuel_stops.select(
        "fuel_id",
        format_month("stop_date").alias("month"),
        "location",
        safe_divide("total_cost", "gallons").alias("price"),
    )
    stops_with_location = stops.filter("location IS NOT NULL")
    station_task = partial(
        exact_medians,
        stops_with_location,
        ["month", "location"],
        "price",
        "station_median",
    )
    fleet_task = partial(exact_medians, stops, ["month"], "price", "fleet_median")
    station_medians, fleet_medians = run_concurrently(
        fuel_stops.sparkSession, [station_task, fleet_task]
    )
    joined = lookup_join(
        lookup_join(stops, station_medians, ["month", "location"], "left"),
        fleet_medians,
        ["month"],
    )
    return joined.select(
        "fuel_id",
        "month",
        col("price").alias("price_per_gallon"),
        "station_median",
        "fleet_median",
        safe_divide("price", "station_median").alias("station_ratio"),
        safe_divide("price", "fleet_median").alias("fleet_ratio"),
    )


def _compute_monthly_overhead(overhead: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return `month_miles` and the allocated `overhead` for each `month` with loads.

    The unpartitioned windows process only one row per month.
    """
    monthly = union_all(
        [overhead.select("month", "money"), blocks.select("month", "miles")]
    ).groupBy("month")
    month_with_loads = "if(miles IS NULL, NULL, month)"
    monthly = monthly.agg(
        F.sum("money").alias("money"), F.sum("miles").alias("miles")
    ).selectExpr(
        "*",
        f"max({month_with_loads}) OVER (ORDER BY month) AS earlier",
        f"min({month_with_loads}) OVER (ORDER BY month DESC) AS later",
    )
    nearest_month = "if(months_between(later, month) < months_between(month, earlier), later, coalesce(earlier, later))"
    by_nearest_month = monthly.groupBy(expr(nearest_month).alias("month"))
    return by_nearest_month.agg(
        sum_money("money").alias("overhead"), F.sum("miles").alias("month_miles")
    )
