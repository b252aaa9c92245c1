"""Monthly summaries: the profit and loss statement, the dashboard cube and the legacy cost overcount audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from haulbook.functions.labels import format_month
from haulbook.functions.numbers import sum_money, safe_divide
from haulbook.operators.joins import union_all
from haulbook.reports.profit import CostMode, build_cost_exprs, join_receipt_totals
from haulbook.schema import MONEY_TOTAL_TYPE, Books

CUBE_DIMENSIONS = ("month", "dropoff_location", "is_drop_and_hook")


def build_monthly_profit_statement(books: Books) -> DataFrame:
    """Compute monthly profit and loss, assigning each load and receipt to the month of its own date.

    Includes year-to-date profit and the profit for the same month of the prior year.
    """
    entries = union_all(
        [
            books.loads.selectExpr("load_date AS day", "total_miles", "revenue"),
            books.fuel_stops.selectExpr("stop_date AS day", "total_cost"),
            books.expenses.selectExpr("expense_date AS day", "amount"),
        ]
    )
    monthly = entries.groupBy(trunc("day", "month").alias("start")).agg(
        count("revenue").alias("load_count"),
        expr("coalesce(sum(total_miles), 0) AS total_miles"),
        sum_money("revenue").alias("revenue"),
        sum_money("total_cost").alias("fuel_cost"),
        sum_money("amount").alias("other_expenses"),
    )
    profit_sql = "revenue - fuel_cost - other_expenses"
    prior_year_window = "PARTITION BY month(start) ORDER BY year(start) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return monthly.select(
        format_month("start").alias("month"),
        *monthly.columns[1:],
        expr(f"cast({profit_sql} AS {MONEY_TOTAL_TYPE}) AS net_profit"),
        expr(
            f"cast(sum({profit_sql}) OVER (PARTITION BY year(start) ORDER BY start) AS {MONEY_TOTAL_TYPE}) AS ytd_profit"
        ),
        expr(
            f"cast(sum({profit_sql}) OVER ({prior_year_window}) AS {MONEY_TOTAL_TYPE}) AS prior_year_profit"
        ),
    )


def dashboard_cube(load_metrics: DataFrame) -> DataFrame:
    """Build a cube of profit metrics over month, destination and drop-and-hook.

    `rolled_up` is the grouping ID bitmask (4, 2 and 1 respectively for rolled-up dimensions), which
    distinguishes subtotals from nulls in the data. Loads are pre-aggregated to the finest grain, so only
    the aggregated rows are expanded into the eight grouping sets.
    """
    cells = (
        load_metrics.withColumn("month", format_month("load_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("loads"),
            expr("count_if(net_profit < 0) AS losses"),
            F.sum("total_miles").alias("miles"),
            F.sum("revenue").alias("pay"),
            F.sum("net_profit").alias("profit"),
        )
    )
    totals = cells.cube(*CUBE_DIMENSIONS).agg(
        F.sum("loads").alias("load_count"),
        F.sum("losses").alias("loss_count"),
        F.sum("miles").alias("total_miles"),
        sum_money("pay").alias("revenue"),
        sum_money("profit").alias("net_profit"),
        safe_divide("sum(profit)", "sum(miles)").alias("profit_per_mile"),
        expr("int(grouping_id()) AS rolled_up"),
    )
    return totals.select("rolled_up", *totals.columns[:-1])


def audit_cost_overcount(books: Books) -> DataFrame:
    """Compare actual and legacy (join fan-out) costs by load month, and count loads wrongly reported as losses."""
    true_cost, legacy_cost = (
        " + ".join(build_cost_exprs(mode)[:2])
        for mode in (CostMode.EXACT, CostMode.FANOUT)
    )
    costs = join_receipt_totals(books).selectExpr(
        "load_date", "revenue", f"{true_cost} AS cost", f"{legacy_cost} AS legacy"
    )
    return costs.groupBy(format_month("load_date").alias("month")).agg(
        count("*").alias("load_count"),
        expr("count_if(legacy != cost) AS loads_affected"),
        sum_money("cost").alias("true_cost"),
        expr(f"cast(sum(legacy) AS {CostMode.FANOUT.money_type}) AS legacy_cost"),
        expr("count_if(revenue >= cost AND revenue < legacy) AS false_losses"),
    )
