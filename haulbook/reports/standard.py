"""The four standard reports. Results are unsorted; the report job sorts them on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from haulbook.functions.labels import LANE_COLUMNS, format_month
from haulbook.functions.numbers import safe_divide
from haulbook.operators.joins import lookup_join

PROFITABILITY_COLUMNS = (
    "load_id",
    "load_date",
    "pickup_location",
    "dropoff_location",
    "revenue",
    "total_miles",
    "total_fuel_cost",
    "total_other_expenses",
    "total_cost",
    "net_profit",
    "cost_per_mile",
    "miles_per_gallon",
)

DETAIL_COLUMNS = (
    "expense_id",
    "load_id",
    "load_date",
    "dropoff_location",
    "expense_date",
    "category",
    "amount",
    "description AS item_description",
    "notes AS reason_for_expense",
)


def load_profitability(load_metrics: DataFrame) -> DataFrame:
    """Select the per-load profitability columns from the output of `compute_load_metrics`."""
    return load_metrics.selectExpr(*PROFITABILITY_COLUMNS)


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Sum non-fuel expenses by purchase month and category."""
    grouped = expenses.groupBy(format_month("expense_date").alias("month"), "category")
    return grouped.agg(F.sum("amount").alias("total_spent"))


def route_performance(load_metrics: DataFrame) -> DataFrame:
    """Average the per-mile metrics by lane, unweighted by distance. Average mpg excludes trips without fuel."""
    return load_metrics.groupBy(LANE_COLUMNS).agg(
        count("*").alias("number_of_trips"),
        avg(safe_divide("net_profit", "total_miles")).alias("avg_profit_per_mile"),
        avg(safe_divide("revenue", "total_miles")).alias("avg_revenue_per_mile"),
        avg("cost_per_mile").alias("avg_cost_per_mile"),
        avg("miles_per_gallon").alias("avg_mpg"),
    )


def expense_details(loads: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each expense with its description and reason, joined to its load's date and destination."""
    load_lookup = loads.select("load_id", "load_date", "dropoff_location")
    return lookup_join(expenses, load_lookup, ["load_id"]).selectExpr(*DETAIL_COLUMNS)
