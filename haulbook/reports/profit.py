"""Per-load cost and profit metrics. All profit reports are built on `compute_load_metrics`."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulbook.functions.numbers import safe_divide
from haulbook.operators.joins import union_all
from haulbook.schema import MONEY_TOTAL_TYPE, RECEIPT_TABLES, Books

# Ascending sort keys: lowest profit first, then the newest load, then the lowest id.
NEWEST_FIRST = "-unix_date(load_date)"
PROFIT_ORDER = ("net_profit", NEWEST_FIRST, "load_id")
# Overhead costs not tied to a trip are booked on a placeholder load with one mile and zero revenue.
IS_OVERHEAD_LOAD = "revenue = 0 AND total_miles = 1"


class CostMode(Enum):
    """How a load's receipts are aggregated.

    EXACT counts each receipt once. FANOUT reproduces the join fan-out of the legacy reports, which joined fuel
    stops to expenses before summing and so counted each receipt once per receipt of the other type.
    """

    EXACT = "exact"
    FANOUT = "fanout"

    @property
    def money_type(self) -> str:
        return MONEY_TOTAL_TYPE if self is CostMode.EXACT else "decimal(38,2)"


def union_receipts(books: Books) -> DataFrame:
    """Union fuel stops and expenses as `table_name`, `row_id`, `load_id`, `receipt_date` and `money`."""
    return union_all(
        books.table(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.id_column} AS row_id",
            "load_id",
            f"{spec.date_column} AS receipt_date",
            f"{spec.money_column} AS money",
        )
        for spec in RECEIPT_TABLES
    )


def aggregate_receipts(fuel_stops: DataFrame, expenses: DataFrame) -> DataFrame:
    """Aggregate receipt counts and totals per load. Supports batch and streaming DataFrames.

    Both inputs share one shuffle, and map-side partial aggregation prevents skew even when a single load
    has a third of all receipts.
    """
    fuel_df = fuel_stops.selectExpr("load_id", "total_cost", "gallons")
    receipts = fuel_df.unionByName(
        expenses.selectExpr("load_id", "amount"), allowMissingColumns=True
    )
    return receipts.groupBy("load_id").agg(
        count("total_cost").alias("fuel_rows"),
        count("amount").alias("expense_rows"),
        F.sum("total_cost").alias("fuel_cost"),
        F.sum("amount").alias("other_cost"),
        F.sum("gallons").alias("gallons"),
    )


def join_receipt_totals(books: Books) -> DataFrame:
    """Left join loads to their totals from `aggregate_receipts`, filling missing totals with 0."""
    totals_df = aggregate_receipts(books.fuel_stops, books.expenses)
    zero_fill_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in totals_df.columns
        if name != "load_id"
    ]
    return books.loads.join(totals_df, "load_id", "left").selectExpr(
        *books.loads.columns, *zero_fill_exprs
    )


def build_cost_exprs(mode: CostMode) -> tuple[str, str, str]:
    """Build SQL expressions for fuel cost, other expenses and gallons over the output of `join_receipt_totals`.

    The legacy totals equal the exact totals times a row count, so the fan-out join is never executed.
    """
    if mode is CostMode.EXACT:
        return "fuel_cost", "other_cost", "gallons"
    fuel_multiplier = "greatest(expense_rows, 1)"
    expense_multiplier = "greatest(fuel_rows, 1)"
    return (
        f"fuel_cost * {fuel_multiplier}",
        f"other_cost * {expense_multiplier}",
        f"gallons * {fuel_multiplier}",
    )


def compute_load_costs(books: Books, mode: CostMode = CostMode.EXACT) -> DataFrame:
    """Return each load with the `fuel_cost`, `other_cost` and `gallons` totals that its metrics are derived from."""
    fuel_expr, other_expr, gallons_expr = build_cost_exprs(mode)
    return join_receipt_totals(books).selectExpr(
        *books.loads.columns,
        f"{fuel_expr} AS fuel_cost",
        f"{other_expr} AS other_cost",
        f"{gallons_expr} AS gallons",
    )


def derive_load_metrics(
    costs_df: DataFrame, mode: CostMode = CostMode.EXACT
) -> DataFrame:
    """Derive the `compute_load_metrics` columns from the output of `compute_load_costs`. Preserves row order."""
    money_exprs = {
        "total_fuel_cost": "fuel_cost",
        "total_other_expenses": "other_cost",
        "total_cost": "fuel_cost + other_cost",
        "net_profit": "revenue - (fuel_cost + other_cost)",
    }
    return costs_df.select(
        *(
            name
            for name in costs_df.columns
            if name not in ("fuel_cost", "other_cost", "gallons")
        ),
        *(
            F.expr(f"cast({expr} AS {mode.money_type}) AS {name}")
            for name, expr in money_exprs.items()
        ),
        safe_divide(money_exprs["total_cost"], "total_miles").alias("cost_per_mile"),
        safe_divide("total_miles", "gallons").alias("miles_per_gallon"),
    )


def compute_load_metrics(books: Books, mode: CostMode = CostMode.EXACT) -> DataFrame:
    """Return each load with its costs, net profit, cost per mile and miles per gallon."""
    return derive_load_metrics(compute_load_costs(books, mode), mode)
