"""Insights: the best and worst trips, a cost breakdown of the worst loss, and spend on watched categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from haulbook.functions.numbers import sum_money
from haulbook.reports.profit import NEWEST_FIRST, PROFIT_ORDER
from haulbook.reports.standard import PROFITABILITY_COLUMNS

WATCHED_CATEGORIES = ("Food", "Maintenance")

# Message templates by topic, in report order.
INSIGHT_TEMPLATES = {
    "best_trip": "The best trip went to %s on %s; its net profit was $%s.",
    "worst_trip": "The worst trip went to %s on %s; its net profit was $%s.",
    "loss": "That trip lost money: it paid $%s and cost $%s, made up of $%s for fuel and $%s of other expenses.",
    "food": "Food has cost $%s so far.",
    "maintenance": "Maintenance has cost $%s so far.",
}


def least_profitable(metrics_df: DataFrame, count: int) -> DataFrame:
    """Return the first `count` loads in `PROFIT_ORDER`. Runs as a per-partition top-N rather than a full sort."""
    return metrics_df.orderBy(*map(expr, PROFIT_ORDER)).limit(count)


def bottom_trips(metrics_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the least profitable trips, ranked worst first."""
    position = row_number().over(Window.orderBy(*map(expr, PROFIT_ORDER)))
    return least_profitable(metrics_df, count).select(
        position.alias("position"), "load_id", "net_profit"
    )


def diagnose_worst_loss(metrics_df: DataFrame) -> DataFrame:
    """Return the revenue and cost breakdown of the least profitable trip, if it made a loss."""
    worst_trip_df = least_profitable(metrics_df.filter("net_profit < 0"), 1)
    return worst_trip_df.select(
        "load_id",
        "dropoff_location",
        "revenue",
        "total_fuel_cost",
        "total_other_expenses",
        "total_cost",
    )


def find_profit_extremes(metrics_df: DataFrame) -> DataFrame:
    """Return the most and least profitable trips. Both break ties by latest load date, then lowest id."""
    return _select_extreme_trips(
        metrics_df, ["load_id", "dropoff_location", "load_date", "net_profit"]
    )


def category_spend(
    expenses: DataFrame, categories: Sequence[str] = WATCHED_CATEGORIES
) -> DataFrame:
    """Return total spend for each of `categories` (exact match), or 0 for a category with no expenses."""
    categories_df = expenses.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(categories))).alias("category")
    )
    spend_df = expenses.filter(col("category").isin(*categories)).select(
        "category", "amount"
    )
    combined_df = spend_df.unionByName(categories_df, allowMissingColumns=True)
    return combined_df.groupBy("category").agg(sum_money("amount").alias("total_spent"))


def build_insights(metrics_df: DataFrame, expenses: DataFrame) -> DataFrame:
    """Build the insight messages. The loss and maintenance messages are omitted if there is no loss or spend."""
    trip_args = (
        "coalesce(dropoff_location, 'an unnamed place')",
        "load_date",
        "net_profit",
    )
    loss_args = ("revenue", "total_cost", "total_fuel_cost", "total_other_expenses")
    trip_insights_df = _explode_insights(
        _select_extreme_trips(metrics_df, PROFITABILITY_COLUMNS),
        _build_insight_expr(
            "best_trip", "kind = 'most_profitable'", "net_profit", trip_args
        ),
        _build_insight_expr(
            "worst_trip", "kind = 'least_profitable'", "net_profit", trip_args
        ),
        _build_insight_expr(
            "loss",
            "kind = 'least_profitable' AND net_profit < 0",
            "total_cost",
            loss_args,
        ),
    )
    spend_insights_df = _explode_insights(
        category_spend(expenses).withColumn("load_id", lit(None).cast("bigint")),
        _build_insight_expr(
            "food", "category = 'Food'", "total_spent", ["total_spent"]
        ),
        _build_insight_expr(
            "maintenance",
            "category = 'Maintenance' AND total_spent > 0",
            "total_spent",
            ["total_spent"],
        ),
    )
    return trip_insights_df.unionByName(spend_insights_df)


def _select_extreme_trips(metrics_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    trip_struct = f"struct({', '.join(columns)})"
    extremes_df = metrics_df.selectExpr(
        f"min_by({trip_struct}, struct(-net_profit, {NEWEST_FIRST}, load_id)) AS best",
        f"min_by({trip_struct}, struct(net_profit, {NEWEST_FIRST}, load_id)) AS worst",
    )
    unpivot_expr = (
        "stack(2, 'most_profitable', best, 'least_profitable', worst) AS (kind, trip)"
    )
    return (
        extremes_df.filter("best IS NOT NULL")
        .selectExpr(unpivot_expr)
        .select("kind", "trip.*")
    )


def _build_insight_expr(
    topic: str, condition: str, amount_column: str, template_args: Sequence[str]
) -> str:
    args_sql = ", ".join(f"string({arg})" for arg in template_args)
    return f"""struct(
        {condition} AS applies,
        {list(INSIGHT_TEMPLATES).index(topic) + 1} AS position,
        '{topic}' AS topic,
        load_id,
        {amount_column} AS amount,
        format_string('{INSIGHT_TEMPLATES[topic]}', {args_sql}) AS message
    )"""


def _explode_insights(df: DataFrame, *insight_exprs: str) -> DataFrame:
    return (
        df.selectExpr(f"inline(array({', '.join(insight_exprs)}))")
        .filter("applies")
        .drop("applies")
    )
