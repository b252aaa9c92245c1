"""Monthly spend forecasts per expense category, for budgeting."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, month, year

from haulbook.functions.labels import format_month
from haulbook.functions.numbers import as_sql, sum_money
from haulbook.sources.scratch import stage

# Weight of a month relative to the same month one year later.
YEARLY_DECAY = 0.7
# Receipt count in a calendar month at which category and fleet-wide seasonality are weighted equally.
PRIOR_RECEIPTS = 100


def forecast_spend(
    expenses: DataFrame, first_month: datetime.date, months: int = 3
) -> DataFrame:
    """Return forecast and actual spend over the next `months` for each category seen before `first_month`.

    All months since the first receipt are used, with exponentially decaying weights. The forecast blends two
    estimates: the category's spend in that calendar month, and its monthly average scaled by the fleet-wide
    seasonal index. The first gains weight with the number of receipts supporting it. Historical spend is
    trend-adjusted at half the growth rate of the receipt count, which is less volatile than the amounts.
    """
    start_date = f"DATE '{first_month.replace(day=1).isoformat()}'"
    month_offset = (
        (year("expense_date") - first_month.year) * 12
        + month("expense_date")
        - first_month.month
    )
    by_month = expenses.groupBy("category", month_offset.alias("offset"))
    monthly_spend = stage(
        by_month.agg(F.sum("amount").alias("spent"), count("*").alias("receipts"))
    )

    # Safe to collect: one row per month of history.
    receipt_counts = dict(
        monthly_spend.filter("offset < 0").groupBy("offset").sum("receipts").collect()
    )
    weights = {
        offset: YEARLY_DECAY ** (-offset / 12)
        for offset in range(min(receipt_counts, default=-1), 0)
    }
    season_weights = [
        sum(weight for offset, weight in weights.items() if offset % 12 == season)
        for season in range(12)
    ]
    growth = _estimate_damped_growth(receipt_counts, weights)

    # Combine decay and growth in one power so that a mistyped year can't produce 0 * infinity.
    factor = f"pow({as_sql(YEARLY_DECAY * growth)}, -offset / 12) * pow({as_sql(growth)}, ahead / 12)"
    spend_by_horizon = monthly_spend.selectExpr(
        "*", f"explode(sequence(0, {months - 1:d})) AS ahead"
    ).selectExpr(
        "*",
        f"if(offset < 0, double(spent) * {factor}, 0) AS weighted",
        "offset < 0 AND pmod(ahead - offset, 12) = 0 AS in_season",
    )
    season_weight_sql = f"array({', '.join(map(as_sql, season_weights))})[ahead % 12]"
    estimates = spend_by_horizon.groupBy("category", "ahead").agg(
        expr("min(offset) < 0 AS is_known"),
        sum_money("spent", where="offset = ahead").alias("actual_spent"),
        expr(f"sum(weighted) / {as_sql(sum(weights.values()))} AS average"),
        expr(
            f"try_divide(sum(if(in_season, weighted, 0)), {season_weight_sql}) AS seasonal"
        ),
        expr("sum(if(in_season, receipts, 0)) AS evidence"),
    )
    # Safe to broadcast: one row per forecast month.
    seasonal_index = estimates.groupBy("ahead").agg(
        expr("coalesce(try_divide(sum(seasonal), sum(average)), 1) AS season")
    )
    forecast_sql = f"(evidence * coalesce(seasonal, 0) + {PRIOR_RECEIPTS} * average * season) / (evidence + {PRIOR_RECEIPTS})"
    known_categories = estimates.filter("is_known").join(
        broadcast(seasonal_index), "ahead"
    )
    return known_categories.select(
        "category",
        format_month(f"add_months({start_date}, ahead)").alias("month"),
        "actual_spent",
        expr(forecast_sql).alias("forecast_spent"),
    )


def _estimate_damped_growth(
    receipt_counts: dict[int, int], weights: dict[int, float]
) -> float:
    """Estimate annual growth from all year-over-year month pairs, capped so it never outweighs the decay."""
    current_count, prior_year_count = (
        PRIOR_RECEIPTS
        + sum(
            weights[offset] * receipt_counts.get(offset - lag, 0)
            for offset in weights
            if offset - 12 in weights
        )
        for lag in (0, 12)
    )
    return min(max(current_count / prior_year_count, 0.5), 2.0) ** 0.5
