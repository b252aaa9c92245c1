"""Entry points that run the models on the tables in a data directory.

Predictive models train on the rows before a cutoff date and score the rest. Predictions are returned
alongside the actual values, so each result doubles as a backtest.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulbook.functions.labels import LANE_COLUMNS, normalize_text
from haulbook.models import budget, fuel_anomalies, segments
from haulbook.models.categories import fit_category_model
from haulbook.models.pricing import fit_per_mile_model
from haulbook.models.risk import fit_loss_risk_model
from haulbook.reports.profit import compute_load_metrics
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS
from haulbook.sources.tables import read_books, read_table, read_tables

TRAINING_CUTOFF = datetime.date(2025, 7, 1)
BUDGET_START = datetime.date(2025, 10, 1)
OFFER_COLUMNS = (
    "load_id",
    "load_date",
    *LANE_COLUMNS,
    "total_miles",
    "is_drop_and_hook",
)


def trip_cost_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual cost of each load on or after `cutoff`."""
    loads = compute_load_metrics(read_books(spark, data_dir)).select(
        *OFFER_COLUMNS, "total_cost"
    )
    train_df, test_df = _split_by_date(loads, "load_date", cutoff)
    scored = fit_per_mile_model(train_df, "total_cost").predict(
        test_df, "predicted_cost"
    )
    return scored.selectExpr("load_id", "total_cost AS actual_cost", "predicted_cost")


def rate_quote_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the market-rate quote and actual revenue of each load on or after `cutoff`."""
    train_df, test_df = _split_by_date(
        read_table(spark, data_dir, LOADS).select(*OFFER_COLUMNS, "revenue"),
        "load_date",
        cutoff,
    )
    scored = fit_per_mile_model(train_df, "revenue").predict(test_df, "quoted_revenue")
    return scored.select("load_id", "revenue", "quoted_revenue")


def loss_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the loss probability and actual outcome of each load on or after `cutoff`."""
    train_df, test_df = _split_by_date(
        compute_load_metrics(read_books(spark, data_dir)), "load_date", cutoff
    )
    scored = fit_loss_risk_model(train_df).predict(test_df, "loss_probability")
    return scored.selectExpr("load_id", "net_profit < 0 AS is_loss", "loss_probability")


def expense_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual category of each expense on or after `cutoff`."""
    train_df, test_df = _split_by_date(
        read_table(spark, data_dir, EXPENSES), "expense_date", cutoff
    )
    scored = fit_category_model(train_df).predict(test_df, "predicted_label")
    return scored.select(
        "expense_id", normalize_text("category").alias("label"), "predicted_label"
    )


def monthly_spend_forecast(
    spark: SparkSession, data_dir: str, first_month: datetime.date = BUDGET_START
) -> DataFrame:
    """Return forecast and actual monthly spend per category for one quarter."""
    return budget.forecast_spend(read_table(spark, data_dir, EXPENSES), first_month)


def lane_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recurring lanes into six segments."""
    return segments.cluster_lanes(compute_load_metrics(read_books(spark, data_dir)))


def fuel_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each fuel purchase, with a reason for those that are flagged."""
    return fuel_anomalies.score_fuel_anomalies(
        *read_tables(spark, data_dir, LOADS, FUEL_STOPS)
    )


def _split_by_date(
    df: DataFrame, date_col: str, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    return df.filter(col(date_col) < cutoff), df.filter(col(date_col) >= cutoff)
