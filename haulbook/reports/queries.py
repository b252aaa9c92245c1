"""Entry points that run the reports on the tables in a data directory."""

from __future__ import annotations

import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.labels import LANE_COLUMNS
from haulbook.reports import charts, comparison, insights, standard
from haulbook.reports.profit import CostMode, compute_load_metrics
from haulbook.reports.sql_files import run_sql
from haulbook.schema import EXPENSES, LOADS
from haulbook.sources.scratch import stage
from haulbook.sources.tables import read_books, read_table, read_tables

DRILLDOWN_DESTINATION = "Bravanwick, BQ"
DRILLDOWN_DAY = datetime.date(2025, 7, 26)


def load_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load profitability, counting each receipt once."""
    return standard.load_profitability(
        compute_load_metrics(read_books(spark, data_dir))
    )


def load_profitability_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load profitability using the legacy fan-out logic, which overcounts receipts."""
    return standard.load_profitability(
        compute_load_metrics(read_books(spark, data_dir), CostMode.FANOUT)
    )


def monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-fuel spend by month and category."""
    return standard.monthly_expenses(read_table(spark, data_dir, EXPENSES))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's mean profit, revenue and cost per mile, and its fuel economy."""
    return standard.route_performance(load_profitability(spark, data_dir))


def route_performance_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route performance using the legacy fan-out logic, which overcounts costs and gallons."""
    return standard.route_performance(load_profitability_fanout(spark, data_dir))


def expense_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense joined to its load."""
    return standard.expense_details(*read_tables(spark, data_dir, LOADS, EXPENSES))


def trip_profit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean net profit by trip label."""
    return charts.trip_profit_series(load_profitability(spark, data_dir))


def expense_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of non-fuel spend."""
    return charts.expense_share(read_table(spark, data_dir, EXPENSES))


def destination_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean profit per mile by destination."""
    return charts.destination_profit(route_performance(spark, data_dir))


def trip_drilldown(
    spark: SparkSession,
    data_dir: str,
    destination: str = DRILLDOWN_DESTINATION,
    day: datetime.date = DRILLDOWN_DAY,
) -> DataFrame:
    """Return one trip's expenses by category."""
    return charts.trip_drilldown(
        *read_tables(spark, data_dir, LOADS, EXPENSES), destination, day
    )


def bottom_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least profitable trips."""
    return insights.bottom_trips(load_profitability(spark, data_dir))


def key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with the lowest, most typical and highest profit."""
    return _build_trip_comparison(spark, data_dir).key_trips()


def lane_key_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key trips for each lane."""
    return comparison.select_key_trips(
        load_profitability(spark, data_dir), by=LANE_COLUMNS
    )


def key_trip_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense line items of the key trips."""
    return _build_trip_comparison(spark, data_dir).expenses()


def key_trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense row count for each key trip."""
    return _build_trip_comparison(spark, data_dir).coverage()


def profit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least profitable trips."""
    return insights.find_profit_extremes(load_profitability(spark, data_dir))


def loss_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and costs of the least profitable trip, if it made a loss."""
    return insights.diagnose_worst_loss(load_profitability(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend on food and on maintenance."""
    return insights.category_spend(read_table(spark, data_dir, EXPENSES))


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight messages."""
    books = read_books(spark, data_dir)
    return insights.build_insights(compute_load_metrics(books), books.expenses)


def insight_report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight messages using the legacy fan-out logic, which overcounts costs."""
    books = read_books(spark, data_dir)
    return insights.build_insights(
        compute_load_metrics(books, CostMode.FANOUT), books.expenses
    )


def sql_report(
    spark: SparkSession, data_dir: str, category: str = "Maintenance"
) -> DataFrame:
    """Run `destination_spend.sql` to return revenue, fuel cost and one category's spend per destination."""
    sql_file = resources.files(__package__) / "destination_spend.sql"
    return run_sql(
        read_books(spark, data_dir),
        sql_file.read_text("utf-8"),
        {"category": category},
        sql_file.name,
    )


def _build_trip_comparison(
    spark: SparkSession, data_dir: str
) -> comparison.TripComparison:
    books = read_books(spark, data_dir)
    return comparison.TripComparison(
        stage(standard.load_profitability(compute_load_metrics(books))), books.expenses
    )
