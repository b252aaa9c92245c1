"""Entry points that run the fleet analyses on the tables stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import costs, lanes, network, notes, sketches, statements
from haulbook.reports.profit import compute_load_metrics
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS
from haulbook.sources.tables import read_books, read_table, read_tables


def monthly_profit_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly profit and loss statement with year-to-date and prior-year profit."""
    return statements.build_monthly_profit_statement(read_books(spark, data_dir))


def cost_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy reports' costs with actual costs by month."""
    return statements.audit_cost_overcount(read_books(spark, data_dir))


def lane_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the profit consistency of each recurring lane."""
    return lanes.compute_lane_consistency(
        compute_load_metrics(read_books(spark, data_dir))
    )


def toll_heavy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tolls as a share of each lane's revenue."""
    return lanes.toll_heavy_lanes(*read_tables(spark, data_dir, LOADS, EXPENSES))


def lane_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's revenue per mile with its lane's trailing 90-day rate."""
    return lanes.compute_lane_rate_trend(read_table(spark, data_dir, LOADS))


def backhaul_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next load leaving each delivery's dropoff location within a week."""
    return lanes.find_backhaul_matches(read_table(spark, data_dir, LOADS))


def profit_decile_expense_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down expenses by category for each profit decile."""
    books = read_books(spark, data_dir)
    return costs.profit_decile_expense_mix(compute_load_metrics(books), books.expenses)


def unplanned_cost_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loss-making trips and flag the losses caused by maintenance and fines."""
    books = read_books(spark, data_dir)
    return costs.compute_unplanned_cost_losses(
        compute_load_metrics(books), books.expenses
    )


def profit_after_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's profit after allocating monthly overhead by miles."""
    return costs.profit_after_overhead(read_books(spark, data_dir))


def wait_time_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expenses and profit by dock wait time."""
    return costs.compute_wait_time_profit(
        compute_load_metrics(read_books(spark, data_dir))
    )


def fuel_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuel purchase with that month's median prices."""
    return costs.fuel_overpayment(read_table(spark, data_dir, FUEL_STOPS))


def lane_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the lane network."""
    return network.find_lane_components(read_table(spark, data_dir, LOADS))


def shortest_haul_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum loaded miles from the busiest pickup to every reachable place."""
    return network.compute_shortest_haul_miles(read_table(spark, data_dir, LOADS))


def best_lane_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable tours of up to five recurring lanes."""
    return network.find_best_lane_tours(
        compute_load_metrics(read_books(spark, data_dir))
    )


def place_rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each origin and destination on revenue per mile."""
    return network.fit_place_rate_effects(read_table(spark, data_dir, LOADS))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip profit quantiles per month and overall."""
    return sketches.estimate_profit_quantiles(
        compute_load_metrics(read_books(spark, data_dir))
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trips, lanes and destinations per period."""
    return sketches.distinct_trips(read_table(spark, data_dir, LOADS))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent expense descriptions."""
    return sketches.find_frequent_items(read_table(spark, data_dir, EXPENSES))


def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring causes of delay and cost from the notes, with the profit of the affected trips."""
    return notes.extract_note_topics(read_books(spark, data_dir))
