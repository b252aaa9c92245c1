"""Chart datasets, with one row per bar or slice."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from haulbook.functions.labels import trip_label
from haulbook.functions.numbers import sum_money, safe_divide, divide_half_even

MAX_IDS_IN_FILTER = 1000


def trip_profit_series(metrics_df: DataFrame) -> DataFrame:
    """Return the mean net profit per trip label. Labels omit the year, so several trips can share a bar."""
    by_label = metrics_df.filter("dropoff_location IS NOT NULL").groupBy(
        trip_label().alias("trip_label")
    )
    return by_label.agg(
        count("*").alias("trip_count"),
        safe_divide("sum(net_profit)", "count(*)").alias("net_profit"),
    )


def expense_share(expenses: DataFrame) -> DataFrame:
    """Return each category's total and its percentage of all non-fuel spend."""
    totals_df = expenses.groupBy("category").agg(
        sum_money("amount").alias("total_spent")
    )
    grand_total = totals_df.agg(F.sum("total_spent")).scalar()
    share = divide_half_even("100 * total_spent", "all_spent", places=1).cast(
        "decimal(4,1)"
    )
    return totals_df.withColumn("all_spent", grand_total).select(
        "category", "total_spent", share.alias("share_pct")
    )


def destination_profit(routes_df: DataFrame) -> DataFrame:
    """Return profit per mile by destination, as the unweighted mean of its lanes in `route_performance`."""
    by_dropoff = routes_df.filter("dropoff_location IS NOT NULL").groupBy(
        "dropoff_location"
    )
    return by_dropoff.agg(
        count("*").alias("lane_count"),
        avg("avg_profit_per_mile").alias("avg_profit_per_mile"),
    )


def trip_drilldown(
    loads: DataFrame, expenses: DataFrame, destination: str, day: datetime.date
) -> DataFrame:
    """Return spend per category for the loads that went to `destination` on `day`.

    Usually only one load matches, so its id is pushed down as a filter and the scan skips most expense files.
    Above `MAX_IDS_IN_FILTER` matches, expenses are pre-aggregated by load and category and joined instead.
    """
    ids_df = loads.filter(
        (col("dropoff_location") == destination) & (col("load_date") == day)
    ).select("load_id")
    load_ids = [row.load_id for row in ids_df.take(MAX_IDS_IN_FILTER + 1)]
    if len(load_ids) <= MAX_IDS_IN_FILTER:
        spend_df = expenses.filter(col("load_id").isin(load_ids))
    else:
        load_totals_df = expenses.groupBy("load_id", "category").agg(
            F.sum("amount").alias("amount")
        )
        spend_df = load_totals_df.join(ids_df, "load_id")
    return spend_df.groupBy("category").agg(sum_money("amount").alias("amount"))
