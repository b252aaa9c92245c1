"""Select the key trips (lowest, most typical and highest profit) and compare their expenses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from haulbook.functions.labels import format_role_label
from haulbook.functions.numbers import divide_half_even
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import rank_rows
from haulbook.reports.profit import NEWEST_FIRST
from haulbook.reports.standard import DETAIL_COLUMNS
from haulbook.sources.scratch import checkpoint, stage, stage_measuring

ROLES = ("LOW", "AVG", "HIGH")


def select_key_trips(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the selected load's id and net profit per group and `role`, with the group's `number_of_trips`.

    LOW and HIGH are the first and last loads in `PROFIT_ORDER`. AVG is the remaining load closest to the
    remaining loads' mean profit, with ties broken by `PROFIT_ORDER`, or LOW if none remain. One aggregation
    finds the extremes and the total and a second finds the closest load, so no group is shuffled to a single task.
    """
    trips_df = metrics_df.selectExpr(
        *by, f"struct(net_profit, {NEWEST_FIRST} AS age, load_id) AS trip"
    )
    group_stats = struct(
        F.min("trip").alias("low"),
        F.max("trip").alias("high"),
        F.sum("trip.net_profit").alias("total"),
        count("*").alias("trips"),
    ).alias("ends")
    if by:
        trips_df = checkpoint(trips_df)
        trips_df = lookup_join(
            trips_df, stage(trips_df.groupBy(*by).agg(group_stats)), by
        )
    else:
        trips_df = trips_df.withColumn("ends", trips_df.agg(group_stats).scalar())

    # Scale the distance to the mean by the number of remaining loads to keep it an exact decimal.
    distance = "abs(trip.net_profit * (ends.trips - 2) - (ends.total - ends.low.net_profit - ends.high.net_profit))"
    is_extreme = "trip.load_id IN (ends.low.load_id, ends.high.load_id)"
    selected_df = trips_df.groupBy(*by).agg(
        expr(
            f"min(struct({is_extreme}, if({is_extreme}, 0, {distance}), trip)).trip AS typical"
        ),
        expr("min(ends) FILTER (WHERE trip.load_id = ends.low.load_id) AS ends"),
    )
    unpivot_expr = (
        "stack(3, 'LOW', ends.low, 'AVG', typical, 'HIGH', ends.high) AS (role, trip)"
    )
    roles_df = selected_df.filter("ends IS NOT NULL").selectExpr(
        *by, unpivot_expr, "ends.trips AS number_of_trips"
    )
    return roles_df.select(
        *by, "role", "trip.load_id", "trip.net_profit", "number_of_trips"
    )


class TripComparison:
    """Comparison views of the fleet's key trips, selected once from the output of `compute_load_metrics`.

    Every scan is filtered on the three selected load ids, so each view reads little more than the rows it needs.
    """

    def __init__(self, metrics_df: DataFrame, expenses: DataFrame):
        self._load_ids = {
            trip.role: trip.load_id for trip in select_key_trips(metrics_df).collect()
        }
        is_key_trip = col("load_id").isin(list(self._load_ids.values()))
        self._figures = metrics_df.filter(is_key_trip)
        self._expenses = expenses.filter(is_key_trip)

    def key_trips(self) -> DataFrame:
        """Return one row per role with that load's metrics."""
        return self._figures.select(
            explode(array(*self._roles())).alias("role"), "*"
        ).filter("role IS NOT NULL")

    def summary(self) -> DataFrame:
        """Return summary metrics per distinct trip, ordered LOW, AVG, HIGH, with per-mile values rounded to cents."""
        money_type = self._figures.schema["net_profit"].dataType
        role_order = array_position(lit(list(ROLES)), col("role"))
        sorted_df = self._labelled().orderBy(role_order).limit(len(ROLES))
        return sorted_df.select(
            "load_id",
            "dropoff_location",
            "total_miles",
            "revenue",
            "total_cost",
            "net_profit",
            divide_half_even("net_profit", "total_miles", places=2)
            .cast(money_type)
            .alias("profit_per_mile"),
            divide_half_even("total_cost", "total_miles", places=2)
            .cast(money_type)
            .alias("expenses_per_mile"),
        )

    def expenses(self) -> DataFrame:
        """Return the key trips' expense line items with their trip labels."""
        # Safe to broadcast: at most three rows.
        trips_df = broadcast(
            self._labelled().select(
                "load_id", "trip_label", "load_date", "dropoff_location"
            )
        )
        return self._expenses.join(trips_df, "load_id").selectExpr(
            "trip_label", *DETAIL_COLUMNS
        )

    def coverage(self) -> DataFrame:
        """Return the expense row count per trip, flagging trips with none, which would be missing from the chart."""
        # Safe to broadcast: at most three rows.
        expense_counts_df = broadcast(self._expenses.groupBy("load_id").count())
        joined_df = self._labelled().join(expense_counts_df, "load_id", "left")
        return joined_df.selectExpr(
            "load_id",
            "trip_label",
            "coalesce(count, 0) AS expense_rows",
            "count IS NULL AS is_missing",
        )

    def matrix(self) -> DataFrame:
        """Return the zero-filled trip-by-category matrix in long format. `column_no` ranks categories by total.

        Ranking uses a distributed sort, because categories are free text and a key trip can be the catch-all load.
        """
        totals_df = (
            self.expenses()
            .groupBy("trip_label", "category")
            .agg(F.sum("amount").alias("amount"))
        )
        categories_df = totals_df.groupBy("category").agg(
            F.sum("amount").alias("total"),
            expr(
                "map_from_entries(collect_list(struct(trip_label, amount))) AS amounts"
            ),
        )
        # Safe to collect: three labels form at most seven distinct sets.
        categories_df, stats = stage_measuring(
            categories_df, labels=expr("collect_set(sort_array(map_keys(amounts)))")
        )
        labels = lit(sorted(set().union(*stats["labels"]))).cast("array<string>")
        ranked_df = rank_rows(
            categories_df, [desc("total"), "category"], "column_no", "columns"
        )
        return ranked_df.withColumn("trip_label", explode(labels)).selectExpr(
            "trip_label",
            "category",
            "int(column_no) AS column_no",
            "coalesce(amounts[trip_label], 0) AS amount",
        )

    def _roles(self) -> list[Column]:
        return [
            when(col("load_id") == self._load_ids.get(role), role) for role in ROLES
        ]

    def _labelled(self) -> DataFrame:
        """Return one labelled row per distinct trip.

        With fewer than three loads, one trip has several roles and is labelled with the last of them in `ROLES`.
        """
        last_role = coalesce(*reversed(self._roles()))
        return self._figures.withColumn("role", last_role).withColumn(
            "trip_label", format_role_label()
        )


def pivot_comparison_matrix(cells_df: DataFrame) -> DataFrame:
    """Pivot materialized `TripComparison.matrix` output to a row per trip and a column per category, largest first.

    Category names are collected to the driver because they define the schema. The result has at most three
    rows, so it is coalesced to a single file.
    """
    headers = dict(sorted(cells_df.select("column_no", "category").collect()))
    pivoted_df = (
        cells_df.coalesce(1)
        .groupBy("trip_label")
        .pivot("column_no", list(headers))
        .agg(F.sum("amount"))
    )
    return pivoted_df.sortWithinPartitions("trip_label").toDF(
        *_disambiguate_column_names(headers)
    )


def _disambiguate_column_names(headers: dict[int, str]) -> list[str]:
    """Return unique column names, appending the column number on a collision.

    Spark column names are case-insensitive, so 'food' after 'Food' becomes e.g. 'food #7'.
    """
    names = ["trip_label"]
    used_names = {"trip_label", ""}
    for column_no, name in headers.items():
        while name.lower() in used_names:
            name = f"{name} #{column_no}"
        used_names.add(name.lower())
        names.append(name)
    return names
