"""Reporting jobs that publish the four standard reports, chart data, trip comparison and insights together.

Each job finishes by updating the stable table pointers in `sources.addresses` to reference its output.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from haulbook.analytics.statements import dashboard_cube
from haulbook.functions.numbers import sum_money
from haulbook.operators.joins import union_all
from haulbook.plans.reload import reload_warehouse
from haulbook.reports import charts, comparison, insights, standard
from haulbook.reports.profit import (
    CostMode,
    derive_load_metrics,
    compute_load_costs,
    compute_load_metrics,
)
from haulbook.schema import Books, Workbook
from haulbook.session import use_zstd_compression, run_concurrently
from haulbook.sources.addresses import update_table_pointers
from haulbook.sources.scratch import scratch_scope, stage
from haulbook.sources.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)

DASHBOARD = "dashboard_cube"
TRIP_SUMMARY = "trip_comparison_summary"
TRIP_CATEGORIES = "key_trip_pivot"
WIDE_MATRIX = "key_trip_matrix"
CHARTS = (
    "trip_profit_series",
    "expense_share",
    "destination_profit",
    "trip_drilldown",
    TRIP_CATEGORIES,
)
ANALYSIS = (*CHARTS, WIDE_MATRIX, TRIP_SUMMARY, "insights")

# Sort order of each output table; a '-' prefix means descending. The trailing columns are tie-breakers.
ROW_ORDER = {
    "load_profitability": ("-load_date", "load_id"),
    "monthly_expenses": ("month", "-total_spent", "category"),
    "route_performance": (
        "-avg_profit_per_mile",
        "pickup_location",
        "dropoff_location",
    ),
    "expense_details": ("load_date", "expense_date", "expense_id"),
    "destination_profit": ("-avg_profit_per_mile", "dropoff_location"),
    "trip_drilldown": ("amount", "category"),
    "insights": ("position",),
}

# The column summed as a control total to verify that each standard report was written completely.
CONTROL_COLUMNS = {
    "load_profitability": "net_profit",
    "monthly_expenses": "total_spent",
    "route_performance": "number_of_trips",
    "expense_details": "amount",
}
OUTPUTS = (*CONTROL_COLUMNS, *ANALYSIS, DASHBOARD)


class Trip(NamedTuple):
    """A trip identified by its destination and date."""

    destination: str
    day: datetime.date


@scratch_scope()
def run_reports(
    books: Books,
    output: TableStore,
    mode: CostMode = CostMode.EXACT,
    drilldown: Trip | None = None,
    analysis: bool = True,
    dashboard: bool = False,
) -> Snapshot:
    """Write the four standard reports and, optionally, the derived `analysis` tables and the `dashboard` table.

    Previous output is overwritten. Load costs are computed once, and tables derived from a report read its
    written output. `drilldown` is the trip to break down and defaults to the least profitable one.
    """
    with use_zstd_compression(output.spark), output.publishing() as draft:
        # Stage and sort only the aggregated costs; the derived metrics are computed afterwards.
        costs = stage(compute_load_costs(books, mode).drop("wait_time_hours", "notes"))
        figures = standard.load_profitability(derive_load_metrics(costs, mode))
        sorted_figures = standard.load_profitability(
            derive_load_metrics(sort_for_report("load_profitability", costs), mode)
        )

        def write_table(name: str, df: DataFrame) -> DataFrame:
            draft.replace(name, sort_for_report(name, df))
            return draft.pending.read(name)

        def write_route_reports() -> None:
            routes = write_table(
                "route_performance", standard.route_performance(figures)
            )
            if analysis:
                write_table("destination_profit", charts.destination_profit(routes))

        def write_expense_reports() -> None:
            monthly_df = write_table(
                "monthly_expenses", standard.monthly_expenses(books.expenses)
            )
            spend_df = monthly_df.withColumnRenamed("total_spent", "amount")
            if analysis:
                write_table("expense_share", charts.expense_share(spend_df))
                write_table("insights", insights.build_insights(figures, spend_df))

        def write_trip_charts() -> None:
            write_table("trip_profit_series", charts.trip_profit_series(figures))
            write_table(
                "trip_drilldown",
                charts.trip_drilldown(
                    books.loads,
                    books.expenses,
                    *(drilldown or _get_least_profitable_trip(figures)),
                ),
            )

        steps = [
            lambda: write_table(
                "expense_details", standard.expense_details(books.loads, books.expenses)
            ),
            lambda: draft.replace("load_profitability", sorted_figures),
            write_route_reports,
            write_expense_reports,
        ]
        if analysis:
            steps += [
                partial(_write_comparison, figures, books.expenses, draft),
                write_trip_charts,
            ]
        if dashboard:
            steps.append(
                lambda: write_table(
                    DASHBOARD, dashboard_cube(derive_load_metrics(costs, mode))
                )
            )
        draft.drop(*ANALYSIS)
        run_concurrently(output.spark, steps)
    update_table_pointers(draft, OUTPUTS)
    return draft.pending


@scratch_scope()
def export_trip_comparison(
    books: Books, output: TableStore, mode: CostMode = CostMode.EXACT
) -> Snapshot:
    """Write the key trips' summary as CSV and their expenses by category, overwriting any previous export."""
    with output.publishing() as draft:
        _write_comparison(
            stage(standard.load_profitability(compute_load_metrics(books, mode))),
            books.expenses,
            draft,
        )
    update_table_pointers(draft, OUTPUTS)
    return draft.pending


def write_dashboard(books: Books, output: TableStore) -> Snapshot:
    """Write the summary table that backs a filterable dashboard, overwriting the previous one."""
    with output.publishing() as draft:
        draft.replace(DASHBOARD, dashboard_cube(compute_load_metrics(books)))
    update_table_pointers(draft, OUTPUTS)
    return draft.pending


def reload_and_report(
    workbook: Workbook,
    warehouse: TableStore,
    output: TableStore,
    strict: bool = False,
    **report_options,
) -> Snapshot:
    """Run the full pipeline: `reload_warehouse`, then `run_reports` on the reloaded tables."""
    return run_reports(
        reload_warehouse(workbook, warehouse, strict).books(), output, **report_options
    )


def compute_control_totals(
    read_report: Callable[[str], DataFrame],
    columns: Mapping[str, str] = CONTROL_COLUMNS,
) -> DataFrame:
    """Return the row count and control total of each standard report, loaded by name with `read_report`."""
    totals_df = union_all(
        read_report(name).select(
            lit(name).alias("report"), count("*"), sum_money(column).alias("total")
        )
        for name, column in columns.items()
    )
    return totals_df.toDF("report", "row_count", "total")


def sort_for_report(name: str, df: DataFrame) -> DataFrame:
    """Sort a table globally, so that reading its output files in filename order yields the rows in order."""
    columns = ROW_ORDER.get(name.removesuffix("_fanout"), ())
    order_by = [
        desc(column[1:]) if column.startswith("-") else column for column in columns
    ]
    return df.orderBy(*order_by) if order_by else df


def _write_comparison(figures: DataFrame, expenses: DataFrame, draft: Draft) -> None:
    trip_comparison = comparison.TripComparison(figures, expenses)

    def write_summary() -> None:
        draft.replace(TRIP_SUMMARY, trip_comparison.summary(), "csv")

    def write_categories() -> None:
        draft.replace(TRIP_CATEGORIES, trip_comparison.matrix())
        draft.replace(
            WIDE_MATRIX,
            comparison.pivot_comparison_matrix(draft.pending.read(TRIP_CATEGORIES)),
            "csv",
        )

    def warn_on_missing_expenses() -> None:
        for trip in trip_comparison.coverage().filter("is_missing").collect():
            log.warning(
                "Load %d (%s) has no expenses to compare",
                trip.load_id,
                trip.trip_label.replace("\n", ", "),
            )

    run_concurrently(
        figures.sparkSession,
        [write_categories, write_summary, warn_on_missing_expenses],
    )


def _get_least_profitable_trip(
    figures: DataFrame,
) -> tuple[str | None, datetime.date | None]:
    return insights.least_profitable(figures, 1).select(
        "dropoff_location", "load_date"
    ).first() or (None, None)
