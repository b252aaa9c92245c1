import pytest

from haulbook.reports import charts, comparison, insights, standard
from haulbook.reports.profit import CostMode, compute_load_metrics
from haulbook.reports.sql_files import ReportFileError, run_sql_file
from tests.build import DEFAULT_DATE, books, day, expense, fuel, load
from tests.compare import collect_sorted_rows


def figures_of(spark, *loads):
    return compute_load_metrics(books(spark, loads))


@pytest.mark.parametrize("mode", CostMode)
def test_cost_modes_agree_when_no_load_has_both_fuel_and_expenses(spark, mode):
    tables = books(
        spark,
        [load(1), load(2), load(3)],
        [fuel(1, 2), fuel(2, 2)],
        [expense(1, 3), expense(2, 3)],
    )
    actual = collect_sorted_rows(
        compute_load_metrics(tables, mode),
        "load_id",
        "total_cost",
        "net_profit",
        "miles_per_gallon",
    )
    assert actual == [(1, 0, 1000, None), (2, 200, 800, 2.0), (3, 20, 980, None)]


def test_lane_averages_are_unweighted_and_mpg_excludes_trips_without_fuel(spark):
    tables = books(
        spark,
        [load(1, 100, 10), load(2, 1000, 1000), load(3, 100, 100)],
        [fuel(1, 1, 10, 5), fuel(2, 2, 500, 100)],
    )
    assert collect_sorted_rows(
        standard.route_performance(compute_load_metrics(tables))
    ) == [("Alder, AA", "Birch, BB", 3, 3.5, 4.0, 0.5, 6.0)]


@pytest.mark.parametrize(
    "revenues, roles, labels",
    [
        ([], {}, []),
        ([5], {"LOW": 1, "AVG": 1, "HIGH": 1}, ["HIGH"]),
        ([9, 5], {"LOW": 2, "AVG": 2, "HIGH": 1}, ["AVG", "HIGH"]),
        ([5, 5, 5], {"LOW": 1, "AVG": 2, "HIGH": 3}, ["AVG", "HIGH", "LOW"]),
        ([0, 70.01, 10, 100], {"LOW": 1, "AVG": 3, "HIGH": 4}, ["AVG", "HIGH", "LOW"]),
        ([-9000, 1, 5, 6, 7], {"LOW": 1, "AVG": 3, "HIGH": 5}, ["AVG", "HIGH", "LOW"]),
    ],
)
def test_key_trips_handle_small_inputs_and_ties(spark, revenues, roles, labels):
    loads = [
        load(load_id, revenue, dropoff=None)
        for load_id, revenue in enumerate(revenues, start=1)
    ]
    trip_comparison = comparison.TripComparison(
        figures_of(spark, *loads), books(spark).expenses
    )
    assert (
        dict(collect_sorted_rows(trip_comparison.key_trips(), "role", "load_id"))
        == roles
    )
    assert collect_sorted_rows(trip_comparison.coverage(), "trip_label") == [
        (label,) for label in labels
    ]


def test_profit_extremes_break_ties_by_latest_load_date(spark):
    metrics_df = figures_of(
        spark,
        load(1),
        load(3, on=day(DEFAULT_DATE, 1)),
        load(2, on=day(DEFAULT_DATE, 1)),
    )
    assert collect_sorted_rows(
        insights.find_profit_extremes(metrics_df), "kind", "load_id"
    ) == [
        ("least_profitable", 2),
        ("most_profitable", 2),
    ]


def test_insights_always_include_food_and_omit_zero_cost_maintenance(spark):
    tables = books(
        spark,
        [load(1)],
        expenses=[expense(1, 1, 0, "Maintenance"), expense(2, 1, 5, "food")],
    )
    actual = collect_sorted_rows(
        insights.build_insights(compute_load_metrics(tables), tables.expenses),
        "position",
        "topic",
        "amount",
    )
    assert actual == [(1, "best_trip", 995), (2, "worst_trip", 995), (4, "food", 0)]


def test_drilldown_falls_back_to_join_when_ids_exceed_filter_limit(spark, monkeypatch):
    monkeypatch.setattr(charts, "MAX_IDS_IN_FILTER", 2)
    tables = books(
        spark,
        [*map(load, range(5)), load(5, dropoff="birch, bb")],
        expenses=[expense(n, n) for n in range(6)],
    )
    assert collect_sorted_rows(
        charts.trip_drilldown(
            tables.loads, tables.expenses, "Birch, BB", day(DEFAULT_DATE)
        )
    ) == [("Food", 50)]


def test_pivot_handles_many_categories_with_unique_column_names(spark):
    categories = [
        "Food",
        "food",
        "a.`b",
        "trip_label",
        *(f"Toll {i}" for i in range(997)),
    ]
    tables = books(
        spark,
        [load(1)],
        expenses=[
            expense(n, 1, 2000 - n, category) for n, category in enumerate(categories)
        ],
    )
    long_df = comparison.TripComparison(
        compute_load_metrics(tables), tables.expenses
    ).matrix()
    wide_df = comparison.pivot_comparison_matrix(
        spark.createDataFrame(long_df.toArrow())
    )
    assert wide_df.columns == [
        "trip_label",
        "Food",
        "food #2",
        "a.`b",
        "trip_label #4",
        *categories[4:],
    ]
    assert collect_sorted_rows(wide_df)[0][1:] == tuple(range(2000, 999, -1))


def test_sql_parameter_binding_prevents_injection(spark, tmp_path):
    report_path = tmp_path / "spend.sql"
    report_path.write_text(
        "-- Spend on a category; any text\nSELECT sum(amount) FROM expenses WHERE category = :category;\n"
    )
    # A synthetic category that would alter the statement if it were interpolated rather than bound.
    injection_payload = "x' OR '1' = '1"
    tables = books(
        spark,
        [load(1)],
        expenses=[expense(1, 1, 7), expense(2, 1, 3, injection_payload)],
    )
    assert collect_sorted_rows(
        run_sql_file(tables, str(report_path), {"category": injection_payload})
    ) == [(3,)]


@pytest.mark.parametrize(
    "statement", [None, "SELEC 1", "SELECT nothing FROM loads", "SELECT :unbound"]
)
def test_sql_report_error_includes_file_name(spark, tmp_path, statement):
    report_path = tmp_path / "broken.sql"
    if statement:
        report_path.write_text(statement)
    with pytest.raises(ReportFileError, match="broken.sql"):
        run_sql_file(books(spark), str(report_path))
