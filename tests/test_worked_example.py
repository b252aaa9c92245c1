"""Test reports in both cost modes on one truck's July data, which is small enough to verify by hand."""

from itertools import count

import pytest

from haulbook.reports import charts, comparison, insights, standard
from haulbook.reports.profit import CostMode, compute_load_metrics
from tests.build import books, day, expense, fuel, load, money
from tests.compare import collect_sorted_rows

# Per load: day of July, pickup, dropoff, miles, revenue, fuel stops (cost, gallons), expenses (amount, category).
JULY_LOADS = [
    (14, "Chicago, IL", "Columbus, OH", 360, 1100, [(255.45, 65.5)], [(12.50, "Food")]),
    (
        16,
        "Columbus, OH",
        "New York, NY",
        540,
        2300,
        [(418.88, 95.2)],
        [(85.50, "Toll"), (45.20, "Food")],
    ),
    (
        19,
        "Kearny, NJ",
        "Charlotte, NC",
        635,
        2150,
        [(418.00, 110.0)],
        [(15.75, "Food")],
    ),
    (
        22,
        "Charlotte, NC",
        "Laredo, TX",
        1250,
        3500,
        [(555.00, 150.0), (432.75, 115.8)],
        [(22.50, "Food"), (9.80, "Food")],
    ),
    (
        26,
        "Laredo, TX",
        "Chicago, IL",
        1180,
        2800,
        [(513.00, 135.0), (351.00, 90.0)],
        [(450.00, "Maintenance"), (38.75, "Food"), (18.45, "Food")],
    ),
    (
        29,
        "Chicago, IL",
        "New York, NY",
        790,
        2950,
        [(623.45, 140.1)],
        [(95.00, "Toll"), (250.00, "Fine")],
    ),
]


@pytest.fixture(scope="module")
def july(spark):
    loads = []
    fuel_stops = []
    expenses = []
    ids = count(1)
    for load_id, (
        day_of_month,
        pickup,
        dropoff,
        miles,
        revenue,
        load_fuel_stops,
        receipts,
    ) in enumerate(JULY_LOADS, start=1):
        load_date = f"2025-07-{day_of_month}"
        loads.append(load(load_id, revenue, miles, load_date, pickup, dropoff))
        fuel_stops += [
            fuel(next(ids), load_id, *fuel_stop, load_date)
            for fuel_stop in load_fuel_stops
        ]
        expenses += [
            expense(next(ids), load_id, *receipt, load_date) for receipt in receipts
        ]
    return books(spark, loads, fuel_stops, expenses)


@pytest.mark.parametrize(
    "mode, profits, mpg",
    [
        (
            CostMode.EXACT,
            [832.05, 1750.42, 1716.25, 2479.95, 1428.80, 1981.55],
            [5.4962, 5.6723, 5.7727, 4.7028, 5.2444, 5.6388],
        ),
        (
            CostMode.FANOUT,
            [832.05, 1331.54, 1716.25, 1459.90, -806.40, 1358.10],
            [5.4962, 2.8361, 5.7727, 2.3514, 1.7481, 2.8194],
        ),
    ],
)
def test_profit_per_load(july, mode, profits, mpg):
    rows = collect_sorted_rows(
        compute_load_metrics(july, mode), "load_id", "net_profit", "miles_per_gallon"
    )
    assert [row[1] for row in rows] == list(map(money, profits))
    assert [row[2] for row in rows] == pytest.approx(mpg, abs=1e-4)


@pytest.mark.parametrize(
    "mode, summary, expense_rows, columns",
    [
        (
            CostMode.EXACT,
            [(1, 2.31, 0.74), (3, 2.70, 0.68), (4, 1.98, 0.82)],
            {1: 1, 3: 1, 4: 2},
            ["Food"],
        ),
        (
            CostMode.FANOUT,
            [(5, -0.68, 3.06), (2, 2.47, 1.79), (3, 2.70, 0.68)],
            {5: 3, 2: 2, 3: 1},
            ["Maintenance", "Food", "Toll"],
        ),
    ],
)
def test_trip_comparison(july, mode, summary, expense_rows, columns):
    trip_comparison = comparison.TripComparison(
        compute_load_metrics(july, mode), july.expenses
    )
    actual_rows = (
        trip_comparison.summary()
        .select("load_id", "profit_per_mile", "expenses_per_mile")
        .collect()
    )
    assert [tuple(row) for row in actual_rows] == [
        tuple(map(money, row)) for row in summary
    ]
    assert (
        dict(collect_sorted_rows(trip_comparison.coverage(), "load_id", "expense_rows"))
        == expense_rows
    )
    matrix_df = comparison.pivot_comparison_matrix(trip_comparison.matrix())
    assert matrix_df.columns == ["trip_label", *columns]


@pytest.mark.parametrize(
    "mode, per_mile", [(CostMode.EXACT, 2.8749), (CostMode.FANOUT, 2.0925)]
)
def test_destination_profit_per_mile_is_mean_of_routes(july, mode, per_mile):
    destinations_df = charts.destination_profit(
        standard.route_performance(compute_load_metrics(july, mode))
    )
    assert (
        "New York, NY",
        2,
        pytest.approx(per_mile, abs=1e-4),
    ) in collect_sorted_rows(destinations_df)


def test_insights_report_loss_only_in_legacy_fanout_mode(july):
    assert (
        collect_sorted_rows(insights.diagnose_worst_loss(compute_load_metrics(july)))
        == []
    )
    messages = dict(
        collect_sorted_rows(
            insights.build_insights(
                compute_load_metrics(july, CostMode.FANOUT), july.expenses
            ),
            "topic",
            "message",
        )
    )
    assert (
        messages["best_trip"]
        == "The best trip went to Charlotte, NC on 2025-07-19; its net profit was $1716.25."
    )
    assert (
        "Chicago, IL on 2025-07-26" in messages["worst_trip"]
        and "-806.40" in messages["worst_trip"]
    )
    assert all(
        amount in messages["loss"]
        for amount in ("2800.00", "3606.40", "2592.00", "1014.40")
    )
    assert "162.95" in messages["food"] and "450.00" in messages["maintenance"]


def test_expense_reports(july):
    expected_shares = [
        ("Fine", 250, 24.0),
        ("Food", 162.95, 15.6),
        ("Maintenance", 450, 43.1),
        ("Toll", 180.50, 17.3),
    ]
    assert collect_sorted_rows(charts.expense_share(july.expenses)) == [
        (category, money(total), money(pct)) for category, total, pct in expected_shares
    ]
    assert collect_sorted_rows(standard.monthly_expenses(july.expenses)) == [
        ("2025-07", category, money(total)) for category, total, _ in expected_shares
    ]
    assert standard.expense_details(july.loads, july.expenses).count() == 11
    drilldown_df = charts.trip_drilldown(
        july.loads, july.expenses, "Chicago, IL", day("2025-07-26")
    )
    assert collect_sorted_rows(drilldown_df) == [
        ("Food", money(57.20)),
        ("Maintenance", money(450)),
    ]
