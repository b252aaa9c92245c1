"""Test analyses with no SQL equivalent against brute force or their error bounds. The misspellings are synthetic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulbook.analytics import queries
from haulbook.analytics.costs import profit_after_overhead
from haulbook.analytics.notes import extract_note_topics
from haulbook.analytics.sketches import find_frequent_items
from haulbook.functions.labels import LANE_COLUMNS
from haulbook.quality.places import resolve_places, with_resolved_places
from haulbook.quality.queries import (
    location_name_resolution,
    receipt_audit_sample,
    resolved_route_performance,
)
from haulbook.reports.duckdb_sql import FIGURES, ROUTE_PERFORMANCE
from haulbook.sources.tables import read_books
from tests import brute_force
from tests.build import books, expense, create_df, fuel, load, money
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    fetch_sql_rows,
)

FROM_LOADS_WITH_COMPLETE_LANES = (
    "FROM loads WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL"
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)


def test_shortest_hauls_match_brute_force(spark, data_dir):
    busiest_pickup_sql = "SELECT pickup_location FROM loads GROUP BY 1 ORDER BY count(pickup_location) DESC, 1"
    origin = fetch_sql_rows(data_dir, busiest_pickup_sql)[0][0]
    lanes = fetch_sql_rows(
        data_dir,
        f"SELECT pickup_location, dropoff_location, total_miles {FROM_LOADS_WITH_COMPLETE_LANES}",
    )
    expected = [
        (place, origin, *path)
        for place, path in brute_force.shortest_paths(lanes, origin).items()
    ]
    assert_same_rows(queries.shortest_haul_miles(spark, data_dir), expected)


def test_each_place_effect_is_optimal_given_other_effects(spark, data_dir):
    actual = {
        (side, place): values
        for side, place, *values in collect_sorted_rows(
            queries.place_rate_effects(spark, data_dir)
        )
    }
    loads = fetch_sql_rows(
        data_dir,
        f"SELECT pickup_location, dropoff_location, revenue::DOUBLE / total_miles {FROM_LOADS_WITH_COMPLETE_LANES}",
    )
    mean_rate = fmean(rate for *_, rate in loads)
    residuals_by_place = brute_force.group_by_key(
        (key, rate - mean_rate - actual[other_key][2])
        for pickup, dropoff, rate in loads
        for key, other_key in [
            (("pickup", pickup), ("dropoff", dropoff)),
            (("dropoff", dropoff), ("pickup", pickup)),
        ]
    )
    assert actual == {
        place: [
            len(residuals),
            pytest.approx(mean_rate),
            pytest.approx(sum(residuals) / (len(residuals) + 10), abs=1e-3),
        ]
        for place, residuals in residuals_by_place.items()
    }


def test_approx_quantiles_are_observed_profits_within_rank_error(spark, data_dir):
    profits_sql = f"WITH {FIGURES} SELECT unnest([strftime(load_date, '%Y-%m'), 'all']), net_profit FROM figures ORDER BY 2"
    profits = brute_force.group_by_key(fetch_sql_rows(data_dir, profits_sql))
    actual = collect_sorted_rows(queries.approx_profit_quantiles(spark, data_dir))
    assert {period: count for period, count, *_ in actual} == {
        period: len(values) for period, values in profits.items()
    }
    for period, count, *quantiles in actual:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(profits[period], value) + 1
            max_rank = bisect_right(profits[period], value)
            assert (
                min_rank <= max_rank
                and min_rank - 0.01 * count - 1
                <= probability * count
                <= max_rank + 0.01 * count + 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """SELECT period, count(*), count(DISTINCT load_date || dropoff_location),
            count(DISTINCT (pickup_location, dropoff_location)), count(DISTINCT dropoff_location)
        FROM (SELECT *, unnest([strftime(load_date, '%Y-%m'), strftime(load_date, '%Y'), 'all']) AS period FROM loads)
        GROUP BY 1 ORDER BY 1"""
    assert collect_sorted_rows(queries.approx_distinct_trips(spark, data_dir)) == [
        (
            period,
            load_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        )
        for period, load_count, *counts in fetch_sql_rows(data_dir, exact_counts_sql)
    ]


def test_finds_frequent_items_among_many_rare_items(spark):
    item_expr = """CASE WHEN id % 200 = 0 THEN if(id % 400 = 0, ' Coffee', 'coffee ') WHEN id % 256 = 1 THEN 'just too rare'
        WHEN id % 4 = 3 THEN 'lunch' ELSE 'slip ' || id END"""
    expenses = spark.range(200_000).selectExpr(
        f"explode(array({item_expr}, NULL, ' ')) AS description"
    )
    assert collect_sorted_rows(find_frequent_items(expenses)) == [
        ("coffee", pytest.approx(1000, abs=200), 200_000),
        ("lunch", pytest.approx(50_000, abs=200), 200_000),
    ]


def test_frequent_items_in_sample_data_are_within_error_bounds(spark, large_dir):
    item_counts_sql = "SELECT lower(trim(description, ' ')) AS item, count(*) FROM expenses WHERE item != '' GROUP BY 1"
    counts = dict(fetch_sql_rows(large_dir, item_counts_sql))
    total = sum(counts.values())
    actual = collect_sorted_rows(queries.approx_frequent_items(spark, large_dir))
    assert {item for item, count in counts.items() if count >= 0.005 * total} <= {
        item for item, *_ in actual
    }
    for item, estimate, item_rows in actual:
        assert (
            counts[item] >= 0.004 * total
            and abs(estimate - counts[item]) <= 0.001 * total
            and item_rows == total
        )


def test_audit_sample_takes_two_percent_of_each_category(spark, data_dir):
    expenses = fetch_sql_rows(
        data_dir,
        "SELECT expense_id, load_id, expense_date, category, amount FROM expenses",
    )
    sample = collect_sorted_rows(receipt_audit_sample(spark, data_dir))
    assert len({row[:-1] for row in sample} & set(expenses)) == len(sample)
    expected_counts = {
        (category, n / math.ceil(n / 50)): math.ceil(n / 50)
        for category, n in Counter(row[3] for row in expenses).items()
    }
    assert Counter((row[3], row[5]) for row in sample) == expected_counts


def test_overhead_is_allocated_by_miles_within_month(spark):
    loads = [
        load(1, 0, 1, "2023-01-01"),
        load(2, miles=100),
        load(3, miles=300),
        load(4, on="2025-04-01"),
    ]
    tables = books(
        spark, loads, [fuel(1, 1, 60)], [expense(1, 1, 40), expense(2, 2, 10)]
    )
    actual = collect_sorted_rows(
        profit_after_overhead(tables),
        "load_id",
        "overhead_share",
        "profit_after_overhead",
    )
    assert actual == [(2, 25, 965), (3, 75, 925), (4, 0, 1000)]


def test_overhead_falls_back_to_nearest_month_with_loads_and_preserves_total(spark):
    loads = [
        load(1, 0, 1, "2023-01-01"),
        load(2),
        load(3),
        load(2**40),
        load(5, on="2025-07-31"),
    ]
    amounts_by_date = {
        "2024-01-01": 100,
        "2025-05-31": 5000,
        "2025-06-01": 7,
        "2026-01-01": 0.01,
        "2025-04-01": 0.01,
    }
    tables = books(
        spark,
        loads,
        expenses=[
            expense(n, 1, amounts_by_date[date], on=date)
            for n, date in enumerate(amounts_by_date)
        ],
    )
    actual = collect_sorted_rows(
        profit_after_overhead(tables), "load_id", "overhead_share"
    )
    assert actual == [(2, 1700), (3, money(1700.01)), (5, money(7.01)), (2**40, 1700)]


def test_profit_after_overhead_sums_to_net_profit(spark, large_dir):
    actual = queries.profit_after_overhead(spark, large_dir).agg(
        F.sum("profit_after_overhead")
    )
    assert collect_sorted_rows(actual) == fetch_sql_rows(
        large_dir, f"WITH {FIGURES} SELECT sum(net_profit) FROM figures"
    )


def test_resolves_spelling_variants_without_merging_distinct_places(spark):
    spellings = [
        ("Élan's Ferry, AA", 200, "Élan's Ferry, AA", "canonical"),
        ("ELANS FERRY AA ", 3, "Élan's Ferry, AA", "format"),
        ("Élan's Fery, AA", 9, "Élan's Ferry, AA", "typo"),
        ("élan's fey, aa", 1, "Élan's Ferry, AA", "typo"),
        ("Élan's Ferry, AB", 1, "Élan's Ferry, AB", "canonical"),
        ("Alan's Ferry, AA", 60, "Alan's Ferry, AA", "canonical"),
        ("Dock 12, AA", 90, "Dock 12, AA", "canonical"),
        ("Dock 13, AA", 1, "Dock 13, AA", "canonical"),
        ("?", 1, "?", "canonical"),
        ("", 1, "", "canonical"),
    ]
    pickups = [name for name, mentions, *_ in spellings for _ in range(mentions)]
    loads = create_df(
        spark,
        "loads",
        [
            load(load_id, pickup=name, dropoff=None)
            for load_id, name in enumerate(pickups)
        ],
    )
    resolved = resolve_places(loads)
    assert_same_rows(
        resolved.select("location", "mentions", "canonical_name", "match"), spellings
    )
    lanes = (
        with_resolved_places(loads, resolved)
        .groupBy("pickup_location", "dropoff_location")
        .count()
    )
    assert ("Élan's Ferry, AA", None, 213) in collect_sorted_rows(lanes)


def test_place_resolution_is_complete_and_idempotent(spark, data_dir):
    actual = collect_sorted_rows(
        location_name_resolution(spark, data_dir), "location", "canonical_name"
    )
    places = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT unnest([pickup_location, dropoff_location]) FROM loads",
    )
    name_map = dict(actual)
    assert [place for place, _ in actual] == sorted(
        place for (place,) in places if place is not None
    )
    assert all(name_map[name] == name for name in name_map.values()) and len(
        set(name_map.values())
    ) < len(name_map)


def test_resolved_route_performance_matches_sql_on_canonical_names(spark, small_dir):
    connection = connect_duckdb(small_dir)
    connection.register("names", location_name_resolution(spark, small_dir).toArrow())
    replace_exprs = ", ".join(
        f"(SELECT canonical_name FROM names WHERE location = {column}) AS {column}"
        for column in LANE_COLUMNS
    )
    expected = connection.execute(
        f"WITH loads AS (SELECT * REPLACE ({replace_exprs}) FROM loads) FROM ({ROUTE_PERFORMANCE})"
    )
    assert_same_rows(resolved_route_performance(spark, small_dir), expected.fetchall())


def test_topics_use_full_note_text_and_count_each_trip_once(spark):
    loads = [
        load(
            1, 100, wait=6, notes="Held at the dock. " * 2 + "ice on ramp, went slowly"
        ),
        load(
            2,
            50,
            wait=3,
            notes="x" * 20_000 + "\nheld at dock; ice on ramp, went slowly",
        ),
        load(3, 9, wait=None, notes="ICE ON RAMP, went slowly / said once"),
        load(4, 5000),
        load(5, 5000, wait=1),
    ]
    tables = books(
        spark, loads, [fuel(1, 4, notes="")], [expense(1, 3, notes="held at the dock!")]
    )
    topics = extract_note_topics(tables)
    assert collect_sorted_rows(
        topics, "topic", "mentions", "in_expenses", "trip_count", "loss_trips"
    ) == [
        ("held at the dock", 4, 1, 3, 1),
        ("ice on ramp, went slowly", 3, 0, 3, 1),
    ]
    # Loads 1 and 2 share a peer group with load 5. Load 3 has an expense, so it is alone in its peer group.
    outcomes = topics.select(
        "median_net_profit", "profit_gap", "avg_wait_hours", "wait_gap"
    )
    assert_same_rows(outcomes, [(50, 0, 3, (6 + 3 - 2 * 10 / 3) / 3)] * 2)


def test_profit_gap_is_small_for_random_note_and_large_for_rare_costly_note(
    spark, large_dir
):
    tables = read_books(spark, large_dir)
    # Inject two synthetic notes: one on random fuel stops, one on a repair expense added to 50 trips.
    fuel_stops = tables.fuel_stops.withColumn(
        "notes", expr("if(pmod(hash(fuel_id), 10) = 0, 'saw a heron', notes)")
    )
    load_ids = collect_sorted_rows(
        tables.loads.orderBy(F.hash("load_id")).limit(50), "load_id"
    )
    repairs = [
        expense(-load_id, load_id, 3000, notes="engine fire on the highway")
        for (load_id,) in load_ids
    ]
    modified_tables = tables._replace(
        fuel_stops=fuel_stops,
        expenses=tables.expenses.union(create_df(spark, "expenses", repairs)),
    )
    profit_gaps = dict(
        collect_sorted_rows(extract_note_topics(modified_tables), "topic", "profit_gap")
    )
    assert (
        abs(profit_gaps["saw a heron"]) < 25
        and profit_gaps["engine fire on the highway"] < -2500
    )
