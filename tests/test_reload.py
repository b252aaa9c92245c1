"""Tests for full and incremental warehouse loads. The invalid cell values are synthetic."""

import pytest

from haulbook.ingest.recovery import suggest_orphan_trip_matches
from haulbook.plans import incremental
from haulbook.quality.keys import key_violations
from tests.build import (
    DEFAULT_DATE,
    books,
    expense,
    expense_row,
    create_df,
    fuel,
    fuel_row,
    load,
    load_row,
    workbook,
)
from tests.compare import collect_sorted_rows


def fail(*_):
    raise ConnectionError("storage went away")


def test_refresh_overwrites_only_affected_month_partitions(spark, store):
    existing_df = create_df(
        spark, "expenses", [expense(1, 1, 5, on="2025-02-01"), expense(2, 1, 6, "Toll")]
    )
    initial_snapshot = incremental.write_monthly_expenses(existing_df, store)
    sheets = workbook(
        spark,
        [load_row(2)],
        [],
        [expense_row(2), expense_row(3), expense_row(4, "?", "2025-02-01")],
    )
    for _ in range(2):
        snapshot = incremental.refresh_monthly_expenses(
            sheets.load_sheet, sheets.expense_sheet, store
        )
        table_name = incremental.MONTHLY_EXPENSES
        assert collect_sorted_rows(snapshot.read(table_name)) == [
            ("2025-02", "Food", 5, "stored"),
            ("2025-03", "Food", 20, "sheet"),
        ]
        assert snapshot.paths(table_name, ["2025-02"]) == initial_snapshot.paths(
            table_name, ["2025-02"]
        )


def test_suggestions_rank_by_edit_distance_then_date_gap_then_latest_row(spark):
    loads = [
        load_row(2, dropoff="Gap"),
        load_row(3, dropoff="Gip"),
        load_row(4, "2025-03-12", dropoff=" GOP "),
    ]
    trips = [
        f"{DEFAULT_DATE} to gop",
        f"{DEFAULT_DATE} to gop",
        f" {DEFAULT_DATE} TO G🚚P",
        f"{DEFAULT_DATE} to G",
        "2025-03-15 to gop",
        "3/10/2025 to Gap",
    ]
    sheets = workbook(
        spark,
        loads,
        [
            fuel_row(row_number, trip)
            for row_number, trip in enumerate([*trips, f"{DEFAULT_DATE} to Gap", ""])
        ],
    )
    assert {
        trip: tuple(rest)
        for trip, *rest in collect_sorted_rows(suggest_orphan_trip_matches(sheets))
    } == {
        trips[0]: (2, "2025-03-12 to  GOP ", 0, 2),
        trips[2]: (1, f"{DEFAULT_DATE} to Gip", 1, 0),
        **dict.fromkeys(trips[3:], (1, None, None, None)),
    }


def test_key_violations(spark):
    tables = books(
        spark,
        [load(1), load(1), load(2)],
        [fuel(1, 1), fuel(2, 9), fuel(2, 9)],
        [expense(1, 2), expense(2, 9)],
    )
    assert collect_sorted_rows(key_violations(tables)) == [
        ("expenses", "unknown_load", 9, 1),
        ("fuel_stops", "duplicate_id", 2, 2),
        ("fuel_stops", "unknown_load", 9, 2),
        ("loads", "duplicate_id", 1, 2),
    ]
