import csv
from pathlib import Path

import pyarrow.parquet as pq

from haulbook.plans import reporting
from haulbook.reports import duckdb_sql
from haulbook.sources.addresses import build_view_name
from haulbook.sources.store import TableStore
from haulbook.sources.tables import read_books, read_workbook
from tests.build import books, expense, load
from tests.compare import assert_matches_sql, collect_sorted_rows


def read_columns_in_file_order(snapshot, table_name, *columns):
    files = sorted(Path(snapshot.paths(table_name)[0]).glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=list(columns)).to_pylist()
    ]


def read_csv_rows(snapshot, table_name):
    with Path(snapshot.store.root, f"{table_name}.csv").open(
        newline="", encoding="utf-8"
    ) as csv_file:
        return list(csv.reader(csv_file))


def test_run_reports_writes_all_tables_in_sort_order(
    spark, small_dir, store, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    snapshot = reporting.run_reports(read_books(spark, small_dir), store)
    for name in [
        *reporting.CONTROL_COLUMNS,
        "trip_profit_series",
        "expense_share",
        "destination_profit",
    ]:
        assert_matches_sql(
            snapshot.read(name), small_dir, getattr(duckdb_sql, name.upper())
        )
    assert_matches_sql(snapshot.read("insights"), small_dir, duckdb_sql.INSIGHT_REPORT)
    assert {
        "key_trip_pivot",
        "key_trip_matrix",
        "trip_comparison_summary",
    } < snapshot.tables.keys()

    for name, columns, descending in [
        ("load_profitability", ["load_date"], True),
        ("route_performance", ["avg_profit_per_mile"], True),
        ("destination_profit", ["avg_profit_per_mile"], True),
        ("expense_details", ["load_date", "expense_date"], False),
        ("trip_drilldown", ["amount"], False),
    ]:
        values = read_columns_in_file_order(snapshot, name, *columns)
        assert len(values) > 1 and values == sorted(values, reverse=descending)
    monthly_rows = read_columns_in_file_order(
        snapshot, "monthly_expenses", "month", "total_spent"
    )
    assert monthly_rows == sorted(monthly_rows, key=lambda row: (row[0], -row[1]))

    rerun_snapshot = reporting.run_reports(
        read_books(spark, small_dir), store, analysis=False
    )
    assert collect_sorted_rows(
        reporting.compute_control_totals(rerun_snapshot.read)
    ) == collect_sorted_rows(reporting.compute_control_totals(snapshot.read))
    assert rerun_snapshot.tables.keys() == reporting.CONTROL_COLUMNS.keys()


def test_comparison_export_sorts_rows_logs_warning_and_overwrites(spark, store, caplog):
    loads = [
        load(1, 900, dropoff="High"),
        load(2, 20, 200, dropoff='Low, "LL"'),
        load(3, 500, dropoff=None),
    ]
    expenses = [expense(1, 1, 7), expense(2, 2, 21, "Toll")]
    snapshot = reporting.export_trip_comparison(
        books(spark, loads, expenses=expenses), store
    )
    assert read_csv_rows(snapshot, "trip_comparison_summary") == [
        "load_id dropoff_location total_miles revenue total_cost net_profit profit_per_mile expenses_per_mile".split(),
        ["2", 'Low, "LL"', "200", "20.00", "21.00", "-1.00", "0.00", "0.10"],
        ["3", "", "100", "500.00", "0.00", "500.00", "5.00", "0.00"],
        ["1", "High", "100", "900.00", "7.00", "893.00", "8.93", "0.07"],
    ]
    assert read_csv_rows(snapshot, "key_trip_matrix") == [
        ["trip_label", "Toll", "Food"],
        ["HIGH\nHigh", "0.00", "7.00"],
        ['LOW\nLow, "LL"', "21.00", "0.00"],
    ]
    assert caplog.messages == ["Load 3 (AVG) has no expenses to compare"]

    reporting.export_trip_comparison(books(spark, [load(8)]), store)
    assert collect_sorted_rows(store.read("trip_comparison_summary"), "load_id") == [
        (8,)
    ]
    assert store.read("key_trip_matrix").count() == 0


def test_views_and_csv_exports_reflect_only_latest_run(spark, store):
    reporting.run_reports(
        books(spark, [load(1), load(2)], expenses=[expense(1, 1)]),
        store,
        dashboard=True,
    )
    snapshot = reporting.run_reports(
        books(spark, [load(3, on="2026-01-01")]), store, dashboard=True
    )
    assert [row[0] for row in read_csv_rows(snapshot, "trip_comparison_summary")] == [
        "load_id",
        "3",
    ]

    # Drop a view and replay views.sql to simulate a session with a separate catalog.
    view_names = [
        build_view_name(store, name)
        for name in ("load_profitability", "monthly_expenses", "dashboard_cube")
    ]
    assert [spark.table(name).count() for name in view_names] == [1, 0, 8]
    spark.sql(f"DROP VIEW {view_names[0]}")
    for statement in Path(store.root, "views.sql").read_text().splitlines():
        spark.sql(statement)
    assert collect_sorted_rows(spark.table(view_names[0]), "load_id") == [(3,)]


def test_full_run_uses_zstd_and_does_not_stage_derived_metrics(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    staged_columns = []
    original_stage = reporting.stage
    monkeypatch.setattr(
        reporting,
        "stage",
        lambda df: staged_columns.extend(df.columns) or original_stage(df),
    )
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    reporting.reload_and_report(
        read_workbook(spark, odd_dir), warehouse, store, analysis=False
    )
    file_metadata = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
    assert staged_columns and not {
        "total_cost",
        "net_profit",
        "cost_per_mile",
        "miles_per_gallon",
    } & set(staged_columns)
