"""Test that streaming results match batch results regardless of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from haulbook.cli import STREAMS
from haulbook.plans import upkeep
from haulbook.schema import EXPENSES
from haulbook.sources.files import FileSystem
from haulbook.sources.tables import read_sheet, read_table, stream_sheet, stream_table
from haulbook.streaming import duckdb_sql, intake, links, totals
from tests.build import (
    DEFAULT_TRIP,
    books,
    append_parquet_files,
    expense,
    fuel_row,
    load,
    load_row,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.odd_data import generate_edge_case_tables

FINAL_TABLES = {
    "expense_intake": intake.intake_status,
    "trip_linking": lambda snapshot: snapshot.read(links.FUEL_LINKS),
    "monthly_expenses": lambda snapshot: snapshot.read(totals.MONTHLY_EXPENSES),
    "fuel_price_windows": lambda snapshot: snapshot.read(totals.FUEL_PRICE_WINDOWS),
    "load_profit": totals.current_load_profit,
}


def catch_up(stream_name, input_dir, store):
    build_stream, inputs = STREAMS[stream_name]
    return build_stream(
        *(reader(store.spark, str(input_dir), spec) for reader, spec in inputs), store
    ).catch_up()


def run_with_crashes(stream_name, input_dir, store, monkeypatch):
    """Run the stream over three input batches and return the final snapshot.

    The first batch fails just before its commit and the second fails just after.
    """
    tables = generate_edge_case_tables()
    original_create_text = FileSystem.create_text

    def make_failing_create_text(after_commit: bool):
        def failing_create_text(self, path, text):
            is_batch_commit = '"batch_id": -1' not in text
            if after_commit or not is_batch_commit:
                original_create_text(self, path, text)
            if is_batch_commit:
                raise ConnectionError("storage went away")

        return failing_create_text

    for batch_index in range(3):
        for reader, spec in STREAMS[stream_name][1]:
            table_name = (
                spec.sheet if reader in (read_sheet, stream_sheet) else spec.name
            )
            if reader not in (read_sheet, read_table):
                append_parquet_files(
                    input_dir, **{table_name: tables[table_name][batch_index::3]}
                )
            elif batch_index == 0:
                append_parquet_files(input_dir, **{table_name: tables[table_name]})
        if batch_index < 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="storage went away"
            ):
                patch.setattr(
                    FileSystem,
                    "create_text",
                    make_failing_create_text(after_commit=batch_index == 1),
                )
                catch_up(stream_name, input_dir, store)
        if batch_index != 1:
            catch_up(stream_name, input_dir, store)
    assert store.snapshot().batch_id == 2
    return store.snapshot()


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_stream_matches_batch_result_after_crash_recovery(
    tmp_path, store, monkeypatch, name
):
    result_df = FINAL_TABLES[name](
        run_with_crashes(name, tmp_path / "input", store, monkeypatch)
    )
    assert_matches_sql(
        result_df,
        str(tmp_path / "input"),
        getattr(duckdb_sql, f"STREAM_{name.upper()}"),
    )


def test_dedup_emits_each_receipt_once_with_one_of_its_ids(
    tmp_path, store, monkeypatch
):
    output_rows = collect_sorted_rows(
        run_with_crashes("receipt_dedup", tmp_path, store, monkeypatch).read(
            intake.DISTINCT_EXPENSES
        )
    )
    input_rows = fetch_sql_rows(
        str(tmp_path),
        f"SELECT {', '.join(EXPENSES.alike_columns)}, expense_id FROM expenses",
    )
    assert_same_rows(
        [row[:-1] for row in output_rows], {row[:-1] for row in input_rows}
    )
    assert set(output_rows) < set(input_rows)


def test_unmatched_receipt_links_to_latest_valid_load_as_loads_arrive(tmp_path, store):
    append_parquet_files(tmp_path, fuel_sheet=[fuel_row(2)])
    for new_loads, expected_load_row in [
        ([], None),
        ([load_row(5)], 5),
        ([load_row(9)], 9),
        ([load_row(7), load_row(11, miles="")], 9),
    ]:
        append_parquet_files(tmp_path, load_sheet=new_loads)
        assert collect_sorted_rows(
            catch_up("trip_linking", tmp_path, store).read(links.FUEL_LINKS)
        ) == [(2, DEFAULT_TRIP, 100, expected_load_row)]


def test_relinking_receipt_preserves_other_links_in_same_month(tmp_path, store):
    other_trip = DEFAULT_TRIP.replace("Birch, BB", "Elm, EE")
    append_parquet_files(
        tmp_path,
        load_sheet=[load_row(5)],
        fuel_sheet=[fuel_row(2), fuel_row(3, other_trip)],
    )
    catch_up("trip_linking", tmp_path, store)
    append_parquet_files(tmp_path, load_sheet=[load_row(6, dropoff="Elm, EE")])
    links_df = catch_up("trip_linking", tmp_path, store).read(links.FUEL_LINKS)
    assert collect_sorted_rows(links_df, "sheet_row", "load_row") == [(2, 5), (3, 6)]


def test_new_receipts_for_trip_do_not_rewrite_existing_links(tmp_path, store):
    append_parquet_files(tmp_path, load_sheet=[load_row(5)], fuel_sheet=[fuel_row(2)])
    before = catch_up("trip_linking", tmp_path, store)
    append_parquet_files(
        tmp_path,
        load_sheet=[load_row(4), load_row(6, dropoff="Elm, EE")],
        fuel_sheet=[fuel_row(3)],
    )
    after = catch_up("trip_linking", tmp_path, store)
    assert collect_sorted_rows(
        after.read(links.FUEL_LINKS), "sheet_row", "load_row"
    ) == [(2, 5), (3, 5)]
    assert set(before.paths(links.FUEL_LINKS)) < set(after.paths(links.FUEL_LINKS))


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, store):
    append_parquet_files(tmp_path, expenses=[])
    query = totals.monthly_expenses(
        stream_table(spark, str(tmp_path), EXPENSES), store
    ).follow("1 second")
    try:
        for receipt_count in (1, 2):
            append_parquet_files(tmp_path, expenses=[expense(receipt_count, 1)])
            query.processAllAvailable()
            assert collect_sorted_rows(
                store.read(totals.MONTHLY_EXPENSES), "receipt_count"
            ) == [(receipt_count,)]
    finally:
        query.stop()


def test_late_receipt_rewrites_only_its_partition(tmp_path, store):
    append_parquet_files(
        tmp_path,
        expenses=[expense(1, 1, on="2020-01-05"), expense(2, 1, on="2025-12-31")],
    )
    before = catch_up("monthly_expenses", tmp_path, store)
    append_parquet_files(tmp_path, expenses=[expense(3, 1, on="2020-01-06")])
    after = catch_up("monthly_expenses", tmp_path, store)
    assert collect_sorted_rows(after.read(totals.MONTHLY_EXPENSES)) == [
        ("2020-01", "Food", 2, 20),
        ("2025-12", "Food", 1, 10),
    ]
    assert (
        len(
            set(before.paths(totals.MONTHLY_EXPENSES))
            & set(after.paths(totals.MONTHLY_EXPENSES))
        )
        == 1
    )


def test_stream_rejects_store_with_missing_checkpoint(tmp_path, store):
    with store.publishing(batch_id=4):
        pass
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        catch_up("monthly_expenses", append_parquet_files(tmp_path, expenses=[]), store)


def test_receipt_appends_one_change_row_until_changes_are_merged(
    tmp_path, store, monkeypatch
):
    append_parquet_files(
        tmp_path,
        loads=[load(load_id) for load_id in range(5)],
        fuel_stops=[],
        expenses=[expense(1, 1)],
    )
    before = catch_up("load_profit", tmp_path, store)
    after = catch_up(
        "load_profit", append_parquet_files(tmp_path, expenses=[expense(2, 1)]), store
    )
    assert after.paths(totals.LOAD_PROFIT) == before.paths(totals.LOAD_PROFIT)
    assert collect_sorted_rows(
        after.read(totals.PROFIT_CHANGES), "load_id", "net_profit"
    ) == [(1, 980), (1, 990)]

    monkeypatch.setattr(totals, "MIN_FOLD_BYTES", 0)
    merged = catch_up(
        "load_profit", append_parquet_files(tmp_path, expenses=[expense(3, 4)]), store
    )
    assert totals.PROFIT_CHANGES not in merged.tables
    assert collect_sorted_rows(totals.current_load_profit(merged), "net_profit") == [
        (980,),
        (990,),
        (1000,),
        (1000,),
        (1000,),
    ]


def test_dedup_keeps_one_state_row_per_receipt_and_limits_folder_count(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 2)
    append_parquet_files(tmp_path, expenses=[])
    query = intake.receipt_dedup(
        stream_table(spark, str(tmp_path), EXPENSES), store
    ).follow("0 seconds")
    try:
        for batch_index in range(3):
            append_parquet_files(
                tmp_path,
                expenses=[
                    expense(100 * batch_index + i, 1, amount=i % 2 * batch_index)
                    for i in range(99)
                ],
            )
            query.processAllAvailable()
        assert [
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ] == [3]
    finally:
        query.stop()
    assert store.read(intake.DISTINCT_EXPENSES).count() == 3
    assert len(store.snapshot().paths(intake.DISTINCT_EXPENSES)) <= 2
