from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from haulbook.plans import upkeep
from haulbook.sources.files import FileSystem
from haulbook.sources.store import TableStore
from tests.build import create_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_data import generate_edge_case_tables


def publish(store, df, appending=False) -> str:
    with store.publishing() as txn:
        (txn.append if appending else txn.replace)("a", df)
    return txn.pending.paths("a")[-1]


def test_vacuum_lists_but_does_not_delete_folders_from_other_runs(spark, store):
    folders = [publish(store, spark.range(1)) for _ in range(3)]
    Path(store.root, "data/a/put there by hand").mkdir()
    reopened_store = TableStore(spark, store.root)
    with store.publishing() as open_txn:
        open_txn.replace("a", spark.range(1))
        assert (
            upkeep.find_superseded_folders(reopened_store, keep_versions=2)
            == folders[:1]
        )
        assert upkeep.vacuum_store(reopened_store) == ([], folders[:2])
    assert all(Path(folder).exists() for folder in folders)


def test_vacuum_deletes_own_superseded_and_aborted_folders_but_skips_open_transaction(
    spark, store
):
    superseded_folder, current_folder = (
        publish(store, spark.range(row_count)) for row_count in (1, 2)
    )
    with pytest.raises(KeyboardInterrupt), store.publishing() as aborted_txn:
        aborted_txn.replace("a", spark.range(3))
        raise KeyboardInterrupt
    with store.publishing() as open_txn:
        open_txn.replace("b", spark.range(4))
        assert set(upkeep.vacuum_store(store).freed) == {
            superseded_folder,
            *aborted_txn.pending.paths("a"),
        }
    assert upkeep.vacuum_store(store) == ([], [])
    assert list(Path(store.root, "data/a").iterdir()) == [Path(current_folder)]
    assert [store.read(table_name).count() for table_name in "ab"] == [2, 4]


def test_vacuum_retains_folder_while_any_partition_is_current(spark, store):
    for rows in ([("2025-01", 1), ("2025-02", 2)], [("2025-02", 3)], [("2025-02", 4)]):
        with store.publishing() as txn:
            txn.replace_partitions(
                "a", create_df(spark, "month string, value int", rows), col("month")
            )
    for expected_deleted_count in (1, 2):
        assert list(map(len, upkeep.vacuum_store(store))) == [expected_deleted_count, 0]
        assert collect_sorted_rows(upkeep.compact(store, "a").read("a")) == [
            ("2025-01", 1),
            ("2025-02", 4),
        ]


def test_compaction_preserves_rows_even_if_commit_fails(spark, store, monkeypatch):
    expenses = generate_edge_case_tables()["expenses"]
    for batch_index in range(3):
        publish(
            store,
            create_df(spark, "expenses", expenses[batch_index::3]),
            appending=True,
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "create_text", lambda *_: 1 / 0)
        upkeep.compact(store, "a")
    assert_same_rows(store.read("a"), expenses)

    assert len(upkeep.compact(store, "a").read("a").inputFiles()) == 1
    publish(store, create_df(spark, "expenses", expenses[:1]), appending=True)
    assert_same_rows(store.read("a"), expenses + expenses[:1])


def test_compaction_splits_compressible_data_by_uncompressed_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "TARGET_FILE_BYTES", 16 * 2**20)
    publish(
        store, spark.range(400_000).withColumn("notes", lit("x" * 100)), appending=True
    )
    compacted_df = upkeep.compact(store, "a").read("a")
    rows_per_file = [
        row_count
        for _, row_count in collect_sorted_rows(
            compacted_df.groupBy(col("_metadata.file_path")).count()
        )
    ]
    assert (
        len(rows_per_file) == 4
        and sum(rows_per_file) == 400_000
        and max(rows_per_file) < 160_000
    )


def test_incremental_compaction_limits_folder_count_and_skips_large_old_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_FOLDERS", 3)
    large_folder = publish(store, spark.range(10, 50_000), appending=True)
    for row_id in range(10):
        with store.publishing() as txn:
            txn.append("a", spark.range(row_id, row_id + 1, 1, 1))
            upkeep.compact_recent_folders(txn)
        assert (
            len(txn.pending.paths("a")) <= 3
            and txn.pending.paths("a")[0] == large_folder
        )
    assert collect_sorted_rows(store.read("a")) == list(zip(range(50_000)))
