from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from haulbook.sources.scratch import scratch_scope, get_shared_folder, stage
from tests.build import create_df
from tests.compare import collect_sorted_rows


def test_publish_is_atomic_with_snapshot_isolation(spark, store):
    with store.publishing() as txn:
        txn.replace("a", spark.range(1))
        txn.replace("b", spark.range(1))
    initial_snapshot = store.snapshot()
    with store.publishing() as txn:
        txn.replace("a", spark.range(2))
        assert store.read("a").count() == 1
        txn.append("b", spark.range(2))
    assert [
        snapshot.read(name).count()
        for snapshot in (initial_snapshot, store.snapshot())
        for name in "ab"
    ] == [1, 1, 2, 3]


def test_snapshot_resolves_latest_version(store):
    for version in range(19):
        assert store.snapshot().version == version
        with store.publishing():
            pass


def test_failed_publish_rolls_back_and_deletes_data_files(spark, store):
    with pytest.raises(ZeroDivisionError), store.publishing() as txn:
        txn.replace("a", spark.range(1))
        raise ZeroDivisionError
    with pytest.raises(LookupError, match="'a'"):
        store.read("a")
    assert not list(Path(store.root).rglob("*.parquet"))


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.publishing() as outer_txn:
        outer_txn.replace("a", spark.range(1))
        with store.publishing() as inner_txn:
            inner_txn.replace("a", spark.range(2))
    assert store.read("a").count() == 2


def test_replace_partitions_preserves_other_partition_files(spark, store):
    for rows in (
        [("2025-01", 1), ("2025-02", 2), ("2025-02", 3)],
        [("2025-02", 4), ("2025-03", 5)],
    ):
        with store.publishing() as txn:
            txn.replace_partitions(
                "a", create_df(spark, "month string, value int", rows), col("month")
            )
    assert collect_sorted_rows(store.read("a")) == [
        ("2025-01", 1),
        ("2025-02", 4),
        ("2025-03", 5),
    ]
    assert store.snapshot().paths("a", ["2025-01"]) == txn.base.paths("a", ["2025-01"])


def test_csv_round_trip_preserves_strings_and_nulls(spark, store):
    rows = list(
        enumerate(
            [
                None,
                "",
                " a ",
                "a\r\nb",
                "a\rb",
                '"',
                '""',
                "x\\",
                'a\\"b',
                "N/A",
                "null",
                "#",
                "né 👍",
            ]
        )
    )
    with store.publishing() as txn:
        txn.replace("a", create_df(spark, "number int, text string", rows), "csv")
    assert collect_sorted_rows(store.read("a")) == rows


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        staged_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not staged_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
