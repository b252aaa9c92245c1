"""Table store maintenance: small-file compaction and cleanup of superseded data folders."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from haulbook.sources.store import Draft, Snapshot, TableStore, parse_folder_version

# Uncompressed size, because the task that writes a file sorts its rows first.
TARGET_FILE_BYTES = 256 * 2**20
MIN_FILE_ROWS = 100_000
MAX_FOLDERS = 16
VALUE_BYTES = 8
SORT_BYTES_PER_ROW = 32


class CleanupResult(NamedTuple):
    """Folders deleted by a vacuum (`freed`) and superseded folders from other runs that were skipped (`left`)."""

    freed: list[str]
    left: list[str]


def compact(store: TableStore, name: str) -> Snapshot:
    """Compact each partition of a table into a few large files, sorted by the first column (the id).

    The data is unchanged. Readers use the old files until the new ones are published, and appends are unaffected.
    """
    with store.publishing() as draft:
        for partition, folders in draft.base.table(name).folders.items():
            df = draft.base.read(name, [partition])
            row_count, size_bytes = _estimate_uncompressed_size(df)
            num_files = max(
                min(
                    math.ceil(size_bytes / TARGET_FILE_BYTES),
                    row_count // MIN_FILE_ROWS,
                ),
                1,
            )
            sort_keys = df.columns[0], xxhash64(*df.columns)
            sorted_df = df.repartitionByRange(
                num_files, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            draft.merge_folders(name, partition, folders, sorted_df)
    return draft.pending


def compact_recent_folders(draft: Draft) -> None:
    """Compact the newest folders of each partition that has more than `MAX_FOLDERS`.

    Compaction is size-tiered: starting from the newest, folders are merged while the next is no larger than
    their combined size. A large old folder is therefore rewritten only once as much new data has been appended.
    """
    store = draft.base.store
    for table_name, table in list(draft.pending.tables.items()):
        for partition, folders in table.folders.items():
            if len(folders) > MAX_FOLDERS:
                paths = draft.pending.paths(table_name, [partition])
                sizes = list(map(store.files.size, paths))
                merge_count = 2
                while merge_count < len(sizes) and sizes[-merge_count - 1] <= sum(
                    sizes[-merge_count:]
                ):
                    merge_count += 1
                df = draft.pending.read_paths(table_name, paths[-merge_count:]).hint(
                    "rebalance"
                )
                draft.merge_folders(table_name, partition, folders[-merge_count:], df)


def find_superseded_folders(store: TableStore, keep_versions: int = 2) -> list[str]:
    """Return job-written folders that no retained version references and that can no longer be published.

    A folder is named after its target version. Until that version exists, its job may still be running.
    """
    latest_version = store.snapshot().version
    data_dir = f"{store.root}/data"
    in_use = _get_referenced_folders(store, keep_versions)
    table_dirs = (f"{data_dir}/{name}" for name in store.files.list_names(data_dir))
    folders = (
        f"{table_dir}/{name}"
        for table_dir in table_dirs
        for name in store.files.list_names(table_dir)
    )
    return [
        folder
        for folder in folders
        if 0 < parse_folder_version(folder) <= latest_version and folder not in in_use
    ]


def vacuum_store(store: TableStore, keep_versions: int = 1) -> CleanupResult:
    """Delete superseded table data and aborted drafts written through this `store` instance.

    Open drafts are skipped. The library never deletes data written by another run, so those folders are
    only reported, for a retention policy to handle. Reads of versions older than the retained ones will fail.
    """
    closed_folders = list(store.closed_folders)
    in_use = _get_referenced_folders(store, keep_versions)
    unused = [folder for folder in closed_folders if folder.path not in in_use]
    for folder in unused:
        folder.discard()
        store.closed_folders.discard(folder)
    return CleanupResult(
        sorted(folder.path for folder in unused),
        find_superseded_folders(store, keep_versions),
    )


def _estimate_uncompressed_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated size in bytes during a sort. The on-disk size may be much smaller."""
    fixed_width_types = BooleanType, DateType, NumericType, TimestampType
    df = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    variable_width_columns = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    )
    size_exprs = (
        f"coalesce(sum(octet_length(string({name}))), 0)"
        for name in variable_width_columns
    )
    row_count, *column_sizes = df.selectExpr("count(*)", *size_exprs).first()
    return row_count, row_count * (
        SORT_BYTES_PER_ROW + VALUE_BYTES * len(df.columns)
    ) + sum(column_sizes)


def _get_referenced_folders(store: TableStore, keep_versions: int) -> set[str]:
    latest_version = store.snapshot().version
    snapshots = map(
        store.snapshot,
        range(latest_version, max(latest_version - max(keep_versions, 1), 0), -1),
    )
    paths = {
        path
        for snapshot in snapshots
        for name in snapshot.tables
        for path in snapshot.paths(name)
    }
    # Include parent paths, because a partition directory is one level below the folder its draft wrote.
    return paths | {path.rpartition("/")[0] for path in paths}
