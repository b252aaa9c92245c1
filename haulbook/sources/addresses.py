"""Stable paths and view names for the latest published reports, for consumers outside this library.

A CSV table is copied to `<folder>/<name>.csv`. A Parquet table gets a view in the session's catalog, and
`<folder>/views.sql` defines the same views for sessions that don't share that catalog. Each run overwrites
these pointers in place; data files from previous runs are left untouched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from haulbook.session import run_concurrently
from haulbook.sources.store import READ_OPTIONS, Draft, Snapshot, TableStore

VIEWS_FILE = "views.sql"


def build_view_name(store: TableStore, name: str) -> str:
    """Build a view name from the store's folder name, eight hex digits of its URI's SHA-256, and the table name."""
    root_uri = store.files.qualified(store.root)
    prefix = re.sub(r"[^a-z0-9]+", "_", root_uri.rpartition("/")[2].lower())
    return f"{prefix}_{hashlib.sha256(root_uri.encode()).hexdigest()[:8]}_{name}"


def address(snapshot: Snapshot, name: str) -> str:
    """Return the stable CSV path or view name that points to the table's latest data."""
    is_csv = snapshot.table(name).file_format == "csv"
    return (
        f"{snapshot.store.root}/{name}.csv"
        if is_csv
        else build_view_name(snapshot.store, name)
    )


def read_published_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read the table's current data through its stable CSV path or view."""
    spark = snapshot.store.spark
    table = snapshot.table(name)
    if table.file_format == "csv":
        return spark.read.csv(
            address(snapshot, name),
            StructType.fromJson(table.schema),
            **READ_OPTIONS["csv"],
        )
    return spark.table(address(snapshot, name))


def update_table_pointers(draft: Draft, names: Iterable[str]) -> None:
    """Update the CSV copies and views of the named tables to match the published draft.

    Each table must be stored in a single folder. For a dropped table, the CSV is emptied or the view is dropped.
    """
    snapshot = draft.pending
    store = draft.pending.store
    all_tables = draft.base.tables | snapshot.tables
    statements = []
    for name in sorted(all_tables.keys() & names):
        if all_tables[name].file_format == "csv":
            store.files.rewrite_text(
                f"{store.root}/{name}.csv", _read_csv_text(snapshot, name)
            )
        elif name in snapshot.tables:
            folder = store.files.qualified(*snapshot.paths(name)).replace("`", "``")
            statements.append(
                f"CREATE OR REPLACE VIEW {build_view_name(store, name)} AS SELECT * FROM parquet.`{folder}`"
            )
        else:
            statements.append(f"DROP VIEW IF EXISTS {build_view_name(store, name)}")
    store.files.rewrite_text(
        f"{store.root}/{VIEWS_FILE}",
        "".join(f"{statement};\n" for statement in statements),
    )
    run_concurrently(
        store.spark, [partial(store.spark.sql, statement) for statement in statements]
    )


def _read_csv_text(snapshot: Snapshot, name: str) -> str:
    """Read a CSV table on the driver. These tables cover only the three key trips, so each is one small file."""
    fs = snapshot.store.files
    folders = snapshot.paths(name) if name in snapshot.tables else []
    return "".join(
        fs.read_text(f"{folder}/{file}")
        for folder in folders
        for file in fs.list_names(folder)
    )
