"""A versioned table store with atomic multi-table commits.

Overwriting three Parquet folders sequentially would expose a mix of old and new data to readers, and a
failure partway through would lose the old data. Instead, a job writes to new folders and commits by
creating a small numbered manifest that lists the folders of each table::

    <root>/data/<table>/v7-<id>/part-*.parquet
    <root>/versions/0000000007.json

Readers use the latest version. Published files are immutable. A store supports one writer at a
time; a second writer that started from the same version fails when it publishes.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Container, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.operators.partitioning import is_broadcastable, spread
from haulbook.schema import TABLES, Books
from haulbook.sources.files import FileSystem, ManagedFolder

_COMMON_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": _COMMON_CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}
READ_OPTIONS = {
    "parquet": {},
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
    # `nullValue` is a sentinel that never occurs in the data.
    "csv": _COMMON_CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0no value\0"},
}
PARTITION = "part"
UNPARTITIONED = "all"


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `folders` maps each partition to its data folders, relative to the store root."""

    file_format: str
    schema: dict
    folders: dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """The store's tables at one version. `batch_id` is the last streaming micro-batch applied to them."""

    store: TableStore
    version: int = 0
    batch_id: int = -1
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise LookupError(
                f"No table {name!r} has been published in {self.store.root}"
            )
        return self.tables[name]

    def paths(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the given partitions."""
        folders = self.table(name).folders
        partition_values = folders if partitions is None else partitions
        return [
            f"{self.store.root}/{folder}"
            for value in partition_values
            for folder in folders.get(value, [])
        ]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.read_paths(name, self.paths(name, partitions))

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        table = self.table(name)
        reader = self.store.spark.read.schema(StructType.fromJson(table.schema))
        return (
            reader.format(table.file_format)
            .options(**READ_OPTIONS[table.file_format])
            .load(paths)
        )

    def books(self) -> Books:
        """Read the three warehouse tables at this version."""
        return Books(*(self.read(spec.name) for spec in TABLES))


class Draft:
    """The next version of the store, not yet committed. Different tables may be written from different threads."""

    def __init__(self, base: Snapshot, pending: Snapshot):
        self.base = base
        self.pending = pending
        self.written: list[ManagedFolder] = []
        self._store = base.store

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the table with `df`."""
        self._record(
            name, df, {UNPARTITIONED: [self._write(name, df, file_format)]}, file_format
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting existing files, and return the new rows read back from storage."""
        folder = self._write(name, df)
        folders = self._folders(name)
        folders.setdefault(UNPARTITIONED, []).append(folder)
        self._record(name, df, folders)
        return self._store.spark.read.schema(df.schema).parquet(
            f"{self._store.root}/{folder}"
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        keeping: Container[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched.

        Partitions listed in `keeping` are appended to instead. `partition_expr` must produce low-cardinality,
        path-safe values, such as months. Large partitions are written by multiple tasks.
        """
        partitioned = df.withColumn(PARTITION, partition_expr)
        partitioned = (
            spread(partitioned, PARTITION)
            if is_broadcastable(df)
            else partitioned.hint("rebalance", PARTITION)
        )
        folder = self._write(name, partitioned, partitionBy=PARTITION)
        folders = self._folders(name)
        for partition_dir in self._store.files.list_names(
            f"{self._store.root}/{folder}"
        ):
            partition_value = partition_dir.removeprefix(f"{PARTITION}=")
            retained_folders = (
                folders.get(partition_value, []) if partition_value in keeping else []
            )
            folders[partition_value] = [*retained_folders, f"{folder}/{partition_dir}"]
        self._record(name, df, folders)

    def merge_folders(
        self, name: str, partition: str, source_folders: Container[str], df: DataFrame
    ) -> None:
        """Compact a partition by replacing its `source_folders` with a single folder containing `df`."""
        folders = self._folders(name)
        file_format = self.pending.table(name).file_format
        retained = [
            folder for folder in folders[partition] if folder not in source_folders
        ]
        self._record(
            name,
            df,
            folders | {partition: [*retained, self._write(name, df, file_format)]},
            file_format,
        )

    def drop(self, *names: str) -> None:
        """Drop the named tables from the new version, if they exist."""
        for name in names:
            self.pending.tables.pop(name, None)

    def _write(
        self, name: str, df: DataFrame, file_format: str = "parquet", **save_kwargs: str
    ) -> str:
        folder = self._store.files.new_folder(
            f"{self._store.root}/data/{name}", f"v{self.pending.version}"
        )
        self.written.append(folder)
        df.write.save(
            folder.path, file_format, **save_kwargs, **WRITE_OPTIONS[file_format]
        )
        return folder.path.removeprefix(f"{self._store.root}/")

    def _folders(self, name: str) -> dict[str, list[str]]:
        return (
            deepcopy(self.pending.tables[name].folders)
            if name in self.pending.tables
            else {}
        )

    def _record(
        self,
        name: str,
        df: DataFrame,
        folders: dict[str, list[str]],
        file_format: str = "parquet",
    ) -> None:
        self.pending.tables[name] = StoredTable(
            file_format, df.schema.jsonValue(), folders
        )


class TableStore:
    """Versioned tables under `root`, which is created on the first write.

    `closed_folders` tracks the data folders left by this instance's finished drafts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.closed_folders: set[ManagedFolder] = set()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a committed version, by default the latest. It remains readable after later commits."""
        version = version or self._newest_version()
        return self._open(version) if version else Snapshot(self)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def publishing(self, batch_id: int | None = None) -> Iterator[Draft]:
        """Yield a draft and commit its tables atomically on exit. Roll back if the block raises."""
        base = self.snapshot()
        pending = Snapshot(
            self,
            base.version + 1,
            base.batch_id if batch_id is None else batch_id,
            dict(base.tables),
        )
        draft = Draft(base, pending)
        try:
            yield draft
        except Exception:
            while draft.written:
                draft.written.pop().discard()
            raise
        else:
            tables = {
                name: asdict(table) for name, table in sorted(pending.tables.items())
            }
            manifest = json.dumps({"batch_id": pending.batch_id, "tables": tables})
            self.files.create_text(self._version_file(pending.version), manifest)
        finally:
            self.closed_folders.update(draft.written)

    def declare(self, schemas: Mapping[str, StructType]) -> None:
        """Publish an empty table for each name missing from the store, so it can be read before any data arrives."""
        missing_tables = schemas.keys() - self.snapshot().tables.keys()
        if missing_tables:
            with self.publishing() as draft:
                for name in missing_tables:
                    draft.pending.tables[name] = StoredTable(
                        "parquet", schemas[name].jsonValue(), {}
                    )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so this takes O(log n) probes."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _open(self, version: int) -> Snapshot:
        manifest = json.loads(self.files.read_text(self._version_file(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, manifest["batch_id"], tables)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"


def parse_folder_version(folder: str) -> int:
    """Parse the version from a data folder's name, or return 0 if the folder was not written by a draft."""
    match = re.search(r"/v(\d+)-[0-9a-f]{32}$", folder)
    return int(match[1]) if match else 0
