"""Read tables from a data folder, where each is stored as a `<name>.parquet` file or folder.

A warehouse written by a reload can also serve as the data folder for its three tables, for batch reads only.
All schemas are explicit, so opening a table reads no Parquet footers and triggers no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.schema import TAB_EXPORTS_SCHEMA, TABLES, Books, TableSpec, Workbook
from haulbook.sources.store import TableStore

# Streams process a backlog in micro-batches of about this size, which limits the work lost on a restart.
MAX_BYTES_PER_BATCH = 256 * 2**30


class NotStreamable(ValueError):
    """Raised when the data folder has no file or folder for the table that can be used as a streaming source."""


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_tables(spark, data_dir, spec)[0]


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables. If `data_dir` is a warehouse, they all come from the same snapshot."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if snapshot.tables:
        return [snapshot.read(spec.name) for spec in specs]
    return [
        spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")
        for spec in specs
    ]


def read_books(spark: SparkSession, data_dir: str) -> Books:
    return Books(*read_tables(spark, data_dir, *TABLES))


def read_sheet(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.sheet_schema).parquet(
        f"{data_dir}/{spec.sheet}.parquet"
    )


def read_workbook(spark: SparkSession, data_dir: str) -> Workbook:
    return Workbook(*(read_sheet(spark, data_dir, spec) for spec in TABLES))


def read_tab_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports: one row per file delivery, with its export id, tab and content."""
    return spark.read.schema(TAB_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/tab_exports.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Return a streaming DataFrame over the files that arrive in the table's folder."""
    return _read_table_stream(spark, data_dir, spec.name, spec.schema)


def stream_sheet(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Return a streaming DataFrame over the files that arrive in the sheet's folder."""
    return _read_table_stream(spark, data_dir, spec.sheet, spec.sheet_schema)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Open a Parquet file stream. Fail fast on a missing path, where the stream would silently wait for files."""
    store = TableStore(spark, data_dir)
    if name in store.snapshot().tables:
        raise NotStreamable(
            f"{data_dir} is a warehouse, whose tables are replaced rather than added to. "
            f"Stream the folder that {name}.parquet is delivered to, or run the batch report."
        )
    if not store.files.exists(f"{data_dir}/{name}.parquet"):
        raise NotStreamable(f"There is no {name}.parquet in {data_dir} to stream.")
    # A file stream source requires a folder or a glob. Using a glob lets the name also match a single file.
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
