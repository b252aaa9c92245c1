"""Parse, validate and land raw CSV exports. Input has one row per file, with `export_id`, `tab` and `content`."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    posexplode_outer,
    when,
)

from haulbook.functions.csv_text import (
    split_csv_cells,
    split_csv_records,
    parse_header,
    unquoted,
)
from haulbook.schema import TABLES
from haulbook.session import get_shuffle_partitions
from haulbook.sources.files import FileSystem

TABS = [spec.tab for spec in TABLES]


def parse_export_cells(exports: DataFrame) -> DataFrame:
    """Explode each distinct export into one row per data record and header column. Empty and missing cells are null."""
    return (
        _deduplicate_exports(exports)
        .withColumn("records", split_csv_records("content"))
        .withColumn("header", parse_header(get("records", 0)))
        .select(
            "export_id",
            "tab",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("cells", split_csv_cells("record"))
        .select("*", posexplode_outer("header").alias("index", "column_name"))
        .withColumn("value", unquoted(get("cells", "index")))
        .selectExpr(
            "export_id",
            "tab",
            "bigint(record_no) AS record_no",
            "index + 1 AS column_no",
            "column_name",
            "nullif(value, '') AS value",
        )
    )


def check_export_headers(exports: DataFrame) -> DataFrame:
    """Validate each export's header against its tab's. Only headers and counts are shuffled, not file contents."""
    deliveries = exports.withColumn("records", split_csv_records("content")).selectExpr(
        "export_id",
        "tab",
        "get(records, 0) AS header",
        "bigint(greatest(size(records) - 1, 0)) AS record_count",
    )
    validated = validate_headers(
        deliveries.groupBy(deliveries.columns).agg(count("*").alias("deliveries"))
    )
    return validated.select(
        "export_id",
        "tab",
        "deliveries",
        "record_count",
        "missing_headers",
        "extra_headers",
        "accepted",
    )


def land_exports(exports: DataFrame, folder: str) -> None:
    """Write each distinct export to `<folder>/tab=<tab>/`, with file names that sort by export id.

    `folder` must not already exist.
    """
    tab = when(col("tab").isin(TABS), col("tab")).otherwise("UNKNOWN")
    fs = FileSystem(exports.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    if mounted_path := fs.mounted_path(folder):
        fs.make_folder(folder)
        _write_to_mounted_folder(
            _deduplicate_exports(exports).withColumn("tab", tab), mounted_path
        )
    else:
        files = _deduplicate_exports(
            exports.repartitionByRange(
                get_shuffle_partitions(exports.sparkSession), "export_id"
            )
        )
        sorted_files = (
            files.withColumn("tab", tab)
            .sortWithinPartitions("tab", "export_id")
            .select("tab", "content")
        )
        sorted_files.write.partitionBy("tab").option("maxRecordsPerFile", 1).text(
            folder
        )


def validate_headers(files: DataFrame) -> DataFrame:
    """Parse `header` into column names, and add `missing_headers`, `extra_headers` and `accepted`."""
    when_clauses = " ".join(
        f"WHEN '{spec.tab}' THEN array{tuple(spec.headers.values())}" for spec in TABLES
    )
    parsed = files.withColumns(
        {
            "header": coalesce(parse_header("header"), array()),
            "expected": expr(f"CASE tab {when_clauses} ELSE array() END"),
        }
    )
    return parsed.selectExpr(
        *files.columns,
        "array_except(expected, header) AS missing_headers",
        "filter(header, name -> NOT array_contains(expected, name)) AS extra_headers",
        "size(expected) > 0 AND size(array_except(expected, header)) = 0 AS accepted",
    )


def _deduplicate_exports(exports: DataFrame) -> DataFrame:
    return exports.dropDuplicates(["export_id"])


def _write_to_mounted_folder(exports: DataFrame, folder: str) -> None:
    """Write the files directly from the executors. Each write is atomic, and task retries are idempotent.

    This bypasses Spark's writer, which on a mounted file system adds a checksum file per output file, may
    spawn a process for both, and moves them into place sequentially after the tasks finish.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        temp_name = f"_{uuid.uuid4().hex}"
        for export_id, tab, content in rows:
            sortable_id = "" if export_id is None else f"{export_id + 2**63:020d}"
            temp_path = Path(folder, f"tab={tab}", temp_name)
            temp_path.parent.mkdir(exist_ok=True)
            temp_path.write_bytes((content or b"") + b"\n")
            temp_path.replace(temp_path.with_name(f"part-{sortable_id}.txt"))

    exports.selectExpr("export_id", "tab", "binary(content)").foreachPartition(
        write_partition
    )
