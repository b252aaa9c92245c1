"""Read CSV files of any size as numbered records, using multiple tasks per file.

Quoted cells can span lines, which normally makes a file non-splittable. Here files are read as plain text
and split into blocks. A line starts a record if an even number of quotes precede it, so each block counts
its records for both possible starting states: outside quotes and inside quotes. Cumulative sums over the
blocks then determine each block's actual starting state and its record offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_list, expr, sort_array, struct

from haulbook.session import overriding
from haulbook.sources.scratch import stage

SO_FAR_IN_BLOCK = (
    "OVER (PARTITION BY path, block ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
)
SO_FAR_IN_FILE = "OVER (PARTITION BY path ORDER BY block ROWS UNBOUNDED PRECEDING)"
RECORD_STARTS = "if(block_parity = 0, starts_if_outside, starts_if_inside)"
# Spark's default file open cost of 4 MB would create a task for every few dozen small files.
OPEN_COST = "128k"


def read_records(
    spark: SparkSession, folder: str, group: Column
) -> tuple[DataFrame, DataFrame]:
    """Read all files under `folder` recursively and return their records and a per-file summary.

    Records have `path`, `record_no` (zero-based), `record` and `group`. They are materialized once and
    partitioned by `group`, an expression over `path`. The summary has `path`, the `records` count and
    `quotes_closed`; a file with an unclosed quote yields no records.
    """
    # Materialize the lines so that each file is read once and every step sees the same block boundaries.
    with overriding(spark, {"spark.sql.files.openCostInBytes": OPEN_COST}):
        lines = stage(_read_lines(spark, folder))
    blocks = stage(_compute_block_offsets(lines))
    lines_with_offsets = lines.join(
        blocks.filter("quotes_closed").hint("shuffle_hash"), ["path", "block"]
    )
    numbered_lines = lines_with_offsets.withColumn(
        "record_no", expr(f"records_before + {RECORD_STARTS} - 1")
    )
    records = stage(
        _merge_multiline_records(numbered_lines).withColumn("group", group), by="group"
    )
    return records, blocks.groupBy("path", "quotes_closed").agg(
        F.sum("records").alias("records")
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text lines with their quote parity and running record counts within each block.

    `flips` is 1 if the line has an odd number of quotes; `parity` is 1 if the block's preceding lines do in total.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
        r"value IN ('', '\r') AS is_empty",
    )
    return lines.selectExpr(
        "*", f"(sum(flips) {SO_FAR_IN_BLOCK} - flips) % 2 AS parity"
    ).selectExpr(
        "*",
        f"sum(int(parity = 0 AND NOT is_empty)) {SO_FAR_IN_BLOCK} AS starts_if_outside",
        f"sum(int(parity = 1 AND NOT is_empty)) {SO_FAR_IN_BLOCK} AS starts_if_inside",
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's `block_parity` (1 if it starts inside quotes), `records` and `records_before` offset."""
    block_totals = lines.groupBy("path", "block").agg(
        F.sum("flips").alias("flips"),
        F.max("starts_if_outside").alias("starts_if_outside"),
        F.max("starts_if_inside").alias("starts_if_inside"),
    )
    return block_totals.selectExpr(
        "*", f"(sum(flips) {SO_FAR_IN_FILE} - flips) % 2 AS block_parity"
    ).selectExpr(
        "path",
        "block",
        "block_parity",
        f"{RECORD_STARTS} AS records",
        f"sum({RECORD_STARTS}) {SO_FAR_IN_FILE} - {RECORD_STARTS} AS records_before",
        "sum(flips) OVER (PARTITION BY path) % 2 = 0 AS quotes_closed",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records. Only lines that open or continue a multiline quoted cell need grouping."""
    is_single_line = "parity = block_parity AND flips = 0"
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))["line"]
    single_line_records = lines.filter(f"{is_single_line} AND NOT is_empty").select(
        "path", "record_no", "line"
    )
    fragments = lines.filter(f"NOT ({is_single_line})")
    multiline_records = fragments.groupBy("path", "record_no").agg(
        array_join(sorted_lines, "\n").alias("line")
    )
    record_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return single_line_records.unionByName(multiline_records).selectExpr(
        "path", "record_no", record_expr
    )
