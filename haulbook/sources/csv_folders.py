"""Read a workbook from a folder of CSV files, each with its own header."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
    upper,
    when,
)

from haulbook.functions.csv_text import split_csv_cells, unquoted
from haulbook.operators.joins import lookup_join
from haulbook.schema import TABLES, TableSpec, Workbook
from haulbook.sources.csv_exports import TABS, validate_headers
from haulbook.sources.csv_records import read_records
from haulbook.sources.files import FileSystem
from haulbook.sources.scratch import stage


class CsvWorkbook(NamedTuple):
    """The workbook built from the accepted files, along with the rejected files."""

    workbook: Workbook
    rejected_files: DataFrame


def read_csv_workbook(spark: SparkSession, folder: str) -> CsvWorkbook:
    """Read the tabs in `folder`, mapping each file's columns by its own header.

    A tab is a folder of files (`LOADS/` or `tab=LOADS/`) or a single file (`loads.csv`). Its files
    are concatenated in natural sort order by name. An entire file is rejected if its tab is
    unknown, an expected header is missing or it has an unclosed quote.
    """
    depth = FileSystem(spark, folder).depth(folder)
    source_file = regexp_replace("path", rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    tab = _normalize_tab_name(regexp_extract(source_file, r"^(?:tab=)?([^/.]*)", 1))
    records, files = read_records(spark, folder, group=when(tab.isin(TABS), tab))
    headers = records.filter("record_no = 0").selectExpr("path", "record AS header")
    file_cols = {
        "source_file": source_file,
        "tab": tab,
        "file_order": array(_zero_pad_numbers(source_file), source_file),
    }
    files = files.withColumns(file_cols).join(headers, "path", "left")
    # This window processes one row per file, so it is no larger than the file listing Spark uses to plan the scan.
    row_offset = "sum(records) OVER (PARTITION BY tab ORDER BY file_order ROWS UNBOUNDED PRECEDING) - records"
    files = stage(validate_headers(files).withColumn("rows_before", expr(row_offset)))

    accepted = files.filter("accepted AND quotes_closed")
    rejected = files.filter("NOT (accepted AND quotes_closed)").selectExpr(
        "source_file",
        "tab",
        f"""CASE WHEN tab NOT IN {tuple(TABS)} THEN 'unknown_tab'
                 WHEN NOT quotes_closed THEN 'unclosed_quote'
                 ELSE 'missing_headers' END AS reason""",
        "missing_headers",
    )
    data_records = records.filter("record_no > 0")
    return CsvWorkbook(
        Workbook(
            *(_map_cells_to_columns(data_records, accepted, spec) for spec in TABLES)
        ),
        rejected,
    )


def _normalize_tab_name(name: Column) -> Column:
    return when(upper(name).isin(TABS), upper(name)).otherwise(name)


def _zero_pad_numbers(name: Column, width: int = 20) -> Column:
    return regexp_replace(
        regexp_replace(name, r"\d+", "0" * width + "$0"), rf"0*(\d{{{width},}})", "$1"
    )


def _map_cells_to_columns(
    records: DataFrame, files: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build the tab's sheet by mapping cells to columns by header. For duplicate headers, the first is used."""
    positions = [
        f"int(array_position(header, '{header}')) AS {name}"
        for name, header in spec.headers.items()
    ]
    file_layouts = files.filter(col("tab") == spec.tab).selectExpr(
        "path", "source_file", "rows_before", *positions
    )
    tab_records = records.filter(col("group") == spec.tab)
    parsed = lookup_join(tab_records, file_layouts, ["path"]).withColumn(
        "written", split_csv_cells("record")
    )
    cells = struct(
        *(
            unquoted(try_element_at("written", name)).alias(name)
            for name in spec.headers
        )
    )
    # The `inline` generator stops the optimizer from re-splitting the record for every filter on a cell.
    lineage_cols = (
        expr("rows_before + record_no AS sheet_row"),
        "source_file",
        "record_no",
    )
    return parsed.select(*lineage_cols, inline(array(cells)))
