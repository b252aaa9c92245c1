"""Split CSV text into records and cells.

Spark's CSV reader applies one schema to every file, but exports of the same tab vary in column order.
Records are therefore split into arrays here and mapped to their own file's header later. The regexes
never backtrack, so they are safe for cells of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_records(content_col: str) -> Column:
    """Split a file's content into records, header first, dropping the byte-order mark and empty lines."""
    text = regexp_replace(content_col, rf"\A{BYTE_ORDER_MARK}", "")
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_csv_cells(record: Column | str) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(CELL_PATTERN), 1)


def unquoted(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    inner_text = substring(cell, 2, length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)


def parse_header(record: Column | str) -> Column:
    """Parse a header record into an array of column names."""
    return transform(split_csv_cells(record), unquoted)
