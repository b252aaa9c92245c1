"""Run custom reports, each defined as a single SQL statement in a file."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from haulbook.schema import TABLES, Books
from haulbook.sources.files import FileSystem


class ReportFileError(RuntimeError):
    """Raised when a report file cannot be read or its SQL statement fails."""


@contextmanager
def naming_file(file_name: str) -> Iterator[None]:
    """Re-raise I/O, decoding and Spark errors as a `ReportFileError` that includes the report's file name."""
    try:
        yield
    except (OSError, UnicodeDecodeError, PySparkException) as error:
        raise ReportFileError(
            f"The report in {file_name} can't run: {type(error).__name__}: {error}"
        ) from error


def run_sql_file(
    books: Books, path: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run the SQL file at `path`, which can be on any file system accessible to Spark. See `run_sql`."""
    with naming_file(path):
        statement = FileSystem(books.loads.sparkSession, path).read_text(path)
    return run_sql(books, statement, parameters, file_name=path)


def run_sql(
    books: Books,
    statement: str,
    parameters: Mapping[str, object] | None,
    file_name: str,
) -> DataFrame:
    """Register `books` as the temp views `loads`, `fuel_stops` and `expenses`, then run the statement.

    Parameters are bound to `:name` markers as values, never interpolated into the SQL text.
    """
    for spec in TABLES:
        books.table(spec).createOrReplaceTempView(spec.name)
    with naming_file(file_name):
        return books.loads.sparkSession.sql(statement, args=dict(parameters or {}))
