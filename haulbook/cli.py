"""Command-line entry point: run `python -m haulbook <job> ...` or submit it with `spark-submit`."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from haulbook.plans import incremental, reload, reporting, upkeep
from haulbook.quality.keys import key_violations
from haulbook.reports.profit import CostMode
from haulbook.reports.sql_files import ReportFileError, naming_file, run_sql_file
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS
from haulbook.session import build_session
from haulbook.sources.addresses import address
from haulbook.sources.database import Database, DatabaseConfig
from haulbook.sources.scratch import scratch_scope
from haulbook.sources.store import Snapshot, TableStore
from haulbook.sources.tables import (
    NotStreamable,
    read_books,
    read_sheet,
    read_table,
    read_workbook,
    stream_sheet,
    stream_table,
)
from haulbook.streaming import intake, links, totals

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)

# Maps each stream name to its job builder and its (reader, table spec) inputs, in argument order.
STREAMS = {
    "expense_intake": (
        intake.expense_intake,
        [(stream_sheet, EXPENSES), (read_sheet, LOADS)],
    ),
    "trip_linking": (
        links.trip_linking,
        [(stream_sheet, LOADS), (stream_sheet, FUEL_STOPS)],
    ),
    "receipt_dedup": (intake.receipt_dedup, [(stream_table, EXPENSES)]),
    "monthly_expenses": (totals.monthly_expenses, [(stream_table, EXPENSES)]),
    "fuel_price_windows": (totals.fuel_price_windows, [(stream_table, FUEL_STOPS)]),
    "load_profit": (
        totals.load_profit,
        [(read_table, LOADS), (stream_table, FUEL_STOPS), (stream_table, EXPENSES)],
    ),
}

OPTIONS = {
    "--input": {"required": True, "help": "folder of the input tables or tabs"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--output": {"required": True, "help": "folder to publish the results in"},
    "--save-to": {
        "help": "folder to publish the whole result in; without it, the first rows are shown"
    },
    "--csv": {
        "action": "store_true",
        "help": "the tabs are CSV exports, not Parquet sheets",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any bad row instead of setting it aside",
    },
    "--legacy-costs": {
        "action": "store_true",
        "help": "over-count receipts as the legacy reports did",
    },
    "--dashboard": {
        "action": "store_true",
        "help": "publish the dashboard's table along with the reports",
    },
    "--drilldown": {
        "nargs": 2,
        "metavar": ("DESTINATION", "DATE"),
        "help": "trip to break down (default: the worst)",
    },
    "--param": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "text for the marker :NAME",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 1 if the input was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        with scratch_scope():
            options.run(SparkSession.getActiveSession() or build_session(), options)
    except (reload.ReloadRejected, ReportFileError, NotStreamable) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that run on a data directory, keyed by name."""
    modules = [
        import_module(f"haulbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the warehouse's tables with the rows of a workbook."""
    warehouse = TableStore(spark, options.warehouse)
    if options.csv:
        _print_counts(reload.reload_from_csv(options.input, warehouse, options.strict))
    else:
        _print_counts(
            reload.reload_warehouse(
                read_workbook(spark, options.input), warehouse, options.strict
            )
        )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the reports, chart data and trip comparison, and print the insights."""
    cost_mode = CostMode.FANOUT if options.legacy_costs else CostMode.EXACT
    trip = None
    if options.drilldown:
        trip = reporting.Trip(
            options.drilldown[0], datetime.date.fromisoformat(options.drilldown[1])
        )
    books = read_books(spark, options.warehouse)
    store = TableStore(spark, options.output)
    snapshot = reporting.run_reports(
        books, store, cost_mode, trip, dashboard=options.dashboard
    )
    _print_output_locations(snapshot)
    for insight in sorted(snapshot.read("insights").collect()):
        print(insight.message)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the warehouse, then write the reports."""
    _reload(spark, options)
    _report(spark, options)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import Parquet tables that already have ids into the warehouse."""
    books = read_books(spark, options.input)
    _print_counts(
        reload.import_tables(TableStore(spark, options.warehouse), **books._asdict())
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a workbook's loads into the warehouse and append its new receipts, keeping history."""
    _print_counts(
        incremental.merge_workbook(
            read_workbook(spark, options.input), TableStore(spark, options.warehouse)
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that repeated appends have left in a table."""
    snapshot = upkeep.compact(TableStore(spark, options.warehouse), options.table)
    print(f"{options.table}: {len(snapshot.read(options.table).inputFiles())} file(s)")


def _refresh_months(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the months that a workbook covers in the stored expense report."""
    report_store = TableStore(spark, options.output)
    if incremental.MONTHLY_EXPENSES not in report_store.snapshot().tables:
        incremental.write_monthly_expenses(
            read_table(spark, options.warehouse, EXPENSES), report_store
        )
    sheets = (read_sheet(spark, options.input, spec) for spec in (LOADS, EXPENSES))
    _print_counts(incremental.refresh_monthly_expenses(*sheets, report_store))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the summary table for a filterable dashboard."""
    _print_output_locations(
        reporting.write_dashboard(
            read_books(spark, options.warehouse), TableStore(spark, options.output)
        )
    )


def _check_keys(spark: SparkSession, options: argparse.Namespace) -> None:
    """List duplicate ids and references to unknown loads in the warehouse, e.g. after an import or a restore."""
    _output_result(
        key_violations(read_books(spark, options.warehouse)), "key_violations", options
    )


def _to_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the configured database's rows with the warehouse data."""
    _get_database(spark).write(read_books(spark, options.warehouse))


def _from_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import the configured database's tables into the warehouse."""
    _print_counts(
        reload.import_tables(
            TableStore(spark, options.warehouse),
            **_get_database(spark).read()._asdict(),
        )
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL report file over loads, fuel_stops and expenses."""
    parameters = {
        name: value
        for name, _, value in (param.partition("=") for param in options.param)
    }
    result_df = run_sql_file(
        read_books(spark, options.warehouse), options.file, parameters
    )
    with naming_file(options.file):
        _output_result(result_df, "sql_report", options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one named query over a data folder or a warehouse."""
    _output_result(
        discover_queries()[options.name](spark, options.input), options.name, options
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a table incrementally as files arrive in the input folder, resuming from the last run."""
    build_job, inputs = STREAMS[options.name]
    input_dfs = [reader(spark, options.input, spec) for reader, spec in inputs]
    job = build_job(*input_dfs, TableStore(spark, options.output))
    if options.every:
        job.follow(options.every).awaitTermination()
    else:
        _print_counts(job.catch_up())


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the current table paths and the superseded folders in a warehouse or output folder."""
    store = TableStore(spark, options.folder)
    _print_table_paths(store.snapshot())
    for folder in upkeep.find_superseded_folders(store):
        print(f"superseded: {folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulbook", description="Freight bookkeeping on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, handler: Callable, *flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        return subparser

    reload_flags = "--input", "--csv", "--strict"
    report_flags = "--output", "--legacy-costs", "--drilldown", "--dashboard"
    add_job("reload", _reload, "--warehouse", *reload_flags)
    add_job("report", _report, "--warehouse", *report_flags)
    add_job("run", _run, "--warehouse", *reload_flags, *report_flags)
    add_job("import", _import, "--input", "--warehouse")
    add_job("merge", _merge, "--input", "--warehouse")
    add_job("compact", _compact, "--warehouse").add_argument("table")
    add_job("refresh-months", _refresh_months, "--input", "--warehouse", "--output")
    add_job("dashboard", _dashboard, "--warehouse", "--output")
    add_job("check-keys", _check_keys, "--warehouse", "--save-to")
    add_job("to-database", _to_database, "--warehouse")
    add_job("from-database", _from_database, "--warehouse")
    add_job("sql", _sql, "--warehouse", "--param", "--save-to").add_argument("file")
    query_parser = add_job("query", _query, "--input", "--save-to")
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    stream_parser = add_job("stream", _stream, "--input", "--output")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often, as in '1 minute'",
    )
    add_job("tables", _tables).add_argument("folder")
    return parser


def _get_database(spark: SparkSession) -> Database:
    config = DatabaseConfig.from_settings(spark)
    if config is None:
        raise SystemExit(
            "Set spark.haulbook.jdbc.url or HAULBOOK_JDBC_URL to the database's JDBC address."
        )
    return Database(spark, config)


def _output_result(
    result_df: DataFrame, name: str, options: argparse.Namespace
) -> None:
    if not options.save_to:
        result_df.show(truncate=60)
        return
    with TableStore(
        result_df.sparkSession, options.save_to
    ).publishing() as transaction:
        transaction.replace(name, reporting.sort_for_report(name, result_df))
    _print_table_paths(transaction.pending)


def _print_counts(snapshot: Snapshot) -> None:
    for name in sorted(snapshot.tables):
        print(f"{name}: {snapshot.read(name).count()} rows")


def _print_table_paths(snapshot: Snapshot) -> None:
    for name in sorted(snapshot.tables):
        for path in snapshot.paths(name):
            print(f"{name}: {path}")


def _print_output_locations(snapshot: Snapshot) -> None:
    for name in sorted(snapshot.tables.keys() & reporting.OUTPUTS):
        print(f"{name}: {address(snapshot, name)}")
