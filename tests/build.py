"""Builders for small test tables. All locations, amounts and notes are synthetic."""

from __future__ import annotations

import datetime
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.schema import TABLES, Books, Workbook

SCHEMAS = {
    **{spec.name: to_arrow_schema(spec.schema) for spec in TABLES},
    **{spec.sheet: to_arrow_schema(spec.sheet_schema) for spec in TABLES},
    "tab_exports": pa.schema(
        [("export_id", pa.int64()), ("tab", pa.string()), ("content", pa.string())]
    ),
}
DEFAULT_DATE = "2025-03-10"
DEFAULT_TRIP = f"{DEFAULT_DATE} to Birch, BB"


def day(value: str | datetime.date, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(str(value)) + datetime.timedelta(offset_days)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def load(
    load_id,
    revenue=1000,
    miles=100,
    on=DEFAULT_DATE,
    pickup="Alder, AA",
    dropoff="Birch, BB",
    hook=False,
    wait=0,
    notes=None,
):
    return (
        load_id,
        day(on),
        pickup,
        dropoff,
        miles,
        money(revenue),
        hook,
        money(wait),
        notes,
    )


def fuel(
    fuel_id,
    load_id,
    cost=100,
    gallons=25,
    on=DEFAULT_DATE,
    station="Cedar Plaza, CC",
    notes=None,
):
    return (fuel_id, load_id, day(on), money(gallons), money(cost), station, notes)


def expense(
    expense_id,
    load_id,
    amount=10,
    category="Food",
    on=DEFAULT_DATE,
    item="lunch",
    notes=None,
):
    return (expense_id, load_id, day(on), category, money(amount), item, notes)


def load_row(
    sheet_row,
    on=DEFAULT_DATE,
    dropoff="Birch, BB",
    miles="100",
    revenue="1000",
    hook="",
    wait="",
    pickup="Alder, AA",
    notes="",
):
    return (sheet_row, on, pickup, dropoff, miles, revenue, hook, wait, notes)


def fuel_row(
    sheet_row,
    trip=DEFAULT_TRIP,
    on=DEFAULT_DATE,
    gallons="25",
    cost="100",
    station="Cedar Plaza, CC",
    notes="",
):
    return (sheet_row, trip, on, gallons, cost, station, notes)


def expense_row(
    sheet_row,
    trip=DEFAULT_TRIP,
    on=DEFAULT_DATE,
    category="Food",
    amount="10",
    item="lunch",
    notes="",
):
    return (sheet_row, trip, on, category, amount, item, notes)


def _to_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_or_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from `rows`, with the schema given by a table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(
            SCHEMAS.get(table_or_ddl)
            or to_arrow_schema(StructType.fromDDL(table_or_ddl)),
            rows,
        )
    )


def books(spark: SparkSession, loads=(), fuel_stops=(), expenses=()) -> Books:
    return Books(
        *(
            create_df(spark, spec.name, rows)
            for spec, rows in zip(TABLES, (loads, fuel_stops, expenses))
        )
    )


def workbook(spark: SparkSession, loads=(), fuel_stops=(), expenses=()) -> Workbook:
    return Workbook(
        *(
            create_df(spark, spec.sheet, rows)
            for spec, rows in zip(TABLES, (loads, fuel_stops, expenses))
        )
    )


def append_parquet_files(folder: Path, **tables) -> str:
    """Append one Parquet file of rows to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name.removeprefix("_")))
    return str(folder)
