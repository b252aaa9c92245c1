"""Schemas and validation constraints for the three warehouse tables and their source workbook tabs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_TYPE = DecimalType(10, 2)
MONEY_TOTAL_TYPE = "decimal(20,2)"
MAX_PLACE_LENGTH = 255


@dataclass(frozen=True)
class Field:
    """A warehouse column and its header in the source tab.

    `default` is the SQL literal used for blank cells; `bound` is a SQL comparison that
    every value must satisfy.
    """

    name: str
    header: str
    dtype: DataType
    required: bool = False
    default: str | None = None
    bound: str | None = None
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType)

    @property
    def is_number(self) -> bool:
        return isinstance(self.dtype, (DecimalType, IntegerType))


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table, its source workbook tab, and the sheet that stores the tab's raw cells.

    Two receipts are duplicates when they match on all `alike_columns`.
    """

    name: str
    tab: str
    sheet: str
    id_column: str
    date_column: str
    label_column: str
    money_column: str
    fields: tuple[Field, ...]
    alike_columns: tuple[str, ...] = ()

    @property
    def is_receipt(self) -> bool:
        return self.id_column != "load_id"

    @property
    def key_columns(self) -> list[str]:
        return [self.id_column, "load_id"] if self.is_receipt else [self.id_column]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return self.key_columns + self.value_columns

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of sheet column names to tab headers. Receipts reference their load through `trip`."""
        trip_header = {"trip": "Trip"} if self.is_receipt else {}
        return trip_header | {field.name: field.header for field in self.fields}

    @property
    def schema(self) -> StructType:
        key_fields = [StructField(name, LongType()) for name in self.key_columns]
        return StructType(
            key_fields + [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def sheet_schema(self) -> StructType:
        cell_fields = [StructField(name, StringType()) for name in self.headers]
        return StructType([StructField("sheet_row", LongType()), *cell_fields])


LOADS = TableSpec(
    name="loads",
    tab="LOADS",
    sheet="load_sheet",
    id_column="load_id",
    date_column="load_date",
    label_column="dropoff_location",
    money_column="revenue",
    fields=(
        Field("load_date", "Load Date", DateType(), required=True),
        Field(
            "pickup_location",
            "Pickup Location",
            StringType(),
            max_length=MAX_PLACE_LENGTH,
        ),
        Field(
            "dropoff_location",
            "Dropoff Location",
            StringType(),
            max_length=MAX_PLACE_LENGTH,
        ),
        Field("total_miles", "Total Miles", IntegerType(), required=True, bound="> 0"),
        Field("revenue", "Revenue", MONEY_TYPE, required=True),
        Field("is_drop_and_hook", "Is Drop and Hook", BooleanType(), default="false"),
        Field("wait_time_hours", "Wait Time Hours", DecimalType(4, 2), default="0"),
        Field("notes", "Notes", StringType()),
    ),
)

FUEL_STOPS = TableSpec(
    name="fuel_stops",
    tab="FUEL",
    sheet="fuel_sheet",
    id_column="fuel_id",
    date_column="stop_date",
    label_column="location",
    money_column="total_cost",
    fields=(
        Field("stop_date", "Stop Date", DateType(), required=True),
        Field("gallons", "Gallons", DecimalType(6, 3), required=True, bound="> 0"),
        Field("total_cost", "Total Cost", MONEY_TYPE, required=True, bound="> 0"),
        Field("location", "Location", StringType(), max_length=MAX_PLACE_LENGTH),
        Field("notes", "Notes", StringType()),
    ),
    alike_columns=("load_id", "stop_date", "gallons", "total_cost", "location"),
)

EXPENSES = TableSpec(
    name="expenses",
    tab="EXPENSES",
    sheet="expense_sheet",
    id_column="expense_id",
    date_column="expense_date",
    label_column="category",
    money_column="amount",
    fields=(
        Field("expense_date", "Expense Date", DateType(), required=True),
        Field("category", "Category", StringType(), required=True, max_length=100),
        Field("amount", "Amount", MONEY_TYPE, required=True, bound=">= 0"),
        Field("description", "Item Description (What)", StringType()),
        Field("notes", "Notes (Why)", StringType()),
    ),
    alike_columns=("load_id", "expense_date", "category", "amount", "description"),
)

TABLES = (LOADS, FUEL_STOPS, EXPENSES)
RECEIPT_TABLES = (FUEL_STOPS, EXPENSES)

TAB_EXPORTS_SCHEMA = "export_id bigint, tab string, content string"


class Books(NamedTuple):
    """The three typed tables used as input to every report."""

    loads: DataFrame
    fuel_stops: DataFrame
    expenses: DataFrame

    def table(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.name)


class Workbook(NamedTuple):
    """The three tabs as raw string columns. `sheet_row` is each row's unique position in its tab."""

    load_sheet: DataFrame
    fuel_sheet: DataFrame
    expense_sheet: DataFrame

    def sheet(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.sheet)
