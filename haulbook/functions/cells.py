"""Parse manually entered cells as dates, numbers and booleans, and identify validation failures.

The functions return SQL expressions generated from a column's `Field`. Blank cells must already be null.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DateType, IntegerType

from haulbook.schema import Field

# Spark's casts accept input that is invalid in a sheet (tab characters, times of day, 'NaN'),
# so each cast is guarded by a regex.
ISO_DATE_PATTERN = r"^ *\d{4}-\d\d?-\d\d? *\z"
US_DATE_PATTERN = r"^ *(\d\d?)/(\d\d?)/(\d{4}) *\z"
PLAIN_NUMBER_PATTERN = r"^\d++\.?\d*+\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Accepted boolean values, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def parse_cell_sql(field: Field, cell: str) -> str:
    """Return SQL that casts a cell to the field's type: the default if blank, null on parse failure or overflow."""
    if field.is_text:
        return cell
    if isinstance(field.dtype, DateType):
        parsed_sql = parse_date_sql(cell)
    elif isinstance(field.dtype, BooleanType):
        parsed_sql = _parse_boolean_sql(cell)
    elif isinstance(field.dtype, IntegerType):
        parsed_sql = f"try_cast({_parse_number_sql(cell, 'decimal(10,0)')} AS int)"
    else:
        parsed_sql = _parse_number_sql(cell, field.dtype.simpleString())
    if field.default is None:
        return parsed_sql
    return f"if({cell} IS NULL, cast({field.default} AS {field.dtype.simpleString()}), {parsed_sql})"


def violated_rule_sql(field: Field, cell: str, parsed_value: str) -> str:
    """Return SQL for the first rule the cell violates ('required', 'unreadable', 'size', 'range'), or null."""
    cases = [
        (f"{cell} IS NULL", "'required'" if field.required else "cast(NULL AS string)")
    ]
    if field.is_number:
        cases.append(
            (
                f"{parsed_value} IS NULL",
                f"if({cell} RLIKE r'{NUMBER_PATTERN}', 'size', 'unreadable')",
            )
        )
    elif not field.is_text:
        cases.append((f"{parsed_value} IS NULL", "'unreadable'"))
    if field.max_length:
        cases.append((f"length({cell}) > {field.max_length}", "'size'"))
    if field.bound:
        cases.append((f"NOT ({parsed_value} {field.bound})", "'range'"))
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {rule}" for condition, rule in cases)
        + " END"
    )


def parse_date_sql(cell: str) -> str:
    """Return SQL that parses a `yyyy-M-d` or `M/d/yyyy` date. Invalid dates, including year 0, become null."""
    return f"""CASE
        WHEN contains({cell}, '0000') THEN NULL
        WHEN {cell} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({cell} AS date)
        WHEN {cell} RLIKE r'{US_DATE_PATTERN}' THEN try_cast(regexp_replace({cell}, r'{US_DATE_PATTERN}', '$3-$1-$2') AS date)
    END"""


def _parse_boolean_sql(cell: str) -> str:
    boolean_pattern = "|".join(TRUE_VALUES + FALSE_VALUES)
    return rf"CASE WHEN {cell} RLIKE r'^ *(?i:{boolean_pattern}) *\z' THEN try_cast({cell} AS boolean) END"


def _parse_number_sql(cell: str, decimal_type: str) -> str:
    # A decimal cast would try to expand an exponent like 1e-999999999, so check the magnitude as a double first.
    magnitude = f"abs(try_cast({cell} AS double))"
    return f"""try_cast(CASE
        WHEN {cell} RLIKE r'{PLAIN_NUMBER_PATTERN}' THEN {cell}
        WHEN NOT {cell} RLIKE r'{NUMBER_PATTERN}' THEN NULL
        WHEN {magnitude} < 1e-18 THEN '0'
        WHEN {magnitude} < 1e18 THEN {cell}
    END AS {decimal_type})"""
