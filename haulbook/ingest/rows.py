"""Clean, cast and validate the rows of one worksheet. None of these transformations shuffle.

Metadata columns, such as `sheet_row`, are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions.cells import violated_rule_sql, parse_cell_sql
from haulbook.schema import TableSpec


def clean_blanks(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace empty cells with nulls and drop blank rows. Whitespace counts as a value and is not trimmed."""
    has_value = " OR ".join(f"{header} != ''" for header in spec.headers)
    columns = [
        f"if({name} = '', NULL, {name}) AS {name}" if name in spec.headers else name
        for name in sheet.columns
    ]
    return sheet.filter(has_value).selectExpr(*columns)


def validate_rows(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the parsed values and validation results of each non-blank row.

    The output has `trip`, the typed columns, `cells` (the raw cell values), `rules` (the
    violated rule for each column, or null) and `is_valid`.
    """
    cleaned_df = clean_blanks(sheet, spec)
    passthrough_cols = [
        name for name in cleaned_df.columns if name not in spec.value_columns
    ]
    parse_sql = ", ".join(
        f"{parse_cell_sql(field, field.name)} AS {field.name}" for field in spec.fields
    )
    # Wrap the values in a generator so that each cell is parsed once. With a plain projection, the
    # optimizer would inline the parsing expressions into every downstream filter.
    typed_df = cleaned_df.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({parse_sql})))",
        f"struct({', '.join(spec.headers)}) AS cells",
    )

    rules = {
        field.name: violated_rule_sql(field, f"cells.{field.name}", field.name)
        for field in spec.fields
    }
    return typed_df.selectExpr(
        "*",
        f"struct({', '.join(f'{rule} AS {name}' for name, rule in rules.items())}) AS rules",
        f"coalesce({', '.join(rules.values())}) IS NULL AS is_valid",
    )


def coerce_types(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed values of all non-blank rows, valid or not. Unparseable or oversized cells become null."""
    return drop_validation_columns(validate_rows(sheet, spec))


def get_valid_rows(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed values of the rows that pass validation."""
    return drop_validation_columns(validate_rows(sheet, spec).filter("is_valid"))


def drop_validation_columns(validated_df: DataFrame) -> DataFrame:
    """Drop the validation columns added by `validate_rows`."""
    return validated_df.drop("cells", "rules", "is_valid")
