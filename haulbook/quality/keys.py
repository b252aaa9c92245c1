"""Primary and foreign key checks for tables without database-enforced constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.operators.joins import union_all
from haulbook.schema import RECEIPT_TABLES, TABLES, Books


def key_violations(books: Books) -> DataFrame:
    """Return duplicate primary keys ('duplicate_id') and receipt load ids with no matching load ('unknown_load')."""
    primary_keys_df = union_all(
        books.table(spec).selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.id_column} AS key_value"
        )
        for spec in TABLES
    )
    duplicates_df = (
        primary_keys_df.groupBy("table_name", "key_value").count().filter("count > 1")
    )

    foreign_keys_df = union_all(
        books.table(spec).selectExpr(
            f"'{spec.name}' AS table_name", "load_id AS key_value"
        )
        for spec in RECEIPT_TABLES
    )
    load_ids_df = books.loads.selectExpr("load_id AS key_value").distinct()
    orphans_df = (
        foreign_keys_df.groupBy("table_name", "key_value")
        .count()
        .join(load_ids_df, "key_value", "left_anti")
    )

    return union_all(
        violations_df.selectExpr(
            "table_name", f"'{rule}' AS rule", "key_value", "count AS row_count"
        )
        for rule, violations_df in (
            ("duplicate_id", duplicates_df),
            ("unknown_load", orphans_df),
        )
    )
