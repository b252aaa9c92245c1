"""Receipt audits: duplicate detection, date validation and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from haulbook.operators.joins import lookup_join
from haulbook.operators.sampling import stratified_sample
from haulbook.reports.profit import union_receipts
from haulbook.schema import MONEY_TOTAL_TYPE, Books, TableSpec


def duplicate_receipts(receipts: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per group of duplicate receipts, with the amount overstated by the duplicates."""
    groups_df = receipts.groupBy(*spec.alike_columns).agg(
        F.min(spec.id_column).alias("first_id"),
        F.max(spec.id_column).alias("last_id"),
        count("*").alias("copies"),
    )
    return groups_df.filter("copies > 1").selectExpr(
        f"'{spec.name}' AS table_name",
        "first_id",
        "last_id",
        "load_id",
        "copies",
        f"cast({spec.money_column} * (copies - 1) AS {MONEY_TOTAL_TYPE}) AS excess_money",
    )


def find_misdated_receipts(books: Books, max_trip_days: int = 14) -> DataFrame:
    """Return receipts dated before their load date or more than `max_trip_days` after it.

    These have either the wrong date or the wrong load id.
    """
    day_offset = datediff("receipt_date", "load_date").alias("day_offset")
    return (
        lookup_join(
            union_receipts(books),
            books.loads.select("load_id", "load_date"),
            ["load_id"],
        )
        .select("table_name", "row_id", "load_id", day_offset, "money")
        .filter(~col("day_offset").between(0, max_trip_days))
        .withColumn(
            "finding",
            when(col("day_offset") < 0, "before_trip").otherwise("after_trip"),
        )
    )


def sample_receipts_for_audit(
    expenses: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of expenses, stratified by category, to verify against the paper receipts."""
    receipts = expenses.select(
        "expense_id", "load_id", "expense_date", "category", "amount"
    )
    return stratified_sample(receipts, "category", "expense_id", one_in, seed)
