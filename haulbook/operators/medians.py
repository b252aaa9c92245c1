"""Exact medians for groups of any size.

Spark's built-in `median` collects all of a group's values in one task. This operator uses counts instead:
it builds a histogram per group and iteratively refines the buckets that contain the middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from haulbook.operators.joins import lookup_join, union_all
from haulbook.sources.scratch import stage_measuring

BUCKETS = 1024
MAX_VALUES_PER_WINDOW = 100_000


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the median of the finite numeric column `value` for each group of `keys`, as column `name`.

    Nulls are ignored, and an even count averages the two middle values. `rows` is scanned once per iteration:
    twice for groups of up to about ten million rows, and once more for each further factor of a thousand.
    """
    values = rows.selectExpr(*keys, f"double({value}) AS value").filter(
        "value IS NOT NULL"
    )
    # The initial buckets are logarithmic, which avoids an extra scan to find each group's range.
    histogram = _build_histogram(
        values, keys, f"floor(signum(value) * log1p(abs(value)) * {BUCKETS})"
    )
    histogram = histogram.selectExpr(
        "*", "0L AS below", f"sum(size) OVER (PARTITION BY {', '.join(keys)}) AS total"
    )

    median_dfs = []
    while True:
        ranges, metrics = stage_measuring(
            _find_median_range(histogram, keys),
            open=expr("max(if(median IS NULL, size, 0))"),
        )
        median_dfs.append(
            ranges.filter("median IS NOT NULL").selectExpr(*keys, f"median AS {name}")
        )
        if not metrics["open"]:
            return union_all(median_dfs)
        candidates = lookup_join(values, ranges.filter("median IS NULL"), keys).filter(
            "value BETWEEN low AND high"
        )
        fits_in_window = metrics["open"] <= MAX_VALUES_PER_WINDOW
        bucket = (
            "value" if fits_in_window else f"width_bucket(value, low, high, {BUCKETS})"
        )
        histogram = _build_histogram(candidates, [*keys, "below", "total"], bucket)


def _build_histogram(values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    buckets = values.groupBy(*keys, expr(f"{bucket} AS bucket"))
    return buckets.agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_median_range(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's range `low`..`high` around the middle ranks, with `below` rows under it and `size` in it.

    A rank's value is resolved once it is the first or last in its bucket, or the bucket has one distinct value.
    `median` is null until both middle ranks are resolved.
    """
    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS UNBOUNDED PRECEDING)"
    ranked = histogram.selectExpr(
        "*", f"below + sum(size) {running_window} AS last_rank"
    )
    lower_rank = "(total + 1) div 2"
    upper_rank = "total div 2 + 1"

    def value_at_rank(rank: str) -> str:
        return f"""max(CASE
            WHEN {rank} NOT BETWEEN last_rank - size + 1 AND last_rank THEN NULL
            WHEN {rank} = last_rank THEN high
            WHEN {rank} = last_rank - size + 1 OR low = high THEN low
        END)"""

    median_buckets = ranked.filter(
        f"last_rank >= {lower_rank} AND last_rank - size < {upper_rank}"
    )
    return median_buckets.groupBy(*keys).agg(
        expr(
            f"({value_at_rank(lower_rank)} + {value_at_rank(upper_rank)}) / 2 AS median"
        ),
        expr("min(last_rank - size) AS below"),
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("total").alias("total"),
    )
