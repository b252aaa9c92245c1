"""Single-pass approximate aggregations using sketches, with memory use independent of fleet size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from haulbook.functions.labels import normalize_text, format_month
from haulbook.operators.partitioning import coalesce_for_sketching

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Tracking this many items bounds each count's error to 0.05% of the total row count.
MAX_ITEMS_TRACKED = 6000

# Hashed keys for the distinct counts. xxhash64 skips nulls, so the lane key also encodes which endpoint is null.
DISTINCT_COUNT_EXPRS = {
    "distinct_trips": "if(dropoff_location IS NULL, NULL, xxhash64(load_date, dropoff_location))",
    "distinct_lanes": "xxhash64(pickup_location, pickup_location IS NULL, dropoff_location)",
    "distinct_destinations": "if(dropoff_location IS NULL, NULL, xxhash64(dropoff_location))",
}


def estimate_profit_quantiles(load_metrics: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of net profit per month and overall ('all'). Values are observed, not interpolated."""
    periods = load_metrics.select(
        explode(array(format_month("load_date"), lit("all"))).alias("period"),
        "net_profit",
    )
    quantiles = periods.groupBy("period").agg(
        count("*").alias("load_count"),
        F.expr(
            f"percentile_approx(net_profit, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS profits"
        ),
    )
    return quantiles.selectExpr(
        "period",
        "load_count",
        "profits[0] AS p05",
        "profits[1] AS p50",
        "profits[2] AS p95",
    )


def distinct_trips(loads: DataFrame) -> DataFrame:
    """Estimate distinct trips, lanes and destinations per month, per year and overall ('all').

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    monthly = coalesce_for_sketching(loads).groupBy(
        format_month("load_date").alias("month")
    )
    monthly = monthly.agg(
        count("*").alias("load_count"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {HLL_PRECISION_BITS}) AS {name}")
            for name, expr in DISTINCT_COUNT_EXPRS.items()
        ),
    )
    periods = monthly.selectExpr(
        "*", "explode(array(month, substring_index(month, '-', 1), 'all')) AS period"
    )
    return periods.groupBy("period").agg(
        F.sum("load_count").alias("load_count"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in DISTINCT_COUNT_EXPRS
        ),
    )


def find_frequent_items(expenses: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the descriptions with an estimated frequency of at least `min_share`, ignoring case and outer spaces.

    The default includes every item with a true frequency of at least 0.5% and none below 0.4%.
    """
    items = (
        coalesce_for_sketching(expenses)
        .select(normalize_text("description").alias("item"))
        .filter("item != ''")
    )
    top_k = min(2 * round(1 / min_share), MAX_ITEMS_TRACKED)
    sketch = items.selectExpr(
        f"approx_top_k(item, {top_k}, {MAX_ITEMS_TRACKED}) AS top",
        "count(*) AS item_rows",
    )
    counts = sketch.selectExpr("inline(top) AS (item, est_count)", "item_rows")
    return counts.filter(col("est_count") >= col("item_rows") * min_share)
