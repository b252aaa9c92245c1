"""Clustering of recurring lanes by distance, revenue, cost and wait time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from haulbook.functions.labels import LANE_COLUMNS
from haulbook.functions.numbers import as_sql
from haulbook.models.features import with_features
from haulbook.sources.scratch import stage_measuring

# Each feature is the mean of its SQL expression over the lane's loads.
LANE_FEATURES = {
    "avg_miles": "total_miles",
    "avg_revenue_per_mile": "double(revenue) / total_miles",
    "avg_cost_per_mile": "cost_per_mile",
    "avg_wait_hours": "double(coalesce(wait_time_hours, 0))",
}
# A smaller standard deviation is floating-point noise in a constant feature.
MIN_SPREAD = 1e-9


def cluster_lanes(
    load_metrics: DataFrame, num_segments: int = 6, min_trips: int = 5, seed: int = 1
) -> DataFrame:
    """Return each recurring lane's features and its `segment`, assigned by k-means on the standardized features."""
    feature_aggs = [
        F.expr(f"avg({expr}) AS {name}") for name, expr in LANE_FEATURES.items()
    ]
    lanes = (
        load_metrics.dropna(subset=LANE_COLUMNS)
        .groupBy(LANE_COLUMNS)
        .agg(count("*").alias("trips"), *feature_aggs)
    )
    lanes, stats = stage_measuring(
        lanes.filter(col("trips") >= min_trips).drop("trips"),
        **{f"mean_{name}": avg(name) for name in LANE_FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in LANE_FEATURES},
    )
    scaled_features = [
        f"({name} - {as_sql(stats[f'mean_{name}'])}) / {as_sql(stats[f'spread_{name}'])}"
        for name in LANE_FEATURES
        if (stats[f"spread_{name}"] or 0) > MIN_SPREAD
    ]
    if not scaled_features:
        return lanes.withColumn("segment", lit(0))
    features_df = with_features(lanes, scaled_features)
    # MLlib fails if initialization finds fewer than k centers. Cap k at the number of distinct feature
    # vectors, and allow enough initialization steps to find the centers one at a time.
    k = min(num_segments, features_df.select("features").distinct().count())
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
