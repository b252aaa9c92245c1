"""Partitioning helpers for steps where Spark's size estimates are a poor proxy for the work involved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from haulbook.session import get_shuffle_partitions


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step with a high per-row cost, such as opening a file.

    Adaptive query execution would otherwise coalesce a small input into few tasks. `keys` must not be skewed.
    """
    # Hash the keys, or Spark would skip the repartition after an aggregation on them and then coalesce partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(*keys))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce so that each task reads many splits, since a single task has to merge all the partial sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
