"""Exact, deterministic stratified sampling without fully sorting any stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.operators.joins import lookup_join
from haulbook.sources.scratch import stage

MIN_BUCKET_BITS = 8
MAX_ROWS_PER_BUCKET = 4_000_000


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows and add their sampling `weight`.

    The rows with the lowest hash of their unique id and the seed are selected, so row order and partitioning
    don't affect the result. Counts per hash bucket identify the cutoff bucket that fills each stratum's quota.
    Rows beyond that bucket are dropped before the shuffle, and only those in it are filtered by rank.
    """
    bucket_bits = max((df.count() // MAX_ROWS_PER_BUCKET).bit_length(), MIN_BUCKET_BITS)
    hashed_df = df.selectExpr("*", f"xxhash64({id_col}, {seed}) AS lot")
    hashed_df = hashed_df.selectExpr(
        "*", f"shiftright(lot, {64 - bucket_bits}) AS bucket"
    )

    counts = hashed_df.groupBy(stratum_col, "bucket").count()
    counts = counts.selectExpr(
        "*",
        f"sum(count) OVER (PARTITION BY {stratum_col}) AS size",
        f"sum(count) OVER (PARTITION BY {stratum_col} ORDER BY bucket ROWS UNBOUNDED PRECEDING) - count AS earlier",
    ).selectExpr("*", f"(size + {one_in - 1}) div {one_in} AS quota")
    cutoffs = counts.filter("quota - earlier BETWEEN 1 AND count").selectExpr(
        stratum_col,
        "bucket AS last_bucket",
        "quota - earlier AS from_last_bucket",
        "size / quota AS weight",
    )

    candidates = lookup_join(hashed_df, stage(cutoffs), [stratum_col]).filter(
        "bucket <= last_bucket"
    )
    rank_in_bucket = expr(
        f"row_number() OVER (PARTITION BY {stratum_col}, bucket ORDER BY lot, {id_col})"
    )
    sampled_df = candidates.withColumn("place", rank_in_bucket).filter(
        "bucket < last_bucket OR place <= from_last_bucket"
    )
    return sampled_df.select(*df.columns, "weight")
