"""Materialize intermediate corpus tables, and prefilter or sample rows without shuffling the full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, count, expr

from haulbook.operators.joins import lookup_join
from haulbook.session import overriding
from haulbook.sources.scratch import stage, stage_measuring

SAVE_SETTINGS = {
    # Once a table is written to shared storage, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}
BITMAP_FILTER_WORDS = 2**19


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a compressed table in shared storage and clean up the shuffle files."""
    with overriding(rows.sparkSession, SAVE_SETTINGS):
        return stage(rows)


def save_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `save`, but also return aggregate metrics collected during the write."""
    with overriding(rows.sparkSession, SAVE_SETTINGS):
        return stage_measuring(rows, **metrics)


def save_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    saved_df, metrics = save_with_metrics(rows, rows_saved=count("*"))
    return saved_df, metrics["rows_saved"]


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return all `rows` whose keys are in `keys_df`, plus some false positives, to reduce an exact join's shuffle.

    The keys are hashed into a broadcast bitmap of at most `BITMAP_FILTER_WORDS` rows. The false positive rate
    grows with the number of keys. The key columns must have the same types on both sides.
    """
    word_index = expr(
        f"pmod(xxhash64({', '.join(key_cols)}) >> 6, {BITMAP_FILTER_WORDS})"
    )
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({', '.join(key_cols)}) & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def draw_stratified_sample(
    rows: DataFrame, sample_size: int, stratum_col: str, seed: int = 0
) -> DataFrame:
    """Sample at most `sample_size` rows, roughly balanced across strata as far as their sizes allow.

    `rows` should have a narrow schema. The added `lot` column is the sort key: a hash of `doc_id` scaled to
    approximate the row's rank in its stratum, so the sample doesn't depend on row order or partitioning. Rows
    whose key is far above the cutoff are filtered out before the sort.
    """
    stratum_sizes_df = save(
        rows.groupBy(stratum_col).agg(count("*").alias("stratum_size"))
    )
    sort_key = expr(f"(xxhash64(doc_id, {seed}) >>> 11) / pow(2, 53) * stratum_size")
    keyed_df = lookup_join(rows, stratum_sizes_df, [stratum_col]).select(
        *rows.columns, sort_key.alias("lot")
    )
    return (
        keyed_df.filter(col("lot") < 2 * sample_size + 50)
        .orderBy("lot", *rows.columns)
        .limit(sample_size)
    )
