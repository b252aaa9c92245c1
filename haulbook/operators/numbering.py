"""Consecutive row numbering without moving all rows to a single partition.

Both operators split the sort order into blocks of bounded size, number each block independently, and add
the row count of the preceding blocks as an offset. Only block sizes are aggregated across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from haulbook.sources.scratch import checkpoint

BLOCK_BITS = 10
SECTION_BITS = 22


def number_rows(
    df: DataFrame,
    order_col: str,
    output_col: str,
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add row numbers as `output_col`, starting at `after` + 1, ordered by the unique integer column `order_col`.

    With `by` (non-null columns), each group is numbered separately. The bits of `order_col` are split into
    section, block and index within the block. For any group size, a window holds at most 1,024 rows, four
    million block sizes, or one count per four billion `order_col` values. `df` is evaluated twice.
    """
    block_keys = [*by, "_block"]
    section_keys = [*by, "_section"]
    df = df.withColumn(
        "_block", expr(f"coalesce(shiftright({order_col}, {BLOCK_BITS}), 0)")
    )

    blocks = (
        df.groupBy(block_keys)
        .count()
        .withColumn("_section", shiftright("_block", SECTION_BITS))
        .withColumn("_in_section", _count_preceding_rows(section_keys, "_block"))
    )
    sections = (
        blocks.groupBy(section_keys)
        .agg(expr("max(_in_section + count) AS count"))
        .select(
            *section_keys,
            _count_preceding_rows(by, "_section").alias("_before_section"),
        )
    )
    offsets = blocks.join(sections, section_keys).selectExpr(
        *block_keys, f"{after} + _before_section + _in_section AS _offset"
    )

    block_row_number = row_number().over(
        Window.partitionBy(block_keys).orderBy(order_col)
    )
    # The window leaves the rows partitioned and sorted by block, so a sort-merge join doesn't reshuffle them.
    numbered = df.withColumn(output_col, block_row_number).join(
        offsets.hint("merge"), block_keys
    )
    return numbered.withColumn(output_col, expr(f"{output_col} + _offset")).drop(
        "_block", "_offset"
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, total: str
) -> DataFrame:
    """Add each row's 1-based rank as `output_col` and the row count as `total`. `order_by` must have no ties.

    The blocks are the range partitions of a distributed sort. Their bounds come from sampling, so the sorted
    rows are checkpointed to ensure that counting and numbering see the same partitions.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )

    blocks = sorted_df.groupBy("_block").agg(
        count("*").alias("count"), F.min("_serial").alias("_first")
    )
    offsets = blocks.select(
        "_block",
        (_count_preceding_rows([], "_block") - col("_first") + 1).alias("_offset"),
        F.sum("count").over(Window.partitionBy()).alias(total),
    )
    # Safe to broadcast: the offsets have one row per shuffle partition.
    ranked = sorted_df.join(broadcast(offsets), "_block")
    return ranked.withColumn(output_col, expr("_serial + _offset")).drop(
        "_block", "_serial", "_offset"
    )


def _count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return expr(
        f"sum(count) OVER ({partition_clause} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING) - count"
    )
