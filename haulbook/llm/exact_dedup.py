"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table that is bucketed and sorted by digest. New documents are aggregated to one row
per digest and repartitioned to match its buckets. A sort-merge anti-join then finds the new digests without
shuffling the index, and they are appended to it. The text column is never shuffled.
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulbook.llm.staging import save, save_with_metrics
from haulbook.llm.tasks import make_arrow_udf, sanitize_text
from haulbook.operators.joins import lookup_join
from haulbook.session import overriding, get_shuffle_partitions
from haulbook.sources.files import FileSystem

# Lets a sort-merge join use the existing order of single-file buckets instead of sorting them again.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class DigestIndex:
    """Persistent mapping from each known `digest` to the `keep_id` of the document retained for it.

    The directory stores both the data and its bucket layout, so any later session can open it. A new index
    has `buckets` buckets, by default one per shuffle partition. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        fs = FileSystem(spark, location)
        layout_path = f"{location}/layout.json"
        if not fs.exists(layout_path):
            fs.create_text(
                layout_path,
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)}),
            )
        self.buckets = json.loads(fs.read_text(layout_path))["buckets"]
        data_dir = fs.make_folder(f"{location}/digests")
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(f'{data_dir} {self.buckets}'.encode()).hexdigest()[:32]}"
        escaped_dir = data_dir.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_dir}'"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def join(self, groups_df: DataFrame, how: str) -> DataFrame:
        """Join rows that are unique by `digest` to the index with a bucketed sort-merge join."""
        return groups_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def add(self, digests_df: DataFrame) -> None:
        """Append new digests, each with its largest `doc_id`. This operation is idempotent."""
        # Materialize first, or the optimizer would push the join below the aggregation and shuffle every hot-key row.
        self._append_unseen(
            save(digests_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        )

    def compacted(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new directory with one sorted file per bucket, optionally changing the bucket count.

        Every append adds a file to each bucket, and joins must sort multi-file buckets; the compacted copy
        needs no sort. This index is not modified, and an interrupted compaction can safely be rerun.
        """
        compacted_index = DigestIndex(self._spark, location, buckets or self.buckets)
        compacted_index._append_unseen(self.entries())
        return compacted_index

    def _append_unseen(self, entries_df: DataFrame) -> None:
        with overriding(self._spark, SORTED_SCAN_CONF):
            self.join(entries_df, "left_anti").write.insertInto(self._table)


def deduplicate(
    documents_df: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Add documents to the index and return each row's `doc_id`, `keep_id`, `group_size`, `kept` and `digest`.

    Texts are duplicates if they are identical after ASCII lowercasing; `digest` is the SHA-256 of that form.
    An already indexed text keeps its existing document. Among new duplicates, the largest `doc_id` is kept.
    `group_size` counts only rows from this call. A large backfill can be committed in `batches` descending
    ID ranges with the same result; rerunning after an interruption appends only the missing digests.

    Null text is treated as empty, and texts are never truncated before hashing. Repeated rows are all counted
    and get the same result. A null `doc_id` is kept only if none of its duplicates has an ID. Other columns
    are ignored, and empty input produces empty output.
    """
    digest_udf = make_arrow_udf(
        documents_df.sparkSession, _hash_normalized_texts, "binary"
    )
    digests_df = documents_df.select(
        col("doc_id").cast("bigint"), digest_udf(sanitize_text()).alias("digest")
    )
    digests_df, id_bounds = save_with_metrics(
        digests_df, lowest=F.min("doc_id"), highest=F.max("doc_id")
    )
    for batch_filter in _build_descending_range_filters(
        id_bounds["lowest"] or 0, id_bounds["highest"] or 0, batches
    ):
        index.add(digests_df.filter(batch_filter))

    with overriding(documents_df.sparkSession, SORTED_SCAN_CONF):
        groups_df = save(
            index.join(
                digests_df.groupBy("digest").agg(count("*").alias("group_size")),
                "inner",
            )
        )
    return lookup_join(digests_df, groups_df, ["digest"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def _hash_normalized_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(text).digest()
            for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        ]
    )


def _build_descending_range_filters(
    min_id: int, max_id: int, num_batches: int
) -> list[Column]:
    width = (max_id - min_id) // num_batches + 1
    filters = [
        col("doc_id").between(max(end - width + 1, min_id), end)
        for end in range(max_id, min_id - 1, -width)
    ]
    return [*filters[:-1], filters[-1] | col("doc_id").isNull()]
