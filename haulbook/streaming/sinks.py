"""Write streaming micro-batches to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulbook.operators.joins import null_safe_join
from haulbook.plans.upkeep import compact_recent_folders
from haulbook.sources.scratch import scratch_scope, stage
from haulbook.sources.store import Draft, Snapshot, TableStore

BatchHandler = Callable[[DataFrame, Draft], None]


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and its target store. The store holds the checkpoint, so a new job resumes from the previous run."""

    writer: DataStreamWriter
    store: TableStore

    def catch_up(self) -> Snapshot:
        """Process all available data, then stop and return the store's snapshot."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.store.snapshot()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every `interval`."""
        return self.writer.trigger(processingTime=interval).start()


def create_store_sink(
    stream: DataFrame,
    store: TableStore,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that writes each micro-batch with `batch_handler` and commits the changes together with the batch ID.

    After a restart, Spark may replay the last batch. If it is already committed, it is not applied again.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().batch_id:
            # The batch must still be consumed for Spark's streaming state to advance.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.publishing(batch_id) as draft:
            batch_handler(batch, draft)
            compact_recent_folders(draft)

    checkpoint = f"{store.root}/checkpoint"
    if store.snapshot().batch_id >= 0 and not store.files.exists(checkpoint):
        raise RuntimeError(
            f"{checkpoint} is missing, so the stream can't tell which rows {store.root} already has."
        )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return StreamJob(writer.foreachBatch(process_batch), store)


def materialize_batch(batch: DataFrame, draft: Draft) -> DataFrame:
    """Materialize a micro-batch so it can be reused without recomputation.

    Adaptive query execution is disabled in a stateful stream's session, so the result is read with the store's session.
    """
    return stage(batch, read_with=draft.base.store.spark)


def get_affected_partitions(df: DataFrame, partition_col: Column) -> list[str]:
    """Return the distinct partition values in `df`. Partitions are months, so there are few enough to collect."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def upsert(
    draft: Draft,
    table_name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_col: Column,
) -> None:
    """Insert or update rows by key, rewriting only the affected partitions."""
    if draft.base.paths(table_name):
        existing_df = draft.base.read(
            table_name, get_affected_partitions(updates_df, partition_col)
        )
        updates_df = updates_df.unionByName(
            null_safe_join(existing_df, updates_df.select(*keys), keys, "left_anti")
        )
    draft.replace_partitions(table_name, updates_df, partition_col)
