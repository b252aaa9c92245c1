"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulbook.session import is_local
from haulbook.sources.files import FileSystem, ManagedFolder
from haulbook.sources.store import TableStore

_scratch_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = folder or tempfile.mkdtemp(prefix="haulbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder and register it with the active scratch scope, if any."""
    parent = get_shared_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, f"haulbook-{purpose}")
    _scratch_scope.get([]).append(folder)
    return folder.path


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, create_scratch_path(spark, purpose))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, for reuse by several consumers that each read most of the columns."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _scratch_scope.get([]).append(
        ManagedFolder(FileSystem(rows.sparkSession, checkpoint_path), checkpoint_path)
    )
    return checkpointed


def stage(
    rows: DataFrame, read_with: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet and read it back, using the `read_with` session if given.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner an accurate size, so the
    result is broadcast only when it is small, and size estimates don't compound across loop
    iterations. With `by`, the output is partitioned by that column to enable partition pruning.
    """
    spark = read_with or rows.sparkSession
    path = create_scratch_path(spark, "stage")
    rows.write.parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)


def stage_measuring(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return aggregate metrics observed during the write, without an extra pass."""
    observation = Observation()
    staged = stage(
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return staged, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a block or decorated function on exit.

    DataFrames backed by those folders become unreadable. Folders created outside any scope are kept,
    since they may still be in use.
    """
    folders: list[ManagedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.discard()
