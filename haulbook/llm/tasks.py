"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from haulbook.sources.files import FileSystem
from haulbook.sources.scratch import get_shared_folder

# Vectorized code needs tens of bytes of memory per character in a slice.
MAX_SLICE_BYTES = 3 * 2**20
MAX_SLICE_ROWS = 2048

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the column."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a scalar Arrow UDF that applies `func` to slices of its inputs and casts the result to `return_type`."""
    _ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns).cast(arrow_type) for chunk in split_batch(batch)]
        )

    return arrow_udf(_copy_function_name(func, apply_to_slices), spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches and cast the lists of columns it yields to `schema`."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_build_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(_copy_function_name(func, apply_to_partition), schema)


def map_slices(df: DataFrame, func: Callable[..., list], schema: str) -> DataFrame:
    """Apply `func` to the columns of each slice. It returns columns matching `schema`, with any number of rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            func(*chunk.columns) for batch in batches for chunk in split_batch(batch)
        )

    return map_batches(df, _copy_function_name(func, apply_to_slices), schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    rows_per_batch: int = 256,
) -> DataFrame:
    """Stream each partition's rows, in order, through a generator that yields rows matching `schema`."""

    def apply_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch))
        results = func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        while output_rows := list(islice(results, rows_per_batch)):
            yield list(zip(*output_rows))

    return map_batches(df, _copy_function_name(func, apply_to_rows), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[..., Iterable[list]],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each key present on both sides. Groups must be bounded in size."""
    _ship_package(left.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = (
            func(left_table, right_table)
            if len(left_table) and len(right_table)
            else ()
        )
        return pa.Table.from_batches(
            [_build_record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    return (
        left.groupBy(keys)
        .cogroup(right.groupBy(keys))
        .applyInArrow(_copy_function_name(func, apply_to_cogroup), schema)
    )


def split_batch(
    batch: pa.RecordBatch, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield the batch in order, halving it until each slice fits the row and byte limits or is a single row."""
    if len(batch) <= 1 or len(batch) <= max_rows and batch.nbytes <= MAX_SLICE_BYTES:
        yield batch
        # Python workers are reused across tasks and would otherwise each retain their peak memory.
        pa.default_memory_pool().release_unused()
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_rows)
        yield from split_batch(batch.slice(len(batch) // 2), max_rows)


def _build_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Name `wrapper` after `func` so query plans show the wrapped function's name."""
    wrapper.__name__ = getattr(func, "func", func).__name__.lstrip("_")
    return wrapper


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already shipped as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    shared_dir = get_shared_folder(spark)
    zip_path = f"{shared_dir}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, shared_dir).create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
