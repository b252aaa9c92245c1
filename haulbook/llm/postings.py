"""Find items that share keys, for data where each item has dozens of keys and few keys are shared.

With one row per key, the shuffle and join would cost far more than computing the keys. Instead, each row packs
all keys that a batch of items has in one hash bucket. Spark shuffles and sorts these rows, and a task holds
only the distinct indexed keys of one bucket in memory, regardless of how many items have them. Item ids are
delta-encoded against the row's first item, using the narrowest integer type that fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulbook.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from haulbook.llm.tasks import map_batches, split_batch
from haulbook.session import get_shuffle_partitions

KEYS_PER_BUCKET = 2**19
KEYS_AT_ONCE = 2**19
SIEVE_BITS = 22
UNCLAIMED = np.iinfo(np.int64).max
PACKED = "bucket int, first_item bigint, is_indexed boolean, keys binary, items binary"


class Postings(NamedTuple):
    """Parallel arrays of unsigned 64-bit key hashes and the item each belongs to."""

    keys: np.ndarray
    items: np.ndarray


def find_candidates_by_key(
    df: DataFrame,
    keys_of: Callable[..., Iterable[tuple[Postings, Postings]]],
    estimated_indexed_keys: int,
) -> DataFrame:
    """Pair each `item` with the `pivot` of every indexed key it has, and flag if it `is_indexed` under that key.

    `keys_of` maps the columns of a batch to the postings to index and the probe-only postings. A pivot is the
    first item with the key, and is never paired with itself. The output may contain duplicate rows and, because
    keys are truncated, a few false positives. `estimated_indexed_keys` determines the number of buckets.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    buckets = num_partitions * max(
        math.ceil(estimated_indexed_keys / (num_partitions * KEYS_PER_BUCKET)), 1
    )
    packed_df = map_batches(df, partial(_pack_keys, keys_of, buckets), PACKED)
    # Index rows have a null `first_item`, so they sort first within their bucket.
    sorted_df = packed_df.repartitionById(
        num_partitions, col("bucket")
    ).sortWithinPartitions("bucket", "first_item")
    return map_batches(
        sorted_df, _match_keys, "pivot bigint, item bigint, is_indexed boolean"
    )


def _pack_keys(
    keys_of: Callable, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    posting_pairs = (
        list(keys_of(*part.columns))
        for batch in batches
        for part in split_batch(batch, len(batch))
    )
    for chunk in _batch_by_size(
        posting_pairs, lambda pairs: sum(len(p.keys) for p in chain(*pairs))
    ):
        for is_indexed, postings in zip((True, False), zip(*chain(*chunk))):
            bucket_ids, keys = map(
                np.concatenate,
                zip(*(_bucket_and_truncate_keys(p.keys, buckets) for p in postings)),
            )
            if not len(keys):
                continue
            items = np.concatenate([p.items for p in postings])
            order = np.argsort(bucket_ids, kind="stable")
            sizes = np.diff(
                np.searchsorted(
                    bucket_ids,
                    np.arange(buckets + 1, dtype=bucket_ids.dtype),
                    sorter=order,
                )
            )
            non_empty = np.flatnonzero(sizes)
            offsets = lengths_to_offsets(sizes[non_empty])
            # The downcast may overflow, but the type fits the difference of any two items, so the deltas are exact.
            deltas = items.astype(
                np.min_scalar_type(-1 - int(np.ptp(items))).newbyteorder("<")
            ).take(order)
            deltas -= np.repeat(deltas[offsets[:-1]], sizes[non_empty])
            keys = _to_binary_array(keys.take(order), offsets)
            indexed_flags = np.full(len(non_empty), is_indexed)
            yield [
                non_empty,
                items[order[offsets[:-1]]],
                indexed_flags,
                keys,
                _to_binary_array(deltas, offsets),
            ]
            if is_indexed:
                yield [
                    non_empty,
                    [None] * len(non_empty),
                    indexed_flags,
                    keys,
                    [None] * len(non_empty),
                ]


def _bucket_and_truncate_keys(
    keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bucket id and the 32-bit truncated hash that represents it within the bucket."""
    hashes = keys * np.uint64(GOLDEN_GAMMA)
    truncated_keys = hashes.astype("<u4")
    hashes >>= 32
    hashes *= buckets
    hashes >>= 32
    return hashes.astype(np.min_scalar_type(buckets)), truncated_keys


def _match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for _, bucket_rows in groupby(rows, key=lambda row: row[0]):
        index = np.empty(0, np.uint32)
        for is_index_row, group in groupby(bucket_rows, key=lambda row: row[1] is None):
            chunks = (
                list(zip(*chunk))[1:]
                for chunk in _batch_by_size(group, lambda row: len(row[3]) // 4)
            )
            if is_index_row:
                for _, _, keys, _ in chunks:
                    index = np.sort(
                        np.append(index, np.frombuffer(b"".join(keys), "<u4"))
                    )
                    index = index[np.append(True, index[1:] != index[:-1])]
            elif len(index):
                yield from _probe_index(index, chunks)


def _probe_index(index: np.ndarray, chunks: Iterator[list]) -> Iterator[list]:
    """Yield each chunk's matches against the index. A key's pivot is fixed by the first chunk that contains it."""
    prefilter = np.zeros(2**SIEVE_BITS, bool)
    pivots = np.full(len(index), UNCLAIMED)
    prefilter[index >> 32 - SIEVE_BITS] = True
    for first_items, indexed_flags, keys, items in chunks:
        sizes = [len(packed_keys) // 4 for packed_keys in keys]
        row_indices = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        keys, deltas = np.frombuffer(b"".join(keys), "<u4"), _decode_integers(
            items, sizes
        )
        hits = np.flatnonzero(prefilter.take(keys >> 32 - SIEVE_BITS))
        hits = hits[np.argsort(keys[hits])]
        positions = np.searchsorted(index, keys[hits])
        is_found = index.take(positions, mode="clip") == keys[hits]
        hits = hits[is_found]
        positions = positions[is_found]
        item_ids = np.array(first_items).take(row_indices[hits]) + deltas[hits]
        is_new = pivots[positions] == UNCLAIMED
        np.minimum.at(pivots, positions[is_new], item_ids[is_new])
        non_pivots = np.flatnonzero(pivots[positions] != item_ids)
        yield [
            pivots[positions[non_pivots]],
            item_ids[non_pivots],
            np.array(indexed_flags).take(row_indices[hits[non_pivots]]),
        ]


def _batch_by_size(parts: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group consecutive parts into lists of about `KEYS_AT_ONCE` keys."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += size_fn(part)
        if size >= KEYS_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_integers(values: Iterable[bytes], sizes: list[int]) -> np.ndarray:
    """Decode packed signed integers into one array, inferring each value's integer width from its element count."""
    runs = groupby(zip(values, sizes), key=lambda pair: len(pair[0]) // pair[1])
    return np.concatenate(
        [
            np.frombuffer(b"".join(value for value, _ in run), f"<i{width}")
            for width, run in runs
        ]
    )
