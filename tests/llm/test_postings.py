import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import postings
from haulbook.llm.arrays import mix64

PACKED_SCHEMA = pa.schema(
    {
        "bucket": "int32",
        "first_item": "int64",
        "is_indexed": "bool",
        "keys": "binary",
        "items": "binary",
    }
)


def test_frequent_key_uses_same_pivot_across_chunks(monkeypatch):
    monkeypatch.setattr(postings, "KEYS_AT_ONCE", 16)
    keys = random.Random(1).choices([0] * 30 + list(range(40)), k=500)

    def generate_postings(items):
        item_postings = postings.Postings(
            mix64(np.array(keys, np.uint64)[items]), items.to_numpy()
        )
        is_indexed = item_postings.items % 50 == 49
        yield tuple(
            postings.Postings(item_postings.keys[mask], item_postings.items[mask])
            for mask in (is_indexed, ~is_indexed)
        )

    batches = pa.table({"item": range(len(keys))}).to_batches(10)
    packed = [
        pa.record_batch(columns, schema=PACKED_SCHEMA)
        for columns in postings._pack_keys(generate_postings, 3, batches)
    ]
    sorted_rows = pa.Table.from_batches(packed).to_pylist()
    sorted_rows.sort(
        key=lambda row: (
            row["bucket"],
            -1 if row["first_item"] is None else row["first_item"],
        )
    )
    matches = postings._match_keys(
        pa.Table.from_pylist(sorted_rows, PACKED_SCHEMA).to_batches(7)
    )

    indexed_keys = set(keys[49::50])
    expected = [
        (keys.index(key), item, item % 50 == 49)
        for item, key in enumerate(keys)
        if key in indexed_keys
    ]
    assert sorted(itertools.chain(*(zip(*columns) for columns in matches))) == sorted(
        row for row in expected if row[0] != row[1]
    )


@pytest.mark.parametrize(
    ("spread", "width"), [(127, 1), (128, 2), (2**15 - 1, 2), (2**15, 4), (2**50, 8)]
)
def test_item_offsets_are_packed_with_minimal_byte_width(spread, width):
    min_item = 2**40 - 5

    def generate_postings(items):
        item_postings = postings.Postings(
            mix64(np.array([1, 1, 1], np.uint64)), items.to_numpy()
        )
        yield item_postings, postings.Postings(
            item_postings.keys[:0], item_postings.items[:0]
        )

    batches = pa.table(
        {"item": [min_item + spread, min_item, min_item + 9]}
    ).to_batches()
    postings_batch, index_batch, *_ = (
        pa.record_batch(columns, schema=PACKED_SCHEMA)
        for columns in postings._pack_keys(generate_postings, 3, batches)
    )
    assert len(postings_batch["items"][0].as_py()) == 3 * width
    matches = itertools.chain(
        *(
            zip(*columns)
            for columns in postings._match_keys([index_batch, postings_batch])
        )
    )
    assert sorted(matches) == [
        (min_item, min_item + 9, True),
        (min_item, min_item + spread, True),
    ]
