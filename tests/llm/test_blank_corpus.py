"""Tests for a corpus of only null or empty texts, where every task processes only empty arrays."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulbook.llm import queries
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "query, column, value",
    [
        (queries.quality_scores, "kept", False),
        (queries.languages, "lang_pred", "und"),
        (queries.deduplicated_lines, "lines_removed", 0),
        (queries.near_duplicates, "kept", True),
        (queries.token_round_trip, "n_tokens", 0),
        (queries.packed_pieces, "length", 1),
        (queries.exact_duplicates, "keep_id", 2),
    ],
)
def test_returns_one_row_per_blank_document(
    spark, small_dir, tmp_path, query, column, value
):
    rows = [
        {"doc_id": 1, "text": None, "quality": 1},
        {"doc_id": 2, "text": "", "lang": "en"},
    ]
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{small_dir}/{name}")),
            tmp_path / name,
        )
    assert collect_sorted_rows(query(spark, str(tmp_path)), "doc_id", column) == [
        (1, value),
        (2, value),
    ]
