import hashlib
import re

import pyarrow.parquet as pq
import pytest

from haulbook.llm import duckdb_sql, queries
from haulbook.llm.exact_dedup import SORTED_SCAN_CONF, DigestIndex, deduplicate
from haulbook.session import overriding
from tests.compare import collect_sorted_rows
from tests.llm.corpus import assert_matches_duckdb, create_texts_df

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def test_query_matches_duckdb_despite_shuffle_output_loss(
    spark, medium_dir, losing_shuffle_output
):
    result_df = queries.exact_duplicates(spark, medium_dir)
    assert_matches_duckdb(
        result_df, medium_dir, "documents", duckdb_sql.EXACT_DUPLICATES
    )


def test_deduplicates_edge_case_rows_in_batches(spark, index, without_broadcasts):
    long_text = "Long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "É"),
        (4, "é"),
        (5, long_text),
        (6, long_text.upper()),
        (7, long_text + "."),
        (8, "x"),
        (8, "x"),
    ]
    rows += [
        (None, "X"),
        (None, "alone"),
        (-(2**63), "hot"),
        *((2**63 - 1 - n, "HOT") for n in range(30)),
    ]
    result_df = deduplicate(create_texts_df(spark, rows), index, batches=3)
    assert collect_sorted_rows(
        result_df.filter("group_size < 31"), *DECISION_COLUMNS
    ) == [
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
        ],
        *[
            (7, 7, 1, True),
            (8, 8, 3, True),
            (8, 8, 3, True),
            (None, 8, 3, False),
            (None, None, 1, True),
        ],
    ]
    hot_key_rows = collect_sorted_rows(
        result_df.filter("group_size = 31 AND kept"), "doc_id", "digest"
    )
    assert hot_key_rows == [(2**63 - 1, hashlib.sha256(b"hot").digest())]


def test_index_survives_dropped_catalog_table_and_reruns_are_idempotent(
    spark, tmp_path
):
    location = str(tmp_path / "index")
    deduplicate(
        create_texts_df(spark, [(n, f"text {n % 20}") for n in range(40)]),
        DigestIndex(spark, location, buckets=3),
    )
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    reopened_index = DigestIndex(spark, location)
    incremental_df = create_texts_df(
        spark, [(100, "TEXT 3"), (101, "new"), (102, "New")]
    )
    for _ in range(2):
        decisions = collect_sorted_rows(
            deduplicate(incremental_df, reopened_index), *DECISION_COLUMNS
        )
        assert decisions == [
            (100, 23, 1, False),
            (101, 102, 2, False),
            (102, 102, 2, True),
        ]
    assert reopened_index.buckets == 3 and reopened_index.entries().count() == 21
    for file in tmp_path.rglob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)

    incoming_df = spark.range(9).selectExpr("binary(string(id)) AS digest")
    plan = (
        reopened_index.join(incoming_df, "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets", [None, 5])
def test_merge_join_skips_sorting_compacted_index(spark, index, tmp_path, buckets):
    def count_join_sorts(digest_index):
        with overriding(spark, SORTED_SCAN_CONF):
            unmatched_df = digest_index.join(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), "left_anti"
            )
            return (
                unmatched_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("Sort [")
            )

    for start_id in (0, 40, 80):
        deduplicate(
            create_texts_df(
                spark, [(n, f"text {n}") for n in range(start_id, start_id + 40)]
            ),
            index,
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    assert collect_sorted_rows(
        compacted_index.entries(), "keep_id", "digest"
    ) == collect_sorted_rows(index.entries(), "keep_id", "digest")
    assert len(list((tmp_path / "compact").rglob("*.parquet"))) == (
        buckets or index.buckets
    )
    assert (count_join_sorts(index), count_join_sorts(compacted_index)) == (2, 1)

    result_df = deduplicate(
        create_texts_df(spark, [(1000 + n, f"TEXT {n}") for n in range(130)]),
        compacted_index,
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1000 + n, n if n < 120 else 1000 + n) for n in range(130)
    ]


def test_empty_input(spark, index):
    assert deduplicate(create_texts_df(spark, []), index, batches=2).count() == 0
