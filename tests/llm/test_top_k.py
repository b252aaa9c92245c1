import math
import random

from haulbook.llm import duckdb_sql, queries
from haulbook.llm.top_k import MAX_SCORE, TilingConfig, quantize, top_k
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    SCHEMAS,
    assert_matches_duckdb,
    table,
    with_conflicting_columns,
)


def create_vectors_df(spark, rows):
    return quantize(with_conflicting_columns(table(spark, SCHEMAS["embeddings"], rows)))


def test_query_matches_sql(spark, large_dir):
    actual = queries.nearest_vectors(spark, large_dir)
    assert_matches_duckdb(actual, large_dir, "embeddings", duckdb_sql.NEAREST_VECTORS)


def test_ties_and_edge_case_vectors_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)
    valid_vectors = [
        [rng.randint(-3, 3) / 2048 for _ in range(4)] for _ in range(60)
    ] + [[1 / 256] * 4] * 30
    valid_vectors += [[], [0.0] * 4, [1 / 512], [1 / 1024] * 900]
    rng.shuffle(valid_vectors)
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    vectors = create_vectors_df(
        spark,
        [
            *enumerate(valid_vectors + invalid_vectors),
            (0, valid_vectors[0]),
            (None, [9.0]),
        ],
    )

    quantized = [[math.floor(1024 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id, query in enumerate(quantized):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, candidate)), n)
            for n, candidate in enumerate(quantized)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:7], start=1)
        ]
    assert_same_rows(
        top_k(
            vectors,
            vectors,
            k=7,
            tiling=TilingConfig(queries=40, candidates=25, bins=16),
        ),
        expected,
    )


def test_handles_fewer_than_k_candidates_and_large_scores(spark):
    vectors = create_vectors_df(
        spark,
        enumerate([[2.0**20, 1 / 1024], [2.0**20, 1 / 1024], [-1.0, 0.0], [1e30, 0.0]]),
    )
    actual = top_k(
        vectors.filter("vec_id = 0"), vectors, tiling=TilingConfig(bins=2**21)
    )
    assert collect_sorted_rows(actual) == [
        (0, 1, 3, MAX_SCORE),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 2, -(2**40)),
    ]


def test_returns_no_rows_without_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        assert (
            top_k(
                create_vectors_df(spark, rows), create_vectors_df(spark, rows)
            ).count()
            == 0
        )
