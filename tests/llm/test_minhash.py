import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import duckdb_sql, queries
from haulbook.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from haulbook.llm.shingles import Shingles
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    generate_random_text,
    brute_force_components,
    create_texts_df,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def mutate_words(rng, text, num_changes):
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def test_query_matches_duckdb_despite_shuffle_output_loss(
    spark, medium_dir, losing_shuffle_output
):
    result_df = queries.near_duplicates(spark, medium_dir)
    assert_matches_duckdb(
        result_df, medium_dir, "documents", duckdb_sql.NEAR_DUPLICATES
    )


@pytest.mark.parametrize("width", [1, 3, 9])
def test_shingle_sets_are_exact(width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_random_text(rng, rng.randint(1, 300), "aA") for _ in range(20)),
        generate_random_text(rng, 3000),
    ]
    shingle_sets = [shingle_set(text, width) for text in texts]
    shingles = Shingles(pa.array(texts), width)
    assert shingles.set_sizes().tolist() == [
        len(doc_shingles) for doc_shingles in shingle_sets
    ]
    assert shingles.intersections().tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_signatures_estimate_jaccard_similarity():
    words = generate_random_text(random.Random(1), 2000).split()
    texts = [" ".join(words[start : start + 1000]) for start in (0, 100, 500, 1000)]
    signatures = MinHashConfig(coordinates=2048).signatures(
        Shingles(pa.array(texts), 5)
    )
    assert np.allclose(
        (signatures == signatures[0]).mean(axis=1), [1, 0.82, 0.33, 0], atol=0.03
    )


def test_large_clusters_chains_and_edge_case_texts_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(2)
    base = generate_random_text(rng, 120)
    long_text = generate_random_text(rng, 60_000)
    chain = [generate_random_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *(mutate_words(rng, base, rng.randint(0, 4)) for _ in range(150)),
        *[base.upper()] * 100,
    ]
    at_threshold = generate_random_text(rng, 24)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        mutate_words(rng, long_text, 500),
        at_threshold,
        at_threshold.rsplit(" ", 4)[0],
    ]
    rng.shuffle(texts)

    shingle_sets = [shingle_set(text, 5) for text in texts]

    def are_similar(i, j):
        return (
            0
            < 4 * len(shingle_sets[i] | shingle_sets[j])
            <= 5 * len(shingle_sets[i] & shingle_sets[j])
        )

    component_ids = brute_force_components(range(len(shingle_sets)), are_similar)
    result_df = cluster_near_duplicates(
        create_texts_df(spark, enumerate(texts)), block_items=12
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
            for doc_id, component_id in component_ids.items()
        ],
    )


def test_documents_just_below_similarity_threshold_are_not_compared(spark, tile_rows):
    rng = random.Random(3)
    shared_passage = generate_random_text(rng, 88)
    texts = [f"{shared_passage} {generate_random_text(rng, 12)}" for _ in range(1500)]
    texts += [f"{text} again" for text in texts[:10]]
    result_df = cluster_near_duplicates(
        create_texts_df(spark, enumerate(texts)), block_items=50
    )
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(1500 + n, n) for n in range(10)]
    assert sum(tile_rows) < 2 * len(texts)


def test_duplicate_rows_and_null_ids(spark):
    documents_df = create_texts_df(
        spark,
        [(1, "a b"), (1, "a b"), (2, "A  b"), (2, "A  b"), (None, "a b"), (3, None)],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "item") == [
        (1, "extra"),
        (1, "extra"),
        (3, "extra"),
        (None, "extra"),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(create_texts_df(spark, [])).count() == 0
