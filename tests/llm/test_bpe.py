import hashlib
import random
import sys
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm import bpe, queries
from haulbook.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from haulbook.llm.tables import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    table,
    create_texts_df,
)

TRICKY_TEXTS = st.lists(
    st.sampled_from([*"''  \n\u00a0\x1cstrevmldS1½.é日🚚", "'ll", "'re"]), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "whole texts",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def split_with_tiktoken(text):
    """Split `text` into regex matches. With every substring in its vocabulary, tiktoken emits one token per match."""
    substrings = {
        text[start:end].encode() for start, end in combinations(range(len(text) + 1), 2)
    } | {b" "}
    ranks = {token: rank for rank, token in enumerate(substrings)}
    splitter = tiktoken.Encoding(
        "matches", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        token.decode()
        for token in splitter.decode_tokens_bytes(splitter.encode_ordinary(text))
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS | st.text(), max_size=6))
def test_pre_tokenize_matches_split_pattern(texts):
    sliced = pa.array(["é", *texts, "s"]).slice(1, len(texts))
    assert pre_tokenize(sliced).to_pylist() == [
        split_with_tiktoken(text) for text in texts
    ]


def test_pre_tokenize_matches_tiktoken_for_all_code_points(vocabulary, expected_ids):
    # A contraction is a separate token after a letter or digit, but not after a symbol or an unassigned code point.
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    contraction_count = pre_tokenize(pa.array([text])).values.to_pylist().count("'s")
    assert contraction_count == expected_ids(text).count(vocabulary.ranks[b"'s"])


@pytest.mark.parametrize("frequent_word_bytes", [0, 2000])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, without_broadcasts, vocabulary, expected_ids, frequent_word_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 30_000,
        generate_random_text(rng, 20_000),
    ]
    texts += [generate_random_text(rng, 40, "abc") for _ in range(30)]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "same id"),
        (None, "no id"),
        (None, "none either"),
    ]
    result = bpe.decode(
        bpe.encode(create_texts_df(spark, rows), vocabulary, frequent_word_bytes),
        vocabulary,
    )
    assert_same_rows(
        result,
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_decode_handles_null_and_invalid_ids_and_preserves_other_columns(
    spark, vocabulary, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    token_id = vocabulary.ranks[b"a"]
    rows = [
        (1, None, "x"),
        (2, [], None),
        (3, [token_id, None, -1, token_id, token_id], "y"),
        (None, [token_id], None),
    ]
    decoded = bpe.decode(
        table(spark, "id int, ids array<int>, decoded string", rows).coalesce(1),
        vocabulary,
    )
    assert collect_sorted_rows(decoded, "id", "decoded") == [
        (1, b""),
        (2, b""),
        (3, "a\ufffd\ufffdaa".encode()),
        (None, b"a"),
    ]


def test_token_round_trip_returns_expected_digests(spark, small_dir, expected_ids):
    expected = []
    for document in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = expected_ids(document["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), document["text"])
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_texts_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
