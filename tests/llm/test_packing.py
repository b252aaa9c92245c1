import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from haulbook.llm import queries
from haulbook.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from haulbook.llm.packing import PackingConfig, pack, assemble_sequences
from haulbook.llm.tables import resolve_tokenizer_path
from haulbook.llm.tokens import pack_token_ids, tokenize
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    table,
    create_texts_df,
    with_conflicting_columns,
)


def create_tokenized_df(spark, rows):
    rows = [(doc_id, ids and pack_token_ids(ids)) for doc_id, ids in rows]
    return with_conflicting_columns(table(spark, "doc_id bigint, ids binary", rows))


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return [
        sequence_lengths[sequence_id] for sequence_id in range(len(sequence_lengths))
    ]


def test_column_generation_outperforms_greedy_packing():
    # First-fit decreasing needs 11 bins for every 9 in the optimal plan.
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert solve_cutting_stock(demand, 100) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, pattern_counts = solve_lp_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452.25) and np.allclose(
        pattern_counts @ patterns, demand
    )


@pytest.mark.parametrize("most", [1, 50, 10**11])
def test_plan_satisfies_demand_exactly(most):
    rng = random.Random(most)
    demand = {size: rng.randint(1, most) for size in rng.sample(range(1, 129), 70)}
    plan = solve_cutting_stock(demand, 128)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= 128
        for size in pattern:
            packed_counts[size] += count
    assert packed_counts == demand


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_tokenize_matches_full_text_encoding(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b \u0301e ΟΔΟΣ 'll So?! ..",
        "ab" * 5000,
        generate_random_text(random.Random(1), 3000).title(),
    ]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = [
        pack_token_ids(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
        for text in texts
    ]
    result_df = tokenize(
        create_texts_df(spark, enumerate(texts)),
        resolve_tokenizer_path(name),
        2,
        by_word,
    )
    assert_same_rows(result_df, enumerate(expected))


def test_query_covers_every_token_once_with_little_padding(spark, medium_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    )
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: [
            *reference_tokenizer.encode(row["text"], add_special_tokens=False).ids,
            2,
        ]
        for row in documents
    }
    pieces = queries.packed_pieces(spark, medium_dir).orderBy("start").collect()
    tokens_covered = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            tokens_covered[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        tokens_covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : tokens_covered[piece.doc_id]],
                "<u4",
            )
        )
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )
    assert len(pieces) < 1.02 * sum(
        -(-len(token_ids) // 4096) for token_ids in ids_by_doc.values()
    )


def test_poorly_fitting_documents_are_split_rather_than_padded(
    spark, without_broadcasts
):
    rows = [(n, list(range(n, n + 33))) for n in range(60)] + [
        (60, [7] * 64),
        (61, list(range(1000))),
        (62, None),
    ]
    rows += [(None, [1, 2, 3]), (63, [9] * 31), (63, [9] * 31)]
    pieces = (
        pack(create_tokenized_df(spark, rows), PackingConfig(capacity=64))
        .orderBy("start")
        .collect()
    )
    reassembled_ids = defaultdict(bytes)
    for piece in pieces:
        reassembled_ids[piece.doc_id] += piece.ids
    assert reassembled_ids == {
        doc_id: pack_token_ids(ids) * (1 + (doc_id == 63))
        for doc_id, ids in rows
        if ids
    }
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 64 and min(sequence_lengths[:-1]) >= 63


@pytest.mark.parametrize("length, padding", [(4, 0), (5, 11), (16, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, length, padding):
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces_df = table(
        spark,
        schema,
        [
            (0, 1, length - 1, pack_token_ids([5] * (length - 1))),
            (0, 0, 1, pack_token_ids([300])),
        ],
    )
    expected = pack_token_ids([300] + [5] * (length - 1) + [258] * padding)
    assert collect_sorted_rows(
        assemble_sequences(pieces_df, PackingConfig(capacity=16), pad_id=258)
    ) == [(0, expected, length, [0, 1])]


def test_empty_input(spark):
    assert queries.pack_documents(create_texts_df(spark, [])).count() == 0
