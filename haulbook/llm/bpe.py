"""Byte-level BPE tokenization of a corpus that encodes each distinct word only once.

Texts are exploded into pre-tokens ("words") with their positions. A shuffle deduplicates the words, each is
encoded once, the ids are joined back, and each document is reassembled by position. Words are a heavily skewed
join key, so the join is split: the most frequent words, up to a byte limit, are broadcast, and the rest go
through a shuffle join. Decoding joins the ids to a broadcast table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    log2,
    sort_array,
    struct,
    xxhash64,
)

from haulbook.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from haulbook.llm.pre_tokens import pre_tokenize
from haulbook.llm.staging import save
from haulbook.llm.tasks import make_arrow_udf, map_slices, split_batch, sanitize_text
from haulbook.operators.joins import null_safe_join

FREQUENT_WORD_BYTES = 8 * 2**20
# The text hash distinguishes rows with a duplicate or null id.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id. The id is also the token's merge rank."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: Path) -> Vocabulary:
        """Load a rank file, in which each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def token_table(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """An encoder that applies the BPE merges to its entire input as a single word."""
        return tiktoken.Encoding(
            "whole words",
            pat_str=r"(?s).+",
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    `frequent_word_bytes` limits the broadcast size and doesn't affect the result. A null or empty text has
    no ids. Each input row produces one output row, including duplicate rows and rows with a duplicate or
    null id. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        col("doc_id").cast("bigint"), xxhash64("text"), sanitize_text()
    ).toDF(*DOCUMENT_KEY_COLUMNS, "text")
    words_df = save(build_word_table(texts_df, vocabulary))
    is_frequent = col("count") >= _find_frequency_threshold(
        words_df, frequent_word_bytes
    )
    frequent = spark.sparkContext.broadcast(
        words_df.filter(is_frequent).select("word", "ids").toArrow().combine_chunks()
    )

    schema = "doc_id bigint, text_hash bigint, position int, word string"
    rare_df = map_slices(texts_df, partial(_extract_rare_words, frequent), schema).join(
        words_df.filter(~is_frequent), "word"
    )
    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    rare_df = save(
        rare_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sorted_by_position["ids"].alias("rare_ids")
        )
    )

    compressed_df = texts_df.withColumn(
        "text", make_arrow_udf(spark, _compress, "binary")("text")
    )
    joined_df = null_safe_join(
        compressed_df, rare_df, DOCUMENT_KEY_COLUMNS, "left"
    ).select("doc_id", "text", "rare_ids")
    return map_slices(
        joined_df,
        partial(_reassemble_token_ids, frequent),
        "doc_id bigint, ids array<int>",
    )


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` with its `count` and token `ids`. Counts are pre-aggregated before the shuffle."""
    spark = documents.sparkSession
    counts_df = map_slices(
        documents.select(sanitize_text()), _count_words, "word string, count bigint"
    )
    encode_udf = make_arrow_udf(
        spark,
        partial(_encode_words, spark.sparkContext.broadcast(vocabulary)),
        "array<int>",
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_udf("word"))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a `decoded` column with the bytes decoded from each row's `ids`.

    The token table is bounded by the vocabulary size, so this is a broadcast join. It runs on each batch's
    flattened ids, because exploding to one Spark row per token costs more than the entire encoding. Null or
    empty `ids` decode to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    table = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_table())
    decode_udf = make_arrow_udf(
        encoded.sparkSession, partial(_join_token_bytes, table), "binary"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


def compute_ids_digest(spark: SparkSession, ids: str) -> Column:
    """Return the hex SHA-256 of the comma-separated decimal ids, as a compact way to compare tokenizations."""
    return make_arrow_udf(spark, _digest_ids, "string")(ids)


def _find_frequency_threshold(words: DataFrame, remaining_bytes: int) -> int:
    """Return a count threshold such that all words at or above it fit in the byte budget.

    The threshold is approximate, as counts are grouped into at most a few hundred log-scale buckets.
    """
    size_bytes = expr("sum(octet_length(word) + 4 * size(ids) + 8)")
    buckets = (
        words.groupBy(floor(8 * log2("count")))
        .agg(F.max("count"), size_bytes)
        .collect()
    )
    for _, max_count, bucket_bytes in sorted(buckets, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return max_count + 1
    return 0


def _count_words(texts: pa.Array) -> list:
    return pc.value_counts(pre_tokenize(texts).values).flatten()


def _encode_words(vocabulary: Broadcast, words: pa.Array) -> pa.Array:
    return pa.array(
        map(vocabulary.value.merger.encode_ordinary, words.to_pylist()),
        pa.list_(pa.int32()),
    )


def _lookup_frequent_words(
    frequent: Broadcast, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the pre-tokens, their indices in the frequent-word table (-1 if absent), and the text offsets."""
    words = pre_tokenize(texts)
    lookup_indices = pc.index_in(words.values, frequent.value["word"]).fill_null(-1)
    return words.values, np.array(lookup_indices), words.offsets.to_numpy()


def _extract_rare_words(
    frequent: Broadcast, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
) -> list:
    words, lookup_indices, offsets = _lookup_frequent_words(frequent, texts)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    doc_indices = offsets_to_parent_indices(offsets)[rare_indices]
    return [
        doc_ids.take(doc_indices),
        text_hashes.take(doc_indices),
        rare_indices - offsets[doc_indices],
        words.take(rare_indices),
    ]


def _compress(texts: pa.Array) -> pa.Array:
    """Compress the texts with Zstandard. The shuffle codec alone leaves prose about 50% larger."""
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _reassemble_token_ids(
    frequent: Broadcast, doc_ids: pa.Array, compressed: pa.Array, rare_ids: pa.Array
) -> list:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
        pa.string(),
    )
    encoded_batches = []
    for batch in split_batch(pa.record_batch({"text": texts, "rare_ids": rare_ids})):
        _, lookup_indices, offsets = _lookup_frequent_words(frequent, batch["text"])
        batch_rare_ids = batch["rare_ids"].flatten()
        lookup_indices[lookup_indices < 0] = len(frequent.value) + np.arange(
            len(batch_rare_ids)
        )
        ordered_ids = pa.concat_arrays(
            [*frequent.value["ids"].chunks, batch_rare_ids]
        ).take(lookup_indices)
        encoded_batches.append(
            pa.ListArray.from_arrays(
                ordered_ids.offsets.take(offsets), ordered_ids.values
            )
        )
    return [doc_ids, pa.concat_arrays(encoded_batches)]


def _join_token_bytes(table: Broadcast, ids: pa.Array) -> pa.Array:
    indices = pc.index_in(ids.flatten(), table.value["id"])
    return _join_pieces_per_row(
        ids,
        table.value["bytes"]
        .take(indices)
        .fill_null("\N{REPLACEMENT CHARACTER}".encode()),
        b"",
    )


def _digest_ids(ids: pa.Array) -> pa.Array:
    serialized = _join_pieces_per_row(
        ids, ids.flatten().cast(pa.string()).cast(pa.binary()), b","
    )
    return pa.array(
        [hashlib.sha256(line).hexdigest() for line in serialized.to_pylist()]
    )


def _join_pieces_per_row(ids: pa.Array, pieces: pa.Array, separator: bytes) -> pa.Array:
    """Concatenate `pieces`, which has one element per token id, into one value per row."""
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), separator)
