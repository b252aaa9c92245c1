"""Document tokenization using the `tokenizers` library."""

from __future__ import annotations

import struct
from functools import lru_cache, partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from haulbook.llm.arrays import EncodedWords
from haulbook.llm.tasks import map_slices, sanitize_text

ID_BYTES = 4
WORD_CACHE_BYTES = 32 * 2**20
PUNCTUATION_MARKS = ",.;:!?"


def tokenize(
    documents: DataFrame, tokenizer_path: Path, end_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and `ids` packed as 32-bit little-endian integers.

    The full text is encoded without special tokens and followed by `end_id`, so null or empty text yields
    only `end_id`. Each input row produces one output row, and other columns are ignored.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Each worker then
    caches about `WORD_CACHE_BYTES` of words and their ids, which gives the same result several times faster.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(
        texts,
        partial(_tokenize, definition, end_id, by_word),
        "doc_id bigint, ids binary",
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingEncoder:
    """Tokenizer wrapper that returns packed token ids and caches them per word until the cache is full."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        fast_path_chars = ascii_letters + PUNCTUATION_MARKS
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        fast_path_matches = self.encode(fast_path_chars) == self._merge(
            ascii_letters.lower()
        ) + self._merge(PUNCTUATION_MARKS)
        self._has_shortcut = fast_path_matches and all(
            token.content.strip(fast_path_chars) for token in added_tokens
        )
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def encode_distinct(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        cached_indices = indices.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        new_ids = pa.array(map(self._encode_word, new_words.to_pylist()), pa.binary())
        if self._known.nbytes < WORD_CACHE_BYTES:
            self._known = pa.concat_batches(
                [self._known, pa.record_batch({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([cached_indices, new_indices]))
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode one word, skipping normalization and pre-tokenization where possible.

        Those steps dominate the runtime, and their output is predictable for ASCII letters and trailing punctuation.
        """
        letters = word.rstrip(PUNCTUATION_MARKS)
        if self._has_shortcut and letters.isascii() and letters.isalpha():
            return self._merge(letters.lower()) + self._merge(word[len(letters) :])
        return self.encode(word)

    def _merge(self, piece: str) -> bytes:
        return (
            pack_token_ids([token.id for token in self._model.tokenize(piece)])
            if piece
            else b""
        )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _tokenize(
    definition: Broadcast,
    end_id: int,
    by_word: bool,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> list:
    encoder = _get_encoder(definition.value)
    if by_word:
        words = EncodedWords.of(texts)
        word_token_ids = encoder.encode_distinct(words.distinct).take(words.numbers)
        token_ids = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, word_token_ids), b""
        )
    else:
        token_ids = pa.array(map(encoder.encode, texts.to_pylist()), pa.binary())
    return [
        doc_ids,
        pc.binary_join_element_wise(token_ids, pack_token_ids([end_id]), b""),
    ]
