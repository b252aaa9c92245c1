"""Word shingles of a batch of texts, as hashes for sketching and as exact sets for counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm.arrays import (
    GOLDEN_GAMMA,
    EncodedWords,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_spans,
    compute_stable_hashes,
)

MAX_MATRIX_CELLS = 2**22


class Shingles:
    """The `width`-word shingles of each text after ASCII lowercasing; `offsets` delimits each text's shingles.

    A text shorter than `width` words has a single shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._words = EncodedWords.of(pc.ascii_lower(texts))
        self._width = width
        word_counts = self._words.counts
        self.offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        hashes = np.zeros(self.offsets[-1], np.uint64)
        for word_hashes in self._columns(
            compute_stable_hashes(self._words.distinct)[self._words.numbers]
        ):
            hashes = hashes * GOLDEN_GAMMA + word_hashes
        return mix64(hashes)

    def set_sizes(self) -> np.ndarray:
        return np.bincount(self._memberships()[1], minlength=len(self.offsets) - 1)

    def intersections(self) -> np.ndarray:
        """Return the number of distinct shingles shared by each pair of texts, with set sizes on the diagonal."""
        shingle_ids, text_indices = self._memberships()
        num_texts = len(self.offsets) - 1
        sizes = np.bincount(text_indices, minlength=num_texts)
        doc_freqs = np.unique(shingle_ids, return_counts=True)[1]
        text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
        column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

        shared_counts = np.zeros((num_texts, num_texts), np.int64)
        chunk_size = MAX_MATRIX_CELLS // num_texts + 1
        for start in range(0, len(column_offsets) - 1, chunk_size):
            chunk_offsets = column_offsets[start : start + chunk_size + 1]
            incidence = np.zeros((num_texts, len(chunk_offsets) - 1), np.float32)
            incidence[
                text_indices[chunk_offsets[0] : chunk_offsets[-1]],
                offsets_to_parent_indices(chunk_offsets),
            ] = 1
            shared_counts += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(shared_counts, sizes)
        return shared_counts

    def _memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs, sorted by shingle id. The ids are collision-free."""
        shingle_ids = np.zeros(self.offsets[-1], np.int64)
        for word_ids in self._columns(self._words.numbers + 1):
            shingle_ids = _encode_pairs(
                shingle_ids, word_ids, len(self._words.distinct) + 1
            )
        pairs = np.sort(
            _encode_pairs(
                shingle_ids, offsets_to_parent_indices(self.offsets), len(self.offsets)
            )
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], len(self.offsets))

    def _columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each word position, every shingle's value at that position; 0 past the end of a text."""
        text_starts = self._words.offsets + self._width * np.arange(len(self.offsets))
        padded = np.zeros(text_starts[-1], word_values.dtype)
        padded[expand_spans(text_starts[:-1], self._words.counts)] = word_values
        shingle_starts = expand_spans(text_starts[:-1], np.diff(self.offsets))
        return (padded[position:][shingle_starts] for position in range(self._width))


def _encode_pairs(ids: np.ndarray, digits: np.ndarray, base: int) -> np.ndarray:
    """Encode each (id, digit) pair as a unique integer, dictionary-encoding `ids` first if 63 bits would overflow."""
    if (int(ids.max(initial=0)) + 1) * base >= 2**63:
        ids = pa.array(ids).dictionary_encode().indices.to_numpy().astype(np.int64)
    return ids * base + digits
