"""Array helpers shared by the text operators: spans, stable hashes, code points and word splitting."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# SplitMix64 constants: the generator's odd increment and the two multipliers of its finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the text offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_last_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the last UTF-8 byte of each character, and the text offsets.

    This is a cheaper alternative to `to_code_points` for prefilters. Different characters can share a last byte.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    offsets = offsets - offsets[0]
    return np.delete(data, continuation_indices - 1), offsets - np.searchsorted(
        continuation_indices, offsets
    )


def build_unicode_string() -> str:
    """Return a string of all code points in order, with each surrogate replaced by U+FFFD."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    return code_points.tobytes().decode("utf-32-le")


@cache
def character_classes(*classes: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its regex character class, or 0 if none matches."""
    all_chars = build_unicode_string()
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(classes, start=1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            table[match.start() : match.end()] = class_id
    return table


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time. Hashes are position-independent."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values + 1, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = pow(GOLDEN_GAMMA, -len(values), 2**64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._unshift
        )


def compute_stable_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across batches and processes."""
    code_points, offsets = to_code_points(texts)
    return SpanHasher(code_points)(offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: `numbers` are indices into `distinct`, and `offsets` mark the text boundaries."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split the texts on ASCII whitespace (space and U+0009 to U+000D) and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        cumulative_word_counts = lengths_to_offsets(
            is_word.to_numpy(zero_copy_only=False)
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            cumulative_word_counts[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)
