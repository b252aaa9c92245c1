"""Check whether texts are within a bounded Levenshtein distance (character insertions, deletions, substitutions)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from haulbook.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    to_code_points,
    to_last_utf8_bytes,
    lengths_to_offsets,
    expand_spans,
)

PARITY_BITS = 256
COLUMN_BATCH_SIZE = 1024
CHARACTERS_PER_WORD = 128
# Minimum number of pairs for which lane-parallel comparison is faster than comparing them one at a time.
FEWEST_LANES = 3
# Number of columns between early-exit checks on the lanes. The count must fit in one byte.
LANE_COLUMNS = 64
# The match masks for those columns should fit in the CPU cache.
TABLE_BYTES = 2**18


def compute_edit_limits(lengths: np.ndarray, limit: int, percent: int) -> np.ndarray:
    """Return the maximum edit distance for each length: `percent` of it, rounded down, but at least `limit`."""
    return np.maximum(limit, lengths * percent // 100)


def within_edits(one: np.ndarray, other: np.ndarray, limit: int) -> bool:
    """Return whether two sequences have an edit distance of at most `limit`.

    This is the banded bit-parallel algorithm (Hyyrö, 2003). Bit vectors hold the vertical deltas of the
    2 * `limit` + 1 cells of a column that lie near the diagonal, and the band shifts down one row per
    column. The distance is tracked along the diagonal that ends in the last cell.

    In the usual notation, `vp` and `vn` mark positive and negative vertical deltas, `hp` and `hn` mark
    the horizontal ones, and `d0` marks zero diagonal deltas.
    """
    distance = abs(len(one) - len(other))
    if distance > limit:
        return False
    one, other = _strip_common_prefix(one, other)
    one, other = _strip_common_prefix(one[::-1], other[::-1])

    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (limit + len(one) - len(other))
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    for match_mask in _iter_band_match_masks(one, other, limit):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal:
            distance += 1
            if distance > limit:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def pairs_within_edits(
    code_points: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for many pairs at once, packing each pair into a lane of one big integer.

    The two rows of `pairs` are text indices into the output of `to_code_points`. Each lane holds the pair's
    band plus a zero guard bit on top, which stops carries from propagating into the next lane.
    """
    lane_bytes = (int(limits.max()) + 1) // 8 + 1
    if len(limits) * lane_bytes * LANE_COLUMNS > TABLE_BYTES and len(limits) > 1:
        matches = np.empty(len(limits), bool)
        for half in np.array_split(np.argsort(limits, kind="stable"), 2):
            matches[half] = pairs_within_edits(
                code_points, offsets, pairs[:, half], limits[half]
            )
        return matches

    text_indices, local_pairs = np.unique(pairs, return_inverse=True)
    lengths = offsets[text_indices + 1] - offsets[text_indices]
    local_pairs = local_pairs.reshape(pairs.shape)
    longer, shorter = np.where(
        lengths[local_pairs[0]] >= lengths[local_pairs[1]],
        local_pairs,
        local_pairs[::-1],
    )
    # Pad every text with zeros. A common suffix doesn't change the edit distance.
    padding = np.zeros(LANE_COLUMNS + 8 * lane_bytes, code_points.dtype)
    segments = (
        segment
        for i in text_indices.tolist()
        for segment in (code_points[offsets[i] : offsets[i + 1]], padding)
    )
    padded = np.concatenate([padding, *segments])
    starts = lengths_to_offsets(lengths + len(padding)) + len(padding)
    windows = sliding_window_view(
        padded.astype(np.min_scalar_type(padded.max())), len(padding)
    )

    length_diffs = lengths[longer] - lengths[shorter]
    matches = length_diffs <= limits
    lanes = np.flatnonzero(matches)
    edit_budget = (limits - length_diffs)[lanes]
    remaining_columns = lengths[shorter[lanes]]
    # An alignment that goes beyond the first or last diagonal must return, so it deviates by at most half the budget.
    band_margin = edit_budget // 2
    bits = np.arange(8 * lane_bytes)
    rows = starts[longer[lanes]] - band_margin
    columns = starts[shorter[lanes]]
    vn = bits < band_margin[:, None]
    last_diagonals = bits == (band_margin + length_diffs[lanes])[:, None]
    state = np.packbits(
        [~vn & (bits < bits[-1]), vn, last_diagonals], axis=2, bitorder="little"
    )
    while len(lanes):
        match_masks = _build_lane_match_masks(
            windows[rows], windows[columns, :LANE_COLUMNS], lane_bytes
        )
        state, zero_cost_steps = _advance_lanes(state, match_masks)
        edit_budget = edit_budget - LANE_COLUMNS + zero_cost_steps
        remaining_columns = remaining_columns - LANE_COLUMNS
        matches[lanes[edit_budget < 0]] = False
        active = np.flatnonzero((edit_budget >= 0) & (remaining_columns > 0))
        lanes = lanes[active]
        edit_budget = edit_budget[active]
        remaining_columns = remaining_columns[active]
        state = state[:, active]
        rows = rows[active] + LANE_COLUMNS
        columns = columns[active] + LANE_COLUMNS
    return matches


def _build_lane_match_masks(
    rows: np.ndarray, columns: np.ndarray, lane_bytes: int
) -> np.ndarray:
    """Return masks indexed by column, lane and byte, with a bit set for each band row that matches the column."""
    num_lanes = len(rows)
    rows = rows.T.ravel()
    columns = columns.T.ravel()
    diagonals = sliding_window_view(rows, len(columns))[::num_lanes]
    match_masks = np.zeros((lane_bytes, len(columns)), np.uint8)
    for bit in reversed(range(8)):
        match_masks += match_masks
        match_masks += (diagonals[bit : 8 * lane_bytes : 8] == columns).view(np.uint8)
    return match_masks.T.copy().reshape(LANE_COLUMNS, num_lanes, lane_bytes)


def _advance_lanes(
    state: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance every lane through the columns of `match_masks`.

    Return the new state (`vp`, `vn` and last diagonals) and each lane's number of columns that cost no edit.
    """
    _, num_lanes, lane_bytes = state.shape
    vp, vn, last_diagonals = (
        int.from_bytes(vector.tobytes(), "little") for vector in state
    )
    guard_bit = 8 * lane_bytes - 1
    guard_mask = int.from_bytes(
        (1 << guard_bit).to_bytes(lane_bytes, "little") * num_lanes, "little"
    )
    band_mask = guard_mask - (guard_mask >> guard_bit)
    zero_cost_steps = 0
    for column in match_masks.ravel().view(f"V{num_lanes * lane_bytes}").tolist():
        match_mask = int.from_bytes(column, "little")
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        zero_cost_steps += ((d0 & last_diagonals) + band_mask) & guard_mask
        hp = vn | ((d0 | vp) ^ band_mask)
        d0_shifted = d0 >> 1 & band_mask
        vp = (d0 & vp) | ((d0_shifted | hp) ^ band_mask)
        vn = d0_shifted & hp
    vectors = (vp, vn, last_diagonals, zero_cost_steps >> guard_bit)
    packed = b"".join(
        vector.to_bytes(num_lanes * lane_bytes, "little") for vector in vectors
    )
    result = np.frombuffer(packed, np.uint8).reshape(
        len(vectors), num_lanes, lane_bytes
    )
    return result[:-1], result[-1, :, 0]


class EditComparison:
    """Match a batch of texts by edit distance. Pairs are passed as a two-row array of text indices.

    Most pairs are pruned by length and by their bigram counts, since one edit changes at most four counts.
    The parities of the counts are compared first, then the counts themselves.
    """

    def __init__(
        self, code_points: np.ndarray, offsets: np.ndarray, limits: np.ndarray
    ):
        self._characters = code_points
        self._offsets = offsets
        self._limits = limits
        self._lengths = lengths = np.diff(offsets)
        buckets = np.repeat(np.arange(len(lengths)) * PARITY_BITS, lengths)
        buckets += _hash_bigrams(code_points) >> 24
        buckets[offsets[:-1][lengths > 0]] = sentinel = len(lengths) * PARITY_BITS
        counts = np.bincount(buckets, minlength=sentinel)[:sentinel]
        self._counts = counts.astype(
            np.int16 if lengths.max() < 2**14 else np.int64
        ).reshape(len(lengths), -1)
        self._parities = (
            np.packbits(self._counts & 1 == 1, axis=1).view(np.uint64).T.copy()
        )

    @property
    def possible(self) -> np.ndarray:
        """The boolean matrix of candidate pairs that pass the `likeliest_first` filters."""
        matrix = np.zeros((len(self._lengths),) * 2, bool)
        matrix[tuple(self.likeliest_first(np.argwhere(~matrix).T))] = True
        return matrix

    def likeliest_first(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the length and parity filters, by ascending Hamming distance of their parities."""
        pairs = pairs.compress(
            np.abs(np.subtract(*self._lengths[pairs])) <= self._allowed(pairs), axis=1
        )
        hamming_distances = np.zeros(pairs.shape[1], np.uint16)
        for word in self._parities:
            hamming_distances += np.bitwise_count(np.bitwise_xor(*word[pairs]))
        candidates = np.flatnonzero(hamming_distances <= 4 * self._allowed(pairs))
        return pairs.take(
            candidates[np.argsort(hamming_distances[candidates], kind="stable")], axis=1
        )

    def confirm(self, *pair: int) -> bool:
        sequences = (
            self._characters[self._offsets[i] : self._offsets[i + 1]] for i in pair
        )
        return within_edits(*sequences, int(min(self._limits[i] for i in pair)))

    def confirm_many(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether each candidate pair matches. Pairs with similar band widths are batched together."""
        max_edits = self._allowed(pairs)
        count_diffs = np.abs(np.subtract(*self._counts[pairs]))
        matches = count_diffs.sum(axis=1, dtype=count_diffs.dtype) <= 4 * max_edits
        width_buckets = np.frexp((max_edits + 1) // 16)[1]
        for bucket in np.unique(width_buckets[matches]):
            batch = np.flatnonzero(matches & (width_buckets == bucket))
            if len(batch) < FEWEST_LANES:
                matches[batch] = [self.confirm(*pair) for pair in pairs[:, batch].T]
            else:
                matches[batch] = pairs_within_edits(
                    self._characters, self._offsets, pairs[:, batch], max_edits[batch]
                )
        return matches

    def narrow(self, one: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that match the text at index `one`."""
        return candidates[
            self.confirm_many(np.stack([np.full(len(candidates), one), candidates]))
        ]

    def _allowed(self, pairs: np.ndarray) -> np.ndarray:
        return np.minimum(*self._limits[pairs])


def compare_edits(texts: pa.Array, limit: int, percent: int = 0) -> EditComparison:
    """Build a comparison that allows `limit` edits or `percent` of the shorter text's length, whichever is greater."""
    code_points, offsets = to_code_points(texts)
    return EditComparison(
        code_points, offsets, compute_edit_limits(np.diff(offsets), limit, percent)
    )


def parity_words(texts: pa.Array) -> pa.Array:
    """Return each text's parity signature: the parities of its hashed bigram counts, packed into 64-bit words.

    The number of words is a power of two that grows with the text length. Between signatures of the same
    size, one edit flips at most four bits.
    """
    last_bytes, offsets = to_last_utf8_bytes(texts)
    lengths = np.diff(offsets)
    log2_word_counts = np.frexp(lengths // CHARACTERS_PER_WORD)[1]
    word_counts = 2 ** log2_word_counts.astype(np.int64)
    bit_indices = _hash_bigrams(last_bytes)
    bit_indices >>= np.repeat((26 - log2_word_counts).astype(np.uint8), lengths)
    bit_indices += np.repeat(
        lengths_to_offsets(64 * word_counts)[:-1].astype(np.uint32), lengths
    )
    # No bigram ends at a text's first character, so count it in a sentinel bit that is then discarded.
    bit_indices[offsets[:-1][lengths > 0]] = sentinel = 64 * word_counts.sum()
    counts = np.bincount(bit_indices, minlength=sentinel)[:sentinel].astype(np.uint8)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(word_counts), np.packbits(counts & 1).view(np.int64)
    )


def has_close_parities(
    signatures: pa.Array, limits: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the texts that have at least one candidate match according to their `parity_words`.

    Text `i` is compared with each later text before index `ends[i]`, using the edit limit `limits[i]`.
    """
    values = signatures.values.to_numpy().view(np.uint64)
    offsets = signatures.offsets.to_numpy()
    sizes = np.diff(offsets)
    is_close = np.zeros(len(signatures), bool)
    active, step = np.arange(len(signatures)), 1
    while len(active := active[active + step < ends[active]]):
        left = active[~(is_close[active] & is_close[active + step])]
        word_counts = np.where(sizes[left] == sizes[left + step], sizes[left], 0)
        diff_bits = (
            values[expand_spans(offsets[left], word_counts)]
            ^ values[expand_spans(offsets[left + step], word_counts)]
        )
        hamming_distances = np.diff(
            lengths_to_offsets(np.bitwise_count(diff_bits))[
                lengths_to_offsets(word_counts)
            ]
        )
        left = left[hamming_distances <= 4 * limits[left]]
        is_close[left] = is_close[left + step] = True
        step += 1
    return is_close


def _hash_bigrams(chars: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the bigram ending at each character. Only the high bits are well mixed."""
    hashes = chars * np.uint32(MIX_MULTIPLIERS[0] >> 32)
    hashes[1:] = hashes[:-1] ^ chars[1:]
    hashes *= np.uint32(GOLDEN_GAMMA >> 32)
    return hashes


def _iter_band_match_masks(
    one: np.ndarray, other: np.ndarray, limit: int
) -> Iterator[int]:
    """For each element of `other`, yield a bitmask of its occurrences in `one` within `limit` positions of it."""
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    padded = np.concatenate([np.full(limit, -1), one, np.full(width, -1)])
    for start in range(0, len(other), COLUMN_BATCH_SIZE):
        alphabet, char_indices = np.unique(
            other[start : start + COLUMN_BATCH_SIZE], return_inverse=True
        )
        packed = np.packbits(
            alphabet[:, None] == padded[start : start + len(char_indices) + width],
            1,
            bitorder="little",
        )
        char_masks = [
            int.from_bytes(row, "little")
            for row in packed.view(f"V{packed.shape[1]}").ravel().tolist()
        ]
        yield from [
            char_masks[char_index] >> column & band_mask
            for column, char_index in enumerate(char_indices.tolist())
        ]


def _strip_common_prefix(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(one), len(other))
    prefix_length = np.append(one[:min_length] != other[:min_length], True).argmax()
    return one[prefix_length:], other[prefix_length:]
