"""Join keys for matching lines that may differ by many edits. The key count is linear in the line length.

A segment is a fixed-width window whose signature is the minimum hash of its character n-grams (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal signatures, so no unedited segment is missed.
Adjacent windows usually share a signature, so a few probes cover all windows of a line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from haulbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_spans,
)

MIN_RUN_LENGTH = 8
WORD_BYTES = 8
# Sized so that a chunk of hashes fits in the CPU cache.
WINDOWS_AT_ONCE = 2**14


def compute_window_keys(
    chars: np.ndarray,
    offsets: np.ndarray,
    segment_counts: np.ndarray,
    max_edits: np.ndarray,
    width: int,
    zone_size: int,
) -> list[pa.Array]:
    """Return three lists per line: its segment keys, each key's segment index, and its other windows' probe keys.

    Lines are passed in the form returned by `to_last_utf8_bytes`, and each must fit `segment_counts` non-overlapping
    segments of `width` characters. A key also encodes the zone of `zone_size` characters in which the window starts.
    A segment gets one key for each zone that `max_edits` edits can shift it to in a line of equal or greater length.
    """
    lengths = np.diff(offsets)
    zone_counts = (lengths - width) // zone_size + 1
    line_indices, zone_indices = _enumerate_group_items(zone_counts)
    zone_starts = offsets[line_indices] + zone_indices * zone_size
    window_stops = offsets[1:] - width + 1
    positions, signatures = _find_signature_changes(chars, width, zone_starts)

    line_indices, segment_indices = _enumerate_group_items(segment_counts)
    starts = segment_indices * (lengths // segment_counts)[line_indices]
    # Deletions before a segment must be offset by insertions after it, so it shifts left by at most half the edits.
    first_zones = np.maximum(starts - max_edits[line_indices] // 2, 0) // zone_size
    zone_spans = (starts + max_edits[line_indices]) // zone_size - first_zones + 1
    segment_windows = (
        np.searchsorted(positions, starts + offsets[line_indices], "right") - 1
    )
    segment_keys = np.repeat(signatures[segment_windows], zone_spans) + expand_spans(
        first_zones, zone_spans
    ).astype(np.uint64)
    segment_offsets = lengths_to_offsets(zone_spans)[
        lengths_to_offsets(segment_counts)
    ].astype(np.int32)

    line_ends = np.searchsorted(positions, offsets[1:])
    overflow_starts = np.searchsorted(positions, window_stops)
    is_probe = np.ones(len(positions), bool)
    is_probe[segment_windows] = is_probe[
        expand_spans(overflow_starts, line_ends - overflow_starts)
    ] = False
    probes = np.flatnonzero(is_probe)
    signatures += np.repeat(
        zone_indices.astype(np.uint64),
        np.diff(np.searchsorted(positions, zone_starts), append=len(positions)),
    )
    probe_offsets = np.searchsorted(probes, np.append(0, line_ends)).astype(np.int32)
    return [
        pa.ListArray.from_arrays(segment_offsets, segment_keys.view(np.int64)),
        pa.ListArray.from_arrays(
            segment_offsets, np.repeat(segment_indices, zone_spans)
        ),
        pa.ListArray.from_arrays(probe_offsets, signatures.take(probes).view(np.int64)),
    ]


def _enumerate_group_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return offsets_to_parent_indices(lengths_to_offsets(counts)), expand_spans(
        np.zeros_like(counts), counts
    )


def _find_signature_changes(
    chars: np.ndarray, width: int, required_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signatures of the windows at `required_positions` and wherever the signature changes."""
    words = np.ndarray(
        len(chars), "<u8", np.append(chars, np.zeros(WORD_BYTES, np.uint8)), strides=1
    )
    is_selected = np.zeros(len(chars) - width + 1, bool)
    is_selected[required_positions] = True
    positions, signatures = [], []
    for start in range(0, len(is_selected), WINDOWS_AT_ONCE):
        overlap_start = max(start - 1, 0)
        stop = start + WINDOWS_AT_ONCE
        chunk_signatures = _compute_window_signatures(
            words[overlap_start : stop + width - 1], width
        )
        is_selected[overlap_start + 1 : stop] |= (
            chunk_signatures[1:] != chunk_signatures[:-1]
        )
        (selected,) = is_selected[start:stop].nonzero()
        chunk_signatures = chunk_signatures[start - overlap_start :].take(selected)
        positions.append(selected + start)
        # Only the high bits of a multiplicative hash depend on every character, so mix them into the low bits.
        signatures.append(chunk_signatures ^ chunk_signatures >> 32)
    return np.concatenate(positions), np.concatenate(signatures)


def _compute_window_signatures(words: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's signature from the 64-bit word at each position, taking sliding minima by doubling."""
    ngram_size = min(width, max(MIN_RUN_LENGTH, 2 * width // 3))
    num_ngrams = len(words) - ngram_size + 1
    words = words.copy()
    if ngram_size < WORD_BYTES:
        words &= np.uint64(256**ngram_size - 1)
    signatures = words[:num_ngrams] * np.uint64(GOLDEN_GAMMA)
    for start in range(WORD_BYTES, ngram_size, WORD_BYTES):
        signatures ^= words[min(start, ngram_size - WORD_BYTES) :][:num_ngrams]
        signatures *= np.uint64(GOLDEN_GAMMA)
    covered_width = ngram_size
    while covered_width < width:
        step = min(covered_width - ngram_size + 1, width - covered_width)
        signatures = np.minimum(signatures[:-step], signatures[step:])
        covered_width = covered_width + step
    return signatures
