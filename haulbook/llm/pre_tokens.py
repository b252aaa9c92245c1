"""Split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from haulbook.llm.arrays import to_code_points, build_unicode_string

# The split pattern of the GPT-2 family of vocabularies, and the contractions it treats as separate pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into its `SPLIT_PATTERN` matches, which concatenate back to the original text.

    Whether a match starts at a character depends only on nearby characters, so boundary detection is
    vectorized over the whole batch. The pre-tokens are zero-copy views of the input buffer.
    """
    code_points, offsets = to_code_points(texts)
    char_classes = _build_char_class_table()[code_points]
    has_previous = np.ones(len(code_points) + 1, bool)
    has_previous[offsets] = False
    is_start = ~has_previous
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is split from its run, and joins the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == 1) & (char_classes[1:] != 1) & has_previous[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[has_previous[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_start)
    byte_start, byte_end = np.frombuffer(texts.buffers()[1], np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    data = texts.buffers()[2][byte_start:byte_end]
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8), np.uint8(0)) & 0xC0 != 0x80
    )
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
        data,
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), pre_tokens)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: 1 for whitespace, 2 for letters, 3 for digits, otherwise 0.

    Libraries follow different Unicode versions, so the classes are derived from tiktoken itself: with no
    merges, it returns exactly the bytes that a pattern matches.
    """
    all_chars = build_unicode_string()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}"), start=1):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        table[to_code_points(pa.array([matched]))[0]] = class_id
    return table
