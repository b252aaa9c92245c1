"""Feature extraction for the two views of the quality classifier: text content and page attributes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
)

from haulbook.llm.arrays import (
    SpanHasher,
    EncodedWords,
    character_classes,
    to_code_points,
    lengths_to_offsets,
    offsets_to_parent_indices,
    compute_stable_hashes,
)

WORD_BUCKETS = 768
SHAPE_BUCKETS = 254
CONTENT_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS + 2
PAGE_FEATURE_BUCKETS = 512
SHAPE_CLASSES = (r"\p{Lu}", r"[\p{Ll}\p{Lo}\p{M}]", r"\p{N}")
REPEAT_WINDOW_WORDS = 50


def quantize_content_features(texts: pa.Array) -> np.ndarray:
    """Compute the content features of each full text, one byte per feature; all are 0 for a text without words.

    The features are the square roots of the relative frequencies of hashed words, hashed word shapes
    (such as `Aa,` or `A!!`), and recently repeated words and bigrams.
    """
    words = EncodedWords.of(texts)
    text_indices = offsets_to_parent_indices(words.offsets)

    def count_by_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = (
            text_indices * num_buckets
            + (hashes % num_buckets).astype(np.int64)[words.numbers]
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            len(texts), num_buckets
        )

    distances = _compute_repeat_distances(words.numbers, text_indices)
    repeat_masks = (
        distances > 0,
        (distances > 0) & (distances == np.roll(distances, 1)),
    )
    features = np.column_stack(
        [
            count_by_bucket(
                compute_stable_hashes(pc.utf8_lower(words.distinct)), WORD_BUCKETS
            ),
            count_by_bucket(_hash_word_shapes(words.distinct), SHAPE_BUCKETS),
            *(
                np.bincount(text_indices[mask], minlength=len(texts))
                for mask in repeat_masks
            ),
        ]
    )
    return np.rint(
        255 * np.sqrt(features / np.maximum(words.counts, 1)[:, None])
    ).astype(np.uint8)


def dequantize_content_features(quantized: np.ndarray) -> np.ndarray:
    return quantized / np.float32(255)


def hash_page_attributes(metadata_cols: Sequence[str]) -> Column:
    """Hash the non-lexical page attributes: `metadata_cols`, plus binned size and layout statistics."""
    size = octet_length("text") + 1
    num_lines, num_words = (
        size - octet_length(replace("text", lit(separator), lit("")))
        for separator in "\n "
    )
    layout = [
        log2(size),
        log2(num_lines),
        2 * log2(size / num_lines),
        16 * log2(size / num_words),
    ]
    attributes = [
        *(col(name).cast("string") for name in metadata_cols),
        *map(floor, layout),
    ]
    return array(
        *(
            pmod(F.hash(lit(i), attribute), lit(PAGE_FEATURE_BUCKETS))
            for i, attribute in enumerate(attributes)
        )
    )


def build_page_features(attribute_hashes: pa.Array) -> np.ndarray:
    features = np.zeros((len(attribute_hashes), PAGE_FEATURE_BUCKETS), np.float32)
    features[
        offsets_to_parent_indices(
            lengths_to_offsets(attribute_hashes.value_lengths().to_numpy())
        ),
        attribute_hashes.flatten().to_numpy(),
    ] = 1
    return features


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word after collapsing every run of uppercase letters, lowercase letters or digits to one symbol."""
    code_points, offsets = to_code_points(words)
    char_classes = character_classes(*SHAPE_CLASSES)[code_points]
    keep_mask = (char_classes == 0) | (char_classes != np.roll(char_classes, 1))
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(keep_mask)[offsets]
    return SpanHasher(
        np.where(char_classes == 0, code_points, char_classes)[keep_mask]
    )(offsets[:-1], offsets[1:])


def _compute_repeat_distances(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each word's distance to its previous occurrence in its text, or 0 if none is within `REPEAT_WINDOW_WORDS`."""
    word_ids, positions = np.divmod(
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))), 2**32
    )
    deltas = np.diff(positions)
    is_recent = (
        (np.diff(word_ids) == 0)
        & (deltas <= REPEAT_WINDOW_WORDS)
        & (np.diff(text_indices[positions]) == 0)
    )
    distances = np.zeros(len(word_ids), np.int8)
    distances[positions[1:][is_recent]] = deltas[is_recent]
    return distances
