"""Corpus-wide line deduplication, by exact match or within an edit distance that scales with line length.

Candidates come from a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line with an
edit limit of k is split into k + 1 segments, so any near duplicate contains one of them unchanged. Segments
are indexed by line length, segment number and text. For each length it could match, a line probes the index
with the few substrings that could equal each segment, and a bit-parallel edit distance verifies the
candidates. The join uses only hashes; text is shuffled for verification only for candidate lines.

The number of probes is cubic in the edit limit. Long lines have higher limits, so they instead index their
segments by length band and approximate position, using the keys from `segments`. This also loses no matches.
Each long line has many keys, which are joined in bulk by `postings`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from haulbook.llm.arrays import (
    SpanHasher,
    to_code_points,
    to_last_utf8_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from haulbook.llm.edit_distance import (
    compare_edits,
    compute_edit_limits,
    has_close_parities,
    parity_words,
)
from haulbook.llm.neighbourhoods import BLOCK_ITEMS, BulkComparator, cluster_candidates
from haulbook.llm.postings import Postings, find_candidates_by_key
from haulbook.llm.segments import compute_window_keys
from haulbook.llm.staging import save, save_with_metrics, prefilter_by_keys
from haulbook.llm.tasks import make_arrow_udf, map_batches, map_slices, sanitize_text
from haulbook.operators.joins import lookup_join, null_safe_join, union_all
from haulbook.session import overriding, get_shuffle_partitions
from haulbook.sources.scratch import scratch_scope

# The text hash distinguishes rows with a duplicate or null id.
DOCUMENT = ("doc_id", "text_hash")
PLACE = (*DOCUMENT, "line_number")
EXAMPLES_PER_LAYOUT = 8
MAX_EDITS = 31
MAX_PERCENT = 20
BEYOND_ANY_LENGTH = 2**31
# Length band n starts at BAND_RATIO ** n.
BAND_RATIO = 1.25
ZONES_PER_LINE = 5
# Bands are joined in this many passes, so only a fraction of the keys is on disk at a time.
BAND_TURNS = 2
PIECES_PER_SEGMENT = 3
# Scratch tables are short-lived and high-cardinality, so dictionary encoding and heavy compression don't pay off.
QUICK_TABLES = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or if both have at least `min_length` characters and are within the edit limit.

    The limit is the greater of `max_edits` and `edit_percent` percent of the shorter line's length, rounded down.
    """

    max_edits: int = 2
    min_length: int = 20
    edit_percent: int = 3

    def __post_init__(self):
        if not 0 <= self.max_edits <= min(MAX_EDITS, self.min_length - 1):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_EDITS}, and less than min_length"
            )
        if self.edit_percent not in range(MAX_PERCENT + 1):
            raise ValueError(
                f"edit_percent must be a whole number from 0 to {MAX_PERCENT}"
            )

    @property
    def long_from(self) -> int:
        """The minimum length of a long line, whose edit limit exceeds `max_edits`."""
        if not self.edit_percent:
            return BEYOND_ANY_LENGTH
        return max(
            self.min_length, math.ceil(100 * (self.max_edits + 1) / self.edit_percent)
        )

    @property
    def short_below(self) -> int:
        """The exclusive upper bound on the length of a line that can match a short line."""
        return self.long_from + self.max_edits

    def probes(self) -> Iterator[tuple[int, int, int]]:
        """Yield each probe as (how much shorter the other line is, its segment number, the segment's shift).

        At least one unchanged segment has no more edits on either side than there are segments on that side,
        which limits the shifts to try. The first `max_edits` + 1 probes are the line's own segments.
        """
        segments = range(self.max_edits + 1)
        yield from ((0, segment, 0) for segment in segments)
        for length_diff in range(self.max_edits + 1):
            for segment in segments:
                segments_after = self.max_edits - segment
                shifts = range(
                    max(-segment, length_diff - segments_after),
                    min(segment, length_diff + segments_after) + 1,
                )
                yield from (
                    (length_diff, segment, shift)
                    for shift in shifts
                    if length_diff or shift
                )

    def keys(self, lines: pa.Array) -> pa.Array:
        """Hash (length, segment number, substring) into one join key per probe, for lines that can match a short line."""
        lengths = pc.utf8_length(lines).to_numpy()
        has_keys = (lengths >= self.min_length) & (lengths < self.short_below)
        code_points, offsets = to_code_points(lines.filter(has_keys))
        hasher, starts, lengths = (
            SpanHasher(code_points),
            offsets[:-1],
            np.diff(offsets),
        )
        num_segments, keys = self.max_edits + 1, []
        for length_diff, segment, shift in self.probes():
            other_lengths = lengths - length_diff
            bounds = (
                starts
                + np.clip(other_lengths * edge // num_segments + shift, 0, lengths)
                for edge in (segment, segment + 1)
            )
            keys.append(
                mix64(
                    hasher(*bounds)
                    + (other_lengths * num_segments + segment).astype(np.uint64)
                )
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_keys * len(keys)),
            np.stack(keys, axis=1).ravel().view(np.int64),
        )

    def band_keys(
        self, lines: pa.Array, band: int, pieces_per_segment: int = 1
    ) -> list[pa.Array]:
        """Compute window keys for long lines that can match a line in `band`, optionally splitting segments into pieces."""
        min_band_length = max(
            self.long_from, int(BAND_RATIO**band * 100 / (100 + self.edit_percent)) - 1
        )
        width = 100 * min_band_length // (min_band_length * self.edit_percent + 100)
        pieces_per_segment = min(pieces_per_segment, width)
        char_bytes, offsets = to_last_utf8_bytes(lines)
        limits = compute_edit_limits(
            np.diff(offsets), self.max_edits, self.edit_percent
        )
        zone_width = min_band_length // ZONES_PER_LINE + 1
        return compute_window_keys(
            char_bytes,
            offsets,
            (limits + 1) * pieces_per_segment,
            limits,
            width // pieces_per_segment,
            zone_width,
        )

    def segment_postings(
        self, items: pa.Array, bands: pa.Array, lines: pa.Array
    ) -> Iterator[tuple]:
        """For each band, yield index postings for the long lines' segments and probe postings for their other windows."""
        for band, indices in _group_indices_by_value(bands):
            segment_keys, _, probe_keys = self.band_keys(lines.take(indices), band)
            yield tuple(
                _build_postings(keys, items.take(indices), np.full(len(indices), band))
                for keys in (segment_keys, probe_keys)
            )

    def piece_postings(
        self, items: pa.Array, bands: pa.Array, lines: pa.Array, pivots: pa.Array
    ) -> Iterator[tuple]:
        """For each band, yield index postings for each line's rarest pieces and probe postings for all its other keys.

        A line with an edit limit of k indexes k + 1 pieces. Frequencies are counted over the given lines with the same pivot.
        """
        for band, indices in _group_indices_by_value(bands):
            texts, scopes = (
                lines.take(indices),
                mix64(pivots.take(indices).to_numpy().view(np.uint64)) + band,
            )
            pieces, piece_numbers, probes = self.band_keys(
                texts, band, PIECES_PER_SEGMENT
            )
            pieces, probes = (
                _build_postings(keys, items.take(indices), scopes)
                for keys in (pieces, probes)
            )
            unique_keys, key_counts = np.unique(
                np.append(pieces.keys, probes.keys), return_counts=True
            )

            lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
            num_to_index = (
                compute_edit_limits(lengths, self.max_edits, self.edit_percent) + 1
            )
            is_rare = _is_among_rarest(
                piece_numbers,
                key_counts[np.searchsorted(unique_keys, pieces.keys)],
                num_to_index,
            )
            remaining = (
                np.append(piece_field[~is_rare], probe_field)
                for piece_field, probe_field in zip(pieces, probes)
            )
            yield Postings(pieces.keys[is_rare], pieces.items[is_rare]), Postings(
                *remaining
            )

    def sketch_lines(
        self, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> list:
        lines, offsets = _split_lines(texts)
        non_blank = np.flatnonzero(~_is_blank(lines))
        lines = lines.take(non_blank)
        doc_indices = offsets_to_parent_indices(offsets)[non_blank]
        locations = [
            doc_ids.take(doc_indices),
            text_hashes.take(doc_indices),
            non_blank - offsets[doc_indices],
        ]
        return [*locations, lines, pc.utf8_length(lines), self.keys(lines)]


def cluster_lines(
    documents: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per distinct non-blank line: its `first` location, number of `copies` and cluster's `original`.

    A cluster is a connected component of matching lines. A location is a `doc_id`, a hash of the document's
    text and a zero-based `line_number`; `original` is the minimum location in the cluster. `block_items`
    bounds the work per task and doesn't affect the result.
    """
    with overriding(documents.sparkSession, QUICK_TABLES):
        return _cluster_lines(documents, matching, block_items)


def _cluster_lines(
    documents: DataFrame, matching: LineMatchConfig, block_items: int
) -> DataFrame:
    texts = documents.select(*_document_key(), sanitize_text().alias("text"))
    schema = "doc_id bigint, text_hash bigint, line_number int, text string, length int, keys array<bigint>"
    # Group by the hash first, so the aggregation's sort only compares full text for duplicates.
    distinct_lines = (
        map_slices(texts, matching.sketch_lines, schema)
        .groupBy(xxhash64("text").alias("line_hash"), "text", "length")
        .agg(
            F.min(struct(*PLACE)).alias("first"),
            count("*").alias("copies"),
            first("keys").alias("keys"),
        )
    )
    lines, metrics = save_with_metrics(
        distinct_lines.drop("line_hash").withColumn(
            "item", monotonically_increasing_id()
        ),
        segments=expr(
            f"coalesce(sum(bigint(length) * {matching.edit_percent} div 100 + 1), 0)"
        ),
    )
    num_segments = metrics["segments"]

    def attach_texts(members: DataFrame) -> DataFrame:
        return members.hint("shuffle_hash").join(
            prefilter_by_keys(lines.select("item", "text"), members, "item"), "item"
        )

    def find_long_candidates() -> DataFrame:
        return _prune_candidates(
            _find_band_candidates(lines, matching, num_segments),
            lines,
            matching,
            block_items,
        )

    long_candidates = _materialize_and_clean_up(find_long_candidates)
    candidates = (
        _find_segment_candidates(lines, matching)
        .select(long_candidates.columns)
        .union(long_candidates)
    )
    comparator = BulkComparator(
        partial(compare_edits, limit=matching.max_edits, percent=matching.edit_percent)
    )
    clusters = cluster_candidates(
        candidates,
        attach_texts,
        partial(_refine_oversized_groups, matching, num_segments),
        comparator,
        block_items,
    )
    clustered = save(
        prefilter_by_keys(lines.select("item", "first"), clusters, "item").join(
            clusters, "item"
        )
    )
    originals = save(
        clustered.groupBy("component").agg(F.min("first").alias("original"))
    )
    clustered = lookup_join(clustered, originals, ["component"]).select(
        "item", "original"
    )
    joined = lines.join(clustered.hint("shuffle_hash"), "item", "left")
    return joined.select(
        "first", "copies", coalesce("original", "first").alias("original")
    )


def deduplicate_lines(
    documents: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per input row: the `document` with duplicate lines removed, `lines_kept` and `lines_removed`.

    Only the first line of each cluster is kept, ordered by `doc_id` and then position. This also applies within
    a document. Lines are split on line feeds. Blank lines are always kept and aren't counted.

    Null or empty text is unchanged, and long lines are never truncated for comparison. Duplicate rows are treated
    as one document and get the same result. Null ids sort first, and different texts with the same id are ordered
    by hash. The `document` struct holds all input columns, whatever their names. Empty input gives empty output.
    """
    originals = (
        cluster_lines(documents, matching, block_items)
        .filter("first <=> original")
        .select("first.*")
    )
    masks = originals.groupBy(*DOCUMENT, expr("line_number >> 6").alias("word")).agg(
        expr("bit_or(shiftleft(1L, line_number & 63)) AS bits")
    )
    document_masks = save(
        masks.groupBy(*DOCUMENT).agg(
            collect_list(struct("word", "bits")).alias("masks")
        )
    )
    keyed_documents = documents.select(*_document_key(), struct("*").alias("document"))
    keyed_documents = null_safe_join(
        keyed_documents, document_masks.hint("shuffle_hash"), DOCUMENT, "left"
    )

    apply_masks_udf = make_arrow_udf(
        documents.sparkSession,
        _apply_line_masks,
        "text string, lines_kept bigint, lines_removed bigint",
    )
    cleaned = keyed_documents.select(
        "document",
        inline(array(apply_masks_udf(sanitize_text("document.text"), "masks"))),
    )
    text = when(col("document.text").isNotNull(), col("text"))
    return cleaned.withColumn("document", col("document").withField("text", text)).drop(
        "text"
    )


def _document_key() -> list[Column]:
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def _find_segment_candidates(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    segments = lines.selectExpr(
        "item", f"explode(slice(keys, 1, {matching.max_edits + 1})) AS key"
    )
    return _probe_segment_index(
        segments, lines.selectExpr("item", "explode(keys) AS key")
    )


def _find_band_candidates(
    lines: DataFrame, matching: LineMatchConfig, segments: int
) -> DataFrame:
    def run_pass(pass_index: int) -> DataFrame:
        banded = (
            _assign_length_bands(lines, matching)
            .filter(f"band % {BAND_TURNS} = {pass_index}")
            .select("item", "band", "text")
        )
        candidates = find_candidates_by_key(
            banded, matching.segment_postings, segments // BAND_TURNS
        )
        return save(candidates.select("pivot", "item").distinct())

    return union_all(map(run_pass, range(BAND_TURNS)))


def _materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(save, build())


def _prune_candidates(
    neighbours: DataFrame, lines: DataFrame, matching: LineMatchConfig, block_items: int
) -> DataFrame:
    """Drop long lines that can't be within the edit limit of any line in their group, before their text is shuffled.

    Most candidates only share a phrase. Oversized groups pass through unfiltered and are refined later.
    """
    group_sizes = save(neighbours.groupBy("pivot").count())
    members = neighbours.union(group_sizes.selectExpr("pivot", "pivot AS item"))
    oversized_groups = save(
        group_sizes.filter(f"count >= {block_items}").select("pivot")
    )
    parity_udf = make_arrow_udf(lines.sparkSession, parity_words, "array<bigint>")
    sketches = prefilter_by_keys(lines, members, "item").select(
        "item", "length", parity_udf("text").alias("words")
    )
    small_group_members = lookup_join(
        members, oversized_groups, ["pivot"], "left_anti"
    ).join(sketches.hint("shuffle_hash"), "item")

    sorted_members = small_group_members.repartition("pivot").sortWithinPartitions(
        "pivot"
    )
    filtered = map_batches(
        sorted_members,
        partial(_filter_by_length_and_parity, matching),
        "pivot bigint, item bigint",
    )
    return _merge_overlaps(
        filtered.union(lookup_join(members, oversized_groups, ["pivot"], "left_semi"))
    )


def _filter_by_length_and_parity(
    matching: LineMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the lines whose length and parity sketch are close enough to those of another line in their group."""
    for batch in _rebatch_by_pivot(batches):
        pivots, items, lengths = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("pivot", "item", "length")
        )
        # Combine group and length into one sort key, spacing groups so that no length range spans two of them.
        sort_keys = (
            lengths_to_offsets(pivots[1:] != pivots[:-1]) * 2 * BEYOND_ANY_LENGTH
            + lengths
        )
        indices = np.lexsort((items, sort_keys))
        # Deduplicate, since a line assigned to two bands may appear twice.
        indices = indices[
            np.append(
                True,
                (np.diff(items[indices]) != 0) | (np.diff(sort_keys[indices]) != 0),
            )
        ]
        limits = compute_edit_limits(
            lengths[indices], matching.max_edits, matching.edit_percent
        )
        range_ends = np.searchsorted(
            sort_keys[indices], sort_keys[indices] + limits, "right"
        )
        indices = indices[
            has_close_parities(batch["words"].take(indices), limits, range_ends)
        ]
        yield [pivots[indices], items[indices]]


def _rebatch_by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `pivot` so that no candidate group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        pivots = batch["pivot"].to_numpy()
        last_group_start = int(np.searchsorted(pivots, pivots[-1]))
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _merge_overlaps(neighbours: DataFrame) -> DataFrame:
    """Reassign each candidate group to the minimum pivot of any of its items. Only items with their own row move.

    Near duplicates share many segments and would otherwise be compared again under each segment's pivot.
    """
    neighbours = save(neighbours)
    with_min_pivot = neighbours.withColumn(
        "lowest", F.min("pivot").over(Window.partitionBy("item"))
    )
    pivot_mapping = save(
        with_min_pivot.groupBy("pivot").agg(F.min("lowest").alias("lowest"))
    )
    return (
        lookup_join(neighbours, pivot_mapping, ["pivot"])
        .withColumn("pivot", col("lowest"))
        .drop("lowest")
    )


def _assign_length_bands(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Explode each long line into one row per `band` that could contain a match of equal or greater length."""
    max_match_length = f"length + bigint(length) * {matching.edit_percent} div 100"
    first_band, last_band = (
        f"int(log({BAND_RATIO}, {length}))" for length in ("length", max_match_length)
    )
    return lines.filter(f"length >= {matching.long_from}").selectExpr(
        "*", f"explode(sequence({first_band}, {last_band})) AS band"
    )


def _group_indices_by_value(values: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (int(value), np.flatnonzero(values.to_numpy() == value))
        for value in np.unique(values)
    )


def _build_postings(keys: pa.Array, items: pa.Array, scopes: np.ndarray) -> Postings:
    """Flatten the key lists into postings, mixing in each row's scope so that keys only match within a scope."""
    counts = keys.value_lengths().to_numpy()
    scoped_keys = keys.values.to_numpy().view(np.uint64) + np.repeat(
        mix64(scopes.astype(np.uint64)), counts
    )
    return Postings(scoped_keys, np.repeat(items.to_numpy(), counts))


def _is_among_rarest(
    piece_numbers: pa.Array, frequencies: np.ndarray, num_rarest: np.ndarray
) -> np.ndarray:
    """Return a mask of the keys in their line's `num_rarest` least frequent pieces. A piece may have several keys."""
    line_indices = offsets_to_parent_indices(piece_numbers.offsets.to_numpy())
    piece_numbers = piece_numbers.values.to_numpy()
    is_piece_start = np.append(
        True,
        (piece_numbers[1:] != piece_numbers[:-1])
        | (line_indices[1:] != line_indices[:-1]),
    )
    line_indices = line_indices[is_piece_start]
    frequencies = np.maximum.reduceat(frequencies, np.flatnonzero(is_piece_start))
    is_rare = np.empty(len(line_indices), bool)
    is_rare[np.lexsort((frequencies, line_indices))] = (
        piece_numbers[is_piece_start] < num_rarest[line_indices]
    )
    return is_rare[np.cumsum(is_piece_start) - 1]


def _probe_segment_index(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair each line with the minimum item of every indexed segment it contains. Spark's skew join splits hot keys."""
    index = save(segments.groupBy("key").agg(F.min("item").alias("pivot")))
    return probes.join(index.hint("shuffle_hash"), "key").filter("item != pivot")


def _refine_oversized_groups(
    matching: LineMatchConfig, segments: int, crowded: DataFrame
) -> DataFrame:
    lines = crowded.withColumn("length", F.length("text"))
    short_candidates = _resegment_and_join(
        matching, lines.filter(f"length < {matching.short_below}")
    ).drop("key")
    return short_candidates.unionByName(_join_rare_pieces(matching, segments, lines))


def _join_rare_pieces(
    matching: LineMatchConfig, segments: int, lines: DataFrame
) -> DataFrame:
    """Repeat the long-line join within each oversized group using smaller pieces, indexing only each line's rarest.

    With an edit limit of k, any k + 1 pieces find all matches, so it is safe to estimate frequencies from adjacent
    lines in sort order. Pieces common to most of a group map to the same few pivots.
    """
    banded = _assign_length_bands(lines, matching).select(
        "item", "band", "text", "pivot"
    )
    sort_columns = "pivot", "band", "item"
    banded = banded.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    candidates = find_candidates_by_key(banded, matching.piece_postings, segments)
    candidates = save(
        candidates.groupBy("pivot", "item").agg(F.max("is_indexed").alias("is_indexed"))
    )
    return _merge_overlaps(
        candidates.union(
            candidates.selectExpr(
                "pivot", "pivot AS item", "true AS is_indexed"
            ).distinct()
        )
    )


def _resegment_and_join(matching: LineMatchConfig, lines: DataFrame) -> DataFrame:
    """Repeat the join within each oversized group, moving segment boundaries to where lines of each length differ.

    This stops lines from the same template from sharing a whole segment. Any boundaries find all matches, so it
    is safe to choose them from a small sample of lines.
    """
    examples = array(
        *(
            min_by("text", xxhash64("text", lit(seed)))
            for seed in range(EXAMPLES_PER_LAYOUT)
        )
    )
    boundaries_udf = make_arrow_udf(
        lines.sparkSession,
        partial(_choose_segment_boundaries, matching.max_edits + 1),
        "array<int>",
    )
    layouts = lines.groupBy("pivot", "length").agg(examples.alias("examples"))
    layouts = save(
        layouts.select("pivot", "length", boundaries_udf("examples").alias("cuts"))
    )

    probes_expr = f"inline(array({', '.join(map(str, matching.probes()))})) AS (shorter, segment, shift)"
    probes = lines.selectExpr("*", probes_expr).withColumn(
        "length", expr("length - shorter")
    )
    substring_expr = (
        "substring(text, cuts[segment] + shift + 1, cuts[segment + 1] - cuts[segment])"
    )
    probes = lookup_join(probes, layouts, ["pivot", "length"]).selectExpr(
        "item",
        f"xxhash64(pivot, length, segment, {substring_expr}) AS key",
        "shorter = 0 AND shift = 0 AS is_indexed",
    )
    return _probe_segment_index(probes.filter("is_indexed"), probes)


def _choose_segment_boundaries(segments: int, examples: pa.Array) -> pa.Array:
    """For each list of equal-length lines, choose boundaries that spread their mismatches evenly across segments."""
    layouts = []
    for lines in examples:
        code_points = to_code_points(lines.values)[0].reshape(len(lines), -1)
        cumulative_mismatch = np.cumsum(
            (code_points[:, None] != code_points).mean(axis=(0, 1)) ** 4 + 1e-6
        )
        inner_boundaries = np.searchsorted(
            cumulative_mismatch,
            cumulative_mismatch[-1] * np.arange(1, segments) / segments,
        )
        layouts.append([0, *inner_boundaries, len(cumulative_mismatch)])
    return pa.array(layouts)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.values, lines.offsets.to_numpy()


def _is_blank(lines: pa.Array) -> np.ndarray:
    return pc.or_(pc.utf8_is_space(lines), pc.equal(lines, "")).to_numpy(
        zero_copy_only=False
    )


def _apply_line_masks(texts: pa.Array, masks: pa.Array) -> pa.Array:
    """Keep blank lines and those selected by the bitmasks. Bit i of a mask's `bits` selects line 64 * `word` + i."""
    lines, offsets = _split_lines(texts)
    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets(masks.value_lengths().fill_null(0).to_numpy())
    )
    words, bits = (field.to_numpy() for field in masks.flatten().flatten())
    mask_indices, bit_indices = np.divmod(
        np.flatnonzero(
            np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
        ),
        64,
    )
    kept_counts = np.bincount(doc_indices[mask_indices], minlength=len(texts))
    is_kept = _is_blank(lines)
    is_kept[(offsets[doc_indices] + 64 * words)[mask_indices] + bit_indices] = True
    kept_offsets = lengths_to_offsets(is_kept)[offsets]
    cleaned = pc.binary_join(
        pa.ListArray.from_arrays(kept_offsets, lines.filter(is_kept)), "\n"
    )
    removed_counts = np.diff(offsets - kept_offsets)
    return pa.StructArray.from_arrays(
        [cleaned, kept_counts, removed_counts], ["text", "lines_kept", "lines_removed"]
    )
