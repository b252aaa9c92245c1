"""Exact top-k inner product search using histogram-based selection instead of sorting scores.

Query blocks are paired with candidate blocks in tiles, so no task holds more than two blocks and nothing is
broadcast. Each pass scores all pairs and builds a score histogram per query. The merged histograms identify
the bin containing the k-th score, and the next pass subdivides that bin until it is one value wide. A final
pass keeps the scores at or above that threshold. Scores are recomputed because there are too many to store.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from haulbook.llm.staging import save, save_with_metrics
from haulbook.llm.tasks import map_cogroups

MAX_SCORE = 2**62 - 1
SCORES_PER_STEP = 2**20
L2_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"


@dataclass(frozen=True)
class TilingConfig:
    """Block sizes and histogram bin count. These settings do not affect the result."""

    queries: int = 4096
    candidates: int = 8192
    bins: int = 2048


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `vector` quantized to integers as floor(`scale` * x), so scores are exact.

    Rows with a null id, a null vector, or a null, NaN or infinite element are dropped. Rows are deduplicated
    by id, keeping the vector that sorts first.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vector = expr(f"transform(embedding, x -> floor({scale} * double(x)))")
    valid_df = embeddings.select(col("vec_id").cast("bigint"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `quantize`. Self-matches are excluded, all candidates are returned if there
    are fewer than `k`, and ties are broken by the smaller `vec_id`. Shorter vectors are zero-padded, and
    scores are clipped to +/-`MAX_SCORE`. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or tiling.bins < 2:
        raise ValueError(
            "k must be at least 1, and a histogram needs at least two bins"
        )
    candidates = candidates.select("vec_id", "vector")
    candidates, candidate_metrics = save_with_metrics(
        candidates, size=count("*"), norm=F.max(expr(L2_NORM_SQL))
    )
    # Cauchy-Schwarz bound on the score, with a margin for rounding error.
    score_bound = f"least(ceil(1.001D * {L2_NORM_SQL} * {candidate_metrics['norm'] or 0}D), {MAX_SCORE})"
    ranges = queries.selectExpr(
        "vec_id AS query_id",
        "vector",
        f"-{score_bound} AS low",
        f"{score_bound} AS high",
        f"{k}L AS wanted",
    )
    ranges, query_metrics = save_with_metrics(
        ranges, size=count("*"), open=expr("count_if(low < high)")
    )

    query_blocks = max(math.ceil(query_metrics["size"] / tiling.queries), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(candidate_metrics["size"] / tiling.candidates),
        math.ceil(parallelism / query_blocks),
    )
    map_tiles = partial(_map_tiles, candidates, query_blocks, candidate_blocks)

    while query_metrics["open"]:
        open_ranges = ranges.filter("low < high").withColumn(
            "width", expr(f"(high - low) div {tiling.bins} + 1")
        )
        counts = map_tiles(
            open_ranges,
            partial(_compute_tile_histograms, tiling.bins),
            "query_id bigint, bin bigint, count bigint",
        )
        ranges = _narrow_score_ranges(open_ranges, counts).unionByName(
            ranges.filter("low = high")
        )
        ranges, query_metrics = save_with_metrics(
            ranges, open=expr("count_if(low < high)")
        )

    top_candidates = save(
        map_tiles(
            ranges,
            _select_top_candidates,
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return top_candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _map_tiles(
    candidates: DataFrame,
    query_blocks: int,
    candidate_blocks: int,
    ranges: DataFrame,
    function: Callable,
    schema: str,
) -> DataFrame:
    ranges = ranges.selectExpr(
        "*",
        f"pmod(hash(query_id), {query_blocks}) AS query_block",
        f"explode(sequence(0, {candidate_blocks - 1})) AS candidate_block",
    )
    candidates = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {query_blocks - 1})) AS query_block",
        f"pmod(hash(vec_id), {candidate_blocks}) AS candidate_block",
    )
    return map_cogroups(
        ranges, candidates, ["query_block", "candidate_block"], function, schema
    )


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Narrow each range to the bin of its `wanted`-th highest score, or its lowest non-empty bin if there are fewer."""
    bins = counts.groupBy("query_id", "bin").agg(F.sum("count").alias("count"))
    bins = bins.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY query_id ORDER BY bin DESC) - count AS above",
    )
    top_bins = bins.join(ranges.select("query_id", "wanted"), "query_id").filter(
        "above < wanted"
    )
    threshold_bins = top_bins.groupBy("query_id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    return ranges.join(threshold_bins, "query_id").selectExpr(
        "query_id",
        "vector",
        "low + bin * width AS low",
        "least(low + bin * width + (width - 1), high) AS high",
        "wanted - above AS wanted",
    )


def _compute_tile_histograms(
    bins: int, ranges: pa.Table, candidates: pa.Table
) -> Iterator[list]:
    """Yield a tile's score counts per query and bin, omitting bins below its local `wanted`-th highest score."""
    for query_batch, _, scores in _scores(ranges, candidates):
        low, high, width, num_needed = (
            query_batch[name].to_numpy()[:, None]
            for name in ("low", "high", "width", "wanted")
        )
        flat_bins = (scores - low) // width + bins * np.arange(len(query_batch))[
            :, None
        ]
        counts = np.bincount(
            flat_bins[(low <= scores) & (scores <= high)],
            minlength=len(query_batch) * bins,
        ).reshape(-1, bins)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero((counts > 0) & (count_above < num_needed))
        yield [
            query_batch["query_id"].to_numpy()[query_idx],
            bin_idx,
            counts[query_idx, bin_idx],
        ]


def _select_top_candidates(ranges: pa.Table, candidates: pa.Table) -> Iterator[list]:
    """Yield the candidates above each query's k-th score, plus up to `wanted` tied candidates with the lowest ids."""
    for query_batch, vec_ids, scores in _scores(ranges, candidates):
        kth_score, num_needed = (
            query_batch[name].to_numpy()[:, None] for name in ("low", "wanted")
        )
        is_tied = scores == kth_score
        query_idx, candidate_idx = np.nonzero(
            (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= num_needed)
        )
        yield [
            query_batch["query_id"].to_numpy()[query_idx],
            vec_ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]


def _scores(
    ranges: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield (query batch, sorted candidate ids, score matrix), masking self-matches with a score below any range."""
    candidates = candidates.sort_by("vec_id")
    vec_ids, left, right = (
        candidates["vec_id"].to_numpy(),
        _to_matrix(ranges),
        _to_matrix(candidates),
    )
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    # Doubles multiply fastest and are exact below 2^53; larger scores need Python's arbitrary-precision integers.
    score_bound = left.shape[1] * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    left, right = (
        matrix.astype(float if score_bound < 2**52 else object)
        for matrix in (left, right)
    )
    batch_size = min(SCORES_PER_STEP // len(vec_ids) + 1, 256)
    for start in range(0, len(ranges), batch_size):
        query_batch = ranges.slice(start, batch_size)
        scores = np.clip(
            left[start : start + batch_size] @ right.T, -MAX_SCORE, MAX_SCORE
        ).astype(np.int64)
        scores[query_batch["query_id"].to_numpy()[:, None] == vec_ids] = -MAX_SCORE - 1
        yield query_batch, vec_ids, scores


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
