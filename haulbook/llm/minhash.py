"""Near-duplicate document detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

The whole signature is derived from two permutations. The first shuffles the shingles over a fixed universe;
the second, circularly shifted by k positions, ranks them for coordinate k. A shingle's ranks are therefore a
contiguous slice of a single table. Signatures are split into LSH bands, documents that share a band become
candidates, and every match is verified with the exact Jaccard similarity of the full shingle sets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from haulbook.llm.arrays import mix64, offsets_to_parent_indices
from haulbook.llm.neighbourhoods import BLOCK_ITEMS, Comparison, cluster_candidates
from haulbook.llm.shingles import Shingles
from haulbook.llm.staging import save, prefilter_by_keys
from haulbook.llm.tasks import make_arrow_udf, map_slices, sanitize_text
from haulbook.operators.joins import lookup_join

UNIVERSE_SIZE = 2**21
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    The signature's `coordinates` are split into the widest bands that keep the false negative rate at or below
    `miss_rate` for a pair exactly at the threshold. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    @property
    def band_width(self) -> int:
        def miss_probability(width: int) -> float:
            return (1 - self.threshold**width) ** (self.coordinates // width)

        return max(
            (
                width
                for width in range(1, self.coordinates + 1)
                if miss_probability(width) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def bar(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def signatures(self, shingles: Shingles) -> np.ndarray:
        permutation, shifted_ranks = _build_permutations(self.seed, self.coordinates)
        positions = permutation[shingles.hashes() % UNIVERSE_SIZE]
        signatures = np.full(
            (len(shingles.offsets) - 1, self.coordinates), UNIVERSE_SIZE, np.uint32
        )
        for signature, doc_positions in zip(
            signatures, np.split(positions, shingles.offsets[1:-1])
        ):
            for start in range(0, len(doc_positions), SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifted_ranks[
                        doc_positions[start : start + SHINGLE_BATCH_SIZE]
                    ].min(axis=0),
                    out=signature,
                )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per document and band, hashed from the band number and its signature values."""
        width = self.band_width
        num_bands = self.coordinates // width
        keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for offset in range(width):
            keys = mix64(keys + signatures[:, offset : num_bands * width : width])
        return keys.view(np.int64)

    def sketch(self, doc_ids: pa.Array, texts: pa.Array) -> list:
        shingles = Shingles(texts, self.shingle_words)
        digests = [
            hashlib.sha256(text).digest()
            for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        ]
        return [
            doc_ids,
            digests,
            shingles.set_sizes(),
            list(self.band_keys(self.signatures(shingles))),
        ]

    def compare(self, texts: pa.Array) -> Comparison:
        intersections = Shingles(texts, self.shingle_words).intersections()
        sizes = intersections.diagonal()
        threshold = self.bar
        return Comparison(
            threshold.denominator * intersections
            >= threshold.numerator * (sizes[:, None] + sizes - intersections)
        )

    def thin_out(self, oversized_members: DataFrame) -> DataFrame:
        """Filter out texts with too many unshared shingles to match any other text in their oversized group.

        Shingles found in only one text can't count towards an intersection, which bounds the shingle set size of
        any match (`reach`). A text is kept if its group has a text such that each is within the other's bound.
        The window runs over a group's distinct sizes rather than all its rows.
        """
        oversized_members = oversized_members.withColumn(
            "holder", xxhash64("item", "text")
        )
        size = make_arrow_udf(
            oversized_members.sparkSession, self._set_sizes, "bigint"
        )("text").alias("size")
        members = (
            oversized_members.select("*", size)
            .drop("text")
            .join(self._own_shingles(oversized_members), "holder", "left")
        )
        numerator = self.bar.numerator
        denominator = self.bar.denominator
        max_match_size_expr = f"(size - coalesce(own, 0)) * {numerator + denominator} div {numerator} - size AS reach"
        members = save(members.selectExpr("*", max_match_size_expr))

        size_bounds = members.selectExpr(
            "pivot", "stack(2, size, reach, reach, NULL) AS (up_to, offered)"
        )
        size_bounds = size_bounds.groupBy("pivot", "up_to").agg(
            F.max("offered").alias("offered")
        )
        running_max_expr = (
            "max(offered) OVER (PARTITION BY pivot ORDER BY up_to) AS reach_in_turn"
        )
        reverse_bounds = save(
            size_bounds.selectExpr("pivot", "up_to AS reach", running_max_expr)
        )
        return lookup_join(members, reverse_bounds, ["pivot", "reach"]).filter(
            "reach_in_turn >= size"
        )

    def _own_shingles(self, oversized_members: DataFrame) -> DataFrame:
        texts = oversized_members.select("holder", "text").distinct()
        shingles = map_slices(
            texts, self._count_holders, "shingle bigint, holders int, holder bigint"
        )
        shingles = shingles.groupBy("shingle").agg(
            F.sum("holders").alias("holders"), F.min("holder").alias("holder")
        )
        return (
            shingles.filter("holders = 1")
            .groupBy("holder")
            .agg(count("*").alias("own"))
        )

    def _count_holders(self, text_ids: pa.Array, texts: pa.Array) -> list:
        """Return each distinct shingle, its document frequency capped at 2, and the id of the first text containing it."""
        shingles = Shingles(texts, self.shingle_words)
        text_indices = offsets_to_parent_indices(shingles.offsets)
        unique_hashes, first_indices, inverse = np.unique(
            shingles.hashes(), return_index=True, return_inverse=True
        )
        first_text_indices = text_indices[first_indices]
        counts = np.ones(len(unique_hashes), np.int32)
        counts[inverse[text_indices != first_text_indices[inverse]]] = 2
        return [unique_hashes.view(np.int64), counts, text_ids.take(first_text_indices)]

    def _set_sizes(self, texts: pa.Array) -> pa.Array:
        return pa.array(Shingles(texts, self.shingle_words).set_sizes())


def cluster_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept` flag.

    Exact duplicates are collapsed first, so only one copy is bucketed and compared. Text is shuffled only for
    candidates. `block_items` bounds the work per task and doesn't affect the result.

    Text that is null or has no words has no shingles and matches nothing; long texts are never truncated.
    Rows with the same `doc_id` are treated as one document in one cluster. A row with a null id matches
    nothing and is kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    schema = "doc_id bigint, digest binary, n_shingles bigint, bands array<bigint>"
    sketches = map_slices(texts, config.sketch, schema)
    sketches = save(
        sketches.withColumn(
            "digest", expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
        )
    )
    originals = save(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("item"))
    )

    def attach_texts(members: DataFrame) -> DataFrame:
        return members.join(
            prefilter_by_keys(texts.toDF("item", "text"), members, "item"), "item"
        )

    unique_sketches = sketches.withColumnRenamed("doc_id", "item").join(
        originals, ["digest", "item"], "left_semi"
    )
    clusters = cluster_candidates(
        _find_lsh_candidates(unique_sketches),
        attach_texts,
        config.thin_out,
        config.compare,
        block_items,
    )
    min_ids = save(clusters.groupBy("component").agg(F.min("item").alias("smallest")))
    digest_clusters = originals.join(
        lookup_join(clusters, min_ids, ["component"]), "item", "left"
    )
    digest_clusters = save(
        digest_clusters.selectExpr("digest", "coalesce(smallest, item) AS smallest")
    )
    return lookup_join(
        sketches.drop("bands"), digest_clusters, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns."""
    duplicate_ids = save(
        cluster_near_duplicates(documents, config)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Pair each item with the minimum item of every LSH bucket it shares. Spark's skew join splits hot buckets."""
    entries = sketches.selectExpr("item", "explode(bands) AS band")
    buckets = entries.groupBy("band").agg(
        F.min("item").alias("pivot"), F.max("item").alias("last")
    )
    shared_buckets = save(buckets.filter("pivot < last").drop("last"))
    return (
        prefilter_by_keys(entries, shared_buckets, "band")
        .join(shared_buckets, "band")
        .filter("item != pivot")
    )


@lru_cache(maxsize=1)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation, and a view of the second in which column k is circularly shifted by k positions."""
    rng = np.random.RandomState(seed)
    permutation, ranks = (
        rng.permutation(UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
    )
    return permutation, sliding_window_view(
        np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates
    )
