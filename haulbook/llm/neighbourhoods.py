"""Cluster buckets of candidate texts into verified near duplicates, without materializing all pairs.

Each bucket has one item as its pivot, and a candidate group (neighbourhood) is the union of all buckets with
the same pivot. Two items that share a bucket therefore share a group, and a text is shuffled once per pivot
rather than once per bucket or pair. Texts are compared within tiles of bounded size, and each tile emits
only the edges needed to connect its matches.

1. A group that doesn't fit in one tile is oversized. Oversized groups mostly come from a shared template, so
   they are first refined by a lossless filter based on the parts of their texts that differ.
2. Each group becomes one tile or, if still oversized, is hash-partitioned into several, with the pivot
   replicated to each. This takes linear time and connects a set of near duplicates of any size.
3. In an oversized group, every unresolved pair has an item outside the largest cluster and an indexed item.
   The smaller of these two sets (the visitors) is compared with all other items, block by block. No candidate
   is dropped, and the cost is the group size times the number of visitors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, expr, lit

from haulbook.llm.arrays import expand_spans
from haulbook.llm.staging import save, save_with_count
from haulbook.llm.tasks import map_rows
from haulbook.operators.graphs import connected_components
from haulbook.operators.joins import lookup_join
from haulbook.operators.partitioning import spread

BLOCK_ITEMS = 512
BLOCK_BYTES = 2 * 2**20
# Tiles are batched for comparison until the batch reaches this many characters, texts or pairs.
BULK_LIMITS = (3 * 2**20, 2**13, 2**19)
PAIRS_AT_ONCE = 2**13


@dataclass(frozen=True)
class Comparison:
    """A boolean matrix of the `possible` matches among a tile's texts, and a predicate that verifies one pair."""

    possible: np.ndarray
    confirm: Callable[[int, int], bool] = lambda i, j: True


class PairTests(Protocol):
    """Vectorized checks on pairs of texts, given as a 2 x N array of text indices."""

    def likeliest_first(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that can't be ruled out cheaply, with the most likely matches first."""

    def confirm_many(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether each pair matches, for pairs that passed `likeliest_first`."""


@dataclass(frozen=True)
class BulkComparator:
    """A comparator that is more efficient when the texts of many tiles are batched together."""

    prepare: Callable[[pa.Array], PairTests]


Comparator = Callable[[pa.Array], Comparison] | BulkComparator


def cluster_candidates(
    candidates: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    refine_groups: Callable[[DataFrame], DataFrame],
    compare: Comparator,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each `item` that matches another, with its `component`, identified by an arbitrary member.

    Each row of `candidates` holds a `pivot` and another `item` from its bucket; duplicate rows are allowed.
    `attach_texts` adds the item's `text` to such rows. `refine_groups` maps the rows of oversized groups to new
    candidates, in which every near-duplicate pair must still share a group, with `is_indexed` set on at least
    one of the two. A block holds about `block_items` items or `BLOCK_BYTES` of text.
    """
    members = _build_group_members(
        candidates.withColumn("is_indexed", lit(True)), attach_texts, block_items
    )
    oversized_groups, oversized_count = _find_oversized_groups(members)
    if oversized_count:
        oversized_members = save(
            lookup_join(members, oversized_groups, ["pivot"], "left_semi")
        )
        texts = oversized_members.select("item", "text").distinct()
        regrouped = _build_group_members(
            refine_groups(oversized_members),
            lambda df: df.join(texts, "item"),
            block_items,
        )
        members = lookup_join(
            members, oversized_groups, ["pivot"], "left_anti"
        ).unionByName(regrouped)
        oversized_groups, oversized_count = _find_oversized_groups(members)

    tiles_expr = "if(item = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(pivot, item), blocks)))"
    tiled = lookup_join(members, oversized_groups, ["pivot"], "left").fillna(
        {"blocks": 1}
    )
    tiled = tiled.selectExpr(
        "pivot", f"explode({tiles_expr}) AS tile", "item AS component", "text"
    )
    clusters = save(
        connected_components(save(_links(tiled, compare))).withColumnRenamed(
            "node", "item"
        )
    )
    if not oversized_count:
        return clusters

    oversized_members = lookup_join(
        members, oversized_groups, ["pivot"], "left_semi"
    ).join(clusters, "item", "left")
    oversized_members = save(
        oversized_members.withColumn("component", coalesce("component", "item"))
    )
    merge_edges, merge_edge_count = save_with_count(
        _links(_assign_bipartite_tiles(oversized_members), compare)
    )
    return (
        _merge(clusters, connected_components(merge_edges))
        if merge_edge_count
        else clusters
    )


def _build_group_members(
    candidates: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    block_items: int,
) -> DataFrame:
    """Return each group's items, including the pivot, with their text and the fraction of a block they fill (`load`)."""
    members = candidates.selectExpr(
        "pivot", "stack(2, pivot, true, item, is_indexed) AS (item, is_indexed)"
    )
    members = members.groupBy("pivot", "item").agg(
        F.max("is_indexed").alias("is_indexed")
    )
    load_expr = (
        f"greatest(octet_length(text) / {BLOCK_BYTES}, 1 / {block_items}) AS load"
    )
    return save(
        attach_texts(save(members)).selectExpr(
            "pivot", "item", "is_indexed", load_expr, "text"
        )
    )


def _find_oversized_groups(members: DataFrame) -> tuple[DataFrame, int]:
    return save_with_count(
        members.groupBy("pivot")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 1")
    )


def _assign_bipartite_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition visitors into the first blocks and other items (hosts) into the rest.

    Each tile pairs a visitor block with any block of the same group.
    """
    loads = members.groupBy("pivot", "component").agg(
        F.sum("load").alias("load"), expr("sum(if(is_indexed, load, 0)) AS indexed")
    )
    visitor_load_expr = "least(sum(indexed), sum(load) - max(load))"
    layouts = loads.groupBy("pivot").agg(
        expr("max_by(component, struct(load, component)) AS largest"),
        expr("sum(indexed) < sum(load) - max(load) AS indexed_are_fewer"),
        expr(f"ceil({visitor_load_expr}) AS visitor_blocks"),
        expr(f"ceil(sum(load) - {visitor_load_expr}) AS host_blocks"),
    )
    is_visitor_expr = "if(indexed_are_fewer, is_indexed, component != largest)"
    hash_expr = "xxhash64(pivot, item)"
    block_pairs = lookup_join(
        members, save(layouts.filter("visitor_blocks > 0")), ["pivot"]
    ).selectExpr(
        "*",
        f"if({is_visitor_expr}, pmod({hash_expr}, visitor_blocks), visitor_blocks + pmod({hash_expr}, host_blocks)) AS block",
        f"explode(sequence(0, visitor_blocks - 1 + if({is_visitor_expr}, host_blocks, 0))) AS other",
    )
    tile_expr = "greatest(block, other) * visitor_blocks + least(block, other) AS tile"
    return block_pairs.selectExpr("pivot", tile_expr, "component", "text")


def _links(tiles: DataFrame, compare: Comparator) -> DataFrame:
    sorted_tiles = spread(tiles, "pivot", "tile").sortWithinPartitions(
        "pivot", "tile", "component"
    )
    return map_rows(
        sorted_tiles,
        partial(_link_tiles, compare),
        "source bigint, target bigint",
        rows_per_batch=4096,
    )


def _link_tiles(compare: Comparator, rows: Iterator[tuple]) -> Iterator[tuple]:
    tiles = (
        tuple(zip(*tile))[2:] for _, tile in groupby(rows, key=lambda row: row[:2])
    )
    tiles = (
        (components, texts)
        for components, texts in tiles
        if components[0] != components[-1]
    )
    if isinstance(compare, BulkComparator):
        for components, texts, tile_ends in _batch_tiles(tiles):
            yield from _find_links_in_bulk(
                np.array(components),
                np.array(tile_ends),
                compare.prepare(pa.array(texts)),
            )
    else:
        for components, texts in tiles:
            yield from _find_spanning_links(
                np.array(components), compare(pa.array(texts))
            )


def _batch_tiles(tiles: Iterator[tuple]) -> Iterator[tuple]:
    """Concatenate consecutive tiles into batches of components, texts and the end offset of each text's tile."""
    components = []
    texts = []
    tile_ends = []
    batch_totals = 0
    for tile_components, tile_texts in tiles:
        components += tile_components
        texts += tile_texts
        tile_ends += [len(texts)] * len(tile_texts)
        batch_totals += np.array(
            [sum(map(len, tile_texts)), len(tile_texts), len(tile_texts) ** 2 // 2]
        )
        if (batch_totals >= BULK_LIMITS).any():
            yield components, texts, tile_ends
            components = []
            texts = []
            tile_ends = []
            batch_totals = 0
    if texts:
        yield components, texts, tile_ends


def _find_links_in_bulk(
    components: np.ndarray, tile_ends: np.ndarray, pair_tests: PairTests
) -> Iterator[tuple]:
    """Verify each text's most likely match in its tile first, then only pairs still in different components."""
    indices = np.arange(len(components))
    pairs = np.stack(
        [
            np.repeat(indices, tile_ends - indices - 1),
            expand_spans(indices + 1, tile_ends - indices - 1),
        ]
    )
    pairs = pair_tests.likeliest_first(
        pairs.compress(components[pairs[0]] != components[pairs[1]], axis=1)
    )
    exceeds_batch_size = pairs.shape[1] > PAIRS_AT_ONCE
    selection = (
        np.unique(np.unique(pairs.T, return_index=True)[1] // 2)
        if exceeds_batch_size
        else slice(None)
    )
    while pairs.size:
        batch = pairs[:, selection]
        pairs = np.delete(pairs, selection, axis=1)
        for left, right in batch[:, pair_tests.confirm_many(batch)].T.tolist():
            if components[left] != components[right]:
                yield components[left], components[right]
                components[components == components[right]] = components[left]
        pairs = pairs.compress(components[pairs[0]] != components[pairs[1]], axis=1)
        selection = slice(PAIRS_AT_ONCE)


def _find_spanning_links(
    components: np.ndarray, comparison: Comparison
) -> Iterator[tuple]:
    """Yield the edges of a spanning forest, verifying a pair only if it leads to an unvisited component."""
    unvisited = np.ones(len(components), bool)

    def visit_component(item: int) -> list[int]:
        members = np.flatnonzero(components == components[item])
        unvisited[members] = False
        return members.tolist()

    for root in range(len(components)):
        frontier = visit_component(root) if unvisited[root] else []
        while frontier:
            item = frontier.pop()
            for candidate in np.flatnonzero(comparison.possible[item] & unvisited):
                if unvisited[candidate] and comparison.confirm(item, candidate):
                    frontier += visit_component(candidate)
                    yield components[root], components[candidate]


def _merge(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    merges = save(merges.selectExpr("node AS component", "component AS merged"))
    singletons = merges.selectExpr("component AS item", "component").join(
        clusters.select("item"), "item", "left_anti"
    )
    merged = lookup_join(
        clusters.unionByName(singletons), merges, ["component"], "left"
    )
    return save(merged.selectExpr("item", "coalesce(merged, component) AS component"))
