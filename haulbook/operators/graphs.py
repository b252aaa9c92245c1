"""Connected components, shortest paths and maximum-gain walks over edges unique by `source` and `target`.

Each iteration uses only joins and aggregations and is staged in the shared scratch directory, so a lost
executor costs at most one iteration and query plans don't grow. Loops run to completion for any path length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulbook.operators.joins import lookup_join, union_all
from haulbook.sources.scratch import stage, stage_measuring

PASSES_BEFORE_SHORTCUTS = 10
TABLES_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by an arbitrary member. Direction is ignored.

    Each iteration rehashes the nodes, merges every node into the lowest-hash node within two hops, and
    drops the edges between merged nodes. The graph shrinks by a constant factor per iteration regardless
    of its shape: a chain of n nodes takes about log3(n) iterations, and a star graph takes one.
    """
    leader_mappings = []
    for seed in count():
        leaders = stage(_elect_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges, metrics = stage_measuring(
            _contract_edges(edges, leaders), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    components = leader_mappings.pop()
    while leader_mappings:
        final_leaders = components.selectExpr("node AS leader", "leader AS final")
        components = lookup_join(
            leader_mappings.pop(), final_leaders, ["leader"], "left"
        )
        components = stage(
            components.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return components.withColumnRenamed("leader", "component")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total `length` (> 0), then the fewest `hops`, to each `node` reachable from `origins`.

    Each iteration expands only the frontier (the nodes whose path just improved) and writes only the nodes
    it reaches. While that set is small, neither the edges nor the known paths are shuffled. Deep searches
    add shortcut edges along chains, so a chain of n nodes takes about log2(n) iterations.
    """
    edges = search_edges = edges.selectExpr(
        "source", "target", "bigint(length) AS length", "1L AS hops"
    )
    shortcuts = chain(
        repeat(None, PASSES_BEFORE_SHORTCUTS), _build_chain_shortcuts(edges)
    )
    frontier = stage(
        origins.selectExpr("node", "struct(0L AS length, 0L AS hops) AS path")
    )
    path_dfs = [frontier]
    for iteration in count(1):
        extended_path_expr = (
            "struct(path.length + length AS length, path.hops + hops AS hops) AS path"
        )
        candidates = lookup_join(
            search_edges, frontier.withColumnRenamed("node", "source"), ["source"]
        )
        candidates = stage(
            _min_path_per_node(
                candidates.selectExpr("target AS node", extended_path_expr)
            )
        )
        unimproved = lookup_join(
            union_all(path_dfs), candidates.toDF("node", "offer"), ["node"]
        ).filter("path <= offer")
        frontier, metrics = stage_measuring(
            candidates.join(unimproved, "node", "left_anti"), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return _min_path_per_node(union_all(path_dfs)).select("node", "path.*")
        # Tiered compaction limits both the number of tables read and how often each one is rewritten.
        while iteration % TABLES_PER_MERGE == 0:
            path_dfs[-TABLES_PER_MERGE:] = [
                stage(_min_path_per_node(union_all(path_dfs[-TABLES_PER_MERGE:])))
            ]
            iteration //= TABLES_PER_MERGE
        path_dfs.append(frontier)
        if (shortcut_edges := next(shortcuts, None)) is not None:
            search_edges = search_edges.unionByName(shortcut_edges)


def find_max_gain_walks(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the maximum total `gain` and its first hop, `target`, for each `source` and number of `hops`.

    Walks may repeat nodes and edges, and ties go to the lowest target. The best k-hop walk is an edge followed
    by a best (k - 1)-hop walk, so each iteration keeps one row per node and never materializes full walks.
    """
    gain_type = edges.schema["gain"].dataType.simpleString()
    walks, candidates = [], edges
    for hops in range(1, max_hops + 1):
        if walks:
            previous_gains = walks[-1].selectExpr("source AS target", "gain AS onward")
            candidates = lookup_join(edges, previous_gains, ["target"])
            candidates = candidates.selectExpr(
                "source", "target", f"cast(gain + onward AS {gain_type}) AS gain"
            )
        best = candidates.groupBy("source").agg(
            expr("min_by(struct(gain, target), struct(-gain, target)) AS walk")
        )
        walks.append(stage(best.selectExpr("source", f"{hops} AS hops", "walk.*")))
    return union_all(walks)


def _min_path_per_node(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def _build_chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of 2, 4, 8, ... hops through nodes with a single outgoing edge that doesn't lead back.

    An edge has at most one such successor, so each doubling yields at most one row per edge.
    """
    out_degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("exits"),
        F.min("target").alias("one"),
        F.max("target").alias("other"),
    )
    next_hop = "CASE source WHEN one THEN nullif(other, one) WHEN other THEN one ELSE if(one = other, one, NULL) END"
    jumps = lookup_join(
        edges,
        out_degrees.filter("exits <= 2").withColumnRenamed("node", "target"),
        ["target"],
        "left",
    )
    jumps = jumps.selectExpr(*edges.columns, "target AS via", f"{next_hop} AS onward")
    jumps, metrics = stage_measuring(jumps, jumps=F.count("*"))

    # Doubling never terminates on a cycle, so cap it: no shortest path has more hops than there are edges.
    for _ in range(metrics["jumps"].bit_length()):
        successors = jumps.selectExpr(
            "source AS target", "via AS onward", "struct(*) AS rest"
        )
        doubled = lookup_join(
            jumps.filter("onward IS NOT NULL"), successors, ["target", "onward"]
        ).selectExpr(
            "source",
            "via",
            "rest.target",
            "rest.onward",
            "length + rest.length AS length",
            "hops + rest.hops AS hops",
        )
        jumps, metrics = stage_measuring(doubled, jumps=F.count("*"))
        if not metrics["jumps"]:
            return
        yield jumps.select(edges.columns)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    node_hash, neighbour_hash = (
        f"struct(xxhash64({seed}, {col}) AS lot, {col} AS leader)"
        for col in adjacency.columns
    )
    one_hop = adjacency.groupBy("neighbour").agg(
        expr(f"min(least({node_hash}, {neighbour_hash})) AS luckiest")
    )
    two_hops = lookup_join(adjacency, one_hop, ["neighbour"]).groupBy("node")
    return two_hops.agg(expr("min(luckiest).leader AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    cross_edges = edges.filter("source_leader != target_leader")
    leader_cols = "source_leader, target_leader"
    return cross_edges.selectExpr(
        f"least({leader_cols}) AS source", f"greatest({leader_cols}) AS target"
    ).distinct()
