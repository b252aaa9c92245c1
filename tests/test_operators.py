import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from haulbook.operators import graphs, medians
from haulbook.operators.effects import fit_two_way_effects
from haulbook.operators.joins import detect_key_skew, lookup_join
from haulbook.operators.numbering import number_rows, rank_rows
from haulbook.operators.partitioning import spread
from haulbook.operators.sampling import stratified_sample
from haulbook.operators.spelling import explode_edit_patterns
from haulbook.sources.scratch import stage, stage_measuring
from tests import brute_force
from tests.build import create_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, without_broadcasts, how):
    keys = ["hot"] * 60 + [None] * 50 + ["hot but unknown"] * 40 + list("abcdef")
    df = create_df(spark, "number int, key string", enumerate(keys))
    lookup_df = create_df(
        spark, "key string, value int", [("hot", 1), (None, 2), ("a", 3), ("unused", 4)]
    )
    expected_df = df.join(
        lookup_df.toDF("twin", "value"), expr("key <=> twin"), how
    ).drop("twin")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_salted_lookup_join_matches_int_and_bigint_keys(spark, without_broadcasts):
    df = create_df(spark, "number int, key int", [(number, 7) for number in range(100)])
    assert (
        lookup_join(
            df, create_df(spark, "key bigint", [(7,), (2**40,)]), ["key"]
        ).count()
        == 100
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, without_broadcasts, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 64_000, 1, 64).selectExpr("id div 64000 AS key")
    joined_df = lookup_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 16_000
    )


def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, without_broadcasts, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(80_000).selectExpr("id", "if(id < 40000, 0, id) AS key")
    joined_df = lookup_join(skewed_df, spark.range(80_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 12_000


def test_detects_hot_keys_at_high_partition_count_with_bounded_replication(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "20000")
    key_expr = (
        "CASE WHEN id < 100000 THEN -1 WHEN id < 106000 THEN id % 20 ELSE id END AS key"
    )
    salt_counts = sorted(
        detect_key_skew(
            spark.range(0, 300_000, 1, 2).selectExpr(key_expr), ["key"]
        ).ways.values()
    )
    assert salt_counts == [128] * 20 + [32_768]


def test_salting_preserves_column_pruning(spark, medium_dir, without_broadcasts):
    expenses_df, loads_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("expenses", "loads")
    )
    joined_df = lookup_join(
        expenses_df, loads_df.select("load_id", "load_date"), ["load_id"]
    ).select("amount", "load_date")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "notes" not in plan and "description" not in plan


def test_spread_is_not_coalesced_after_aggregation(spark):
    df = spread(
        spark.range(200).selectExpr("id % 100 AS key").groupBy("key").count(), "key"
    )
    assert len(set(collect_sorted_rows(df.select(spark_partition_id())))) == 8


def test_number_rows_handles_gaps_negative_positions_and_repartitioning(spark):
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(2**14 - 3, 2**14 + 3),
        *(rng.getrandbits(60) - 2**59 for _ in range(200)),
    }
    df = create_df(
        spark,
        "position bigint, side boolean",
        [(position, position % 3 == 0) for position in positions],
    )
    numbered_df = number_rows(df.repartition(5), "position", "number", after=2**40)
    assert collect_sorted_rows(numbered_df, "number", "position") == list(
        enumerate(sorted(positions), start=2**40 + 1)
    )

    by_side_df = number_rows(df, "position", "number", by=["side"]).filter("side")
    assert collect_sorted_rows(by_side_df, "number", "position") == list(
        enumerate(sorted(p for p in positions if p % 3 == 0), start=1)
    )


def test_ranking_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(min(number % 7, 2), number) for number in range(500)]
    ranked_df = rank_rows(
        create_df(spark, "score int, number int", rows),
        [desc("score"), "number"],
        "place",
        "total",
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_rows(ranked_df, "place", "total", "score", "number") == [
        (n, 500, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("buckets, window", [(1024, 100_000), (4, 3)])
def test_medians_are_exact(spark, monkeypatch, buckets, window):
    monkeypatch.setattr(medians, "BUCKETS", buckets)
    monkeypatch.setattr(medians, "MAX_VALUES_PER_WINDOW", window)
    rng = random.Random(2)
    groups = {
        None: [5.0],
        "all equal": [2.5] * 40,
        "two clumps": [-1e9] * 20 + [1e-9] * 20,
        "crowded": [3 + rng.random() * 1e-9 for _ in range(200)],
        "neighbouring doubles": [1.0] * 9 + [math.nextafter(1.0, 2)] * 14,
        **{
            f"{size} values": [round(rng.gauss(0, 1), 1) for _ in range(size)]
            for size in range(2, 30)
        },
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = medians.exact_medians(
        create_df(spark, "key string, amount double", rows), ["key"], "amount", "middle"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    stratum_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 51 THEN 'fifty' WHEN id < 102 THEN NULL ELSE 'most' END AS kind"
    df = spark.range(50_102).selectExpr("id", stratum_expr)
    sample = collect_sorted_rows(stratified_sample(df, "kind", "id", one_in=50))
    assert Counter(row[1:] for row in sample) == {
        ("one", 1): 1,
        ("fifty", 50): 1,
        (None, 25.5): 2,
        ("most", 50): 1000,
    }
    assert (
        450 < sum(row_id < 25_102 for row_id, kind, _ in sample if kind == "most") < 550
    )
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(3), "kind", "id", one_in=50)
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "kind", "id", one_in=50, seed=1))
        != sample
    )


def test_strings_share_edit_pattern_iff_within_one_edit(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1:🚚", repeat=length)
    ]
    patterns = brute_force.group_by_key(
        collect_sorted_rows(
            explode_edit_patterns(create_df(spark, "text string", zip(texts)), "text")
        )
    )
    for left, right in itertools.combinations(texts, 2):
        assert bool(
            set(patterns[left]) & set(patterns[right])
        ) == brute_force.is_within_one_edit(left, right)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1000, 1000 + spoke) for spoke in range(200)]
        + [(2000, 2000)]
    )
    edges += [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    actual = collect_sorted_rows(
        graphs.connected_components(create_df(spark, "source int, target int", edges)),
        "component",
        "node",
    )
    assert set(
        map(frozenset, brute_force.group_by_key(actual).values())
    ) == brute_force.connected_components(edges)
    assert len(actual) == len({node for edge in edges for node in edge})


def test_shortest_paths_with_cycles_ties_and_long_detours(spark):
    rng = random.Random(4)
    lengths = {
        (rng.randrange(30), rng.randrange(30)): rng.randint(1, 4) for _ in range(90)
    }
    lengths |= {(node, node + 1): 1 for node in range(100, 112)} | {
        (0, 100): 1,
        (0, 112): 14,
        (0, 105): 6,
        (999, 0): 1,
    }
    edges = [(*endpoints, length) for endpoints, length in lengths.items()]
    paths_df = graphs.shortest_paths(
        create_df(spark, "source int, target int, length int", edges),
        create_df(spark, "node int", [(0,)]),
    )
    assert_same_rows(
        paths_df,
        [(node, *path) for node, path in brute_force.shortest_paths(edges, 0).items()],
    )


def test_shortest_paths_traverse_long_chains_in_few_passes(spark, monkeypatch):
    one_way_edges = [(node, node + 1, 1 + node % 3) for node in range(600)] + [
        (600, 590, 2),
        (0, 300, 900),
    ]
    two_way_edges = [
        (-node + step, -node + 1 - step, 2) for node in range(1, 600) for step in (0, 1)
    ]
    stage_calls = []
    original_stage_measuring = graphs.stage_measuring

    def spy_stage_measuring(df, **metrics):
        stage_calls.append(metrics)
        return original_stage_measuring(df, **metrics)

    monkeypatch.setattr(graphs, "stage_measuring", spy_stage_measuring)
    edges_df = create_df(
        spark, "source int, target int, length int", one_way_edges + two_way_edges
    )
    paths_df = graphs.shortest_paths(edges_df, create_df(spark, "node int", [(0,)]))
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in brute_force.shortest_paths(
                one_way_edges + two_way_edges, 0
            ).items()
        ],
    )
    assert len(stage_calls) < 50


@pytest.mark.parametrize("width, height", [(2, 9), (5, 5)])
def test_shortest_paths_write_each_node_once_on_ladder_and_grid_graphs(
    spark, monkeypatch, width, height
):
    nodes = list(itertools.product(range(width), range(height)))
    edges = [
        (nodes.index(a), nodes.index(b), 3)
        for a in nodes
        for b in nodes
        if math.dist(a, b) == 1
    ]
    written_node_counts = []
    original_stage_measuring = graphs.stage_measuring

    def spy_stage_measuring(df, **metrics):
        staged_df, metric_values = original_stage_measuring(df, **metrics)
        written_node_counts.append(metric_values.get("nodes", 0))
        return staged_df, metric_values

    monkeypatch.setattr(graphs, "stage_measuring", spy_stage_measuring)
    origin_df = create_df(spark, "node int", [(0,)])
    paths_df = graphs.shortest_paths(
        create_df(spark, "source int, target int, length int", edges), origin_df
    )
    assert_same_rows(
        paths_df,
        [(node, *path) for node, path in brute_force.shortest_paths(edges, 0).items()],
    )
    assert sum(written_node_counts) == len(nodes) - 1


def test_max_gain_walks_match_brute_force(spark):
    rng = random.Random(5)
    gains = {
        (rng.randrange(7), rng.randrange(8)): rng.randint(-3, 3) for _ in range(20)
    }
    edges_df = create_df(
        spark,
        "source int, target int, gain bigint",
        [(*endpoints, gain) for endpoints, gain in gains.items()],
    )
    walks = brute_force.group_by_key(
        (
            (walk[0], hops),
            (-sum(gains[edge] for edge in itertools.pairwise(walk)), walk[1]),
        )
        for hops in range(1, 5)
        for walk in itertools.product(range(8), repeat=hops + 1)
        if all(edge in gains for edge in itertools.pairwise(walk))
    )
    expected = [
        (*key, -min(candidates)[0], min(candidates)[1])
        for key, candidates in walks.items()
    ]
    assert_same_rows(graphs.find_max_gain_walks(edges_df, 4), expected)


def test_two_way_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(6)
    observations = [
        (rng.randrange(5), rng.randrange(7), rng.gauss(0, 2)) for _ in range(60)
    ] + [(0, 0, 3.0)] * 300
    cells = [
        (*cell, len(ys), sum(ys))
        for cell, ys in brute_force.group_by_key(
            (row[:2], row[2]) for row in observations
        ).items()
    ]
    design_matrix = np.array(
        [np.eye(12)[row] + np.eye(12)[5 + column] for row, column, _ in observations]
    )
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(12),
        design_matrix.T @ [y for *_, y in observations],
    )

    effect_dfs = fit_two_way_effects(
        create_df(
            spark, "row_level int, column_level int, n bigint, total double", cells
        ),
        10,
        1e-8,
    )
    assert [
        effect for df in effect_dfs for *_, effect in collect_sorted_rows(df)
    ] == pytest.approx(expected, abs=1e-6)


def test_two_way_effects_do_not_broadcast(spark, monkeypatch):
    staged_dfs = []

    def spy_stage_measuring(df, **metrics):
        staged_dfs.append(df)
        return stage_measuring(df, **metrics)

    monkeypatch.setattr(
        "haulbook.operators.effects.stage_measuring", spy_stage_measuring
    )
    cells_df = spark.range(6).selectExpr(
        "id % 2 AS row_level", "id % 3 AS column_level", "id + 1 AS n", "1D AS total"
    )
    effect_dfs = fit_two_way_effects(stage(cells_df), 10, 1e-6)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*staged_dfs, *effect_dfs)
    ]
    assert len(staged_dfs) > 1 and not any("Broadcast" in plan for plan in plans)
