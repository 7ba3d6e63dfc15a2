"""Tests for union-find and within-bucket similarity search against a brute-force pairwise comparison."""

from __future__ import annotations

import random

from muster.llm.similar_sets import find_shared_buckets, cluster_similar_sets
from muster.llm.union_find import union_find
from tests.llm.samples import brute_force_components


def collect_component_roots(table, num_nodes: int) -> list[int]:
    root_by_node = dict(table.collect())
    return [root_by_node.get(node, node) for node in range(num_nodes)]


def test_union_find_handles_chains_stars_self_loops_and_incremental_edges(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(60, 100), 40)
    edges = [
        *zip(range(30), range(1, 31)),
        *((59, leaf) for leaf in range(32, 59)),
        *zip(shuffled, shuffled[1:]),
        (31, 31),
        (0, 1),
    ]
    roots_df = union_find(spark.createDataFrame(edges, "a long, b long"))
    assert collect_component_roots(roots_df, 101) == [0] * 31 + [31] + [32] * 28 + [
        60
    ] * 40 + [100]
    merged_roots_df = union_find(
        spark.createDataFrame([(99, 40), (100, 31), (5, 6)], "a long, b long"), roots_df
    )
    assert collect_component_roots(merged_roots_df, 101) == [0] * 31 + [31] + [
        32
    ] * 68 + [31]


def test_skewed_bucket_clusters_match_brute_force(spark):
    rng = random.Random(1)

    def generate_elements(count: int) -> list[int]:
        return [rng.getrandbits(64) - (1 << 63) for _ in range(count)]

    boilerplate = generate_elements(30)
    base_sets = [boilerplate + generate_elements(size) for size in (3, 10, 30, 200)]
    sets = [
        rng.sample(base, len(base) - rng.randint(0, len(base) // 6))
        + generate_elements(rng.randint(0, len(base) // 6))
        for base in base_sets
        for _ in range(40)
    ]
    threshold_set = generate_elements(5)
    sets += [threshold_set, threshold_set[:4], generate_elements(1)]
    sets_df = spark.createDataFrame(
        [(*row, [7]) for row in enumerate(sets)],
        "node long, content array<long>, bands array<long>",
    )
    roots_df = cluster_similar_sets(
        find_shared_buckets(sets_df),
        sets_df.selectExpr("node", "content", "1L AS copies"),
        lambda content: content,
        0.8,
    )
    expected = brute_force_components(
        list(map(set, sets)), lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    assert 10 < len(set(expected)) < 120
    assert collect_component_roots(roots_df, len(sets)) == expected


def test_multi_pass_clustering_finds_all_matches(spark, monkeypatch):
    for name, value in {
        "_PAIRS_PER_PASS": 1,
        "_ELEMENTS_PER_PASS": 1,
        "_MAX_PASSES": 2,
    }.items():
        monkeypatch.setattr(f"muster.llm.similar_sets.{name}", value)
    rng, prefilter_results = random.Random(2), []
    base_sets = [[rng.getrandbits(63) for _ in range(24)] for _ in range(6)]
    sets = [base[start : start + 20] for base in base_sets for start in (0, 1, 4)]
    sets_df = spark.createDataFrame(
        list(enumerate(sets)), "node long, content array<long>"
    )
    sets_df = sets_df.selectExpr(
        "*", "array(7L) AS bands", "1L AS copies", "size(content) AS sketch"
    )

    def have_equal_size(left, right):
        prefilter_results.append(left == right)
        return prefilter_results[-1]

    roots_df = cluster_similar_sets(
        find_shared_buckets(sets_df),
        sets_df,
        lambda content: content,
        0.8,
        may_be_similar=have_equal_size,
    )
    assert collect_component_roots(roots_df, 18) == [
        node - (node % 3 == 1) for node in range(18)
    ]
    assert len(prefilter_results) == 4
