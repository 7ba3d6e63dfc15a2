"""Tests for k-means tree nearest-neighbour search against exact brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from muster.llm.kmeans_tree import KMeansTree
from muster.llm.neighbours import TreeIndex, find_nearest_neighbours


def table(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).selectExpr("*", "1 AS leaf", "2 AS score")


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16)) * rng.uniform(0.7, 1.4, (40, 1))
    return (
        centroids[rng.integers(40, size=count)] + 0.3 * rng.normal(size=(count, 16))
    ).astype(np.float32)


def exact_nearest_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors.astype(float) * vectors[query_id].astype(float)).cumsum(axis=1)[
        :, -1
    ]
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def test_traversal_visits_every_leaf_once():
    tree = KMeansTree.fit(
        generate_clustered_vectors(1000).astype(float), branching=4, leaf_size=10
    )
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) > 100 and sorted(tree.best_bin_first(np.ones(16))) == leaves
    assert set(tree.leaves_of(generate_clustered_vectors(3000)).tolist()) <= set(leaves)


def test_calibration_achieves_high_recall_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(4000)
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = TreeIndex.build(
        vectors_df, branching=6, leaf_size=12, sample_rows=1500, shard_rows=500
    )
    queries_df = index.accepted(vectors_df.filter("vec_id % 10 = 0"))
    leaf_visits = index.calibrate(queries_df, 10, recall=0.95, sample_size=100)
    assert (
        index.vectors.count() == 4000
        and leaf_visits < np.count_nonzero(index.layout.sizes) / 4
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 10, leaf_visits, block_queries=30).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 10)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 10)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_duplicate_vectors_are_spread_across_shards_and_ranked_by_id(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = vectors[0] * 3
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = TreeIndex.build(vectors_df, shard_rows=50)
    assert (
        max(row["count"] for row in index.vectors.groupBy("shard").count().collect())
        < 80
    )
    neighbours_df = index.search(
        index.accepted(vectors_df.filter("vec_id < 7")), 20, leaf_visits=1000
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in neighbours_df.collect()] == [
        vec_id
        for query_id in range(7)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.5, 2.0]),
        (2, [0.5, 2.0]),
        (2, [0.25, 9.0]),
        (3, [0.5, -1.0]),
        (4, [-3.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0.5),
        (1, 3, 4, -3.0),
    ]


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    assert (
        find_nearest_neighbours(table(spark, vectors), table(spark, queries)).collect()
        == []
    )
