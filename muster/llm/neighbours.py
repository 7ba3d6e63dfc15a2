"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are concatenated and
partitioned into equal-sized shards, so a skewed leaf spans several shards. A query visits leaves in
best-bin-first order and is scored exactly against their vectors in the shards that hold them. The number of
leaves to visit is calibrated by increasing it until a sample of queries reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.arrays import (
    list_array,
    flatten_lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    expand_runs,
)
from muster.llm.kmeans_tree import KMeansTree
from muster.llm.runtime import ship_package, materialize

SAMPLE_ROWS = 16_384
SHARD_ROWS = 16_384
BLOCK_QUERIES = 2048
CALIBRATION_QUERIES = 256
_SEARCH_GROWTH_FACTOR = 1.1
# Per-task limits on the scores held in memory and the queries routed at a time.
_MAX_SCORES_PER_BATCH = 1 << 22
_ROUTING_BATCH_SIZE = 256


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null ID and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _sample_vectors(vectors: DataFrame, sample_size: int) -> DataFrame:
    return materialize(
        vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(sample_size)
    )


def _first_n_per_group(groups: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` indices of each run of equal values."""
    starts = run_starts(groups)
    return concat_ranges(starts, np.minimum(run_lengths(starts, len(groups)), n))


def _search_shard(
    shard: pa.Table, routed_queries: pa.Table, k: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the top ``k`` vectors for each query among the leaves it visits in this shard."""
    vectors = _to_matrix(shard["embedding"])
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    # Ties are broken by smallest ID, so only the first k + 1 copies of a duplicate vector can be neighbours.
    duplicate_groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, duplicate_groups, leaves))
    order = order[_first_n_per_group(duplicate_groups[order], k + 1)]
    vectors = vectors[order]
    ids = ids[order]
    leaves = leaves[order]
    max_norm = np.linalg.norm(vectors, axis=1).max()

    for batch in routed_queries.combine_chunks().to_batches(
        max(_MAX_SCORES_PER_BATCH // len(ids), 1)
    ):
        queries = _to_matrix(batch["query"])
        query_ids = batch["query_id"].to_numpy()
        visited_leaves, leaf_counts = flatten_lists(batch["leaves"])
        leaf_order = np.argsort(visited_leaves, kind="stable")
        visited_leaves = visited_leaves[leaf_order]
        query_rows = expand_runs(leaf_counts)[0][leaf_order]
        scores = np.full((len(queries), len(ids)), -np.inf)
        group_starts = run_starts(visited_leaves)
        leaf_bounds = np.searchsorted(
            leaves, [visited_leaves[group_starts], visited_leaves[group_starts] + 1]
        )
        for leaf_query_rows, start, end in zip(
            np.split(query_rows, group_starts[1:]), *leaf_bounds
        ):
            scores[leaf_query_rows, start:end] = (
                queries[leaf_query_rows] @ vectors[start:end].T
            )
        scores[query_ids[:, None] == ids] = -np.inf

        # Matrix product rounding varies by position, so rescore the top k and near-ties in a fixed summation order.
        kth_idx = max(len(ids) - k, 0)
        cutoff = np.partition(scores, kth_idx, axis=1)[
            :, kth_idx
        ] - 1e-9 * max_norm * np.linalg.norm(queries, axis=1)
        query_idx, vector_idx = np.nonzero(scores > cutoff[:, None])
        exact_scores = np.zeros(len(query_idx))
        for dim in range(vectors.shape[1]):
            exact_scores += queries[query_idx, dim] * vectors[vector_idx, dim]
        ranked = np.lexsort((ids[vector_idx], -exact_scores, query_idx))
        top_k = ranked[_first_n_per_group(query_idx[ranked], k)]
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vector_idx[top_k]],
            "score": exact_scores[top_k],
            "leaf": leaves[vector_idx[top_k]],
        }


@dataclass(frozen=True)
class _ShardLayout:
    """Maps the tree's leaves to shards by concatenating their vectors and splitting every ``shard_rows`` rows."""

    tree: KMeansTree
    sizes: np.ndarray
    shard_rows: int

    def shards_of(self, leaves: np.ndarray, ids: np.ndarray) -> np.ndarray:
        offset_in_leaf = (
            mix64(ids.view(np.uint64)) % self.sizes[leaves].view(np.uint64)
        ).view(np.int64)
        return (
            counts_to_offsets(self.sizes)[leaves] + offset_in_leaf
        ) // self.shard_rows

    def visits(
        self, query: np.ndarray, leaf_visits: int, rows_needed: int
    ) -> list[int]:
        """Return the query's first ``leaf_visits`` leaves, adding more until they hold ``rows_needed`` vectors."""
        leaves = []
        for leaf in self.tree.best_bin_first(query):
            leaves.append(leaf)
            if rows_needed > 0:
                rows_needed -= int(self.sizes[leaf])
            if rows_needed <= 0 and len(leaves) >= leaf_visits:
                break
        return leaves

    def route(
        self, queries: pa.RecordBatch, leaf_visits: int, rows_needed: int
    ) -> pa.RecordBatch:
        """Return one row per query and shard, listing the leaves to visit in that shard."""
        leaves_per_query = [
            sorted(self.visits(query, leaf_visits, rows_needed))
            for query in _to_matrix(queries["embedding"])
        ]
        leaves, (query_rows, _) = np.concatenate(leaves_per_query), expand_runs(
            np.array([len(query_leaves) for query_leaves in leaves_per_query])
        )
        offsets = counts_to_offsets(self.sizes)
        first_shard = offsets[leaves] // self.shard_rows
        last_shard = (offsets[leaves + 1] - 1) // self.shard_rows
        visit_idx, shard_offset = expand_runs(
            np.where(self.sizes[leaves] > 0, last_shard - first_shard + 1, 0)
        )
        query_rows = query_rows[visit_idx]
        shards = first_shard[visit_idx] + shard_offset
        group_starts = run_starts(query_rows, shards)
        return pa.record_batch(
            {
                "shard": shards[group_starts],
                "query_id": queries["vec_id"].take(query_rows[group_starts]),
                "query": queries["embedding"]
                .take(query_rows[group_starts])
                .cast(pa.list_(pa.float64())),
                "leaves": list_array(
                    leaves[visit_idx].astype(np.int32),
                    np.append(group_starts, len(visit_idx)),
                ),
            }
        )


@dataclass(frozen=True)
class TreeIndex:
    """An index of all valid vectors with their ``leaf`` and ``shard``, and the tree used to route queries."""

    vectors: DataFrame
    layout: _ShardLayout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 32,
        sample_rows: int = SAMPLE_ROWS,
        shard_rows: int = SHARD_ROWS,
    ) -> TreeIndex | None:
        """Fit the tree on at most ``sample_rows`` vectors and index all valid ones. Return None if none are valid."""
        ship_package(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        dimensions = valid_vectors.agg(
            F.mode(F.size("embedding"), deterministic=True)
        ).first()[0]
        if dimensions is None:
            return None
        valid_vectors = materialize(_deduplicate_vectors(valid_vectors, dimensions))
        tree = KMeansTree.fit(
            _to_matrix(
                _sample_vectors(valid_vectors, sample_rows).toArrow()["embedding"]
            ),
            branching,
            leaf_size,
        )

        @F.arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(embeddings)))

        with_leaf = materialize(
            valid_vectors.withColumn("leaf", assign_leaf("embedding"))
        )
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        for leaf, size in with_leaf.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        layout = _ShardLayout(tree, leaf_sizes, shard_rows)

        @F.arrow_udf("long")
        def assign_shard(leaves: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(layout.shards_of(leaves.to_numpy(), ids.to_numpy()))

        return cls(
            materialize(with_leaf.withColumn("shard", assign_shard("leaf", "vec_id"))),
            layout,
        )

    def accepted(self, queries: DataFrame) -> DataFrame:
        """Return the valid, deduplicated queries in the format expected by `calibrate` and `search`."""
        return materialize(
            _deduplicate_vectors(
                _filter_valid_vectors(queries), self.layout.tree.centres.shape[1]
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        leaf_visits: int,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the top ``k`` vectors for each query among the leaves it visits.

        The columns are ``query_id``, ``rank``, ``vec_id``, ``score`` and ``leaf``. Each task processes one shard
        and one block of about ``block_queries`` queries routed to that shard.
        """
        layout = self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                    yield layout.route(
                        batch.slice(start, _ROUTING_BATCH_SIZE), leaf_visits, k + 1
                    )

        def score_block(shard: pa.Table, routed_queries: pa.Table) -> pa.Table:
            schema = pa.schema(
                {
                    "query_id": pa.int64(),
                    "vec_id": pa.int64(),
                    "score": pa.float64(),
                    "leaf": pa.int32(),
                }
            )
            results = (
                _search_shard(shard, routed_queries, k)
                if shard.num_rows and routed_queries.num_rows
                else ()
            )
            return pa.Table.from_batches(
                [pa.record_batch(columns, schema) for columns in results], schema
            )

        repartitioned = queries.repartition(
            math.ceil(queries.count() / _ROUTING_BATCH_SIZE) or 1, "vec_id"
        )
        routed = materialize(
            repartitioned.mapInArrow(
                route_queries,
                "shard long, query_id long, query array<double>, leaves array<int>",
            )
        )
        block_counts = materialize(
            routed.groupBy("shard").agg(
                F.ceil(F.count("*") / block_queries).alias("blocks")
            )
        )
        routed = routed.join(block_counts, "shard").selectExpr(
            *routed.columns, "pmod(xxhash64(query_id), blocks) AS block"
        )
        replicated_shards = self.vectors.join(block_counts, "shard").selectExpr(
            *self.vectors.columns, "explode(sequence(0L, blocks - 1)) AS block"
        )
        candidates = (
            replicated_shards.groupBy("shard", "block")
            .cogroup(routed.groupBy("shard", "block"))
            .applyInArrow(
                score_block, "query_id long, vec_id long, score double, leaf int"
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        ).filter(F.col("rank") <= k)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the number of leaves a sample of the queries must visit to reach the target ``recall``."""
        tree = self.layout.tree
        sample = _sample_vectors(queries, sample_size)
        ground_truth = self.search(sample, k, leaf_visits=len(tree.children))
        true_leaves = ground_truth.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.collect_list("leaf").alias("leaves")
        )
        visits_needed = []
        for query in sample.join(true_leaves, "vec_id").collect():
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(
                    tree.best_bin_first(np.array(query.embedding)), 1
                )
            }
            visits_needed += [leaf_ranks[leaf] for leaf in query.leaves]
        leaf_visits = 1
        visits_needed = np.array(visits_needed)
        while (visits_needed <= leaf_visits).sum() < min(recall, 1.0) * len(
            visits_needed
        ):
            leaf_visits = math.ceil(leaf_visits * _SEARCH_GROWTH_FACTOR)
        return leaf_visits


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == dimensions)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    **index_options,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, the exact inner product in double precision. Ties are broken by smallest ID, and a query never
    matches its own ID. If there are fewer than ``k`` candidates, all are returned. ``recall`` is the calibration
    target, and ``index_options`` are passed to `TreeIndex.build`.

    Rows with a null ID are dropped, as are vectors that are null, all zero, contain a null or non-finite
    component, or differ from the most common length. Duplicate IDs keep the lexicographically greatest vector.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    index = TreeIndex.build(vectors, **index_options)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    queries = index.accepted(queries)
    return index.search(queries, k, index.calibrate(queries, k, recall)).drop("leaf")
