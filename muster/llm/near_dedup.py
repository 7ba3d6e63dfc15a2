"""Cluster near-duplicate documents using DartMinHash signatures of their weighted word shingles.

A shingle's weight is its frequency in the document. Documents are compared by weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64_at,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
    expand_runs,
)
from muster.llm.corpus import select_texts_with_id, text_or_empty
from muster.llm.runtime import shuffle_hash_join, ship_package, materialize, staged
from muster.llm.similar_sets import find_shared_buckets, cluster_similar_sets
from muster.llm.union_find import with_root
from muster.llm.words import split_words, count_terms

_NO_DART_SENTINEL = np.iinfo(np.uint64).max
# A dart's rank is a fixed-point number with this many fractional bits, which also identify the dart.
_RANK_SHIFT_BITS = np.uint64(44)
# Inverse CDF lookup table that maps a 16-bit random number to a Poisson(1) count.
_DARTS_PER_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def dart_minhash_signatures(
    rows: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` values for each weighted set.

    Two signatures match at a given position with probability equal to the sets' weighted Jaccard similarity.

    Each element has a weight-by-rank plane of pseudorandom points (darts), averaging one per unit cell. A set
    includes the darts below its weight for that element and keeps the lowest-ranked dart for each signature
    position. Cells are scanned in rank order until every position is filled, which takes about
    ``num_hashes * log(num_hashes)`` darts regardless of the number of elements. Weights must be positive, and
    the cost grows with their sum.
    """
    signatures = np.full((num_rows, num_hashes), _NO_DART_SENTINEL)
    element_idx, level = expand_runs(np.ceil(weights).astype(np.int64))
    strip_seeds = splitmix64_at(elements[element_idx].view(np.uint64), level)
    strip_rows = rows[element_idx]
    heights = weights[element_idx] - level
    total_weights = np.bincount(rows, weights, num_rows)
    rank_offsets = np.zeros(num_rows, np.int64)
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    while len(strip_seeds):
        rank_counts = np.ceil(
            target_darts / np.where(total_weights > 0, total_weights, 1)
        ).astype(np.int64)
        strip_idx, rank = expand_runs(rank_counts[strip_rows])
        rank += rank_offsets[strip_rows][strip_idx]
        cell_seeds = splitmix64_at(strip_seeds[strip_idx], rank)
        cell_idx, dart_idx = expand_runs(
            _DARTS_PER_CELL.take(cell_seeds.astype(np.uint16))
        )
        darts = splitmix64_at(cell_seeds[cell_idx], dart_idx)
        strip_idx = strip_idx[cell_idx]
        rank = rank[cell_idx]
        if heights.min() < 1:
            below_weight = (
                splitmix64_at(darts, 0) / _NO_DART_SENTINEL < heights[strip_idx]
            )
            darts = darts[below_weight]
            strip_idx = strip_idx[below_weight]
            rank = rank[below_weight]
        position = (darts & np.uint64(0xFFFFF)).view(np.int64) * num_hashes >> 20
        value = rank.view(np.uint64) << _RANK_SHIFT_BITS | darts >> (
            np.uint64(64) - _RANK_SHIFT_BITS
        )
        np.minimum.at(
            signatures.ravel(), strip_rows[strip_idx] * num_hashes + position, value
        )
        incomplete = (signatures == _NO_DART_SENTINEL).any(axis=1)[strip_rows]
        strip_seeds = strip_seeds[incomplete]
        strip_rows = strip_rows[incomplete]
        heights = heights[incomplete]
        rank_offsets = rank_offsets + rank_counts
        target_darts = 2 * num_hashes
    return signatures


def _weighted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each text's word shingles and count them with `count_terms`.

    A text with fewer than ``shingle_words`` words, including an empty one, produces a single shingle.
    """
    words = split_words(texts, keep_punctuation=True)
    # Separate texts with zeros, which pad the shingle of a short text.
    padded_hashes = np.zeros(
        len(words.starts) + shingle_words * (len(texts) + 1), np.uint64
    )
    text_starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
    rolling_hashes = padded_hashes[:-shingle_words].copy()
    for offset in range(1, shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[offset : offset - shingle_words]
    shingle_counts = np.maximum(words.counts - shingle_words + 1, 1)
    return count_terms(
        mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)]),
        np.repeat(np.arange(len(texts)), shingle_counts),
    )


def _content_hash(text: Column) -> Column:
    """Return a 96-bit hash used to identify exact duplicates."""
    return F.struct(F.xxhash64(text).alias("high"), F.hash(text).alias("low"))


def _compute_lsh_band_keys(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 18):
            shingles, rows, counts = _weighted_shingles(chunk["text"], shingle_words)
            signatures = dart_minhash_signatures(
                rows, shingles, counts, chunk.num_rows, bands * band_rows
            )
            band_keys = (
                mix64(signatures).reshape(-1, band_rows).sum(axis=1).view(np.int64)
            )
            keys_per_row = list_array(band_keys, np.arange(chunk.num_rows + 1) * bands)
            yield chunk.drop_columns("text").append_column("bands", keys_per_row)

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, digest struct<high: long, low: int>, bands array<long>",
    )


def _group_by_row(values: np.ndarray, rows: np.ndarray, num_rows: int) -> pa.Array:
    """Group ``values`` into one list per row of a chunk, preserving their order."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    return list_array(
        values[order], counts_to_offsets(np.bincount(rows, minlength=num_rows))
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Expand each shingle occurrence into a distinct element, reducing weighted Jaccard to plain Jaccard.

    Each ``content`` array starts with the first occurrence of every shingle, in the same order as ``weights``.
    """

    def expand_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, rows, counts = _weighted_shingles(chunk["text"], shingle_words)
            shingle_idx, occurrence = expand_runs(counts)
            elements = splitmix64_at(
                shingles[shingle_idx].view(np.uint64), occurrence
            ).view(np.int64)
            repeats_last = np.argsort(occurrence > 0, kind="stable")
            content = _group_by_row(
                elements[repeats_last], rows[shingle_idx[repeats_last]], chunk.num_rows
            )
            weights = _group_by_row(counts.astype(np.int32), rows, chunk.num_rows)
            yield chunk.drop_columns("text").append_column(
                "content", content
            ).append_column("weights", weights)

    schema = "node long, copies long, content array<long>, weights array<int>"
    return texts.select("node", "copies", "text").mapInArrow(expand_shingles, schema)


@staged
def _cluster_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_rows: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, plus its cluster's ``first`` such pair and ``class_size``."""
    ship_package(documents.sparkSession)
    texts = select_texts_with_id(documents).select(
        "doc_id",
        _content_hash(F.col("text")).alias("digest"),
        F.make_valid_utf8("text").alias("text"),
    )
    band_keys = materialize(
        _compute_lsh_band_keys(texts, shingle_words, bands, band_rows)
    )
    deduplicated = band_keys.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    bucket_members = find_shared_buckets(nodes)
    candidates = nodes.join(bucket_members, "node", "left_semi").select(
        "doc_id", "digest", "node", "copies"
    )
    candidate_texts = shuffle_hash_join(
        texts, candidates, ["doc_id", "digest"]
    ).dropDuplicates(["doc_id", "digest"])
    shingle_sets = materialize(_build_shingle_sets(candidate_texts, shingle_words))
    roots = cluster_similar_sets(
        bucket_members, shingle_sets, lambda x: x, threshold, weighted=True
    )

    nodes_with_root = materialize(with_root(nodes.drop("bands"), roots, "node", "root"))
    clusters = nodes_with_root.groupBy("root").agg(
        F.min(F.struct("doc_id", "digest")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    clusters_by_digest = shuffle_hash_join(
        nodes_with_root.select("digest", "root"), materialize(clusters), "root"
    ).drop("root")
    return shuffle_hash_join(band_keys.drop("bands"), clusters_by_digest, "digest")


def find_near_duplicate_clusters(documents: DataFrame, **options) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest ID in the cluster), ``class_size`` and ``keep`` for each row.

    Text is lower-cased and split on whitespace into shingles of ``shingle_words`` words (default 5). Two
    documents are linked if their exact similarity is at least ``threshold`` (default 0.8), and clusters are the
    connected components of those links. With the default 24 ``bands`` and 4 ``band_rows``, the false negative
    rate for a pair at the threshold is about 1 in 300,000.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank texts form
    one cluster. Rows with a null ``doc_id`` are dropped, and rows that share one are each clustered by their
    own text. Extra columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(documents, **options).select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.struct("doc_id", "digest") == F.col("first")).alias("keep"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from `find_near_duplicate_clusters`, with all columns."""
    representatives = (
        _cluster_documents(documents, **options).select("first.*").distinct()
    )
    keyed_rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _content_hash(text_or_empty()).alias("digest"),
        F.struct("*").alias("row"),
    )
    return (
        shuffle_hash_join(keyed_rows, representatives, ["doc_id", "digest"])
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )
