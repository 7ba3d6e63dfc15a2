"""Cluster similar sets from MinHash LSH bands without comparing all pairs in a bucket.

1. Every set is compared exactly with one pivot, the best-connected set in any of its buckets. This
   merges a cluster of near duplicates of any size with one comparison per member.
2. A bucket is resolved if all its members are now in one cluster. In small unresolved buckets, members
   of different clusters are compared pairwise.
3. Members of large unresolved buckets go through an exact prefix filter, which joins sets on their
   rarest elements. Sets that only share boilerplate are never paired, and an element repeated within
   a set is counted and joined once, with its weight.

Any two sets that share a bucket and reach the threshold therefore end up in the same cluster. Only built-in
expressions are used, and buckets and elements serve only as keys for joins and partial (map-side) aggregations.
Pairs and elements are many times larger than their source texts, so large volumes are processed in passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.expressions import evaluate_once
from muster.llm.runtime import shuffle_hash_join, run_in_passes, materialize, staged
from muster.llm.union_find import union_find, with_root

SMALL_BUCKET_SIZE = 16
# Tolerance on bounds, so that rounding error can't drop a pair exactly at the threshold.
_EPSILON = 1e-9
_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]
# Each pass shuffles about 1 GB and rereads the shared tables, so the pass count is capped and passes grow past the cap.
_PAIRS_PER_PASS = 4_000_000
_ELEMENTS_PER_PASS = 40_000_000
_MAX_PASSES = 16


def _num_passes(count: int, per_pass: int) -> int:
    return min(count // per_pass + 1, _MAX_PASSES)


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for the ``bands`` shared by multiple nodes."""
    entries = signatures.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        shuffle_hash_join(entries, materialize(shared_buckets), "bucket")
    )


def _canonical_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _generate_pivot_pairs(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Pair each node with its pivot, the node with the highest ``reach`` in any of its buckets.

    ``reach`` is the sum of a node's bucket sizes and its exact copy count, both of which point to the
    original among near duplicates. A hash breaks the remaining ties deterministically.
    """
    contributions = members.select("node", "size").union(
        contents.select("node", "copies")
    )
    node_scores = contributions.groupBy("node").agg(
        (F.sum("size") + F.hash("node") / 2.0**33).alias("reach")
    )
    pivots = (
        shuffle_hash_join(members, node_scores, "node")
        .groupBy("bucket")
        .agg(F.max_by("node", "reach").alias("pivot"), F.max("reach").alias("reach"))
    )
    best_pivots = (
        shuffle_hash_join(members, materialize(pivots), "bucket")
        .groupBy("node")
        .agg(F.max_by("pivot", "reach").alias("best"))
    )
    return best_pivots.filter("node <> best").select(*_canonical_pair("node", "best"))


def _filter_multi_root_keys(entries: DataFrame, key: str) -> DataFrame:
    """Keep entries whose ``key`` occurs under multiple roots, adding the key's most frequent root as ``main``."""
    multi_root_keys = (
        entries.groupBy(key, "root")
        .count()
        .groupBy(key)
        .agg(F.count("*").alias("roots"), F.max_by("root", "count").alias("main"))
        .filter("roots > 1")
    )
    return materialize(
        shuffle_hash_join(
            entries, materialize(multi_root_keys.select(key, "main")), key
        )
    )


def _generate_cross_root_pairs(
    entries: DataFrame, key: str, pair_filter: Column
) -> DataFrame:
    """Self-join entries on ``key`` to get pairs with different roots that satisfy ``pair_filter``.

    The two sides are aliased ``x`` and ``y``; ``x`` excludes entries under the main root.
    """
    non_main_entries = entries.filter("root <> main").alias("x")
    all_entries = entries.alias("y")
    join_condition = F.expr(
        f"x.{key} = y.{key} AND (y.root = y.main OR y.root < x.root)"
    )
    return non_main_entries.join(all_entries, join_condition & pair_filter).select(
        *_canonical_pair("x.node", "y.node")
    )


def _min_required_overlap(threshold: float) -> Column:
    """Return how many of its ``total`` elements a set must share with another to reach the threshold."""
    return F.ceil(F.col("total") * threshold - _EPSILON).cast("int")


@staged
def _crossing_elements(sets: DataFrame, passes: int) -> DataFrame:
    """Return each ``element`` that occurs under multiple roots, with a rarest-first sort key in ``ranked``."""

    def count_elements(batch: DataFrame) -> DataFrame:
        entries = batch.select("root", F.explode("elements").alias("element"))
        return entries.groupBy("element").agg(
            F.count("*").alias("frequency"),
            F.min("root").alias("lowest"),
            F.max("root").alias("highest"),
        )

    def rank_elements(counts: DataFrame) -> DataFrame:
        # Pack frequency and element into one long for fast sorting. Collisions only add candidates.
        sort_key = F.shiftleft(
            F.floor(F.log2("frequency") * 32), 48
        ) + F.shiftrightunsigned("element", 16)
        return (
            counts.groupBy("element")
            .agg(
                F.sum("frequency").alias("frequency"),
                (F.min("lowest") < F.max("highest")).alias("crosses"),
            )
            .filter("crosses")
            .select("element", sort_key.alias("ranked"))
        )

    if passes == 1:
        return rank_elements(count_elements(sets))
    return run_in_passes(
        rank_elements,
        run_in_passes(count_elements, sets, "node", passes),
        "element",
        passes,
    )


def _summarize_sets(
    sets: DataFrame, cross_root_elements: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``root``, ``prefix`` and `_compute_set_stats` columns of each set that can still be linked.

    The prefix holds the set's rarest cross-root elements. An element confined to one cluster adds no new
    links, so it is treated as rarest and omitted. Any other element takes one position per unit of weight.
    """
    exploded_element = F.explode("elements").alias("element")
    sort_keys = F.collect_list("ranked")
    if "weights" in sets.columns:
        exploded_element = F.inline(F.arrays_zip("elements", "weights")).alias(
            "element", "weight"
        )
        sort_keys = F.flatten(F.collect_list(F.array_repeat("ranked", F.col("weight"))))
    ranked_sets = materialize(
        shuffle_hash_join(
            sets.select("node", "root", "total", exploded_element),
            cross_root_elements,
            "element",
        )
        .groupBy("node", "root", "total")
        .agg(F.sort_array(sort_keys).alias("elements"))
        .filter(F.size("elements") >= _min_required_overlap(threshold))
    )
    prefix = F.slice(
        "elements", 1, F.size("elements") - _min_required_overlap(threshold) + 1
    )
    return shuffle_hash_join(
        ranked_sets.select("node", "root", prefix.alias("prefix")),
        _compute_set_stats(ranked_sets),
        "node",
    )


def _explode_prefixes(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct prefix element of each set, with the count ``remaining`` from its first position."""
    exploded = summaries.select(
        "node",
        "root",
        "crossing",
        "prefix",
        F.posexplode("prefix").alias("place", "element"),
    )
    first_occurrences = exploded.filter(
        "element IS DISTINCT FROM get(prefix, place - 1)"
    )
    return first_occurrences.selectExpr(
        "node", "root", "element", "crossing - place AS remaining"
    )


def _compute_set_stats(ranked_sets: DataFrame) -> DataFrame:
    """Return each set's ``total``, cross-root element count (``crossing``) and parity bitmap.

    Each distinct element flips one bit of the bitmap, which is stored in the ``parity`` columns.
    """
    parities = [
        F.expr(
            f"bit_xor(if((element >> 6) % {len(_PARITY_COLUMNS)} = {word}, 1L << int(element & 63), 0L)) AS {name}"
        )
        for word, name in enumerate(_PARITY_COLUMNS)
    ]
    sized_sets = ranked_sets.withColumn("crossing", F.size("elements"))
    entries = sized_sets.select(
        "node",
        "total",
        "crossing",
        F.explode(F.array_distinct("elements")).alias("element"),
    )
    return entries.groupBy("node", "total", "crossing").agg(*parities)


@staged
def _generate_prefix_pairs(
    contents: DataFrame,
    elements: Callable[[Column], Column],
    threshold: float,
    weighted: bool,
) -> DataFrame:
    """Generate candidate pairs of sets under different roots, including all that reach the threshold.

    With ``elements`` globally ordered from rare to common, the overlap of two sets is bounded by what remains
    of either from their first common element on, so that element must lie in a short prefix of both. In
    addition, each differing parity bit implies an element that only one of the sets contains.
    """
    required_overlap = (F.col("x.total") + F.col("y.total")) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    hamming_distance = F.expr(
        " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in _PARITY_COLUMNS)
    )
    pair_filter = (F.least("x.remaining", "y.remaining") >= required_overlap) & (
        F.col("x.crossing") + F.col("y.crossing") - hamming_distance
        >= 2 * required_overlap
    )
    all_elements = elements(F.col("content"))
    passthrough_cols = ["node", "root", "weights"] if weighted else ["node", "root"]
    contents = materialize(
        contents.select(
            *passthrough_cols, "content", F.size(all_elements).alias("total")
        )
    )
    passes = _num_passes(contents.agg(F.sum("total")).first()[0], _ELEMENTS_PER_PASS)
    distinct_elements = (
        F.slice(all_elements, 1, F.size("weights")) if weighted else all_elements
    )
    sets = contents.select(
        *passthrough_cols, "total", evaluate_once(elements=distinct_elements)
    )
    cross_root_elements = _crossing_elements(sets, passes)
    summaries = run_in_passes(
        lambda batch: _summarize_sets(batch, cross_root_elements, threshold),
        sets,
        "node",
        passes,
    )

    def generate_pairs(prefixes: DataFrame) -> DataFrame:
        entries = shuffle_hash_join(
            _filter_multi_root_keys(prefixes, "element"),
            summaries.drop("root", "prefix"),
            "node",
        )
        return _generate_cross_root_pairs(entries, "element", pair_filter).distinct()

    return run_in_passes(
        generate_pairs, _explode_prefixes(summaries), "element", passes
    )


def cluster_similar_sets(
    members: DataFrame,
    contents: DataFrame,
    elements: Callable[[Column], Column],
    threshold: float,
    small_bucket_size: int = SMALL_BUCKET_SIZE,
    may_be_similar: Callable[[Column, Column], Column] | None = None,
    weighted: bool = False,
) -> DataFrame:
    """Return the `union_find` roots of the nodes linked by a Jaccard similarity of at least ``threshold``.

    Args:
        members: The result of `find_shared_buckets`.
        contents: One row per member, with its ``node``, ``content`` and number of exact ``copies``.
        elements: Converts a ``content`` to its set, a non-empty array of distinct 64-bit hashes.
        small_bucket_size: Maximum size of an unresolved bucket whose clusters are compared without the prefix filter.
        may_be_similar: A cheap prefilter on two values of the ``sketch`` column of ``contents``. Only pairs that
            pass are joined to their contents, so it must have no false negatives.
        weighted: Whether the elements are numbered occurrences of items in a multiset. If so, each set starts with
            all first occurrences, and the ``weights`` column of ``contents`` holds each item's count.
    """

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                contents.select(
                    F.col("node").alias(side), F.col(column).alias(f"of_{side}")
                ),
                side,
            )
        return pairs

    def filter_by_jaccard(pairs: DataFrame) -> DataFrame:
        element_cols = evaluate_once(
            one=elements(F.col("of_a")), other=elements(F.col("of_b"))
        )
        sets = join_both_sides(pairs, "content").select("a", "b", element_cols)
        sizes = evaluate_once(
            shared=F.size(F.array_intersect("one", "other")),
            both=F.size("one") + F.size("other"),
        )
        return (
            sets.select("a", "b", sizes)
            .filter(F.expr("shared / (both - shared)") >= threshold)
            .select("a", "b")
        )

    def filter_by_sketch(pairs: DataFrame) -> DataFrame:
        return (
            join_both_sides(pairs, "sketch")
            .filter(may_be_similar(F.col("of_a"), F.col("of_b")))
            .select("a", "b")
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        if may_be_similar:
            pairs = run_in_passes(
                filter_by_sketch,
                pairs,
                "b",
                _num_passes(pairs.count(), _PAIRS_PER_PASS),
            )
        return filter_by_jaccard(pairs)

    @staged
    def generate_remaining_pairs(roots: DataFrame) -> DataFrame:
        unresolved = _filter_multi_root_keys(
            materialize(with_root(members, roots, "node", "root")), "bucket"
        )
        pairs = _generate_cross_root_pairs(
            unresolved.filter(F.col("size") <= small_bucket_size), "bucket", F.lit(True)
        )
        large_bucket_members = unresolved.filter(F.col("size") > small_bucket_size)
        if not large_bucket_members.isEmpty():
            sets = shuffle_hash_join(
                contents, large_bucket_members.select("node", "root").distinct(), "node"
            )
            pairs = pairs.unionByName(
                _generate_prefix_pairs(sets, elements, threshold, weighted)
            )
        return pairs.distinct().join(pivot_pairs, ["a", "b"], "left_anti")

    pivot_pairs = staged(_generate_pivot_pairs)(members, contents)
    roots = union_find(verify_pairs(pivot_pairs))
    return union_find(verify_pairs(generate_remaining_pairs(roots)), roots)
