"""Connected components via distributed union-find, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.runtime import materialize


def with_root(
    df: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``. A node missing from ``roots_df`` is its own root."""
    lookup_df = roots_df.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, which halves the longest path per iteration."""
    while True:
        grandparents_df = materialize(
            with_root(parents_df, parents_df, "root", "above")
        )
        parents_df = grandparents_df.select("node", F.col("above").alias("root"))
        if grandparents_df.filter(F.col("above") != F.col("root")).isEmpty():
            return parents_df


def _find_cross_component_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the distinct edges between different components, with each endpoint replaced by its root."""
    return (
        with_root(with_root(edges_df, roots_df, "a", "a"), roots_df, "b", "b")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )


def union_find(edges_df: DataFrame, roots_df: DataFrame | None = None) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges from ``a`` to ``b``.

    Root nodes get no row of their own. Pass a previous result as ``roots_df`` to add edges incrementally.
    Each iteration attaches every root to its smallest neighbour and compresses the paths, so a component is
    merged at least every second iteration. A node's adjacency list is never collected in a single task.
    """
    edges_df = materialize(
        edges_df.filter("a <> b").select("a", "b")
        if roots_df is None
        else _find_cross_component_edges(edges_df, roots_df)
    )
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        parents_df = _compress_paths(materialize(parents_df))
        roots_df = (
            parents_df
            if roots_df is None
            else materialize(
                with_root(roots_df, parents_df, "root", "root").unionByName(parents_df)
            )
        )
        edges_df = materialize(_find_cross_component_edges(edges_df, parents_df))
    return (
        edges_df.toDF("node", "root")
        if roots_df is None
        else roots_df.select("node", "root")
    )
