"""Traverse parent-pointer hierarchies, which may have multiple roots, unknown parents and cycles.

Traversals use pointer doubling, so a depth of *n* takes about log2(*n*) self-joins. Every iteration is
checkpointed, which keeps query plans small and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.operators.joins import lookup_join, with_exists_flag
from muster.session import checkpoint


def _extend_ancestor_paths(
    paths_df: DataFrame, known_paths_df: DataFrame, node_col: str
) -> DataFrame:
    """Extend each ``ancestors`` array with the ancestors of its last element, looked up in ``known_paths_df``."""
    extensions_df = known_paths_df.select(
        F.col(node_col).alias("_tip"), F.col("ancestors").alias("_further")
    )
    joined_df = lookup_join(
        paths_df.withColumn("_tip", F.expr("try_element_at(ancestors, -1).id")),
        extensions_df,
        "_tip",
    )
    extended_ancestors = F.coalesce(F.concat("ancestors", "_further"), "ancestors")
    return joined_df.withColumn("ancestors", extended_ancestors).drop(
        "_tip", "_further"
    )


def _truncate_at_cycle(node_col: str, max_depth: int) -> Column:
    """Return at most ``max_depth`` ancestors, stopping before the path revisits a node."""
    self_position = F.nullif(
        F.array_position("ancestors.id", F.col(node_col)), F.lit(0)
    ).cast("int")
    return F.array_distinct(
        F.slice("ancestors", 1, F.least(self_position - 1, F.lit(max_depth)))
    )


def with_ancestors(
    nodes_df: DataFrame, node_col: str, parent_col: str, max_depth: int
) -> DataFrame:
    """Add ``ancestors``, nearest first, and ``is_bottom``, which is true for leaf nodes.

    Args:
        nodes_df: One row per node.
        node_col: The node ID column.
        parent_col: The parent column: a struct of ``id`` and any other attributes to include for each
            ancestor, null for a root. The parent need not exist in ``nodes_df``. ``ancestors`` replaces this column.
        max_depth: The maximum number of ancestors. In a cycle each is listed once, and the node itself is excluded.

    Only nodes with children are traversed iteratively. Leaf nodes, usually about 90% of the total, then get
    their parent's ancestors in a single join.
    """
    nodes_df = checkpoint(
        nodes_df.withColumn("ancestors", F.array_compact(F.array(parent_col))).drop(
            parent_col
        )
    )
    parent_id = F.expr("get(ancestors, 0).id")
    nodes_df = with_exists_flag(
        nodes_df,
        node_col,
        nodes_df.filter(parent_id != F.col(node_col)).select(parent_id),
        "_has_children",
    )
    paths_df = checkpoint(
        nodes_df.filter("_has_children").select(node_col, "ancestors")
    )
    path_length = 1
    while path_length < max_depth - 1:
        is_active = F.array_size("ancestors") == path_length
        if paths_df.filter(is_active).isEmpty():
            break
        paths_df = checkpoint(
            _extend_ancestor_paths(
                paths_df.filter(is_active), paths_df, node_col
            ).unionByName(paths_df.filter(~is_active))
        )
        path_length *= 2
    return (
        _extend_ancestor_paths(nodes_df, paths_df, node_col)
        .withColumns(
            {
                "ancestors": _truncate_at_cycle(node_col, max_depth),
                "is_bottom": ~F.col("_has_children"),
            }
        )
        .drop("_has_children")
    )


def _advance_traversals(traversals_df: DataFrame, node_col: str) -> DataFrame:
    """Advance each unfinished traversal to its next node, then to the position of that node's own traversal.

    A traversal is at ``top_id`` after ``levels_from_top`` steps, and ``top_parent`` is the next node to visit.
    If that node does not exist, the traversal is ``done``.
    """
    next_hop_df = traversals_df.select(
        F.col(node_col).alias("top_parent"), F.struct("*").alias("beyond")
    )
    return lookup_join(
        traversals_df.filter("NOT done"), next_hop_df, "top_parent"
    ).selectExpr(
        node_col,
        "nvl(beyond.top_id, top_id) AS top_id",
        "if(beyond IS NULL, top_parent, beyond.top_parent) AS top_parent",
        "levels_from_top + nvl(beyond.levels_from_top + 1, 0) AS levels_from_top",
        "nvl(beyond.done, true) AS done",
    )


def find_roots(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Find the root of every node, at any depth, and detect cycles.

    A root is a node whose parent is null or unknown. The result has the node, ``top_id`` (its root),
    ``top_parent`` (the root's parent reference), ``levels_from_top`` and ``in_cycle``. ``top_id``,
    ``top_parent`` and ``levels_from_top`` are null for nodes in or below a cycle.
    """
    initial_exprs = [
        f"{node_col} AS top_id",
        f"{parent_col} AS top_parent",
        "0L AS levels_from_top",
        f"{parent_col} IS NULL AS done",
    ]
    traversals_df = checkpoint(nodes_df.selectExpr(node_col, *initial_exprs))
    frontier_size, previous_frontier_size = -1, None
    # Outside cycles, the frontier (the current nodes of unfinished traversals) shrinks with every doubling.
    # Once it stops shrinking, it contains exactly the nodes that are in cycles.
    while frontier_size not in (0, previous_frontier_size):
        traversals_df = checkpoint(
            _advance_traversals(traversals_df, node_col).unionByName(
                traversals_df.filter("done")
            )
        )
        previous_frontier_size = frontier_size
        frontier_size = (
            traversals_df.filter("NOT done").select("top_id").distinct().count()
        )
    flagged_df = with_exists_flag(
        traversals_df,
        node_col,
        traversals_df.filter("NOT done").select("top_id"),
        "in_cycle",
    )
    root_exprs = [
        f"if(done, {name}, NULL) AS {name}"
        for name in ("top_id", "top_parent", "levels_from_top")
    ]
    return flagged_df.selectExpr(node_col, *root_exprs, "in_cycle")
