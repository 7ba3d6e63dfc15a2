"""Month-end headcount rollups over the department and cost centre hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.numbers import total
from muster.functions.text import blank_to_null
from muster.operators.joins import lookup_join
from muster.plans.mart.headcount import get_snapshots
from muster.plans.mart.hierarchies import build_department_tree, build_department_paths
from muster.plans.mart.reference_dimensions import (
    get_latest_departments,
    get_latest_reference,
)
from muster.run import Run

PATH_SEPARATOR = " > "


def _get_latest_headcount(run: Run) -> DataFrame:
    """Return the direct ``headcount`` and ``on_leave`` counts per ``department_id`` at the latest month-end."""
    return (
        get_snapshots(run, months=1)
        .groupBy(F.col("sup_org_id").alias("department_id"))
        .agg(
            F.sum("headcount").alias("headcount"),
            F.count_if(F.col("employee_status") == "L").alias("on_leave"),
        )
    )


def org_headcount_rollup(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Roll up the latest month-end headcount so that each department's total includes its descendants.

    Workers are pre-aggregated by department, so only the counts are exploded across ancestors.
    """
    run = Run.start(spark, data_dir, **settings)
    tree_counts_df = build_department_tree(get_latest_departments(run)).join(
        _get_latest_headcount(run), "department_id", "left"
    )
    self_and_ancestors = F.posexplode(
        F.array_prepend("ancestors.id", F.col("department_id"))
    ).alias("steps", "department_id")
    return (
        tree_counts_df.select(self_and_ancestors, "headcount", "on_leave")
        .groupBy("department_id")
        .agg(
            F.count("*").alias("subtree_departments"),
            total(F.when(F.col("steps") == 0, F.col("headcount"))).alias(
                "direct_headcount"
            ),
            total("headcount").alias("total_headcount"),
            total("on_leave").alias("total_on_leave"),
        )
    )


def headcount_by_top_organization(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Sum the latest month-end headcount under each root of the department tree.

    Workers whose department is missing from the department list or the flattened tree count as ``Unknown``.
    """
    run = Run.start(spark, data_dir, **settings)
    paths_df = build_department_paths(
        get_latest_departments(run), "department_name AS name"
    )
    return (
        _get_latest_headcount(run)
        .join(
            paths_df.selectExpr("department_id", "path[0] AS top"),
            "department_id",
            "left",
        )
        .groupBy(
            F.expr("nvl(top.id, 'Unknown') AS top_id"),
            F.expr("nvl(top.name, 'Unknown') AS top_name"),
        )
        .agg(F.sum("headcount").alias("headcount"), F.sum("on_leave").alias("on_leave"))
    )


def cost_center_path_rollup(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Roll up month-end headcount to every cost centre hierarchy node. Workers with no path count as ``Unknown``."""
    run = Run.start(spark, data_dir, **settings)
    counts_df = (
        get_snapshots(run)
        .filter("headcount = 1")
        .groupBy("snapshot_date", "cost_center_id")
        .count()
    )
    paths_df = get_latest_reference(run, "cost_center").selectExpr(
        "ref_id AS cost_center_id", "hierarchy"
    )
    path_segments = F.split(
        F.coalesce(blank_to_null("hierarchy"), F.lit("Unknown")), PATH_SEPARATOR
    )
    return (
        lookup_join(counts_df, paths_df, "cost_center_id")
        .withColumn(
            "node_level", F.explode(F.sequence(F.lit(1), F.array_size(path_segments)))
        )
        .withColumn(
            "node_path",
            F.array_join(
                F.slice(path_segments, 1, F.col("node_level")), PATH_SEPARATOR
            ),
        )
        .groupBy("snapshot_date", "node_path", "node_level")
        .agg(F.sum("count").alias("headcount"))
    )
