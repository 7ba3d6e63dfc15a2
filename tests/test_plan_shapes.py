"""Tests for the physical plan properties that let the jobs scale to large, skewed input."""

from __future__ import annotations

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.operators.joins import lookup_join
from muster.plans.analytics.people import recent_new_hires
from muster.plans.extracts.flows import movement_trend
from muster.plans.mart.headcount import get_snapshots
from muster.plans.mart.hierarchies import build_department_paths
from muster.plans.mart.movement import get_movements
from muster.plans.mart.source_tables import job_source, get_effective_jobs
from muster.run import Run
from muster.session import checkpoint, get_checkpoint_dir
from muster.sources.delimited import LandedFiles
from tests.building import job

# Simulate large input: disable automatic broadcast joins and lower the AQE skew thresholds to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_query_plan(table: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        table.explain(mode)
    return buffer.getvalue()


def get_scanned_columns(table: DataFrame) -> set[str]:
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(table, "formatted")
    )
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture
def run(spark, sample_dir) -> Run:
    return Run.start(spark, sample_dir)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_against_aggregated_table(spark, configure, how):
    configure(LARGE_DATA_CONF)
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS x"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_job_source_uses_skew_join_for_many_same_day_corrections(
    spark, configure, tables
):
    configure(LARGE_DATA_CONF)
    rows = [
        job("hot" if number % 2 else f"W{number}", "2024-01-01", f"{number**7:x}")
        for number in range(6000)
    ]
    run = Run.start(spark, tables(worker_job=rows))
    source_df = job_source(run.input("worker_job"), run.input("rescinded_transactions"))
    assert sum(row.is_winner for row in source_df.collect()) == 3001
    assert "skew=true" in get_query_plan(source_df)


def test_all_parent_department_lookups_use_skew_join(spark, configure, monkeypatch):
    configure(LARGE_DATA_CONF)
    plans = []

    def checkpoint_and_record_plan(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        plans.append(get_query_plan(df).partition("== Initial Plan ==")[0])
        return checkpointed_df

    monkeypatch.setattr(
        "muster.plans.mart.hierarchies.checkpoint", checkpoint_and_record_plan
    )
    monkeypatch.setattr(
        "muster.operators.hierarchy.checkpoint", checkpoint_and_record_plan
    )
    id_exprs = (
        "md5(string(id)) AS department_id",
        "md5(string(if(id % 2 = 1, 0, id - 1))) AS parent_dept_id",
    )
    build_department_paths(spark.range(9000, numPartitions=8).selectExpr(*id_exprs))
    skew_flags = re.findall(r"Join(\(skew=true\))? \[parent_dept_id", "".join(plans))
    assert len(skew_flags) == 2 and all(skew_flags)


def test_lookup_join_matches_keys_of_different_types(spark):
    assert (
        lookup_join(
            spark.range(5).selectExpr("int(id) AS id"), spark.range(5), "id", "inner"
        ).count()
        == 5
    )


def test_effective_jobs_apply_window_group_limit_before_shuffle(run):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
        get_query_plan(get_effective_jobs(run)),
    )


def test_movement_fact_shuffles_by_employee_only_once(run):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(employee_id#\d+, \d+\)",
                get_query_plan(get_movements(run)),
            )
        )
        == 1
    )


def test_fact_plans_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    run, configure
):
    configure(LARGE_DATA_CONF)
    for fact_df in (get_movements(run), get_snapshots(run)):
        assert not re.search("Broadcast|Cartesian|Python", get_query_plan(fact_df))


def test_unused_columns_are_pruned_through_worker_history(run):
    scanned_columns = get_scanned_columns(
        get_snapshots(run).groupBy("snapshot_date").agg(F.sum("headcount"))
    )
    assert "worker_status" in scanned_columns
    assert not scanned_columns & {
        "stock_grants",
        "manager_id",
        "location",
        "action",
        "base_pay_proposed_amount",
    }


def test_unused_lookup_join_is_eliminated(run):
    assert "ref_id" not in get_scanned_columns(movement_trend(run))


def test_each_landed_line_is_split_once(run):
    records_df = LandedFiles.of(run.input("feed_lines")).records(
        ["position_id", "location"]
    )
    assert (
        len(
            re.findall(
                r"split\(line_text#\d+, ,", get_query_plan(records_df, "formatted")
            )
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_query_plan(recent_new_hires(spark, sample_dir), "formatted"),
    )[0]
    assert (
        "EqualTo(worker_status,Active)" in pushed_filters
        and "GreaterThanOrEqual(hire_date,2026-01-14)" in pushed_filters
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
