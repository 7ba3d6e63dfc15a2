"""Tests for shuffles in dimension key lookups and fact table writes."""

from __future__ import annotations

from muster.plans.mart.headcount import restate_headcount
from muster.plans.mart.links import with_dimension_keys
from muster.run import Run
from muster.sources.warehouse import Warehouse
from tests.building import job
from tests.comparing import collect_sorted_rows
from tests.test_plan_shapes import LARGE_DATA_CONF, get_query_plan


def test_snapshots_are_written_without_a_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(Warehouse, "append", lambda self, name, rows, **options: rows)
    snapshot_df = restate_headcount(
        Run.start(spark, tables(worker_job=[job("W1", "2025-12-31", "a")])), months=3
    )
    assert "Exchange" not in get_query_plan(snapshot_df)
    assert collect_sorted_rows(snapshot_df, "snapshot_date") == [
        ("2025-12-31",),
        ("2026-01-31",),
    ]


def test_dimension_joins_on_employee_id_shuffle_the_fact_once(spark, configure):
    configure(LARGE_DATA_CONF)
    fact_df = spark.range(4).selectExpr(
        "string(id % 2) AS employee_id", "date_from_unix_date(id) AS job_effective_date"
    )
    dimensions = {
        "worker_status": fact_df.selectExpr(
            "*", "day(job_effective_date) AS worker_status_sk"
        ),
        "report_to": spark.range(2).selectExpr(
            "string(id) AS employee_id", "id AS report_to_sk"
        ),
    }
    joined_df = with_dimension_keys(fact_df, "job_effective_date", dimensions)
    assert get_query_plan(joined_df).count("Exchange") == 1 + len(dimensions)
    assert collect_sorted_rows(joined_df, "worker_status_sk", "report_to_sk") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
    ]
