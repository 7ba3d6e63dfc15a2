"""Tests for selecting the effective transaction for each date in the source tables."""

from __future__ import annotations

from muster.plans.mart.source_tables import (
    JOB_SOURCE_TABLE,
    resolve_effective_jobs,
    worker_job_source_load,
    worker_org_source_load,
)
from muster.sources.schemas import SCHEMAS
from muster.sources.tables import read_table
from tests.building import organization_row, job, rescind_row
from tests.comparing import collect_sorted_rows

EARLY = "2024-01-02 08:00"
LATE = "2024-03-01 08:00"


def test_effective_job_selection_rules(spark, tables):
    rows = [
        job("corrected", "2024-01-01", "a1", EARLY),
        job("corrected", "2024-01-01", "a2", LATE, sequence_number=9),
        job("corrected", "2024-01-01", "a3", LATE, sequence_number=10),
        job("rescinded", "2024-01-01", "b1", EARLY),
        job("rescinded", "2024-01-01", "b2", LATE),
        job("rescinded", "2024-02-01", "b3"),
        job("rescinded", "2024-03-01", "b4"),
        job("unsequenced", "2024-01-01", "c1", EARLY),
        job("unsequenced", "2024-01-01", "c2", LATE, sequence_number=None),
        job("tied", "2024-01-01", "d1"),
        job("tied", "2024-01-01", "d2"),
        job("tied", "2024-01-01", "d2"),
        job(" ", "2024-01-01", "e1"),
    ]
    rescind_rows = [
        rescind_row("b2"),
        rescind_row("b2", moment="2025-01-01"),
        rescind_row("b3"),
        rescind_row("b4", "INT098"),
    ]
    source_df = worker_job_source_load(
        spark, tables(worker_job=rows, rescinded_transactions=rescind_rows)
    )
    assert collect_sorted_rows(
        source_df.filter("is_winner"), "transaction_wid", "end_date"
    ) == [
        ("a2", "9999-12-31"),
        ("b1", "2024-02-29"),
        ("b4", "9999-12-31"),
        ("d2", "9999-12-31"),
    ]
    assert collect_sorted_rows(
        source_df.filter("transaction_wid = 'b2'"), "obsolete_at"
    ) == [("2025-01-01 00:00:00",)]


def test_rescinded_correction_drops_its_effective_date_with_include_obsolete(
    spark, tables
):
    rows = [
        job("W", "2024-01-01", "original", EARLY),
        job("W", "2024-01-01", "correction", LATE),
    ]
    data_dir = tables(
        worker_job=rows, rescinded_transactions=[rescind_row("correction")]
    )
    feed_dfs = [
        read_table(spark, data_dir, name)
        for name in ("worker_job", "rescinded_transactions")
    ]
    assert collect_sorted_rows(
        resolve_effective_jobs(*feed_dfs), "transaction_wid"
    ) == [("original",)]
    assert resolve_effective_jobs(*feed_dfs, include_obsolete=True).isEmpty()


def test_end_dates_are_computed_per_organization_type(spark, tables):
    rows = [
        organization_row("W", "2024-01-01", "a", "Company", "CO1"),
        organization_row("W", "2024-01-01", "a", "Cost Centre", "CC1"),
        organization_row(
            "W", "2024-02-01", "b", "Company", "withdrawn by the correction"
        ),
        organization_row(
            "W", "2024-02-01", "c", "Cost_Center", "CC2", transaction_entry_date=LATE
        ),
    ]
    source_df = worker_org_source_load(spark, tables(worker_organization=rows))
    assert collect_sorted_rows(
        source_df.filter("is_winner"), "organization_id", "org_kind", "end_date"
    ) == [
        ("CC1", "cost_center", "2024-01-31"),
        ("CC2", "cost_center", "9999-12-31"),
        ("CO1", "company", "9999-12-31"),
    ]


def test_job_source_load_preserves_feed_columns_and_creates_view(
    spark, tables, output, warehouse
):
    worker_job_source_load(
        spark,
        tables(worker_job=[job("W", "2024-01-01", "a")]),
        output=output,
        batch_id="b1",
    )
    assert {*SCHEMAS["worker_job"], "batch_id", "loaded_at"} <= set(
        warehouse.read(JOB_SOURCE_TABLE).columns
    )
    assert collect_sorted_rows(
        spark.sql("SELECT employee_id, batch_id FROM worker_job_source_vw")
    ) == [("W", "b1")]
