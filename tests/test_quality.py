"""Tests for the output of the data quality jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from muster.plans.analytics.people import active_headcount_breakdown
from muster.plans.quality.feed_checks import feed_size_checks, feed_validation_suite
from muster.plans.quality.flat_rules import (
    employee_quality_routing,
    transaction_quality_rules,
)
from muster.sources.schemas import EMPLOYEES_TABLE, JOB_MOVEMENTS_TABLE
from tests.building import flat_row, job
from tests.comparing import collect_sorted_rows


def employee_row(employee_id: str, **columns) -> dict:
    return flat_row(
        employee_id,
        **{
            "email_work": "a@corp.example",
            "worker_status": "Active",
            "base_salary": 1,
            **columns,
        },
    )


def test_employees_are_routed_by_severity_and_clean_table_supports_reports(
    spark, tables, output, warehouse
):
    rows = [
        employee_row("EMP100001"),
        employee_row("EMP100002", base_salary=0),
        employee_row("EMP100003"),
        employee_row("EMP100003"),
    ]
    employee_quality_routing(spark, tables(core_hr_employees=rows), output=output)
    result_columns = ("employee_id", "failed_rules")
    assert collect_sorted_rows(warehouse.read(EMPLOYEES_TABLE), "employee_id") == [
        ("EMP100001",),
        ("EMP100002",),
    ]
    assert collect_sorted_rows(
        warehouse.read(f"{EMPLOYEES_TABLE}_review"), *result_columns
    ) == [("EMP100002", "salary")]
    assert (
        collect_sorted_rows(
            warehouse.read(f"{EMPLOYEES_TABLE}_quarantine"), *result_columns
        )
        == [("EMP100003", "duplicate_id")] * 2
    )
    assert (
        collect_sorted_rows(active_headcount_breakdown(spark, output), "headcount")
        == [(2,)] * 3
    )


def test_only_transactions_with_errors_are_quarantined(
    spark, tables, output, warehouse
):
    rows = [
        flat_row("EMP100001", transaction_id="fine", effective_date="2026-02-13"),
        flat_row(
            "EMP100001",
            transaction_id="doubtful",
            effective_date="2026-02-13",
            transaction_type="Promotion",
        ),
        flat_row(
            "EMP100001",
            transaction_id="future",
            effective_date="2026-02-14",
            transaction_type="Promotion",
        ),
    ]
    data_dir = tables(
        core_hr_employees=[employee_row("EMP100001")], job_movement_transactions=rows
    )
    transaction_quality_rules(spark, data_dir, output=output)
    assert collect_sorted_rows(
        warehouse.read(JOB_MOVEMENTS_TABLE), "transaction_id"
    ) == [("doubtful",), ("fine",)]
    assert collect_sorted_rows(
        warehouse.read(f"{JOB_MOVEMENTS_TABLE}_review"), "transaction_id"
    ) == [("doubtful",)]
    assert collect_sorted_rows(
        warehouse.read(f"{JOB_MOVEMENTS_TABLE}_quarantine"), "failed_rules"
    ) == [("future_date|promotion_level",)]


@pytest.mark.parametrize(
    ("halved", "failing"), [(None, set()), ("worker_job", {("enough_job_rows",)})]
)
def test_size_checks_pass_for_complete_feeds_and_fail_for_truncated_feed(
    spark, sample_dir, tmp_path, halved, failing
):
    for path in Path(sample_dir).iterdir():
        if path.stem == halved:
            arrow_table = pq.read_table(path)
            pq.write_table(arrow_table[: len(arrow_table) // 2], tmp_path / path.name)
        else:
            (tmp_path / path.name).symlink_to(path)
    assert (
        set(
            collect_sorted_rows(
                feed_size_checks(spark, str(tmp_path)).filter("status = 'FAIL'"),
                "check_name",
            )
        )
        == failing
    )
