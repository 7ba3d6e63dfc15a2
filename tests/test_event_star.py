"""Tests that event star schema loads insert only new records and don't overwrite loaded attributes."""

from __future__ import annotations

from muster.plans.event_star.dimensions import (
    JOB_DIM_TABLE,
    STATUS_DIM_TABLE,
    WORKER_DIM_TABLE,
    event_star_worker_load,
)
from muster.plans.event_star.facts import (
    MOVEMENT_FACT_TABLE,
    event_star_movement_load,
    event_star_status_append,
)
from tests.building import flat_row
from tests.comparing import collect_sorted_rows


def hire_row(transaction_id: str, job_profile: str) -> dict:
    fields = {
        "transaction_type": "Hire",
        "effective_date": "2025-05-01",
        "new_job_profile": job_profile,
    }
    return flat_row("EMP100001", transaction_id=transaction_id, **fields)


def movement_row(effective_date: str, department: str) -> dict:
    return flat_row(
        "EMP100001",
        transaction_id=effective_date,
        effective_date=effective_date,
        new_department=department,
    )


def test_existing_events_are_not_updated(spark, tables, output, warehouse):
    first_dir = tables(job_movement_transactions=[hire_row("T1", "Clerk")])
    second_dir = tables(
        job_movement_transactions=[
            hire_row("T1", "Edited"),
            hire_row("T2", "Clerk"),
            hire_row("T2", "Clerk"),
        ]
    )
    event_star_movement_load(spark, first_dir, output=output, batch_id="one")
    event_star_movement_load(spark, second_dir, output=output, batch_id="two")
    fact_df = warehouse.read(MOVEMENT_FACT_TABLE)
    assert collect_sorted_rows(fact_df, "source_id", "to_job", "batch_id") == [
        ("T1", "Clerk", "one"),
        ("T2", "Clerk", "two"),
    ]
    clerk_keys = collect_sorted_rows(
        warehouse.read(JOB_DIM_TABLE).filter("job = 'Clerk'"), "job_sk"
    )
    assert collect_sorted_rows(fact_df, "to_job_sk") == clerk_keys * 2


def test_new_version_closes_current_version(spark, tables, output, warehouse):
    first_batch = [movement_row("2024-01-01", "Claims")]
    second_batch = [
        movement_row("2024-01-01", "Edited"),
        movement_row("2024-03-01", "Cards"),
    ]
    for batch_id, movements in (
        ("one", first_batch),
        ("two", second_batch),
        ("three", second_batch),
    ):
        event_star_worker_load(
            spark,
            tables(worker_movement_transactions=movements),
            output=output,
            batch_id=batch_id,
        )
    versions_df = warehouse.read(WORKER_DIM_TABLE)
    assert collect_sorted_rows(
        versions_df,
        "valid_from",
        "valid_to",
        "is_current",
        "organization_name",
        "batch_id",
    ) == [
        ("2024-01-01", "2024-02-29", False, "Claims", "one"),
        ("2024-03-01", None, True, "Cards", "two"),
    ]


def test_status_append_is_idempotent(spark, tmp_path, output, warehouse):
    feed_path = tmp_path / "statuses.csv"
    feed_path.write_text(
        "employee_id,source_id,position_id,date_key,status_code,organization_id\n"
        "W1,s1,P1,20240101,UNPAID_LEAVE,D1\n"
        "W1,s2,,20240201,,D1\n"
    )
    for _ in range(2):
        fact_df = event_star_status_append(spark, str(feed_path), output=output)
    assert collect_sorted_rows(fact_df, "source_id", "status_category", "load_no") == [
        ("s1", "On Leave", 1),
        ("s2", "Inactive", 1),
    ]
    assert collect_sorted_rows(warehouse.read(STATUS_DIM_TABLE), "status_code") == [
        ("UNPAID_LEAVE",)
    ]
