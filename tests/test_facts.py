"""Tests for the movement and headcount fact tables."""

from __future__ import annotations

from pathlib import Path

from muster.jobs import JOBS
from muster.plans.mart.headcount import HEADCOUNT_TABLE, fact_headcount_restatement
from muster.plans.mart.movement import (
    MOVEMENT_TABLE,
    build_movements,
    fact_movement_load,
    unresolved_fact_rejects,
)
from muster.plans.mart.reference_dimensions import get_latest_reference
from muster.plans.mart.worker_dimensions import HISTORY_KEY, get_worker_history
from muster.run import Run
from tests.building import add_parquet_file, day, with_load_seq, job, pay
from tests.comparing import collect_sorted_rows


def test_grades_compare_lexicographically_unless_grade_order_is_given(spark, tables):
    data_dir = tables(
        worker_job=[
            job("W", "2024-01-01", "a", job_profile_id="J1"),
            job("W", "2024-02-01", "b", job_profile_id="J2"),
        ],
        worker_compensation=[
            pay("W", "2024-01-01", "a", 100, "G9"),
            pay("W", "2024-02-01", "b", 120, "G10"),
        ],
    )
    columns = ("effective_date", "promotion_count", "demotion_count")
    assert collect_sorted_rows(fact_movement_load(spark, data_dir), *columns) == [
        ("2024-01-01", 0, 0),
        ("2024-02-01", 0, 1),
    ]
    run = Run.start(spark, data_dir)
    movements_df = build_movements(
        get_worker_history(run),
        get_latest_reference(run, "job_profile"),
        {},
        grade_order=["G9", "G10"],
    )
    assert collect_sorted_rows(movements_df, *columns) == [
        ("2024-01-01", 0, 0),
        ("2024-02-01", 1, 0),
    ]


def test_accepted_and_rejected_rows_reconcile_with_worker_history(
    spark, sample_dir, output, warehouse
):
    rejected_keys = set(
        collect_sorted_rows(
            unresolved_fact_rejects(spark, sample_dir, output=output), *HISTORY_KEY
        )
    )
    accepted_keys = collect_sorted_rows(warehouse.read(MOVEMENT_TABLE), *HISTORY_KEY)
    assert rejected_keys and accepted_keys
    assert sorted([*rejected_keys, *accepted_keys]) == collect_sorted_rows(
        get_worker_history(Run.start(spark, sample_dir)), *HISTORY_KEY
    )


def test_restatement_overwrites_its_months_even_when_empty_and_keeps_older_months(
    spark, tables, output, warehouse
):
    initial_rows = [
        job("W", "2024-01-15", "a"),
        job("W", "2024-02-29", "b", worker_status="On Leave"),
    ]
    fact_headcount_restatement(
        spark,
        tables(worker_job=initial_rows),
        months=3,
        output=output,
        data_date=day("2024-04-10"),
    )
    columns = ("snapshot_date", "headcount")
    assert collect_sorted_rows(warehouse.read(HEADCOUNT_TABLE), *columns) == [
        ("2024-01-31", 1),
        ("2024-02-29", 0),
        ("2024-03-31", 0),
    ]

    termination_row = job("W", "2024-03-31", "d", worker_status="Terminated")
    corrected_dir = tables(worker_job=[job("W", "2024-02-01", "c"), termination_row])
    for _ in range(2):
        fact_headcount_restatement(
            spark, corrected_dir, months=3, output=output, data_date=day("2024-05-10")
        )
    assert collect_sorted_rows(warehouse.read(HEADCOUNT_TABLE), *columns) == [
        ("2024-01-31", 1),
        ("2024-02-29", 1),
    ]


def test_stale_stored_history_is_ignored_when_input_changes(spark, tables, output):
    data_dir = tables(worker_job=[job("W", "2020-01-01", "a")])
    JOBS["dim_worker_job_load"](spark, data_dir, output=output)
    assert Run.start(spark, data_dir, output).is_up_to_date("dim_worker_job")
    add_parquet_file(
        Path(data_dir),
        "worker_job",
        [job("W", "2024-03-15", "b", worker_status="Terminated")],
    )
    assert collect_sorted_rows(
        fact_headcount_restatement(spark, data_dir, output=output), "snapshot_date"
    ) == [("2024-02-29",)]


def test_reports_are_complete_after_partial_restatement_and_load_with_rejects(
    spark, tables, output
):
    data_dir = tables(
        worker_job=[
            job("W", "2020-01-01", "a"),
            job("W", "2026-01-05", "b"),
            job("W", "2026-01-06", "c"),
        ]
    )
    fact_headcount_restatement(spark, data_dir, months=3, output=output)
    assert unresolved_fact_rejects(spark, data_dir, output=output).count() == 12
    assert (
        JOBS["extract_headcount"](spark, data_dir, output=output)
        .filter("section = 'trend'")
        .count()
        == 24
    )
    rates_df = JOBS["extract_turnover_promotion_rates"](spark, data_dir, output=output)
    assert collect_sorted_rows(
        rates_df, "month_start", "movement_employees", "headcount"
    ) == [("2020-01-01", 1, 1), ("2026-01-01", 1, 1)]


def test_movement_loads_write_same_schema_and_preserve_surrogate_keys(
    spark, tables, output, warehouse
):
    profiles = with_load_seq(
        [{"dt": "2026-01-01", "feed": "job_profile", "ref_id": "J1"}]
    )
    data_dir = tables(
        worker_job=[job("W", "2024-01-01", "a", job_profile_id="J1")],
        reference_feeds=profiles,
    )
    schemas = []
    for job_name in (
        "fact_movement_load",
        "fact_movement_dimension_keys",
        "fact_movement_process_metrics",
    ):
        JOBS[job_name](spark, data_dir, output=output)
        schemas.append(warehouse.read(MOVEMENT_TABLE).dtypes)
    assert schemas[0] == schemas[1] == schemas[2]
    assert collect_sorted_rows(
        warehouse.read(MOVEMENT_TABLE), "job_profile_sk"
    ) == collect_sorted_rows(warehouse.read("dim_job_profile"), "job_profile_sk")
