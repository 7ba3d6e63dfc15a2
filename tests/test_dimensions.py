"""Tests for incremental daily merges into SCD Type 2 dimensions."""

from __future__ import annotations

import pytest
from muster.plans.mart import reference_dimensions as reference
from muster.plans.mart.steps import STEPS
from muster.plans.mart.worker_dimensions import (
    DIM_WORKER_JOB,
    DIM_WORKER_STATUS,
    dim_worker_job_load,
    dim_worker_job_merge,
    dim_worker_status_load,
)
from muster.run import Run
from tests.building import day, with_load_seq, job, landed_file_rows, rescind_row, pay
from tests.comparing import collect_sorted_rows

SNAPSHOTS = {
    "2026-01-01": {"same": None, "renamed": "A", "returns": "R", "closed": "C"},
    "2026-01-10": {"same": "", "renamed": "B", "new": "N"},
    "2026-01-20": {"same": None, "renamed": "B", "new": "N", "returns": "R"},
}
EXPECTED_HISTORY = [
    ("closed", "2000-01-01", "2026-01-09", "C"),
    ("new", "2026-01-10", "9999-12-31", "N"),
    ("renamed", "2000-01-01", "2026-01-09", "A"),
    ("renamed", "2026-01-10", "9999-12-31", "B"),
    ("returns", "2000-01-01", "2026-01-09", "R"),
    ("returns", "2026-01-20", "9999-12-31", "R"),
    ("same", "2000-01-01", "9999-12-31", None),
]


@pytest.fixture
def deliver(spark, tables, output):
    """Return a function that merges department snapshots into the test warehouse and returns the version history."""

    def load_snapshots(snapshots: dict[str, dict], **options) -> list[tuple]:
        rows = with_load_seq(
            {"dt": dt, "department_id": department_id, "department_name": name}
            for dt, names in snapshots.items()
            for department_id, name in names.items()
        )
        versions_df = reference.dim_department_load(
            spark, tables(department_hierarchy=rows), output=output, **options
        )
        return collect_sorted_rows(
            versions_df, "department_id", "valid_from", "valid_to", "department_name"
        )

    return load_snapshots


def test_daily_loads_build_history_without_rewriting_closed_versions(
    deliver, warehouse
):
    closed_files = []
    for dt, names in SNAPSHOTS.items():
        history = deliver({dt: names}, batch_id=dt)
        closed_files.append(
            [
                f
                for f in warehouse.read("dim_department").inputFiles()
                if "is_current=false" in f
            ]
        )
    assert history == EXPECTED_HISTORY
    assert closed_files[1] and closed_files[1] == closed_files[2]
    dim_df = warehouse.read("dim_department")
    assert dim_df.select("department_sk").distinct().count() == len(EXPECTED_HISTORY)
    assert (
        collect_sorted_rows(
            dim_df.filter("updated_at > inserted_at"), "is_current", "batch_id"
        )
        == [(False, "2026-01-10")] * 3
    )


def test_load_is_idempotent(deliver, warehouse):
    deliver(SNAPSHOTS)
    rows_before = collect_sorted_rows(warehouse.read("dim_department"))
    deliver(SNAPSHOTS)
    assert collect_sorted_rows(warehouse.read("dim_department")) == rows_before


def test_interrupted_load_resumes(deliver, warehouse, stop_before_publishing):
    stop_before_publishing("dim_department", after_loads=1)
    with pytest.raises(OSError):
        deliver(SNAPSHOTS)
    assert (
        collect_sorted_rows(warehouse.read("dim_department"), "is_current")
        == [(True,)] * 4
    )
    assert deliver(SNAPSHOTS) == EXPECTED_HISTORY


def test_corrected_snapshot_replaces_versions_for_its_date(deliver):
    deliver({"2026-01-01": {"D": "A"}, "2026-01-10": {"D": "typo", "mistake": "M"}})
    assert deliver({"2026-01-10": {"D": "B"}}) == [
        ("D", "2000-01-01", "2026-01-09", "A"),
        ("D", "2026-01-10", "9999-12-31", "B"),
    ]


@pytest.mark.parametrize("late", list(SNAPSHOTS)[:2])
@pytest.mark.parametrize("alone", [True, False], ids=["alone", "with the others"])
def test_late_arriving_snapshot_is_backfilled_into_history(deliver, late, alone):
    deliver({dt: names for dt, names in SNAPSHOTS.items() if dt != late})
    assert deliver({late: SNAPSHOTS[late]} if alone else SNAPSHOTS) == EXPECTED_HISTORY


def test_reloading_truncated_snapshot_in_full_restores_history(deliver, warehouse):
    deliver({**SNAPSHOTS, "2026-01-20": {"new": "N"}}, batch_id="cut off")
    unaffected_files = {
        file
        for file in warehouse.read("dim_department").inputFiles()
        if "valid_to=2026-01-09" in file
    }
    assert deliver(SNAPSHOTS, batch_id="complete") == EXPECTED_HISTORY
    dim_df = warehouse.read("dim_department")
    assert unaffected_files and unaffected_files <= set(dim_df.inputFiles())
    assert collect_sorted_rows(
        dim_df.filter("batch_id = 'complete'"), "department_id"
    ) == [("renamed",), ("returns",), ("same",)]


def test_position_snapshot_is_skipped_whenever_malformed_and_loaded_when_fixed(
    spark, tables, output, warehouse
):
    def load_positions(*middle_day_rows: str) -> tuple[list, list]:
        rows_by_date = {
            "2026-02-09": ["P|Tower"],
            "2026-02-10": middle_day_rows,
            "2026-02-11": ["P|Tower"],
        }
        lines = [
            line
            for dt, rows in rows_by_date.items()
            for line in landed_file_rows(
                "positions", dt, "p", "Position_ID|Location", *rows
            )
        ]
        versions_df = reference.dim_position_load(
            spark, tables(feed_lines=lines), output=output
        )
        return collect_sorted_rows(
            versions_df, "valid_from", "location"
        ), collect_sorted_rows(
            warehouse.read(reference.SKIPPED_POSITION_DAYS_TABLE), "dt"
        )

    malformed_snapshot = ["P|Annex", *["too few fields"] * 101]
    assert load_positions(*malformed_snapshot) == (
        [("2000-01-01", "Tower")],
        [("2026-02-10",)],
    )
    assert load_positions("P|Annex") == (
        [("2000-01-01", "Tower"), ("2026-02-10", "Annex"), ("2026-02-11", "Tower")],
        [],
    )
    assert load_positions(*malformed_snapshot) == (
        [("2000-01-01", "Tower")],
        [("2026-02-10",)],
    )


@pytest.mark.parametrize(
    "dimension",
    [reference.DIM_REFERENCE, reference.DIM_POSITION],
    ids=lambda dim: dim.table,
)
def test_single_pass_build_matches_incremental_merge_keys(
    spark, awkward_dir, output, dimension
):
    run = Run.start(spark, awkward_dir, output)
    single_pass_df = reference.get_dimension_versions(
        Run.start(spark, awkward_dir), dimension
    )
    single_pass_df = single_pass_df.drop("batch_id", "inserted_at", "updated_at")
    assert collect_sorted_rows(
        STEPS[f"{dimension.table}_load"].load(run), *single_pass_df.columns
    ) == collect_sorted_rows(single_pass_df)
    if dimension == reference.DIM_POSITION:
        assert collect_sorted_rows(
            run.warehouse.read(reference.SKIPPED_POSITION_DAYS_TABLE), "dt"
        ) == [("2026-02-10",)]


def test_pay_only_change_adds_history_row_with_job_carried_forward(spark, tables):
    data_dir = tables(
        worker_job=[
            job("W", "2024-01-01", "a", location="Tower"),
            job("W", "2024-03-01", "c", location=None),
        ],
        worker_compensation=[pay("W", "2024-02-01", "b", 100)],
    )
    assert collect_sorted_rows(
        dim_worker_job_load(spark, data_dir), "effective_date", "location", "base_pay"
    ) == [
        ("2024-01-01", "Tower", None),
        ("2024-02-01", "Tower", 100),
        ("2024-03-01", None, 100),
    ]


@pytest.mark.parametrize(
    ("load", "dimension"),
    [
        (dim_worker_job_load, DIM_WORKER_JOB),
        (dim_worker_status_load, DIM_WORKER_STATUS),
    ],
)
def test_rescinded_transaction_closes_affected_versions(
    spark, tables, output, warehouse, load, dimension
):
    jobs = [
        job("W", "2024-01-01", "a"),
        job("W", "2024-02-01", "b"),
        job("X", "2024-01-01", "c"),
    ]
    before_dir = tables(worker_job=jobs)
    after_dir = tables(worker_job=jobs, rescinded_transactions=[rescind_row("b")])
    load(spark, before_dir, output=output, data_date=day("2026-01-01"))
    initial_keys = collect_sorted_rows(
        warehouse.read(dimension.table), dimension.surrogate_key
    )
    for _ in range(2):
        load(spark, after_dir, output=output, data_date=day("2026-02-13"))
    dim_df = warehouse.read(dimension.table)
    assert collect_sorted_rows(
        dim_df,
        "employee_id",
        "effective_date",
        "valid_from",
        "valid_to",
        "effective_date_to",
    ) == [
        ("W", "2024-01-01", "2000-01-01", "2026-02-12", "2024-01-31"),
        ("W", "2024-01-01", "2026-02-13", "9999-12-31", "9999-12-31"),
        ("W", "2024-02-01", "2000-01-01", "2026-02-12", "9999-12-31"),
        ("X", "2024-01-01", "2000-01-01", "9999-12-31", "9999-12-31"),
    ]
    assert set(initial_keys) < set(collect_sorted_rows(dim_df, dimension.surrogate_key))
    with pytest.raises(ValueError, match="can't go back"):
        load(spark, before_dir, output=output, data_date=day("2026-02-12"))


def test_interrupted_merge_of_late_arriving_rows_can_be_retried(
    spark, tables, output, warehouse, stop_before_publishing
):
    data_dir = tables(
        worker_job=[
            job("W", "2024-01-01", "a"),
            job("W", "2025-06-01", "late", "2026-01-20"),
        ]
    )
    stop_before_publishing(DIM_WORKER_JOB.table, after_loads=1)
    with pytest.raises(OSError):
        dim_worker_job_merge(spark, data_dir, output=output)
    state_columns = ("effective_date", "is_current", "is_current_job_row")
    assert collect_sorted_rows(
        warehouse.read(DIM_WORKER_JOB.table), *state_columns
    ) == [("2024-01-01", True, True)]
    dim_worker_job_merge(spark, data_dir, output=output)
    assert collect_sorted_rows(
        warehouse.read(DIM_WORKER_JOB.table), *state_columns
    ) == [
        ("2024-01-01", False, True),
        ("2024-01-01", True, False),
        ("2025-06-01", True, True),
    ]


def test_unchanged_job_row_updates_job_effective_date_without_new_version(
    spark, tables, output, warehouse
):
    data_dir = tables(
        worker_job=[
            job("W", "2024-01-01", "a"),
            job("W", "2024-02-01", "late", "2026-01-20"),
        ],
        worker_compensation=[pay("W", "2024-02-01", "b", 100)],
    )
    dim_worker_job_merge(spark, data_dir, output=output)
    assert collect_sorted_rows(
        warehouse.read(DIM_WORKER_JOB.table),
        "valid_from",
        "job_effective_date",
        "grade_entry_date",
    ) == [
        ("2000-01-01", "2024-01-01", None),
        ("2000-01-01", "2024-02-01", "2024-02-01"),
    ]
