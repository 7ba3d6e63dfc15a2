"""Tests for restricted views, data retention and erasure."""

from __future__ import annotations

from pathlib import Path

import pytest

from muster.plans.governance.access import (
    MASKED_VIEW,
    analyst_masked_view,
    partner_unit_slice,
)
from muster.plans.governance.erasure import (
    ERASURE_LOG_TABLE,
    SWEEP_LOG_TABLE,
    erase_requested,
    erase_requested_in_place,
)
from muster.plans.governance.retention import get_archive_table_name, retention_archive
from muster.plans.quality.flat_rules import employee_quality_routing
from muster.sources.schemas import EMPLOYEES_TABLE, JOB_MOVEMENTS_TABLE
from muster.sources.tables import read_table
from tests.building import add_parquet_file, day, flat_row
from tests.comparing import collect_sorted_rows


def test_masked_view_reflects_new_files_and_replaced_tables(spark, tables, warehouse):
    data_dir = tables(core_hr_employees=[flat_row("A", base_salary=5)])
    analyst_masked_view(spark, data_dir)
    add_parquet_file(Path(data_dir), EMPLOYEES_TABLE, [flat_row("B")])
    assert collect_sorted_rows(
        spark.table(MASKED_VIEW), "employee_id", "base_salary"
    ) == [("A", "RESTRICTED"), ("B", "RESTRICTED")]

    employees_df = read_table(spark, data_dir, EMPLOYEES_TABLE)
    warehouse.replace(EMPLOYEES_TABLE, employees_df)
    analyst_masked_view(spark, warehouse.location)
    warehouse.replace(EMPLOYEES_TABLE, employees_df.filter("employee_id = 'B'"))
    assert collect_sorted_rows(spark.table(MASKED_VIEW), "employee_id") == [("B",)]


def test_partner_partitions_contain_only_assigned_business_units(spark, tables, output):
    data_dir = tables(
        core_hr_employees=[
            flat_row("A", business_unit="X"),
            flat_row("B", business_unit="Y"),
            flat_row("C"),
        ]
    )
    partner_unit_slice(
        spark,
        data_dir,
        {"one": ["X", "X"], "both": ["X", "Y"], "idle": []},
        output=output,
    )
    paths = Path(output).rglob("partner=*")
    partitions = {
        path.name: collect_sorted_rows(spark.read.parquet(str(path)), "employee_id")
        for path in paths
    }
    assert partitions == {"partner=one": [("A",)], "partner=both": [("A",), ("B",)]}


def terminated_employee_row(employee_id: str, termination_date: str) -> dict:
    return flat_row(
        employee_id, worker_status="Terminated", termination_date=termination_date
    )


def test_retention_is_idempotent_and_can_rerun_on_its_output(
    spark, tables, output, warehouse
):
    def get_employee_ids_per_table() -> list[list[str]]:
        table_names = (
            EMPLOYEES_TABLE,
            get_archive_table_name(EMPLOYEES_TABLE),
            JOB_MOVEMENTS_TABLE,
            get_archive_table_name(JOB_MOVEMENTS_TABLE),
        )
        return [
            [row[0] for row in collect_sorted_rows(warehouse.read(name), "employee_id")]
            for name in table_names
        ]

    old_row = flat_row("old", transaction_id="T1", effective_date="2019-02-12")
    recent_row = flat_row("recent", transaction_id="T2", effective_date="2019-02-13")
    terminated_rows = [
        terminated_employee_row("long gone", "2019-02-12"),
        terminated_employee_row("gone", "2019-02-13"),
        terminated_employee_row("left", "2024-02-13"),
    ]
    data_dir = tables(
        core_hr_employees=[flat_row("staying"), *terminated_rows],
        job_movement_transactions=[old_row, old_row, recent_row],
    )
    for _ in range(2):
        retention_archive(spark, data_dir, output=output)
        assert get_employee_ids_per_table() == [
            ["left", "staying"],
            ["gone"],
            ["recent"],
            ["old", "old"],
        ]
    retention_archive(spark, output, output=output, data_date=day("2026-03-13"))
    assert get_employee_ids_per_table() == [
        ["staying"],
        ["left"],
        [],
        ["old", "old", "recent"],
    ]


def test_erasure_removes_rows_and_references_and_is_idempotent(
    spark, tables, tmp_path, output, warehouse
):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text("employee_id\nerased\nerased\nunknown\n")
    transaction_fields = {"transaction_id": "T", "effective_date": "2025-01-01"}
    data_dir = tables(
        core_hr_employees=[
            flat_row("erased"),
            flat_row("erased"),
            flat_row("kept", manager_employee_id="erased"),
        ],
        job_movement_transactions=[
            flat_row(
                "kept",
                prior_manager_id="erased",
                new_manager_id="Erased",
                **transaction_fields,
            )
        ],
    )
    audit_rows = collect_sorted_rows(
        erase_requested(spark, data_dir, str(requests_path), output=output)
    )
    assert (EMPLOYEES_TABLE, 3, 2, 1, 1, 1, 0) in audit_rows and (
        JOB_MOVEMENTS_TABLE,
        1,
        0,
        0,
        1,
        1,
        0,
    ) in audit_rows
    assert (EMPLOYEES_TABLE, 1, 0, 0, 0, 1, 0) in collect_sorted_rows(
        erase_requested(spark, output, str(requests_path), output=output)
    )
    assert collect_sorted_rows(
        warehouse.read(EMPLOYEES_TABLE), "employee_id", "manager_employee_id"
    ) == [("kept", None)]
    assert collect_sorted_rows(
        warehouse.read(JOB_MOVEMENTS_TABLE), "prior_manager_id", "new_manager_id"
    ) == [(None, "Erased")]
    assert "erased" not in str(collect_sorted_rows(warehouse.read(ERASURE_LOG_TABLE)))
    assert read_table(spark, data_dir, EMPLOYEES_TABLE).count() == 3


@pytest.mark.parametrize("in_place", [False, True])
def test_erasure_covers_archive_quarantine_and_partner_tables(
    spark, tables, tmp_path, output, warehouse, in_place
):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text("employee_id\nerased\n")
    unit_fields = {"business_unit": "Field Network"}
    data_dir = tables(
        core_hr_employees=[
            terminated_employee_row("erased", "2022-01-01") | unit_fields,
            flat_row("kept", manager_employee_id="erased", **unit_fields),
        ]
    )
    for run_job in (employee_quality_routing, retention_archive, partner_unit_slice):
        run_job(spark, data_dir, output=output)
    if in_place:
        assert collect_sorted_rows(
            erase_requested_in_place(spark, output, str(requests_path))
        ) == [
            ("archive", 1, 1, 0, 0),
            ("event_star", 0, 0, 0, 0),
            ("live", 1, 0, 1, 0),
            ("partner", 2, 1, 1, 0),
            ("quarantine", 2, 1, 1, 0),
            ("review", 0, 0, 0, 0),
        ]
    else:
        assert (
            erase_requested(spark, output, str(requests_path), output=output).count()
            == 4
        )
    assert "erased" not in str(
        [collect_sorted_rows(warehouse.read(table)) for table in warehouse.tables()]
    )
    assert ("partner_employees", 2, 2, 1) in collect_sorted_rows(
        warehouse.read(SWEEP_LOG_TABLE),
        "table_name",
        "rows_deleted",
        "references_cleared",
        "folders_to_expire",
    )
    assert all(
        "partner=" in file for file in warehouse.read("partner_employees").inputFiles()
    )


def test_anonymization_preserves_referential_integrity_with_new_id(
    spark, tables, tmp_path, output, warehouse
):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text("employee_id\nhidden\n")
    data_dir = tables(
        core_hr_employees=[
            flat_row("hidden", first_name="Ann", job_level=7),
            flat_row(
                "kept", first_name="Bo", job_level=2, manager_employee_id="hidden"
            ),
        ],
        job_movement_transactions=[
            flat_row(
                "hidden",
                transaction_id="T",
                effective_date="2025-01-01",
                comments="Ann",
            )
        ],
    )
    audit_rows = collect_sorted_rows(
        erase_requested(
            spark, data_dir, str(requests_path), anonymize=True, output=output
        )
    )
    assert (EMPLOYEES_TABLE, 2, 1, 1, 1, 1, 1, 0) in audit_rows and (
        JOB_MOVEMENTS_TABLE,
        1,
        1,
        1,
        0,
        1,
        1,
        0,
    ) in audit_rows
    ((new_id, comments),) = collect_sorted_rows(
        warehouse.read(JOB_MOVEMENTS_TABLE), "employee_id", "comments"
    )
    assert new_id != "hidden" and comments is None
    assert collect_sorted_rows(
        warehouse.read(EMPLOYEES_TABLE),
        "job_level",
        "employee_id",
        "first_name",
        "manager_employee_id",
    ) == [
        (2, "kept", "Bo", new_id),
        (7, new_id, None, None),
    ]
