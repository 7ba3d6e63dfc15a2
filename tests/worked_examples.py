"""Small inputs with hand-computed expected results, covering ties, nulls and edge cases in each report."""

from __future__ import annotations
from typing import NamedTuple

from tests.building import (
    organization_row,
    flat_row,
    with_load_seq,
    job,
    landed_file_rows,
    rescind_row,
    pay,
)

OPEN_END_DATE = "9999-12-31"


class JobExample(NamedTuple):
    """A job's input ``tables`` and its expected ``rows`` after filtering on ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def active_employee_row(employee_id: str, **columns) -> dict:
    return flat_row(employee_id, worker_status="Active", **columns)


def transaction_row(
    employee_id: str,
    transaction_id: str,
    transaction_type: str,
    effective_date: str,
    **columns,
) -> dict:
    return flat_row(
        employee_id,
        transaction_id=transaction_id,
        transaction_type=transaction_type,
        effective_date=effective_date,
        **columns,
    )


def snapshot_rows(*rows: dict) -> list[dict]:
    return with_load_seq({"dt": "2026-02-13", **row} for row in rows)


def survey_response_row(
    response_id: int, employee_id: str, year: int, score: int, dimension: str = "Growth"
) -> dict:
    return {
        "response_id": response_id,
        "employee_id": employee_id,
        "survey_year": year,
        "dimension": dimension,
        "score": score,
    }


# W is rehired twice, the second time before the prior termination date. X's termination date precedes the hire date.
EMPLOYMENT_SPELL_TABLES = {
    "worker_job": [
        job(
            "W",
            "2020-06-01",
            "a",
            hire_date="2020-01-01",
            termination_date="2020-06-01",
        ),
        job(
            "W",
            "2021-06-01",
            "b",
            hire_date="2020-06-11",
            termination_date="2021-06-01",
        ),
        job("W", "2021-07-01", "c", hire_date="2021-05-01"),
        job(
            "X",
            "2020-03-01",
            "d",
            hire_date="2020-03-01",
            termination_date="2020-02-01",
        ),
    ]
}
# A is promoted after a pay correction, B has a backdated entry and is on leave, C resigns, and D's hire is rescinded.
MART_TABLES = {
    "worker_job": [
        job(
            "A",
            "2025-10-13",
            "a1",
            action="Hire",
            action_reason="Hire",
            job_profile_id="J1",
            location="Tower",
        ),
        job(
            "A",
            "2025-12-06",
            "a2",
            job_profile_id="J2",
            location="L1",
            supervisory_organization="Top",
            manager_id="B",
        ),
        job(
            "B",
            "2025-10-20",
            "b1",
            "2026-01-10",
            manager_id="A",
            supervisory_organization="Team",
        ),
        job(
            "B",
            "2026-01-05",
            "b2",
            worker_status="On Leave",
            manager_id="A",
            supervisory_organization="Team",
        ),
        job("C", "2025-10-21", "c1", manager_id="A"),
        job(
            "C",
            "2025-12-31",
            "c2",
            worker_status="Terminated",
            active=False,
            action="Termination",
            manager_id="A",
            termination_date="2025-12-31",
            primary_termination_category="Voluntary",
            primary_termination_reason="VOL-X",
        ),
        job("D", "2025-10-22", "d1"),
    ],
    "worker_compensation": [
        pay("A", "2025-11-01", "p0", 999),
        pay(
            "A",
            "2025-11-01",
            "p1",
            100,
            transaction_entry_moment="2025-11-02",
            pay_range_midpoint=200,
        ),
        pay("A", "2025-12-06", "p2", 150, "G02", pay_range_midpoint=0),
        pay("B", "2025-10-20", "p3", 50.01, "G02"),
    ],
    "worker_organization": [
        organization_row("A", "2025-10-13", "a1", "Supervisory", "Top"),
        organization_row("A", "2025-10-13", "a1", "Cost Centre", "CC1"),
        organization_row("B", "2025-10-20", "b1", "Supervisory", "Team"),
    ],
    "rescinded_transactions": [
        rescind_row("d1"),
        rescind_row("d1"),
        rescind_row("d1", moment="2026-02-02"),
    ],
    "department_hierarchy": snapshot_rows(
        {"department_id": "Top", "department_name": "Top", "active": True},
        {"department_id": "Team", "parent_dept_id": "Top", "owner_ein": "C"},
        {"department_id": "Loop", "parent_dept_id": "Loop"},
        {"department_id": "Below", "parent_dept_id": "Loop"},
        {"department_id": "Lost", "parent_dept_id": "Nowhere"},
    ),
    "worker_profile": snapshot_rows(
        {
            "dt": "2026-01-01",
            "worker_id": "B",
            "gender": "",
            "preferred_full_name": "Bee",
        },
        {"dt": "2026-01-01", "worker_id": "D"},
        {"worker_id": "B", "preferred_full_name": "Bo", "date_of_birth": "02/14/2006"},
        {
            "worker_id": "C",
            "preferred_full_name": "Cy",
            "gender": "F",
            "date_of_birth": " 1966-01-01 ",
        },
    ),
    "reference_feeds": snapshot_rows(
        {"feed": "location", "ref_id": "L1", "ref_name": "Tower"},
        {"feed": "location", "ref_id": "L2", "ref_name": "Tower"},
        {"feed": "cost_center", "ref_id": "CC1", "hierarchy": "All > Retail"},
        {"feed": "grade_profile", "ref_id": "G02", "ref_name": "Two"},
        {
            "feed": "job_profile",
            "ref_id": "J2",
            "job_matrix": "M",
            "job_family_group": "Z",
        },
        {"feed": "job_profile", "ref_id": "J1"},
        {"feed": "matrix_organization", "ref_id": "M"},
    ),
}
# The manager row is intentionally duplicated in FLAT_TABLES.
MANAGER_ROW = active_employee_row(
    "boss",
    first_name="Bea",
    last_name="Oss",
    department="D",
    business_unit="Asset Care",
    gender="F",
    is_manager=True,
    years_of_service=3,
    job_level=1,
    base_salary=100,
    hire_date="2023-01-01",
    original_hire_date="2023-02-15",
    bonus_target_percent=0.1555,
    annual_equity_grant=1,
)
FLAT_TABLES = {
    "core_hr_employees": [
        MANAGER_ROW,
        MANAGER_ROW,
        active_employee_row(
            "new",
            first_name="Ned",
            department="D",
            business_unit="Asset Care",
            gender="M",
            manager_employee_id="boss",
            job_level=1,
            base_salary=125.5,
            hire_date="2026-01-01",
        ),
        flat_row(
            "gone",
            department="D",
            business_unit="Asset Care",
            hire_date="2023-05-01",
            termination_date="2025-02-13",
            years_of_service=1,
        ),
    ],
    "job_movement_transactions": [
        transaction_row("boss", "T2", "Promotion", "2026-01-01"),
        transaction_row("unknown", "T3", "Promotion", "2026-01-01"),
    ],
    "compensation_change_transactions": [
        transaction_row(
            "boss", "T1", "Merit Increase", "2026-01-01", base_change_percent=2
        ),
        transaction_row(
            "boss", "T0", "Merit Increase", "2025-12-31", base_change_percent=2
        ),
        transaction_row("unknown", "T4", "Merit Increase", "2026-03-01"),
    ],
    "engagement_responses": [
        survey_response_row(1, "boss", 2023, 10),
        survey_response_row(2, "boss", 2023, 80),
        survey_response_row(3, "gone", 2023, 60),
        survey_response_row(4, "boss", 2025, 65),
        survey_response_row(5, "boss", 2025, 999, "Purpose"),
        survey_response_row(6, " ", 2025, 0),
    ],
}
FEED_FILE_TABLES = {
    "feed_lines": [
        *landed_file_rows("f", "2026-02-12", "a", "Id|Full Name", '1|"A|B"', "", "2|"),
        *landed_file_rows("f", "2026-02-13", "b", "id,x", "1", '2,"open', "3,4,5"),
    ]
}
