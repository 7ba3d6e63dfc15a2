"""Small, seeded test tables with a high density of edge cases.

Values are drawn from small pools of nulls, blanks, near-matches and boundary dates, so ties, cycles,
duplicates and orphaned references are frequent. All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.building import (
    flat_row,
    with_load_seq,
    landed_file_rows,
    rescind_row,
    write_tables,
)

BLANKS = [None, "", "  "]
FLAGS = [True, True, False, None]
DAYS = [
    "1999-12-31",
    "2015-12-31",
    "2016-02-12",
    "2016-02-13",
    "2019-02-12",
    "2019-02-13",
    "2020-02-29",
    "2023-12-31",
    "2024-01-01",
    "2024-02-12",
    "2024-02-13",
    "2024-02-29",
    "2024-03-01",
    "2024-06-03",
    "2025-02-12",
    "2025-02-13",
    "2025-02-28",
    "2025-03-30",
    "2025-03-31",
    "2025-11-03",
    "2025-12-31",
    "2026-01-01",
    "2026-01-13",
    "2026-01-14",
    "2026-01-31",
    "2026-02-01",
    "2026-02-11",
    "2026-02-12",
    "2026-02-13",
    "2026-02-14",
    "2026-03-15",
]
TIMESTAMPS = [
    "2024-05-01 08:00",
    "2025-12-31 23:59:59.999999",
    "2026-01-01 00:00",
    "2026-02-10 12:00",
]
DELIVERY_DATES = ["2024-06-03", "2025-03-31", "2026-02-12", "2026-02-13"]

WORKER_IDS = [f"W{number}" for number in range(40)] + ["w1", "W1 ", "Ünï", "😀", "￮"]
DEPARTMENT_IDS = [f"DPT{number}" for number in range(30)]
POSITION_IDS = [f"P{number}" for number in range(5)]
GRADE_IDS = ["G01", "G02", "G9", "G10"]
JOB_PROFILE_IDS = [f"JP{number}" for number in range(5)]
COMPANY_IDS = ["CO1", "CO2", "Unknown"]
COST_CENTER_IDS = ["CC1", "CC2", "CC3"]
LOCATION_IDS = ["L1", "L2", "L3", "Dock"]
LOCATION_NAMES = ["Tower", "Tower", "Dock", "L2", *BLANKS]
NAMES = ["Ann", "Ann", "Bo", "Émile", "a|b", 'say "hi"', *BLANKS]
STATUSES = ["Active"] * 6 + [
    "On Leave",
    "Terminated",
    "Terminated",
    "active",
    "Active ",
    "Term",
    None,
]
AMOUNTS = [100, 100, 100.01, 250.55, 999.99, 0.01, 0, -40.5, None]
BUSINESS_UNITS = [
    "Retail Services",
    "Field Network",
    "Asset Care",
    "field network",
    "",
    None,
]
EMPLOYEE_IDS = [f"EMP{100000 + number}" for number in range(70)] + [
    "EMP12345",
    "emp100001",
    "EMP100002\n",
    "",
    " ",
]


def _random_row(rng: random.Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_job_attributes(rng: random.Random) -> dict:
    return _random_row(
        rng,
        worker_status=STATUSES,
        active=FLAGS,
        retired=[False, False, True, None],
        worker_type=["Employee", "Contingent", None],
        worker_sub_type=["Regular", "", None],
        business_title=NAMES,
        hire_date=[*DAYS[::4], None],
        hire_reason=["New", "a|b", *BLANKS],
        eligible_for_rehire=["Y", "N", None],
        termination_date=DAYS[::2] + [None] * 12,
        pay_through_date=[*DAYS[-4:], None],
        primary_termination_reason=[
            "VOL-A",
            "INV-Layoff",
            "INV-B",
            "TER-DEA",
            "vol-a",
            *BLANKS,
        ],
        primary_termination_category=[
            "Voluntary",
            "INVOLUNTARY",
            "involuntary ",
            None,
            None,
        ],
        action=[
            "Hire",
            "Termination",
            "terminate",
            "Internal Job Application",
            "Data Change",
            *BLANKS,
        ],
        action_reason=[
            "Hire",
            "hire",
            "Hire ",
            "Hire > Rehire",
            "Change Job",
            "In-role promotion",
            None,
        ],
        manager_id=[*WORKER_IDS, *WORKER_IDS[:2] * 8, "Gone", *BLANKS],
        job_profile_id=[*JOB_PROFILE_IDS, "JP?", *BLANKS],
        supervisory_organization=[*DEPARTMENT_IDS[:8], "CC3", "CCCC", *BLANKS],
        location=[*LOCATION_IDS, *LOCATION_NAMES, "Nowhere"],
        work_model_type=["Remote", "Remote", "", None],
    )


def _generate_transaction_feeds(rng: random.Random) -> dict[str, list[dict]]:
    job_rows = []
    org_rows = []
    pay_rows = []
    rescind_rows = [rescind_row("unknown"), rescind_row("")]
    org_ids_by_type = {
        "Company": COMPANY_IDS,
        "Cost Center": COST_CENTER_IDS,
        "Cost Centre": COST_CENTER_IDS,
        "Cost_Center": COST_CENTER_IDS,
        "Supervisory": DEPARTMENT_IDS,
        "Supervisory Organization": DEPARTMENT_IDS,
        "Matrix": ["M1"],
        "company": COMPANY_IDS,
    }
    for employee_id in [*WORKER_IDS, *BLANKS]:
        for effective_date in rng.choices(rng.sample(DAYS, 6), k=rng.randint(1, 14)):
            wid = f"{rng.getrandbits(48):012x}"
            base_row = {
                "employee_id": employee_id,
                "transaction_wid": wid,
                "transaction_effective_date": effective_date,
            }
            entry_pools = {
                "transaction_entry_date": TIMESTAMPS,
                "sequence_number": [1, 1, 9, 10, -(2**31), None],
            }
            for position_id in rng.sample(POSITION_IDS, rng.choice([0, 1, 1, 1, 2])):
                job_rows.append(
                    {
                        **base_row,
                        **_random_row(rng, **entry_pools),
                        "position_id": position_id,
                        **_random_job_attributes(rng),
                    }
                )
            entry_values = _random_row(rng, **entry_pools)
            for org_type in rng.sample(list(org_ids_by_type), rng.randint(0, 6)):
                org_id = rng.choice([*org_ids_by_type[org_type] * 2, "", "?"])
                org_rows.append(
                    {
                        **base_row,
                        **entry_values,
                        "organization_type": org_type,
                        "organization_id": org_id,
                    }
                )
            if rng.random() < 0.7:
                pay_attributes = _random_row(
                    rng,
                    transaction_entry_moment=TIMESTAMPS,
                    compensation_grade_proposed=[*GRADE_IDS * 2, *BLANKS],
                    base_pay_proposed_amount=[*AMOUNTS, 100.0049],
                    pay_range_midpoint=AMOUNTS,
                    base_pay_proposed_currency=["CAD", "USD", None],
                )
                pay_rows.append({**base_row, **pay_attributes})
            for code in rng.choices(
                ["INT095E", "INT096", "INT098", "int095e"],
                k=rng.choice([0, 0, 0, 1, 3]),
            ):
                rescind_rows.append(rescind_row(wid, code, rng.choice(TIMESTAMPS)))
    # Add a management chain that is deeper than the flattened hierarchy and ends in a cycle.
    for level in range(20):
        base_row = {
            "employee_id": f"C{level}",
            "transaction_wid": f"c{level}",
            "sequence_number": 1,
        }
        job_rows.append(
            {
                **job_rows[0],
                **base_row,
                "manager_id": f"C{level + 1 if level < 19 else 16}",
            }
        )
    tables = zip(
        (
            "worker_job",
            "worker_organization",
            "worker_compensation",
            "rescinded_transactions",
        ),
        (job_rows, org_rows, pay_rows, rescind_rows),
    )
    return {name: _with_duplicates(rng, rows) for name, rows in tables}


def _generate_snapshots(
    rng: random.Random, key: str, keys: list, days: list[str], **pools: list
) -> list[dict]:
    """Generate full snapshots in which records are mostly unchanged but occasionally updated, missing or duplicated."""
    rows = []
    for key_value in [*keys, *BLANKS]:
        attributes = _random_row(rng, **pools)
        for dt in days:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                if rng.random() < 0.4:
                    column = rng.choice(list(pools))
                    attributes[column] = rng.choice(pools[column])
                rows.append({"dt": dt, key: key_value, **attributes})
    return rows


def _generate_departments(rng: random.Random) -> list[dict]:
    rows = _generate_snapshots(
        rng,
        "department_id",
        DEPARTMENT_IDS,
        DELIVERY_DATES,
        department_name=NAMES,
        dept_name_with_manager_name=NAMES,
        active=FLAGS,
        parent_dept_id=[*DEPARTMENT_IDS[:12], "Gone", *BLANKS],
        owner_ein=[*WORKER_IDS[:4], "Gone", *BLANKS],
    )
    # Add a chain that exceeds the maximum depth, a long cycle with descendants, and a self-referencing department.
    parents = {
        f"Deep{level}": f"Deep{level - 1}" if level else None for level in range(19)
    }
    parents |= {f"Ring{i}": f"Ring{(i + 1) % 18}" for i in range(18)}
    parents |= {"Tail2": "Tail1", "Tail1": "Ring3", "Own": "Own", "Child": "Own"}
    return rows + [
        {
            "dt": DELIVERY_DATES[-1],
            "department_id": name,
            "department_name": name,
            "parent_dept_id": parent,
        }
        for name, parent in parents.items()
    ]


def _generate_reference_feeds(rng: random.Random) -> list[dict]:
    def generate_feed(
        name: str,
        keys: list[str],
        days: list[str] = DELIVERY_DATES,
        ref_name: list = NAMES,
        **pools: list,
    ):
        return [
            {"feed": name, **row}
            for row in _generate_snapshots(
                rng, "ref_id", keys, days, ref_name=ref_name, **pools
            )
        ]

    salary_range_pools = dict.fromkeys(
        ["salary_range_minimum", "salary_range_midpoint", "salary_range_maximum"],
        AMOUNTS,
    )
    return [
        *generate_feed("company", COMPANY_IDS, inactive=["0", "1"]),
        *generate_feed(
            "cost_center",
            COST_CENTER_IDS,
            hierarchy=["A > B > C", "A > B", "A >  > C ", " > A > ", "Unknown", " "],
        ),
        *generate_feed("location", LOCATION_IDS, ref_name=LOCATION_NAMES, city=NAMES),
        *generate_feed(
            "grade_profile", GRADE_IDS, DELIVERY_DATES[1:3], **salary_range_pools
        ),
        *generate_feed("matrix_organization", ["M1", "M2"], DELIVERY_DATES[::3]),
        {"feed": "matrix_organization", "dt": DELIVERY_DATES[2], "ref_id": " "},
        *generate_feed(
            "job_classification",
            [*JOB_PROFILE_IDS[1:], "JP9"],
            DELIVERY_DATES[:3],
            bonus_eligibility=["Y", "", None],
        ),
        *generate_feed(
            "job_profile",
            JOB_PROFILE_IDS,
            management_level_code=[
                "MLH_Professional",
                "MLH Senior Management",
                "MLH_CEO",
                "mlh_ceo",
                "",
                None,
            ],
            job_category_code=[
                "JC_People_Manager",
                "JC People Manager",
                "JC_Other",
                None,
            ],
            job_family=["F1", "F2", "", None],
            job_family_name=NAMES,
            job_family_group=["FG1", "", None],
            job_family_group_name=NAMES,
            job_matrix=["M1", "", None],
            occupation_code=["own", None],
        ),
    ]


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    pools = {
        "Position_ID": [*POSITION_IDS * 2, " P1 ", '"P2"', "", " ", "P" + "9" * 40],
        " Effective Date": [
            "2024-02-29",
            "02/29/2024",
            "2023-02-29",
            "2024-2-9",
            " 2024-01-05",
            "0000-01-01",
            "soon",
            "",
        ],
        "Worker_Sub-Type": ["Regular", "Regular", "x" * 29 + " y", "é😀" * 20],
        "Location": [
            '"Dock, Road"',
            '"a|b"',
            r'"say \"hi\""',
            r'"back\\"',
            'in"side',
            '""',
            "Tower",
            r"a\b",
        ],
        "Count/Total": ["1", "-22", " 3 ", ""],
        "Share": ["1", "0.50", "-7.125"],
        "Flag": ["true", "FALSE", ""],
        "FLAG": ["2024-02-29", "1999-12-31"],
        "flag": ["1" * 19, "1"],
        "dt": ["x"],
        "A.`b": [" "],
    }

    def generate_lines(num_valid: int, num_malformed: int) -> list[str]:
        delimiter = rng.choice("|,")
        columns = ["Position_ID", *rng.sample(list(pools)[1:], rng.randint(7, 10))]
        rng.shuffle(columns)
        valid_lines = [
            delimiter.join(rng.choice(pools[column]) for column in columns)
            for _ in range(num_valid + num_malformed)
        ]
        malformed_templates = [
            f"{{}}{delimiter}",
            f'{{}}{delimiter}"open',
            f'{{}}{delimiter}"open\\"',
            "x",
            "  ",
        ]
        body = (
            valid_lines[num_malformed:]
            + [
                rng.choice(malformed_templates).format(line)
                for line in valid_lines[:num_malformed]
            ]
            + [""] * 2
        )
        return [delimiter.join(columns), *rng.sample(body, len(body))]

    files = [
        ("positions", "2026-02-09", "a.csv", generate_lines(6, 3)),
        ("positions", "2026-02-10", "a.csv", generate_lines(6, 101)),
        ("positions", "2026-02-10", "b.csv", generate_lines(6, 0)),
        ("positions", "2026-02-11", "a.csv", generate_lines(6, 100)),
        ("positions", "2026-02-12", "a.csv", ["Position_ID,Only_Here"]),
        ("positions", "2026-02-13", "a.csv", generate_lines(25, 6)),
        ("positions", "2026-02-13", "b.csv", generate_lines(25, 6)),
        ("worker_profile", "2026-02-09", "a.csv", generate_lines(5, 1)),
        ("worker_profile", "2026-02-13", "a.csv", ["", "one field", "two,fields"]),
        ("", "2026-02-08", "", ['"Quoted, Name",b', "1,2", "3"]),
        ("other/feed {1}", "2026-02-08", "a.csv", generate_lines(3, 1)),
    ]
    return [
        row
        for *file_key, lines in files
        for row in landed_file_rows(
            *file_key, *lines, first_line_no=rng.choice([0, 1, 7])
        )
    ]


def _generate_flat_tables(rng: random.Random) -> dict[str, list[dict]]:
    manager_ids = [*EMPLOYEE_IDS[:12], *EMPLOYEE_IDS[:2] * 8, "EMP999999", *BLANKS]
    departments = ["Claims", "Cards", "claims", "", None]
    employees = [
        flat_row(
            employee_id,
            **_random_row(
                rng,
                worker_id=["K1", None],
                first_name=NAMES,
                last_name=NAMES,
                business_title=NAMES,
                email_work=["a@corp.example"] * 4 + ["Z@corp.example", "nobody", None],
                gender=["F", "F", "M", "M", "f", None],
                original_hire_date=[*DAYS, None],
                hire_date=[*DAYS, None],
                termination_date=DAYS + [None] * 20,
                worker_status=STATUSES,
                job_level=[1, 2, 2, 10, None],
                management_level=["Staff", None],
                manager_employee_id=manager_ids,
                business_unit=BUSINESS_UNITS,
                department=departments,
                location=["Tower", None],
                country=["Norvane", "Estrelle", None],
                base_salary=[*AMOUNTS, 100.5],
                bonus_target_percent=[0.15, 0.005, -0.05, None],
                annual_equity_grant=AMOUNTS,
                currency=["CAD", "CAD", None],
                years_of_service=[-3, 0, 1, 2, 3, 5, 10, 15, None],
                is_manager=FLAGS,
                last_performance_rating=["Exceptional", "Unsatisfactory", None],
                loaded_at=TIMESTAMPS,
            ),
        )
        for employee_id in EMPLOYEE_IDS[3:] + rng.choices(EMPLOYEE_IDS[:40], k=60)
    ]

    def generate_transactions(prefix: str, **pools: list) -> list[dict]:
        comments = [
            'a "b", c',
            "back\\slash\\",
            "two\nlines",
            "cr\r\nlf",
            "lone\rcr",
            " padded ",
            "😀" * 510,
            *BLANKS,
        ]
        common_pools = {
            "employee_id": [*EMPLOYEE_IDS[-25:], "EMP999999"],
            "effective_date": DAYS,
            "comments": comments,
        }
        rows = [
            _random_row(rng, **common_pools, reason_code=NAMES, **pools)
            for _ in range(150)
        ]
        return _with_duplicates(
            rng,
            [
                flat_row(transaction_id=f"{prefix}{i}", **row)
                for i, row in enumerate(rows)
            ],
        )

    statuses = ["Completed", "Completed", "Cancelled", None]
    movement_pools = {
        "prior_department": departments,
        "new_department": departments,
        "prior_manager_id": manager_ids,
        "new_manager_id": manager_ids,
    }
    return {
        "core_hr_employees": _with_duplicates(rng, employees),
        "job_movement_transactions": generate_transactions(
            "T",
            **movement_pools,
            transaction_type=[
                "Hire",
                "Promotion",
                "Promotion",
                "Promotion ",
                "Lateral Move",
                None,
            ],
            transaction_status=statuses,
            prior_job_profile=NAMES,
            new_job_profile=NAMES,
            prior_job_level=[1, 2, None],
            new_job_level=[1, 2, 3, None],
        ),
        "compensation_change_transactions": generate_transactions(
            "T",
            transaction_type=[
                "Merit Increase",
                "Merit Increase",
                "Equity Refresh",
                None,
            ],
            transaction_status=statuses,
            prior_base_salary=[100, 100, 300, -100, 0, None],
            new_base_salary=[102, 103, 310, -102, 0, None],
            base_change_percent=[1.98, 1.99, 2, 2.01, 3, 3.32, 3.34, 4.99, 5, -1, None],
            new_annual_equity=AMOUNTS,
            allowance_amount=AMOUNTS,
            allowance_type=["Phone", "", None],
        ),
        "worker_movement_transactions": generate_transactions(
            "M",
            **movement_pools,
            movement_type=[
                "Department Transfer",
                "Division Transfer",
                "Relocation",
                None,
            ],
            movement_status=statuses,
            new_business_unit=BUSINESS_UNITS,
            new_location=LOCATION_NAMES,
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    profiles = _generate_snapshots(
        rng,
        "worker_id",
        [*WORKER_IDS[:-3], "Gone", "Unemployed"],
        DELIVERY_DATES,
        worker_wid=["wid1", "wid2", None],
        preferred_full_name=NAMES,
        legal_first_name=["a|", "a", ""],
        last_name=["b", "|b", None],
        gender=["Female", "Male", "male", *BLANKS],
        generation=["X", "Z", None],
        race_ethnicity=[*"ABCDEFGHIJK", ""],
        home_address_city=NAMES,
        preferred_language=["en", "", None],
        indigenous=["No", None],
        indigenous_2=["Yes", None],
        home_addres_postal_code=["Z1", "two\nlines", ""],
        date_of_birth=[
            "2000-02-29",
            "02/29/2004",
            " 1966-02-13 ",
            "1966-02-14",
            "2006-02-13",
            "2006-02-14",
            "1990-02-30",
            "13/01/1990",
            "1990-1-1",
            "1990-01-01\n",
            "2030-01-01",
            "unknown",
            *BLANKS,
        ],
    )
    snapshot_tables = {
        "department_hierarchy": _generate_departments(rng),
        "reference_feeds": _generate_reference_feeds(rng),
        "worker_profile": profiles,
    }
    return {
        **_generate_transaction_feeds(rng),
        **{
            name: with_load_seq(rng.sample(rows, len(rows)))
            for name, rows in snapshot_tables.items()
        },
        "feed_lines": _generate_feed_lines(rng),
        **_generate_flat_tables(rng),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write the edge-case tables to ``folder`` and return its path."""
    return write_tables(folder, **generate_edge_case_tables(seed))
