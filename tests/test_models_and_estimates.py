"""Tests for reports with no SQL equivalent: estimates are checked against exact values, models against known results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from muster.plans.analytics.pay_history import approx_median_pay
from muster.plans.analytics.risk import PRIOR_SAMPLE_SIZE, workforce_risk_hot_spots
from muster.plans.analytics.salaries import pay_equity_adjusted_gap
from muster.plans.analytics.trends import approx_monthly_movers
from tests.building import organization_row, flat_row, pay
from tests.comparing import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir", "crowded"])
def data_dir(request, tables) -> str:
    if request.param != "crowded":
        return request.getfixturevalue(request.param)
    # Use groups large enough for the sketches to switch from exact to estimation mode.
    return tables(
        worker_organization=[
            organization_row(
                f"W{n % 50_000}",
                f"2024-0{1 + n % 3}-15",
                f"t{n}",
                "Company",
                f"CO{n % 7 % 2}",
            )
            for n in range(90_000)
        ],
        worker_compensation=[
            pay(f"W{n}", "2024-01-01", f"t{n}", 1 + n * n % 100_003)
            for n in range(60_000)
        ],
    )


def test_approx_monthly_movers_is_within_five_percent_of_exact_count(spark, data_dir):
    exact_rows = create_duckdb_connection(data_dir).execute("""
        SELECT date_trunc('month', transaction_effective_date)::DATE AS m, organization_id AS c,
               count(*), count(DISTINCT employee_id)
        FROM worker_organization WHERE organization_type = 'Company' AND trim(employee_id, ' ') <> ''
        GROUP BY GROUPING SETS ((m, c), (m), (c))
    """).fetchall()
    estimates = {
        tuple(row[:3]): row.approx_employees
        for row in approx_monthly_movers(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact_rows
    )


def test_approx_median_pay_is_within_one_percent_rank_error(spark, data_dir):
    exact_rows = create_duckdb_connection(data_dir).execute("""
        SELECT year(transaction_effective_date), compensation_grade_proposed, base_pay_proposed_currency,
               list(base_pay_proposed_amount)
        FROM (SELECT DISTINCT * FROM worker_compensation)
        WHERE base_pay_proposed_amount > 0
          AND transaction_wid NOT IN (SELECT transaction_wid FROM rescinded_transactions WHERE idp_table = 'INT098')
        GROUP BY ALL
    """).fetchall()
    estimates = {
        tuple(row[:3]): row for row in approx_median_pay(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    for *group_key, amounts in exact_rows:
        estimate = estimates[tuple(group_key)]
        assert (estimate.row_count, estimate.min_pay, estimate.max_pay) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        assert sum(amount < estimate.median_pay for amount in amounts) <= 0.51 * len(
            amounts
        )
        assert sum(amount > estimate.median_pay for amount in amounts) <= 0.51 * len(
            amounts
        )


def assert_fit_matches_numpy(spark, data_dir: str) -> list[tuple]:
    samples = defaultdict(list)
    for unit, currency, *observation in create_duckdb_connection(data_dir).execute("""
        SELECT business_unit, currency, 1, job_level, years_of_service, gender = 'F', ln(base_salary)
        FROM core_hr_employees WHERE worker_status = 'Active' AND gender IN ('F', 'M') AND base_salary > 0
    """).fetchall():
        if None not in (unit, currency, *observation):
            samples[unit, currency].append(observation)
    expected = []
    for group_key, sample in samples.items():
        design_matrix = np.array(sample, float)[:, :4]
        response = np.array(sample, float)[:, 4]
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, response)
        metrics = (
            [*coefficients.tolist(), 100 * (1 - math.exp(coefficients[3]))]
            if rank == 4
            else [None] * 5
        )
        expected.append((*group_key, len(sample), *metrics))
    assert_same_rows(pay_equity_adjusted_gap(spark, data_dir).collect(), expected)
    return expected


def test_pay_equity_model_matches_least_squares_fit(spark, data_dir):
    assert_fit_matches_numpy(spark, data_dir)


def test_pay_equity_model_skips_collinear_features_but_fits_nearly_collinear_ones(
    spark, tables
):
    def build_employee_rows(
        unit: str, tenure, gender=lambda n: "FM"[n % 2], count: int = 300
    ) -> list[dict]:
        common_fields = {
            "worker_status": "Active",
            "currency": "CAD",
            "business_unit": unit,
        }
        return [
            flat_row(
                "E",
                job_level=n % 7,
                years_of_service=tenure(n),
                gender=gender(n),
                base_salary=900 + n % 13,
                **common_fields,
            )
            for n in range(count)
        ]

    rows = [
        *build_employee_rows("dependent", lambda n: 3 * (n % 7) - n % 2),
        *build_employee_rows("nearly dependent", lambda n: 3 * (n % 7) + (n == 0)),
        *build_employee_rows("women only", lambda n: n % 5, gender=lambda n: "F"),
        *build_employee_rows("three people", lambda n: n * n, count=3),
    ]
    fits = assert_fit_matches_numpy(spark, tables(core_hr_employees=rows))
    assert [fit[0] for fit in fits if fit[3] is not None] == ["nearly dependent"]


def business_unit_rows(
    name: str, size: int, leavers: int = 0, poorly_rated: int = 0
) -> list[dict]:
    rows = [
        flat_row(
            f"{name}{n}",
            business_unit=name,
            worker_status="Active",
            hire_date="2024-01-01",
        )
        for n in range(size)
    ]
    for row in rows[:leavers]:
        row.update(worker_status="Terminated", termination_date="2025-12-01")
    for row in rows[size - poorly_rated :]:
        row.update(last_performance_rating="Unsatisfactory")
    return rows


def test_high_risk_units_rank_first_and_undersized_units_rank_last(spark, tables):
    employees = [
        *business_unit_rows("calm", 400, leavers=20, poorly_rated=20),
        *business_unit_rows("leaving", 200, leavers=80, poorly_rated=6),
        *business_unit_rows("unhappy", 200, leavers=10, poorly_rated=150),
        *business_unit_rows("underpaid", 200, leavers=10, poorly_rated=10),
        *business_unit_rows("tiny", 2, leavers=2),
    ]
    raise_fields = {
        "effective_date": "2025-06-01",
        "transaction_status": "Completed",
        "prior_base_salary": 1,
        "new_base_salary": 2,
    }
    raises = [
        flat_row(row["employee_id"], **raise_fields)
        for row in employees
        if row["business_unit"] != "underpaid"
    ]
    data_dir = tables(
        core_hr_employees=employees + employees[:50],
        compensation_change_transactions=raises,
    )
    risk_by_unit = {
        row.business_unit: row
        for row in workforce_risk_hot_spots(spark, data_dir).collect()
    }
    expected_signals = {
        "leaving": "attrition",
        "unhappy": "engagement",
        "underpaid": "pay",
    }
    assert {
        name: risk_by_unit[name].main_signal for name in expected_signals
    } == expected_signals
    assert [
        (risk_by_unit[name].risk_rank, risk_by_unit[name].risk_level)
        for name in ("calm", "tiny")
    ] == [
        (4, "low"),
        (5, "too_small"),
    ]
    assert (risk_by_unit["calm"].headcount, risk_by_unit["calm"].main_signal) == (
        380,
        None,
    )

    attrition_risk_df = workforce_risk_hot_spots(
        spark, data_dir, weights={"attrition": 1}
    )
    baseline_rate = 122 / 1002
    smoothed_rate = (80 + PRIOR_SAMPLE_SIZE * baseline_rate) / (200 + PRIOR_SAMPLE_SIZE)
    top_row = collect_sorted_rows(
        attrition_risk_df, "risk_rank", "business_unit", "risk_score"
    )[0]
    assert top_row == (
        1,
        "leaving",
        round(200 * smoothed_rate / (smoothed_rate + baseline_rate), 2),
    )


def test_unit_without_hires_ranks_first_when_attrition_is_equal(spark, tables):
    hiring_rows = business_unit_rows("hiring", 100, leavers=10)
    for row in hiring_rows[-20:]:
        row.update(hire_date="2025-12-01")
    risk_df = workforce_risk_hot_spots(
        spark,
        tables(
            core_hr_employees=hiring_rows
            + business_unit_rows("frozen", 100, leavers=10)
        ),
    )
    assert collect_sorted_rows(
        risk_df, "risk_rank", "business_unit", "main_signal"
    ) == [(1, "frozen", "hiring"), (2, "hiring", None)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_risk_ranks_are_ordered_by_descending_score(spark, request, folder):
    risk_rows = (
        workforce_risk_hot_spots(spark, request.getfixturevalue(folder))
        .orderBy("risk_rank")
        .collect()
    )
    assert [row.risk_rank for row in risk_rows] == list(range(1, len(risk_rows) + 1))
    assert risk_rows == sorted(
        risk_rows, key=lambda row: (row.risk_level == "too_small", -row.risk_score)
    )
    assert all(0 <= row.risk_score <= 200 for row in risk_rows)
