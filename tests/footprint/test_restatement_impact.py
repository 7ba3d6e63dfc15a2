"""Tests for comparing reported and restated headcounts."""

from __future__ import annotations

import re

from muster.plans.analytics.trends import headcount_restatement_impact
from tests.building import job
from tests.comparing import collect_sorted_rows
from tests.test_plan_shapes import get_query_plan


def test_compares_many_months_without_grouping_by_snapshot_and_employee(spark, tables):
    jobs = [
        job("W1", "2019-01-01", "a"),
        job("W2", "2025-11-01", "b", entered="2026-01-05"),
    ]
    impact_df = headcount_restatement_impact(spark, tables(worker_job=jobs), months=70)
    assert not re.search(
        r"keys=\[snapshot_date#\d+, employee_id", get_query_plan(impact_df)
    )
    rows = collect_sorted_rows(impact_df)
    assert [row[1:] for row in rows] == [(1, 1, 0, 0)] * 68 + [(1, 2, 1, 0)] * 2
    assert (rows[0][0], rows[-1][0]) == ("2020-03-31", "2025-12-31")
