"""Tests that each job with an equivalent SQL query matches it on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from muster.equivalent_sql import build_equivalent_sql, has_equivalent_sql
from muster.jobs import JOBS
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS_WITH_SQL = [name for name in JOBS if has_equivalent_sql(name)]


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a future per selected job for one dataset. Query planning dominates small jobs, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def assert_job_matches_sql(job_name: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), build_equivalent_sql(job_name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case["name"]: pool.submit(assert_job_matches_sql, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("found", "expected"),
    [
        ([(1, "a")], [(1, "b")]),
        ([(1,)], [(1,), (1,)]),
        ([(None,)], [("",)]),
        ([(1.0,)], [(1.00001,)]),
    ],
)
def test_assert_same_rows_detects_mismatches(found, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(found, expected)
