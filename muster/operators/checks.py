"""Data quality checks and utilities for running them as suites."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.session import JOB_ERRORS, run_concurrently
from muster.sources.tables import create_literal_df

log = logging.getLogger(__name__)

COMPARISONS = {"=": operator.eq, ">": operator.gt, ">=": operator.ge, "<=": operator.le}


class DataQualityError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


class Check(NamedTuple):
    """A metric assertion, ``figure <comparison> expected``, where ``expected`` is a number or another metric's name."""

    category: str
    name: str
    figure: str = "count"
    comparison: str = "="
    expected: int | str = 0


class MetricQuery(NamedTuple):
    """A query that returns one row of metrics, and the checks to evaluate against them."""

    figures: Callable[[], DataFrame]
    checks: Sequence[Check]


class CheckResult(NamedTuple):
    """The outcome of a check. ``details`` holds the error message if its metric query failed."""

    category: str
    check_name: str
    status: str
    actual: int | None
    comparison: str
    expected: int | None
    details: str | None = None


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``count`` metric."""
    return df.groupBy().count()


def expect_all_zero(category: str, metrics_df: DataFrame) -> MetricQuery:
    """Build one check per metric column, named after it, asserting that its violation count is 0."""
    return MetricQuery(
        lambda: metrics_df,
        [Check(category, name, figure=name) for name in metrics_df.columns],
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise `DataQualityError` if a key occurs more than once."""
    if duplicate_count := find_duplicate_keys(df, key_cols).count():
        raise DataQualityError(
            f"{duplicate_count} values of ({', '.join(key_cols)}) occur more than once."
        )


def _evaluate_check(check: Check, metrics: dict[str, int]) -> CheckResult:
    actual = metrics[check.figure]
    expected = (
        metrics[check.expected] if isinstance(check.expected, str) else check.expected
    )
    status = "PASS" if COMPARISONS[check.comparison](actual, expected) else "FAIL"
    return CheckResult(
        check.category, check.name, status, actual, check.comparison, expected
    )


def _run_metric_query(measurement: MetricQuery) -> list[CheckResult]:
    try:
        (metrics,) = measurement.figures().collect()
    except JOB_ERRORS as error:
        log.exception(
            "Could not measure %s",
            ", ".join(check.name for check in measurement.checks),
        )
        return [
            CheckResult(
                check.category,
                check.name,
                "FAIL",
                None,
                check.comparison,
                None,
                str(error),
            )
            for check in measurement.checks
        ]
    return [_evaluate_check(check, metrics.asDict()) for check in measurement.checks]


def run_checks(
    spark: SparkSession, queries: Iterable[MetricQuery]
) -> list[CheckResult]:
    """Run the metric queries concurrently and evaluate their checks. A failed check or query doesn't stop the others."""
    return [
        result
        for results in run_concurrently(spark, _run_metric_query, queries)
        for result in results
    ]


def summarize_results(results: Sequence[CheckResult]) -> list[CheckResult]:
    """Return ``SUMMARY`` results with the number of failed checks per category and overall (``ALL``)."""
    failure_counts = {result.category: 0 for result in results}
    for result in results:
        failure_counts[result.category] += result.status == "FAIL"
    failure_counts["ALL"] = sum(failure_counts.values())
    return [
        _evaluate_check(Check("SUMMARY", category, figure=category), failure_counts)
        for category in failure_counts
    ]


def results_to_dataframe(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = dict.fromkeys(CheckResult._fields, "string") | {
        "actual": "bigint",
        "expected": "bigint",
    }
    return create_literal_df(spark, results, schema)
