"""Run extracts by name and publish the results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.plans.extracts import flows, workforce
from muster.run import Run
from muster.sources.documents import publish_document

METRICS_TABLE = "monitoring_metrics"


class ExtractSpec(NamedTuple):
    """An extract's compute function and the layout of its published document.

    Each entry in ``sections`` becomes a named list. Without sections, all rows form one list named after
    the extract. Each list is sorted by the ``descending`` columns, then by the ``ascending`` columns.
    """

    compute: Callable[[Run], DataFrame]
    sections: Sequence[str] = ()
    descending: Sequence[str] = ()
    ascending: Sequence[str] = ()


EXTRACTS = {
    "kpi_summary": ExtractSpec(workforce.kpi_summary, ascending=["metric_name"]),
    "headcount": ExtractSpec(
        workforce.headcount,
        ["company", "department", "location", "trend"],
        ascending=["item_id"],
    ),
    "compensation": ExtractSpec(
        workforce.compensation,
        ["grade", "job_family", "job_profile", "summary"],
        ["avg_pay"],
        ["item_id"],
    ),
    "org_health": ExtractSpec(
        workforce.org_health,
        ["department", "location", "worker_type", "worker_status"],
        ["worker_count"],
        ["item", "sub_item"],
    ),
    "span_of_control": ExtractSpec(
        workforce.span_of_control, ["manager", "band"], ["total"], ["item"]
    ),
    "movements": ExtractSpec(
        flows.movement_totals,
        ["by_type", "termination_reason", "regrettable"],
        ["total"],
        ["item"],
    ),
    "movement_trend": ExtractSpec(flows.movement_trend, ascending=["month_start"]),
    "turnover_promotion_rates": ExtractSpec(
        flows.turnover_promotion_rates, descending=["month_start"]
    ),
}


def run_extract(run: Run, name: str) -> DataFrame:
    """Compute an extract, write it to ``extract_<name>``, publish its document and return its rows.

    The KPI summary is also appended to the monitoring metrics table with the run timestamp.
    """
    if name not in EXTRACTS:
        raise ValueError(
            f"Unknown extract {name!r}; choose from {', '.join(EXTRACTS)}."
        )
    spec = EXTRACTS[name]
    extract_df = run.warehouse.replace(f"extract_{name}", spec.compute(run))
    section_dfs = {
        section: extract_df.filter(F.col("section") == section).drop("section")
        for section in spec.sections
    }
    sort_columns = [*map(F.desc, spec.descending), *spec.ascending]
    sorted_dfs = {
        section: df.orderBy(*sort_columns)
        for section, df in (section_dfs or {name: extract_df}).items()
    }
    publish_document(run.warehouse, name, sorted_dfs, run.started_at)
    if name == "kpi_summary":
        run.log(METRICS_TABLE, extract_df)
    return extract_df


def extract_kpi_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the five workforce KPIs as a document and as monitoring metrics."""
    return run_extract(Run.start(spark, data_dir, **settings), "kpi_summary")


def extract_headcount(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish headcount by company, largest departments and location, and the 24-month trend."""
    return run_extract(Run.start(spark, data_dir, **settings), "headcount")


def extract_compensation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish base pay by grade (with salary ranges), by job family and for the highest-paid job profiles."""
    return run_extract(Run.start(spark, data_dir, **settings), "compensation")


def extract_org_health(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish worker counts by department, location, worker type and worker status."""
    return run_extract(Run.start(spark, data_dir, **settings), "org_health")


def extract_span_of_control(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Publish the managers with the most direct reports, and manager counts by span-of-control band."""
    return run_extract(Run.start(spark, data_dir, **settings), "span_of_control")


def extract_movements(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish movement totals by type, the top termination reasons and regrettable terminations."""
    return run_extract(Run.start(spark, data_dir, **settings), "movements")


def extract_movement_trend(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish monthly hires, terminations, promotions, changes and net change."""
    return run_extract(Run.start(spark, data_dir, **settings), "movement_trend")


def extract_turnover_promotion_rates(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Publish monthly turnover and promotion rates relative to month-end headcount."""
    return run_extract(
        Run.start(spark, data_dir, **settings), "turnover_promotion_rates"
    )
