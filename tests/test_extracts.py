"""Tests for publishing extracts."""

from __future__ import annotations

import pytest

from muster.plans.extracts.publishing import METRICS_TABLE, run_extract
from muster.run import Run
from muster.sources.documents import read_document
from tests.building import job, pay
from tests.comparing import collect_sorted_rows


@pytest.fixture
def data_dir(tables) -> str:
    return tables(
        worker_job=[
            job("boss", "2025-11-03", "a"),
            job("W", "2026-01-05", "b", manager_id="boss"),
        ],
        worker_compensation=[
            pay("boss", "2025-11-03", "a", 100.01),
            pay("W", "2026-01-05", "b", 100),
        ],
    )


def test_rejects_unknown_extract(spark, data_dir):
    with pytest.raises(ValueError, match="kpi_summary"):
        run_extract(Run.start(spark, data_dir), "salaries")


def test_kpi_summary_is_published_and_appended_to_metrics_table(
    spark, data_dir, output, warehouse
):
    for _ in range(2):
        run = Run.start(spark, data_dir, output)
        run_extract(run, "kpi_summary")
    document = read_document(warehouse, "kpi_summary")
    assert document["timestamp"] == run.started_at.isoformat()
    assert {
        "metric_name": "AvgBasePay",
        "metric_value": 100.01,
        "unit": "None",
    } in document["data"]["kpi_summary"]
    assert (
        len(
            set(
                collect_sorted_rows(
                    warehouse.read(METRICS_TABLE), "metric_name", "loaded_at"
                )
            )
        )
        == 10
    )


def test_rows_are_grouped_by_section(spark, data_dir, output, warehouse):
    run_extract(Run.start(spark, data_dir, output), "span_of_control")
    assert read_document(warehouse, "span_of_control")["data"] == {
        "manager": [{"item": "boss", "manager_title": None, "total": 1}],
        "band": [{"item": "1-3", "manager_title": None, "total": 1}],
    }


@pytest.mark.parametrize(
    ("name", "months"),
    [
        ("movement_trend", ["2025-11-01", "2026-01-01"]),
        ("turnover_promotion_rates", ["2026-01-01", "2025-11-01"]),
    ],
)
def test_monthly_extracts_are_sorted_by_month(
    spark, data_dir, output, warehouse, name, months
):
    run_extract(Run.start(spark, data_dir, output), name)
    assert [
        row["month_start"] for row in read_document(warehouse, name)["data"][name]
    ] == months
