"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from muster.cli import main
from muster.jobs import JOBS
from tests.building import job
from tests.comparing import collect_sorted_rows


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_passes_job_specific_parameters(spark, tables, tmp_path):
    data_dir = tables(
        worker_job=[
            job("W", "2024-01-01", "a"),
            job("W", "2024-06-01", "b", worker_status="On Leave"),
        ]
    )
    result_path = str(tmp_path / "result")
    options = [
        "--data-date",
        "2026-02-13",
        "--set",
        "as_of=2024-05-31",
        "--save",
        result_path,
    ]
    main(["run", "worker_status_as_of", "--input", data_dir, *options])
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "employee_id", "status"
    ) == [("W", "Active")]


@pytest.mark.parametrize(
    ("options", "message"),
    [(["--dry-run"], "doesn't take dry_run"), ([], "needs --data-date")],
)
def test_run_rejects_unsupported_or_missing_options(capsys, options, message):
    with pytest.raises(SystemExit):
        main(["run", "dim_worker_job_load", "--input", "anywhere", *options])
    assert message in capsys.readouterr().err


def test_sql_queries_warehouse_tables_by_name(spark, warehouse, capsys):
    warehouse.replace("numbers", spark.range(100))
    main(["sql", "--input", warehouse.location, "SELECT sum(id) FROM numbers"])
    assert "4950" in capsys.readouterr().out
