"""Tests for merging snapshots into the stored worker history."""

from __future__ import annotations

from pyspark.sql import functions as F

from muster.plans.mart.worker_dimensions import DIM_WORKER_JOB
from muster.run import Run


def test_merge_colocates_each_employees_rows_in_one_file(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    date_exprs = [
        f"date_from_unix_date(id) AS {name}"
        for name in ("effective_date", "job_effective_date")
    ]
    history_df = spark.range(60).selectExpr(
        "string(id % 3) AS employee_id", *date_exprs
    )
    run = Run.start(spark, str(tmp_path))
    DIM_WORKER_JOB.merge_snapshot(run, history_df)
    merged_rows = (
        DIM_WORKER_JOB.merge_snapshot(run, history_df)
        .select("employee_id", F.input_file_name())
        .collect()
    )
    assert (len(merged_rows), len(set(merged_rows))) == (60, 3)
