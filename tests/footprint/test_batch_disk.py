"""Tests for the disk usage of a batch run."""

from __future__ import annotations

from muster.plans.mart.steps import LAYERS, LoadStep, run_steps
from muster.run import Run
from muster.session import sparing_disk

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_shuffle_file_cleanup_is_enabled_while_steps_run(
    spark, configure, monkeypatch, tmp_path
):
    configure({SHUFFLE_CLEANUP_KEY: "false"})
    observed_values = []
    step = LoadStep(
        "probe",
        lambda run: observed_values.append(run.spark.conf.get(SHUFFLE_CLEANUP_KEY)),
        (),
        None,
        (),
    )
    monkeypatch.setitem(LAYERS, "probe", {"probe": step})
    run_steps(Run.start(spark, str(tmp_path)), ["probe"])
    assert [*observed_values, spark.conf.get(SHUFFLE_CLEANUP_KEY)] == ["true", "false"]


def test_overlapping_contexts_restore_session_config(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1g"})
    first = sparing_disk(spark)
    second = sparing_disk(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(16 << 20)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_tables_use_zstd_compression(spark, warehouse):
    assert (
        warehouse.replace("numbers", spark.range(1, numPartitions=1))
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )
