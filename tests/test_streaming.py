"""Tests that streaming results are unaffected by batch boundaries, input order, duplicates and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from muster.equivalent_sql import build_equivalent_sql
from muster.streaming.corrections import (
    REVISIONS_TABLE,
    EFFECTIVE_JOBS_VIEW,
    stream_correction_upsert,
)
from muster.streaming.feed_ingest import (
    INGESTED_FILES_TABLE,
    read_quarantined_lines,
    read_staged_rows,
    stream_feed_ingest,
)
from muster.streaming.profile_history import (
    PROFILE_HISTORY_TABLE,
    stream_worker_profile_history,
)
from tests.awkward import generate_edge_case_tables
from tests.building import (
    add_parquet_file,
    with_load_seq,
    job,
    landed_file_rows,
    rescind_row,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("stream", "inputs", "table"),
    [
        (stream_feed_ingest, ["feed_lines"], INGESTED_FILES_TABLE),
        (
            stream_correction_upsert,
            ["worker_job", "rescinded_transactions"],
            REVISIONS_TABLE,
        ),
        (stream_worker_profile_history, ["worker_profile"], PROFILE_HISTORY_TABLE),
    ],
)
def test_stream_matches_sql_after_restart_with_shuffled_and_duplicate_input(
    spark, awkward_dir, tmp_path, output, stop_before_publishing, stream, inputs, table
):
    for input_table in inputs:
        rows = generate_edge_case_tables()[input_table]
        random.Random(3).shuffle(rows)
        for batch in (rows[0::3], rows[1::3] + rows[:30:3], rows[2::3]):
            add_parquet_file(tmp_path / "in", input_table, batch)
    stop_before_publishing(table, after_loads=1)
    with pytest.raises(StreamingQueryException):
        stream(spark, str(tmp_path / "in"), files_per_batch=1, output=output)
    result_df = stream(spark, str(tmp_path / "in"), files_per_batch=1, output=output)
    assert_matches_sql(result_df, build_equivalent_sql(stream.__name__), awkward_dir)


def test_late_arriving_header_reparses_file(spark, tables, output, warehouse):
    header, *body = landed_file_rows(
        "f", "2026-02-13", "a.csv", "id|name", "1|Ann", "2|", "3,Bo"
    )
    data_dir = tables(feed_lines=body)
    stream_feed_ingest(spark, data_dir, output=output)
    add_parquet_file(Path(data_dir), "feed_lines", [header])
    for _ in range(2):
        assert collect_sorted_rows(
            stream_feed_ingest(spark, data_dir, output=output),
            "rows_loaded",
            "malformed_lines",
        ) == [(2, 1)]
    assert collect_sorted_rows(
        read_staged_rows(warehouse), "line_no", "source_file", "record"
    ) == [
        (2, "a.csv", {"id": "1", "name": "Ann"}),
        (3, "a.csv", {"id": "2", "name": None}),
    ]
    assert collect_sorted_rows(
        read_quarantined_lines(warehouse), "line_text", "reason"
    ) == [("3,Bo", "too_few_fields")]


def test_late_rescind_reverts_or_deletes_effective_row_and_writes_one_file(
    spark, tables, output
):
    jobs = [
        job("W", "2020-01-01", "a"),
        job("W", "2020-01-01", "b", "2020-06-01"),
        job("W", "2021-01-01", "c"),
    ]
    data_dir = tables(
        worker_job=[
            *jobs,
            *[job(f"other{n}", "2020-01-01", f"o{n}") for n in range(40)],
        ]
    )
    before_df = stream_correction_upsert(spark, data_dir, output=output)
    add_parquet_file(
        Path(data_dir), "rescinded_transactions", [rescind_row("b"), rescind_row("c")]
    )
    after_df = stream_correction_upsert(spark, data_dir, output=output)
    columns = ("transaction_wid", "effective_date_to")
    assert collect_sorted_rows(before_df.filter("employee_id = 'W'"), *columns) == [
        ("b", "2020-12-31"),
        ("c", "9999-12-31"),
    ]
    assert collect_sorted_rows(after_df.filter("employee_id = 'W'"), *columns) == [
        ("a", "9999-12-31")
    ]
    assert after_df.count() == 41
    assert len(set(after_df.inputFiles()) - set(before_df.inputFiles())) == 1


def test_small_batch_writes_incrementally_and_large_batch_triggers_compaction(
    spark, tables, output, warehouse
):
    def build_job_rows(num_employees: int, effective_date: str) -> list[dict]:
        return [
            job(f"W{i}", effective_date, f"{effective_date} {i}")
            for i in range(num_employees)
        ]

    data_dir = tables(worker_job=build_job_rows(2000, "2020-01-01"))
    row_counts = []
    for batch in (
        [],
        build_job_rows(20, "2021-01-01"),
        build_job_rows(2000, "2022-01-01"),
    ):
        add_parquet_file(Path(data_dir), "worker_job", batch)
        stream_correction_upsert(spark, data_dir, output=output)
        row_counts.append(warehouse.read(REVISIONS_TABLE).count())
    assert row_counts == [4000, 4060, 4020]
    assert spark.table(EFFECTIVE_JOBS_VIEW).count() == 4020


def test_partial_and_out_of_order_snapshots_do_not_delete_workers(
    spark, tmp_path, output
):
    batches = [
        [("2026-01-01", "W", "A"), ("2026-01-01", "X", "A")],
        [("2026-01-05", "W", "B"), ("2026-01-05", "X", "A")],
        [("2026-01-20", "W", "B")],
        [("2026-01-20", "X", "A")],
        [("2026-01-10", "W", "C"), ("2026-01-10", "X", "A")],
    ]
    for batch in batches:
        rows = [
            {"dt": dt, "worker_id": worker_id, "home_address_city": city}
            for dt, worker_id, city in batch
        ]
        add_parquet_file(tmp_path / "in", "worker_profile", with_load_seq(rows))
        history_df = stream_worker_profile_history(
            spark, str(tmp_path / "in"), output=output
        )
    assert collect_sorted_rows(
        history_df, "worker_id", "valid_from", "valid_to", "home_address_city"
    ) == [
        ("W", "2000-01-01", "2026-01-04", "A"),
        ("W", "2026-01-05", "2026-01-09", "B"),
        ("W", "2026-01-10", "2026-01-19", "C"),
        ("W", "2026-01-20", "9999-12-31", "B"),
        ("X", "2000-01-01", "9999-12-31", "A"),
    ]
