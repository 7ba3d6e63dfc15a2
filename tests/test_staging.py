"""Tests for staging landed files and exports. All malformed lines and files are synthetic."""

from __future__ import annotations

from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from muster.operators.checks import DataQualityError
from muster.plans.mart.reference_dimensions import dim_department_load
from muster.plans.staging.feed_folders import import_feed_folders
from muster.plans.staging.flat_tables import (
    CONTROL_FILE,
    REFRESH_SUMMARY_TABLE,
    RefreshError,
    get_export_schema,
    flat_tables_refresh,
    refresh_flat_tables,
)
from muster.plans.staging.inference import feed_schema_inference
from muster.plans.staging.landed_feeds import (
    get_feed_columns,
    staging_folder_load,
    staging_load_report,
    staging_typed_load,
)
from muster.plans.staging.mart_feeds import mart_feeds_import
from muster.run import Run
from muster.sources.csv_files import write_csv
from muster.sources.delimited import LandedFiles, read_landed_lines, split_fields
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    FLAT_TABLES,
    JOB_MOVEMENTS_TABLE,
    MART_FEEDS,
    PAY_CHANGES_TABLE,
)
from muster.sources.tables import create_literal_df, read_table
from tests.building import day, landed_file_rows
from tests.comparing import assert_same_rows, collect_sorted_rows


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def test_split_fields_handles_quotes_and_escapes(spark):
    long_text = 'x,\\"' * 20_000
    cases = {
        "a,,": ["a", "", ""],
        '"a,b",c': ["a,b", "c"],
        r'"say \"hi\"","back\\"': ['say "hi"', "back\\"],
        'in"side, "not,quoted"': ['in"side', ' "not', 'quoted"'],
        '"after"wards,""': ["afterwards", ""],
        'a,"open': None,
        r'"open\"': None,
        f'"{long_text}",z': ['x,"' * 20_000, "z"],
    }
    lines_df = create_literal_df(spark, [[line] for line in cases], {"line": "string"})
    assert (
        dict(lines_df.select("line", split_fields(F.col("line"), F.lit(","))).collect())
        == cases
    )


def reference_split_line(line: str, delimiter: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "escaped":
            fields[-1], state = fields[-1] + char, "quoted"
        elif state == "quoted":
            state = {"\\": "escaped", '"': "plain"}.get(char, "quoted")
            fields[-1] += char if state == "quoted" else ""
        elif char == delimiter:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state in ("quoted", "escaped") else fields


@pytest.mark.parametrize("delimiter", ",|")
def test_split_fields_matches_reference_parser_on_all_short_lines(spark, delimiter):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('$",|\\', repeat=length)
    ]
    lines_df = create_literal_df(spark, [[line] for line in lines], {"line": "string"})
    actual = dict(
        lines_df.select("line", split_fields(F.col("line"), F.lit(delimiter))).collect()
    )
    assert [
        line for line in lines if actual[line] != reference_split_line(line, delimiter)
    ] == []


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    landing_dir = tmp_path / "land ing"
    write_file(
        landing_dir / "dt=2026-02-12" / "deep" / "a+b c.csv",
        "".join(f"line {n}\r\n" for n in range(1, 201)),
    )
    write_file(landing_dir / "loose.csv", b"caf\xff\n\nlast")
    lines_df = read_landed_lines(spark, "f", str(landing_dir), day("2026-02-13"))
    assert collect_sorted_rows(lines_df, "dt", "file_name", "line_no", "line_text") == [
        *[
            ("2026-02-12", "dt=2026-02-12/deep/a+b c.csv", n, f"line {n}")
            for n in range(1, 201)
        ],
        *[
            ("2026-02-13", "loose.csv", n, text)
            for n, text in enumerate(["caf�", "", "last"], 1)
        ],
    ]


def test_folder_load_matches_columns_by_name(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", "ID|Sub-Type|Batch ID\n1| x |b\n")
    write_file(tmp_path / "in" / "sub" / "b.csv", 'sub type,id\n"y,z",2\nbroken\n')
    write_file(tmp_path / "in" / "c.csv", 'id,"unclosed\n3,x\n')
    staged_df = staging_folder_load(spark, str(tmp_path / "in"), "f", batch_id="b1")
    assert collect_sorted_rows(
        staged_df, "id", "sub_type", "feed-batch_id", "source_file", "batch_id"
    ) == [
        ("1", " x ", "b", "a.csv", "b1"),
        ("2", "y,z", None, "sub/b.csv", "b1"),
    ]


def test_zero_error_threshold_rejects_file_with_one_malformed_line(
    spark, tables, output, warehouse
):
    lines = [
        *landed_file_rows(
            "positions", "2026-02-13", "bad.csv", "Position_ID", "P1", "P2,extra"
        ),
        *landed_file_rows("positions", "2026-02-13", "good.csv", "Position_ID", "P3"),
    ]
    staged_df = staging_typed_load(
        spark, tables(feed_lines=lines), allowance=0, output=output
    )
    assert collect_sorted_rows(staged_df, "position_id") == [("P3",)]
    errors_df = warehouse.read("stg_typed_positions_errors")
    assert collect_sorted_rows(errors_df, "line_text", "reason") == [
        ("P2,extra", "too_many_fields")
    ]


@pytest.fixture
def both_feeds(tables) -> str:
    files = [
        landed_file_rows(feed, "2026-02-13", "a.csv", "id", "1")
        for feed in ("worker_profile", "positions")
    ]
    return tables(feed_lines=[line for file in files for line in file])


def test_dry_run_returns_report_without_writing(spark, both_feeds, output):
    report_df = staging_load_report(spark, both_feeds, dry_run=True, output=output)
    assert collect_sorted_rows(report_df, "feed", "rows_loaded") == [
        ("positions", 1),
        ("worker_profile", 1),
    ]
    assert not Path(output).exists()


def test_load_continues_after_feed_write_failure(
    spark, both_feeds, warehouse, stop_before_publishing
):
    stop_before_publishing("stg_text_worker_profile")
    report_df = staging_load_report(spark, both_feeds, output=warehouse.location)
    assert collect_sorted_rows(report_df, "feed", "status", "day_status") == [
        ("positions", "SUCCESS", "PARTIAL_FAILURE"),
        ("worker_profile", "FAILED", "PARTIAL_FAILURE"),
    ]
    assert warehouse.read("stg_text_positions").count() == 1


def test_feed_is_written_with_inferred_schema(spark, tables, output, warehouse):
    lines = landed_file_rows(
        "f",
        "2026-02-13",
        "a.csv",
        "n,share,day,flag,text",
        " 7 ,1.25,2024-02-29,TRUE,1",
        "-1,3,,false,x",
    )
    feed_schema_inference(spark, tables(feed_lines=lines), output=output)
    typed_df = warehouse.read("stg_inferred_f").select(
        "n", "share", "day", "flag", "text"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(20,2)",
        "date",
        "boolean",
        "string",
    ]
    assert collect_sorted_rows(typed_df) == [
        (-1, 3, None, False, "x"),
        (7, 1.25, "2024-02-29", True, "1"),
    ]


@pytest.fixture
def landing(tmp_path) -> Path:
    for feed in (*MART_FEEDS, "positions"):
        write_file(tmp_path / "landing" / feed / "empty.csv", "header\n")
    return tmp_path / "landing"


def test_import_populates_mart_source_tables(spark, landing, output):
    write_file(
        landing / "worker_job" / "a.csv",
        "Employee ID|Transaction WID|Position ID|Transaction Effective Date|Transaction Entry Date|Active\n"
        "W1|t1|P1|01/31/2024|2024-02-01 08:30:00|1\n"
        "W1|t2|P1|someday|2024-02-01 08:30:00|0\n",
    )
    write_file(
        landing / "department_hierarchy" / "dt=2026-02-12" / "a.csv",
        "Department_ID,Department_Name\nD1,Old\nD1,New\n",
    )
    write_file(
        landing / "reference_feeds" / "company" / "dt=2026-02-12" / "a.csv",
        "Company_ID,Firm\nCO1,Acme\n",
    )
    write_file(
        landing / "reference_feeds" / "location" / "a.csv",
        "City|Location_Name|Location_ID\nPort|Dock|L1\n",
    )
    counts = collect_sorted_rows(
        mart_feeds_import(
            spark, str(landing), aliases={"firm": "ref_name"}, output=output
        )
    )
    assert ("worker_job", 1, 1) in counts and ("department_hierarchy", 2, 0) in counts
    jobs_df = read_table(spark, output, "worker_job")
    assert collect_sorted_rows(
        jobs_df, "transaction_effective_date", "transaction_entry_date", "active"
    ) == [("2024-01-31", "2024-02-01 08:30:00", True)]
    assert collect_sorted_rows(
        dim_department_load(spark, output), "department_name"
    ) == [("New",)]
    assert collect_sorted_rows(
        read_table(spark, output, "reference_feeds"),
        "feed",
        "dt",
        "ref_id",
        "ref_name",
        "city",
    ) == [
        ("company", "2026-02-12", "CO1", "Acme", None),
        ("location", "2026-02-13", "L1", "Dock", "Port"),
    ]


def test_feed_import_fails_when_file_exceeds_error_threshold(
    spark, landing, output, warehouse
):
    write_file(landing / "worker_profile" / "a.csv", "Worker_ID\nW1\nW2,extra\n")
    with pytest.raises(DataQualityError, match="worker_profile"):
        mart_feeds_import(spark, str(landing), allowance=0, output=output)
    assert not warehouse.has("worker_profile")


@pytest.fixture
def exports(spark, awkward_dir, tmp_path) -> Path:
    for table in FLAT_TABLES:
        write_csv(
            read_table(spark, awkward_dir, table).select(*get_export_schema(table)),
            str(tmp_path / "in" / table),
        )
    return tmp_path / "in"


def test_refresh_loads_and_archives_exports(
    spark, awkward_dir, exports, output, warehouse
):
    refresh_flat_tables(Run.start(spark, str(exports), output))

    def normalize_value(value):
        return (
            (value[:500] if value.strip(" ") else None)
            if isinstance(value, str)
            else value
        )

    for table in FLAT_TABLES:
        columns = list(get_export_schema(table))
        exported_rows = read_table(spark, awkward_dir, table).select(*columns).collect()
        assert_same_rows(
            warehouse.read(table).select(*columns).collect(),
            [map(normalize_value, row) for row in exported_rows],
        )
        (source_path,) = (exports / table).glob("*.csv")
        (archive_path,) = Path(output, "archive", table).rglob("*.txt")
        assert archive_path.read_bytes() == source_path.read_bytes()
        assert warehouse.read(table).first().source_file.endswith(source_path.name)


def test_invalid_export_preserves_existing_table_and_raises_at_end_of_run(
    spark, exports, output, warehouse
):
    refresh_flat_tables(Run.start(spark, str(exports), output))
    initial_load_times = {
        table: collect_sorted_rows(warehouse.read(table), "loaded_at")
        for table in FLAT_TABLES
    }
    write_file(
        exports / EMPLOYEES_TABLE / "swapped.csv",
        ",".join(reversed(get_export_schema(EMPLOYEES_TABLE))) + "\n",
    )
    write_file(
        exports / PAY_CHANGES_TABLE / "cut.csv",
        ",".join(get_export_schema(PAY_CHANGES_TABLE)) + "\nT1,EMP100001\n",
    )
    with pytest.raises(RefreshError):
        refresh_flat_tables(
            Run.start(spark, str(exports), output), {JOB_MOVEMENTS_TABLE: 1000}
        )
    failed_tables = {
        row.table_name
        for row in warehouse.read(REFRESH_SUMMARY_TABLE).collect()
        if row.status == "FAILED"
    }
    assert failed_tables == {EMPLOYEES_TABLE, JOB_MOVEMENTS_TABLE, PAY_CHANGES_TABLE}
    assert {
        table
        for table in FLAT_TABLES
        if collect_sorted_rows(warehouse.read(table), "loaded_at")
        == initial_load_times[table]
    } == failed_tables


def test_truncated_export_fails_with_or_without_control_counts(
    spark, exports, output, warehouse
):
    assert set(
        collect_sorted_rows(
            flat_tables_refresh(spark, str(exports), output=output), "status"
        )
    ) == {("UNVERIFIED",)}
    row_counts = {table: warehouse.read(table).count() for table in FLAT_TABLES}
    control_lines = [
        f"{table},{row_count}\n"
        for table, row_count in row_counts.items()
        if table != EMPLOYEES_TABLE
    ]
    write_file(
        exports / CONTROL_FILE, "".join(["table_name,row_count\n", *control_lines])
    )
    for table in (EMPLOYEES_TABLE, PAY_CHANGES_TABLE):
        for path in (exports / table).iterdir():
            path.unlink()
        write_file(
            exports / table / "header.csv", ",".join(get_export_schema(table)) + "\n"
        )
    with pytest.raises(RefreshError, match=f"{EMPLOYEES_TABLE}, {PAY_CHANGES_TABLE}"):
        flat_tables_refresh(spark, str(exports), output=output)
    assert (JOB_MOVEMENTS_TABLE, "SUCCESS") in collect_sorted_rows(
        warehouse.read(REFRESH_SUMMARY_TABLE), "table_name", "status"
    )
    assert {table: warehouse.read(table).count() for table in FLAT_TABLES} == row_counts


def test_inferred_decimals_preserve_precision(spark, tables, output, warehouse):
    within_precision = "0." + "1" * 21
    exceeds_precision = "1." + "1" * 38
    feed_schema_inference(
        spark,
        tables(
            feed_lines=landed_file_rows(
                "f", "2026-02-13", "a", "a|b", f"{within_precision}|{exceeds_precision}"
            )
        ),
        output=output,
    )
    assert collect_sorted_rows(warehouse.read("stg_inferred_f"), "a", "b") == [
        (Decimal(within_precision), exceeds_precision)
    ]
    assert warehouse.notes("stg_inferred_f") == {"kept_as_text": ["b"]}


def test_get_feed_columns_has_no_column_limit(spark, tables):
    headers = [
        "|".join(f"c{file_idx}_{col_idx}" for col_idx in range(100))
        for file_idx in range(101)
    ]
    lines = [
        line
        for file_idx, header in enumerate(headers)
        for line in landed_file_rows("f", "2026-02-13", str(file_idx), header)
    ]
    assert (
        len(
            get_feed_columns(
                LandedFiles.of(
                    read_table(spark, tables(feed_lines=lines), "feed_lines")
                )
            )
        )
        == 10_100
    )


@pytest.mark.parametrize(
    "second_line",
    ["b|INT096", "b|INT096|not a moment", ""],
    ids=["malformed", "misfit", "short"],
)
def test_invalid_or_missing_folder_fails_feed_and_preserves_existing_table(
    spark, tmp_path, output, warehouse, second_line
):
    feed = "rescinded_transactions"
    valid_content = (
        'transaction_wid|idp_table|rescinded_moment\n" a\\"|"||2026-01-01 10:00:00\n'
    )

    def run_import(content: str, **expected_counts: int) -> set[tuple]:
        write_file(tmp_path / "in" / feed / "sub" / "notices.txt", content)
        report_df = import_feed_folders(
            spark, str(tmp_path / "in"), expected_counts, output=output
        )
        return set(collect_sorted_rows(report_df, "table_name", "status"))

    assert run_import(valid_content, worker_job=5, rescinded_transactions=1) == {
        ("worker_job", "FAILED"),
        (feed, "SUCCESS"),
    }
    assert run_import(valid_content + second_line, rescinded_transactions=2) == {
        (feed, "FAILED")
    }
    assert collect_sorted_rows(
        warehouse.read(feed), "transaction_wid", "idp_table", "source_file"
    ) == [(' a"|', None, "sub/notices.txt")]
