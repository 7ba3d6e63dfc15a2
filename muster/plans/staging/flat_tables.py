"""Daily full refresh of the four flat HR tables from their CSV exports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.numbers import total
from muster.operators.checks import DataQualityError
from muster.run import Run
from muster.session import JOB_ERRORS, run_concurrently
from muster.sources.csv_files import archive_files, read_csv
from muster.sources.files import HadoopFolder
from muster.sources.schemas import FLAT_AUDIT_COLUMNS, FLAT_TABLES, SCHEMAS, Schema
from muster.sources.tables import create_literal_df

log = logging.getLogger(__name__)

REFRESH_SUMMARY_TABLE = "flat_refresh_summary"
MAX_COMMENT_LENGTH = 500
# Reconciliation tolerance: the loaded count may differ from the source count by one row in this many.
ROWS_PER_ALLOWED_MISMATCH = 1000
# CSV of source row counts (``table_name``, ``row_count``), delivered alongside the exports.
CONTROL_FILE = "row_counts.csv"
# Without a source count, treat an export as truncated if it is smaller than the stored table by over this percentage.
MAX_ROW_COUNT_DROP_PERCENT = 5


class RefreshError(RuntimeError):
    """Raised when at least one table fails to refresh. The remaining tables are still refreshed."""


class RefreshResult(NamedTuple):
    """One row of the load summary."""

    table_name: str
    source_rows: int | None
    loaded_rows: int = 0
    employee_count: int = 0
    comment_chars: int = 0
    status: str = "FAILED"


def row_counts_reconcile(loaded_rows: int, expected_rows: int) -> bool:
    """Return whether the loaded row count matches the source count within tolerance."""
    return abs(loaded_rows - expected_rows) * ROWS_PER_ALLOWED_MISMATCH <= expected_rows


def get_export_schema(table: str) -> Schema:
    """Return the expected schema of a table's export, which excludes the audit columns."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name not in FLAT_AUDIT_COLUMNS
    }


def _read_export(run: Run, table: str, folder: str) -> DataFrame:
    """Read an export, convert blank strings to null, truncate comments and add the audit columns."""

    def build_cleaning_expr(name: str, data_type: str) -> str:
        value = f"left({name}, {MAX_COMMENT_LENGTH})" if name == "comments" else name
        return (
            f"if(trim({name}) = '', NULL, {value}) AS {name}"
            if data_type == "string"
            else name
        )

    schema = get_export_schema(table)
    df = read_csv(run.spark, folder, schema).withColumn("loaded_at", run.load_time)
    return df.selectExpr(
        *map(build_cleaning_expr, schema, schema.values()),
        "loaded_at",
        "_metadata.file_path AS source_file",
    )


def _refresh_table(
    run: Run, table: str, folder: str, source_rows: int | None
) -> RefreshResult:
    result = RefreshResult(table, source_rows)

    def reconcile_and_archive(loaded_df: DataFrame) -> None:
        nonlocal result
        comment_chars = (
            total(F.length("comments")) if "comments" in loaded_df.columns else F.lit(0)
        )
        (metrics,) = loaded_df.agg(
            F.count("*"), F.count_distinct("employee_id"), comment_chars
        ).collect()
        result = RefreshResult(table, source_rows, *metrics)
        if source_rows is None:
            stored_rows = (
                run.warehouse.read(table).count() if run.warehouse.has(table) else 0
            )
            if result.loaded_rows * 100 < stored_rows * (
                100 - MAX_ROW_COUNT_DROP_PERCENT
            ):
                raise DataQualityError(
                    f"{table}: {result.loaded_rows} rows would replace {stored_rows}."
                )
        elif not row_counts_reconcile(result.loaded_rows, source_rows):
            raise DataQualityError(
                f"{table}: {result.loaded_rows} rows arrived, {source_rows} were exported."
            )
        archive_files(
            run.spark,
            folder,
            f"{run.warehouse.location}/archive/{table}/{run.data_date}/{uuid.uuid4().hex}",
        )

    try:
        run.warehouse.replace(
            table, _read_export(run, table, folder), check=reconcile_and_archive
        )
    except (*JOB_ERRORS, DataQualityError):
        log.exception("Table %s could not be refreshed.", table)
        return result
    return result._replace(status="UNVERIFIED" if source_rows is None else "SUCCESS")


def refresh_flat_tables(
    run: Run, source_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Overwrite each flat table from the input folder of the same name and return the load summary.

    ``source_rows`` holds the source row counts to reconcile against. A table whose files don't match its
    schema or row count keeps its existing data. All four tables are attempted and the summary is written
    before `RefreshError` is raised for any failures. Loaded files are copied to ``archive``.

    A table without a source count is reported as ``UNVERIFIED`` rather than ``SUCCESS``, and fails if its
    row count drops by more than `MAX_ROW_COUNT_DROP_PERCENT`.
    """

    def refresh(table: str) -> RefreshResult:
        return _refresh_table(
            run, table, f"{run.data_dir}/{table}", (source_rows or {}).get(table)
        )

    results = run_concurrently(run.spark, refresh, FLAT_TABLES)
    schema = dict.fromkeys(RefreshResult._fields, "bigint") | {
        "table_name": "string",
        "status": "string",
    }
    summary_df = run.store(
        REFRESH_SUMMARY_TABLE, create_literal_df(run.spark, results, schema)
    )
    if failed_tables := [
        result.table_name for result in results if result.status == "FAILED"
    ]:
        raise RefreshError(f"Not refreshed: {', '.join(failed_tables)}.")
    return Run.unstamped(summary_df)


def flat_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    source_rows: Mapping[str, int] | None = None,
    **settings,
) -> DataFrame:
    """Refresh the four flat HR tables from the export folders under ``data_dir``.

    Row counts are reconciled against ``source_rows`` if given, otherwise against `CONTROL_FILE`.
    """
    if source_rows is None and HadoopFolder(spark, data_dir).exists(CONTROL_FILE):
        counts_df = read_csv(
            spark,
            f"{data_dir}/{CONTROL_FILE}",
            {"table_name": "string", "row_count": "bigint"},
        )
        source_rows = dict(
            counts_df.filter(F.col("table_name").isin(*FLAT_TABLES))
            .groupBy("table_name")
            .sum()
            .collect()
        )
    return refresh_flat_tables(Run.start(spark, data_dir, **settings), source_rows)
