"""Monthly retention job for the flat HR tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.dates import subtract_years
from muster.functions.hashing import surrogate_key_hash
from muster.operators.joins import anti_join
from muster.operators.reshape import union_with_source
from muster.run import Run
from muster.session import run_concurrently
from muster.sources.schemas import EMPLOYEES_TABLE, FLAT_TABLES

RETENTION_LOG_TABLE = "retention_log"

# Terminated employees are archived after two years and purged after seven; transactions are archived after seven.
TERMINATED_ARCHIVE_AFTER_YEARS = 2
RETENTION_YEARS = 7


def get_archive_table_name(table: str) -> str:
    """Return the name of the archive table for ``table``."""
    return f"{table}_archive"


def with_disposition(table: str, df: DataFrame, data_date: date) -> DataFrame:
    """Add ``disposition`` (keep, archive or dispose) and ``record_year``, the year of the date it is based on."""
    record_date = F.col(
        "termination_date" if table == EMPLOYEES_TABLE else "effective_date"
    )
    is_expired = record_date < subtract_years(data_date, RETENTION_YEARS)
    if table == EMPLOYEES_TABLE:
        is_terminated = F.col("worker_status") == "Terminated"
        is_archivable = record_date < subtract_years(
            data_date, TERMINATED_ARCHIVE_AFTER_YEARS
        )
        disposition = F.when(is_terminated & is_expired, "dispose").when(
            is_terminated & is_archivable, "archive"
        )
    else:
        disposition = F.when(is_expired, "archive")
    return df.withColumns(
        {
            "disposition": disposition.otherwise("keep"),
            "record_year": F.year(record_date),
        }
    )


def _read_with_archived_records(run: Run, table: str) -> DataFrame:
    """Return the input rows plus any previously archived rows that are missing from the input.

    This lets the input be either the full table or last month's live table without losing or duplicating records.
    """
    input_df = run.input(table)
    if not run.warehouse.has(get_archive_table_name(table)):
        return input_df
    row_hash = surrogate_key_hash(input_df.columns).alias("content")
    archived_df = run.warehouse.read(get_archive_table_name(table)).select(
        *input_df.columns, row_hash
    )
    return input_df.unionByName(
        anti_join(archived_df, input_df.select(row_hash), "content").drop("content")
    )


def _write_archive_and_live(run: Run, table: str, classified_df: DataFrame) -> None:
    """Overwrite the archive before the live table, so a failure in between leaves records in both and loses none."""
    for target_table, disposition in (
        (get_archive_table_name(table), "archive"),
        (table, "keep"),
    ):
        output_df = classified_df.filter(F.col("disposition") == disposition).drop(
            "disposition"
        )
        if target_table == EMPLOYEES_TABLE:
            run.warehouse.replace(target_table, output_df.drop("record_year"))
        else:
            run.warehouse.replace(
                target_table,
                output_df.hint("rebalance", "record_year"),
                partition_by=["record_year"],
            )


def retention_archive(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Keep recent records live, archive older ones and purge terminated employees after seven years.

    Purged records are counted in the log but not written. The input is not modified.
    """
    run = Run.start(spark, data_dir, **settings)
    classified_dfs = {
        table: with_disposition(
            table, _read_with_archived_records(run, table), run.data_date
        )
        for table in FLAT_TABLES
    }
    run_concurrently(
        spark,
        lambda table: _write_archive_and_live(run, table, classified_dfs[table]),
        classified_dfs,
    )
    disposition_dfs = {
        table: df.select("disposition", "record_year", "employee_id")
        for table, df in classified_dfs.items()
    }
    counts_df = (
        union_with_source("table_name", disposition_dfs)
        .groupBy("table_name", "disposition", "record_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("employee_count"),
        )
    )
    return run.log(RETENTION_LOG_TABLE, counts_df)
