"""Staging jobs for the daily delimited feeds.

The jobs read the ``feed_lines`` table, except `staging_folder_load`, which reads a folder of files.
A line is *malformed* if it has an unclosed quote or its field count differs from the header's.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.columns import quoted
from muster.functions.numbers import total
from muster.operators.joins import lookup_join
from muster.operators.reshape import union_by_name
from muster.run import Run
from muster.session import JOB_ERRORS, checkpoint, run_concurrently, materialize
from muster.sources.delimited import (
    FILE_KEY,
    LandedFiles,
    cast_to_schema,
    parse_file_headers,
    read_landed_lines,
    to_table_column_name,
)
from muster.sources.schemas import Schema
from muster.sources.tables import create_literal_df

log = logging.getLogger(__name__)

POSITIONS_FEED = "positions"
# Feeds expected each day, in load order.
EXPECTED_FEEDS = ("worker_profile", POSITIONS_FEED)

# Maximum number of malformed lines a file can have and still be loaded.
MAX_ERRORS_PER_FILE = 100

LOAD_ERRORS_TABLE = "staging_load_errors"
LOAD_REPORT_TABLE = "staging_load_report"

# Column types and maximum lengths for the positions feed.
POSITION_SCHEMA: Schema = {
    "position_id": "varchar(30)",
    "supervisory_organization": "varchar(100)",
    "effective_date": "date",
    "reason": "varchar(256)",
    "worker_type": "varchar(30)",
    "worker_sub_type": "varchar(30)",
    "job_profile": "varchar(30)",
    "job_title": "varchar(200)",
    "business_title": "varchar(200)",
    "time_type": "varchar(256)",
    "location": "varchar(100)",
}
_COLUMN_PROFILE_SCHEMA: Schema = {
    "feed": "string",
    "dt": "date",
    "column_name": "string",
    **dict.fromkeys(
        ["row_count", "filled_count", "distinct_count", "char_count"], "bigint"
    ),
}


def get_staging_table_name(feed: str, table_type: str = "text") -> str:
    """Return a feed's staging table name. The feed name comes from input data, so it is URL-encoded."""
    return f"stg_{table_type}_{quote(feed, safe='')}"


def find_failed_files(
    malformed_df: DataFrame, allowance: int = MAX_ERRORS_PER_FILE
) -> DataFrame:
    """Return the files whose ``file_errors`` count exceeds the ``allowance`` threshold."""
    error_counts_df = malformed_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("file_errors")
    )
    return error_counts_df.filter(F.col("file_errors") > allowance)


def get_feed_names(files: LandedFiles) -> list[str]:
    """Return the sorted names of the feeds that have at least one file."""
    return sorted(row.feed for row in files.headers.select("feed").distinct().collect())


def get_feed_columns(files: LandedFiles) -> list[str]:
    """Return the distinct column names across a feed's files, ordered by earliest header position."""
    columns_df = (
        files.headers.select(F.posexplode("columns"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    return [name for _, name in sorted(columns_df.select("pos", "col").collect())]


def write_staging_table(
    run: Run, table: str, records_df: DataFrame, **options
) -> DataFrame:
    """Overwrite a staging table, recording each row's file name in ``source_file``."""
    return run.store(
        table, records_df.withColumnRenamed("file_name", "source_file"), **options
    )


def stage_typed_records(
    run: Run,
    table: str,
    files: LandedFiles,
    layout: Schema,
    allowance: int = MAX_ERRORS_PER_FILE,
) -> DataFrame:
    """Overwrite a table with the files' typed records, and ``<table>_errors`` with their malformed lines.

    Files with more than ``allowance`` malformed lines are skipped entirely.
    """
    malformed_df = run.store(f"{table}_errors", files.malformed())
    valid_files = files.without(find_failed_files(malformed_df, allowance))
    return write_staging_table(
        run, table, cast_to_schema(valid_files.records(layout), layout)
    )


def staging_folder_load(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    layout: Schema | None = None,
    **settings,
) -> DataFrame:
    """Recursively stage a feed's folder of delimited files, as strings or cast to the ``layout`` schema."""
    run = Run.start(spark, data_dir, **settings)
    files = LandedFiles.of(read_landed_lines(spark, feed, data_dir, run.data_date))
    if layout:
        return stage_typed_records(
            run, get_staging_table_name(feed, "typed"), files, layout
        )
    return write_staging_table(
        run, get_staging_table_name(feed), files.records(get_feed_columns(files))
    )


def _profile_columns(
    staged_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute daily column statistics for a staged feed. Row counts only include files that have the column."""
    group_keys = ["feed", "dt", "column_name"]
    file_counts_df = staged_df.groupBy(
        "feed", "dt", F.col("source_file").alias("file_name")
    ).count()
    row_counts_df = (
        headers_df.join(file_counts_df, list(FILE_KEY), "left")
        .select(
            "feed",
            "dt",
            F.explode(F.array_distinct("columns")).alias("column_name"),
            "count",
        )
        .groupBy(*group_keys)
        .agg(total("count").alias("row_count"))
    )
    stack_args = [
        arg
        for name in columns
        for arg in (F.lit(name), F.col(quoted(to_table_column_name(name))))
    ]
    value_stats_df = (
        staged_df.select(
            "feed",
            "dt",
            F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value"),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("filled_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.sum(F.length("value")).alias("char_count"),
        )
    )
    return row_counts_df.join(value_stats_df, group_keys, "left").fillna(0)


def staging_text_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Stage every landed feed as string columns named after its headers, and return the column profiles."""
    run = Run.start(spark, data_dir, **settings)
    files = LandedFiles.of(run.input("feed_lines"))

    def stage_feed(feed: str) -> DataFrame:
        feed_files = files.of_feed(feed)
        columns = get_feed_columns(feed_files)
        return _profile_columns(
            write_staging_table(
                run, get_staging_table_name(feed), feed_files.records(columns)
            ),
            feed_files.headers,
            columns,
        )

    return union_by_name(
        run_concurrently(spark, stage_feed, get_feed_names(files))
        or [create_literal_df(spark, [], _COLUMN_PROFILE_SCHEMA)]
    )


def staging_typed_load(
    spark: SparkSession, data_dir: str, allowance: int = MAX_ERRORS_PER_FILE, **settings
) -> DataFrame:
    """Stage the position files for the data date, trimming and truncating strings and parsing dates."""
    run = Run.start(spark, data_dir, **settings)
    lines_df = run.input("feed_lines").filter(
        (F.col("feed") == POSITIONS_FEED) & (F.col("dt") == run.data_date)
    )
    staged_df = stage_typed_records(
        run,
        get_staging_table_name(POSITIONS_FEED, "typed"),
        LandedFiles.of(lines_df),
        POSITION_SCHEMA,
        allowance,
    )
    return staged_df.select(
        F.col("source_file").alias("file_name"), "line_no", *POSITION_SCHEMA
    )


def staging_load_errors(
    spark: SparkSession, data_dir: str, allowance: int = MAX_ERRORS_PER_FILE, **settings
) -> DataFrame:
    """Write every malformed line with its error reason, flagging whether its file exceeds the error threshold."""
    run = Run.start(spark, data_dir, **settings)
    malformed_df = checkpoint(LandedFiles.of(run.input("feed_lines")).malformed())
    errors_df = lookup_join(
        malformed_df, find_failed_files(malformed_df, allowance=0), FILE_KEY
    )
    return Run.unstamped(
        run.store(
            LOAD_ERRORS_TABLE,
            errors_df.withColumn("file_failed", F.col("file_errors") > allowance),
        )
    )


def _build_load_report(
    file_stats_df: DataFrame, feeds: Sequence[str], unwritten: Sequence[str]
) -> DataFrame:
    """Aggregate file statistics by day and expected feed. Files of ``unwritten`` feeds count as failed."""
    is_failed = F.col("failed") | F.col("feed").isin(list(unwritten))
    expected_feeds_df = file_stats_df.select(
        "dt", F.explode(F.lit(list(feeds))).alias("feed")
    )
    day_window = Window.partitionBy("dt")
    return (
        union_by_name(
            [
                file_stats_df.filter(F.col("feed").isin(list(feeds))).withColumn(
                    "failed", is_failed
                ),
                expected_feeds_df,
            ]
        )
        .groupBy("dt", "feed")
        .agg(
            F.count("file_name").alias("file_count"),
            F.count_if("failed").alias("failed_files"),
            total("malformed").alias("malformed_lines"),
            total(F.when(~F.col("failed"), F.col("loaded"))).alias("rows_loaded"),
        )
        .withColumns(
            {
                "status": F.when(F.col("file_count") == 0, "MISSING")
                .when(F.col("failed_files") > 0, "FAILED")
                .otherwise("SUCCESS"),
                "day_rows": F.sum("rows_loaded").over(day_window),
                "day_status": F.when(
                    F.sum("failed_files").over(day_window) > 0, "PARTIAL_FAILURE"
                ).otherwise("SUCCESS"),
            }
        )
    )


def staging_load_report(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = EXPECTED_FEEDS,
    allowance: int = MAX_ERRORS_PER_FILE,
    dry_run: bool = False,
    **settings,
) -> DataFrame:
    """Stage the expected feeds in order and report the load status per feed and day.

    Missing or failed feeds do not stop the load. A dry run returns the same report without writing anything.
    """
    run = Run.start(spark, data_dir, **settings)
    lines_df = run.input("feed_lines")
    files = (
        LandedFiles(lines_df, parse_file_headers(lines_df))
        if dry_run
        else LandedFiles.of(lines_df)
    )
    count_exprs = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("loaded", "malformed")
    ]
    file_stats_df = (
        files.parsed()
        .groupBy(*FILE_KEY)
        .agg(*count_exprs)
        .withColumn("failed", F.col("malformed") > allowance)
    )
    if dry_run:
        return _build_load_report(file_stats_df, feeds, unwritten=[])

    file_stats_df = materialize(file_stats_df)
    landed_feeds = get_feed_names(files)
    valid_files = files.without(file_stats_df.filter("failed"))
    unwritten = []
    for feed in feeds:
        if feed not in landed_feeds:
            log.warning("Feed %s has no files; its staging table stays as it is.", feed)
            continue
        try:
            write_staging_table(
                run,
                get_staging_table_name(feed),
                valid_files.of_feed(feed).records(
                    get_feed_columns(files.of_feed(feed))
                ),
            )
        except JOB_ERRORS:
            log.exception("Feed %s could not be staged.", feed)
            unwritten.append(feed)
    return Run.unstamped(
        run.store(
            LOAD_REPORT_TABLE, _build_load_report(file_stats_df, feeds, unwritten)
        )
    )
