"""Strict import of feed folders: values are loaded unmodified, and each feed load is all-or-nothing."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import quoted
from muster.operators.checks import DataQualityError
from muster.plans.staging.flat_tables import row_counts_reconcile
from muster.run import Run
from muster.session import JOB_ERRORS, run_concurrently, materialize
from muster.sources.delimited import (
    LandedFiles,
    parse_file_headers,
    read_landed_lines,
    to_table_column_name,
)
from muster.sources.files import HadoopFolder
from muster.sources.schemas import SCHEMAS
from muster.sources.tables import create_literal_df

log = logging.getLogger(__name__)

IMPORT_REPORT_TABLE = "feed_import_report"
_REPORT_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    **dict.fromkeys(
        ["expected_rows", "loaded_rows", "filled_count", "distinct_count"], "bigint"
    ),
    "status": "string",
}


def _cast_strict(name: str, data_type: str) -> Column:
    """Cast a string column to its declared type without trimming. An invalid value fails the load."""
    raw_value = F.col(quoted(to_table_column_name(name)))
    cast_error = F.when(
        raw_value.isNotNull(),
        F.raise_error(F.concat(F.lit(f"{name} is no {data_type} in "), "file_name")),
    )
    return (
        raw_value
        if data_type == "string"
        else F.coalesce(raw_value.try_cast(data_type), cast_error)
    ).alias(name)


def _read_feed(run: Run, feed: str) -> DataFrame:
    """Read a feed with its declared schema and add ``source_file``. ``dt`` comes from the folder names."""
    lines_df = read_landed_lines(
        run.spark, feed, f"{run.data_dir}/{feed}", run.data_date
    )
    files = LandedFiles(
        lines_df, materialize(parse_file_headers(lines_df.filter("line_no = 1")))
    )
    required_columns = [name for name in SCHEMAS[feed] if name != "dt"]
    if not files.headers.filter(
        F.size(F.array_except(F.lit(required_columns), "columns")) > 0
    ).isEmpty():
        raise DataQualityError(f"A file of {feed} lacks a declared column.")
    columns = [
        F.col(name) if name == "dt" else _cast_strict(name, data_type)
        for name, data_type in SCHEMAS[feed].items()
    ]
    return files.records(required_columns, strict=True).select(
        *columns, F.col("file_name").alias("source_file")
    )


def _import_feed(
    run: Run, feed: str, expected_rows: int, folder_exists: bool
) -> list[tuple]:
    """Overwrite a staging table if its feed passes validation, and return the feed's report rows."""
    loaded_rows, column_stats, status = 0, {}, "FAILED"

    def profile_and_reconcile(loaded_df: DataFrame) -> None:
        nonlocal loaded_rows
        unpivoted_df = loaded_df.unpivot(
            [],
            [F.col(name).cast("string").alias(name) for name in SCHEMAS[feed]],
            "name",
            "value",
        )
        counts_df = unpivoted_df.groupBy("name").agg(
            F.count("value"), F.count_distinct("value")
        )
        column_stats.update(
            (name, (non_null_count, distinct_count))
            for name, non_null_count, distinct_count in counts_df.collect()
        )
        loaded_rows = loaded_df.count()
        if not row_counts_reconcile(loaded_rows, expected_rows):
            raise DataQualityError(
                f"{feed}: {loaded_rows} rows arrived, {expected_rows} were expected."
            )

    try:
        if not folder_exists:
            raise DataQualityError(f"There is no folder {feed} in {run.data_dir}.")
        run.store(feed, _read_feed(run, feed), check=profile_and_reconcile)
        status = "SUCCESS"
    except (*JOB_ERRORS, DataQualityError):
        log.exception("Feed %s could not be imported.", feed)
    return [
        (
            feed,
            name,
            expected_rows,
            loaded_rows,
            *column_stats.get(name, (0, 0)),
            status,
        )
        for name in SCHEMAS[feed]
    ]


def import_feed_folders(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int], **settings
) -> DataFrame:
    """Import each listed feed from its folder into a typed table and reconcile its row count.

    ``expected_rows`` maps input table names, which are also the folder names, to source row counts. A feed
    that is missing, has a malformed line or value, or differs from its count by more than 0.1% keeps its
    existing table and is reported as ``FAILED``; the other feeds still load. The report has one row per column.
    """
    run = Run.start(spark, data_dir, **settings)
    available_feeds = set(filter(HadoopFolder(spark, data_dir).exists, expected_rows))
    feed_reports = run_concurrently(
        spark,
        lambda feed: _import_feed(
            run, feed, expected_rows[feed], feed in available_feeds
        ),
        expected_rows,
    )
    return run.log(
        IMPORT_REPORT_TABLE,
        create_literal_df(
            spark, [row for report in feed_reports for row in report], _REPORT_SCHEMA
        ),
    )
