"""Exactly-once streaming ingestion of raw feed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.reshape import union_by_name
from muster.run import Run
from muster.sources.delimited import FILE_KEY, LINE_KEY, LandedFiles, malformed_reason
from muster.sources.tables import read_table_stream
from muster.sources.warehouse import Warehouse
from muster.streaming.batches import process_available_batches

# Staging and quarantine are the `loaded` and `malformed` partitions of one table, so a batch commits to both atomically.
INGESTED_LINES_TABLE = "ingested_lines"
INGESTED_FILES_TABLE = "ingested_files"

_PARTITION_COLUMNS = ("feed", "dt")
_RAW_LINE_COLUMNS = (*LINE_KEY, "line_text")


def _read_stored_lines(warehouse: Warehouse) -> DataFrame:
    # Empty partition values are read back as null. Feed names are never null, so restore the empty string.
    return warehouse.read(INGESTED_LINES_TABLE).fillna({"feed": ""})


def read_staged_rows(warehouse: Warehouse) -> DataFrame:
    """Read the well-formed lines, each with a ``record`` map from column name to value."""
    return (
        _read_stored_lines(warehouse)
        .filter("outcome = 'loaded'")
        .drop("outcome", "reason")
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the malformed lines, each with its rejection ``reason``."""
    return (
        _read_stored_lines(warehouse)
        .filter("outcome = 'malformed'")
        .drop("outcome", "record")
    )


def _read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    return _read_stored_lines(warehouse).withColumnRenamed("source_file", "file_name")


def _get_partitions(lines: DataFrame) -> list[dict]:
    """Collect the distinct (feed, dt) partitions in ``lines``."""
    return [
        row.asDict() for row in lines.select(*_PARTITION_COLUMNS).distinct().collect()
    ]


def _build_partition_filter(partitions: list[dict]) -> Column:
    """Build a predicate that matches the given (feed, dt) partitions."""
    predicate = F.lit(False)
    for feed in {spec["feed"] for spec in partitions}:
        predicate |= (F.col("feed") == feed) & F.col("dt").isin(
            [spec["dt"] for spec in partitions if spec["feed"] == feed]
        )
    return predicate


def _parse_lines(files: LandedFiles) -> DataFrame:
    column_names = F.array_distinct("columns")
    values = F.transform(
        column_names,
        lambda name: F.get("fields", F.array_position("columns", name).cast("int") - 1),
    )
    record = F.transform_values(
        F.map_from_arrays(column_names, values),
        lambda _, value: F.when(value != "", value),
    )
    return files.parsed().select(
        *_PARTITION_COLUMNS,
        F.col("file_name").alias("source_file"),
        "line_no",
        "line_text",
        "outcome",
        "column_count",
        F.when(F.col("outcome") == "loaded", record).alias("record"),
        F.when(F.col("outcome") == "malformed", malformed_reason()).alias("reason"),
    )


def _ledger(lines: DataFrame) -> DataFrame:
    outcome_by_metric = {
        "rows_loaded": "loaded",
        "malformed_lines": "malformed",
        "empty_lines": "empty",
    }
    return lines.groupBy(*FILE_KEY).agg(
        F.max("column_count").alias("column_count"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(metric)
            for metric, outcome in outcome_by_metric.items()
        ],
    )


def ingest_lines(run: Run, batch: DataFrame) -> None:
    """Append a batch's new lines to staging and quarantine, and update the per-file ingestion ledger.

    A file's lines may span batches and arrive out of order. The lowest-numbered line so far is used as the
    header. In the rare case that an earlier line arrives later, that (feed, dt) partition is reparsed.
    """
    partitions = _get_partitions(batch)
    lines = batch.distinct()
    known_headers = batch.limit(0)
    reparse_partitions = []
    if run.warehouse.has(INGESTED_LINES_TABLE):
        existing_lines = _read_ingested_lines(run.warehouse).filter(
            _build_partition_filter(partitions)
        )
        known_headers = existing_lines.filter("outcome = 'header'").select(
            *_RAW_LINE_COLUMNS
        )
        first_lines = batch.groupBy(*FILE_KEY).agg(
            F.min("line_no").alias("first_line_no")
        )
        reparse_partitions = _get_partitions(
            known_headers.join(first_lines, list(FILE_KEY)).filter(
                "first_line_no < line_no"
            )
        )
        lines = union_by_name(
            [
                lines.join(existing_lines, list(LINE_KEY), "left_anti"),
                existing_lines.filter(
                    _build_partition_filter(reparse_partitions)
                ).select(*_RAW_LINE_COLUMNS),
            ]
        )
    files = LandedFiles(
        lines, LandedFiles.of(union_by_name([batch, known_headers])).headers
    )
    parsed_lines = run.stamp(_parse_lines(files))
    run.warehouse.append(
        INGESTED_LINES_TABLE,
        parsed_lines,
        superseding=reparse_partitions,
        partition_by=["outcome", *_PARTITION_COLUMNS],
    )

    ledger = _ledger(
        _read_ingested_lines(run.warehouse).filter(_build_partition_filter(partitions))
    )
    if run.warehouse.has(INGESTED_FILES_TABLE):
        ledger = union_by_name(
            [
                run.warehouse.read(INGESTED_FILES_TABLE).filter(
                    ~_build_partition_filter(partitions)
                ),
                ledger,
            ]
        )
    run.warehouse.replace(INGESTED_FILES_TABLE, ledger)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **settings
) -> DataFrame:
    """Ingest the feed lines that have arrived since the last run, and return the ingestion ledger for all files."""
    run = Run.start(spark, data_dir, **settings)
    return process_available_batches(
        run,
        INGESTED_FILES_TABLE,
        read_table_stream(spark, data_dir, "feed_lines", files_per_batch),
        ingest_lines,
    )
