"""Batch and streaming readers for the input tables.

An input directory holds each table either as ``<name>.parquet`` (a file or a directory of files) or as a
warehouse table written by an upstream job, so one job's output can be used as the next job's input.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.sources.files import escape_glob
from muster.sources.schemas import SCHEMAS, Schema, to_ddl
from muster.sources.warehouse import MissingTableError, Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the columns declared in its schema."""
    warehouse = Warehouse(spark, data_dir)
    if path := warehouse.plain_path(name):
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)
    return warehouse.read(name).selectExpr(*SCHEMAS[name])


def require_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a `MissingTableError` listing all missing input tables, if there are any."""
    warehouse = Warehouse(spark, data_dir)
    missing = [
        name
        for name in names
        if not (warehouse.plain_path(name) or warehouse.has(name))
    ]
    if missing:
        raise MissingTableError(f"Missing in {data_dir}: {', '.join(missing)}.")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the file source skips files over a week older than the newest. Raise the limit to keep late files.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob. Use a glob so that a single file also matches.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from rows embedded in the query plan, which avoids starting a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )
