"""Read and write standard CSV: UTF-8, a header row, quotes escaped by doubling, and nulls as empty fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.sources.delimited import read_file_splits
from muster.sources.files import escape_glob
from muster.sources.schemas import Schema, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so the files are not splittable. This caps the input size of a read task.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV to a new folder, preserving column order and whitespace."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a folder of CSV files, failing on any header or value that doesn't match the schema."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(to_ddl(schema)).csv(escape_glob(folder))


def count_csv_rows(
    spark: SparkSession, folder: str, schema: Schema, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row ``count`` per group. Counting whole rows forces the reader to validate every header name."""
    return (
        read_csv(spark, folder, schema)
        .groupBy(*group_by)
        .agg(F.count(F.to_json(F.struct("*"))).alias("count"))
    )


def archive_files(spark: SparkSession, folder: str, archive_folder: str) -> None:
    """Copy a folder's text files to a new ``archive_folder``, distributing the work across executors.

    Each file is written to ``file_name=<name>/split_start=<offset>`` partitions. Concatenate them in
    offset order to restore the original.
    """
    lines_df = read_file_splits(spark, folder, line_end="\n")
    sorted_df = lines_df.sortWithinPartitions(
        "file_name", "split_start", "position"
    ).drop("position")
    sorted_df.write.partitionBy("file_name", "split_start").text(archive_folder)
