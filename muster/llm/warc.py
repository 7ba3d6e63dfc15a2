"""Write and read web archives in the WARC format (ISO 28500), on any file system that Spark supports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.sources.files import HadoopFolder, escape_glob

_LINE_END = "\r\n"
_RECORD_END = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."
# Splitting files on the delimiter between records also recovers the records that follow a corrupt one.
RECORD_BOUNDARY = _RECORD_END + _VERSION_PREFIX
# Only this many bytes at the start of a record are searched for header fields.
_MAX_HEADER_BYTES = 4096


def write_warc(
    pages_df: DataFrame, folder: str, captured_at: datetime, compression: str = "none"
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as resource records, to one file per task in a new folder.

    ``captured_at`` is in UTC. Record IDs are derived from the content, so a retried task writes the same
    bytes. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are escaped.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    record_hash = F.md5(
        F.concat_ws(
            " ",
            F.col("page_id").cast("string"),
            "url",
            F.xxhash64(payload).cast("string"),
        )
    )
    header_fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload).cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    ]
    records_df = pages_df.select(
        F.concat_ws(
            _LINE_END, F.lit(f"{_VERSION_PREFIX}1"), *header_lines, F.lit(""), payload
        )
    )
    records_df.write.text(folder, compression=compression, lineSep=_RECORD_END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files under a folder as ``file``, ``split``, ``position`` and ``content``.

    ``file`` is relative to the folder, and ``split`` and ``position`` give the record order within it. Concatenating
    ``content`` with `RECORD_BOUNDARY` as the separator reproduces the file's bytes, decompressed if it is gzipped.
    Nothing is validated, so corrupt files can be read; a payload that contains the boundary spans several rows.
    Uncompressed files are split across multiple tasks.
    """
    root = HadoopFolder(spark, folder).location
    records_df = spark.read.text(
        escape_glob(root), lineSep=RECORD_BOUNDARY, recursiveFileLookup=True
    )
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    path_segments = F.split(path, "/+")
    root_depth = len([segment for segment in root.split("/") if segment])
    return records_df.select(
        F.array_join(
            F.slice(path_segments, root_depth + 1, F.size(path_segments)), "/"
        ).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").cast("binary").alias("content"),
    )


def extract_header_field(content: Column, field_name: str) -> Column:
    """Return the value of a record's header field, or null if it is missing or empty."""
    header = F.substring_index(
        F.substring(content, 1, _MAX_HEADER_BYTES).cast("string"), _RECORD_END, 1
    )
    return F.nullif(
        F.regexp_extract(header, rf"(?im)^{field_name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )
