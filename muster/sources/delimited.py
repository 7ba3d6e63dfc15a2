"""Read landed delimited files, parse their lines into fields and cast the values.

Spark's CSV reader assumes one delimiter and one header for all files, and can't report which line failed or
why. Landed feeds vary in delimiter and column order from file to file and their errors must be traceable,
so they are processed as a table of lines (``feed, dt, file_name, line_no, line_text``). A file is never
collected onto a single node: its header is extracted by aggregation and joined back to its lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.columns import decode, quoted
from muster.functions.dates import parse_date, parse_iso_date
from muster.functions.text import clean_column_names, empty_to_null
from muster.operators.joins import lookup_join
from muster.session import materialize
from muster.sources.files import HadoopFolder, escape_glob
from muster.sources.schemas import Schema

FILE_KEY = ("feed", "dt", "file_name")
LINE_KEY = (*FILE_KEY, "line_no")

# Matches the contents of a quoted field. Possessive quantifiers keep matching linear in the field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


def read_file_splits(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of all files under a folder as ``file_name, split_start, position, line_text``.

    ``file_name`` is relative to the folder. Large files are read in splits: ``split_start`` orders a
    file's splits, and ``position`` increments by one per line within a split.
    """
    root = HadoopFolder(spark, folder).location
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(
        escape_glob(root), lineSep=line_end, recursiveFileLookup=True
    ).select(
        F.coalesce(
            empty_to_null(F.substr(path, F.lit(len(root) + 2))), "_metadata.file_name"
        ).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )


def read_landed_lines(
    spark: SparkSession, feed: str, folder: str, default_date: date
) -> DataFrame:
    """Recursively read a feed's folder of text files into a table of numbered lines.

    ``dt`` comes from a ``dt=yyyy-MM-dd`` partition folder in the file path, falling back to ``default_date``.
    To read a single day, pass that day's folder. Invalid UTF-8 bytes become replacement characters.
    """
    lines_df = materialize(read_file_splits(spark, folder))
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    partition_date = F.regexp_extract(
        F.concat(F.lit(f"/{folder}/"), "file_name"), r".*/dt=([^/]*)/", 1
    )
    line_offsets_df = materialize(
        lines_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "split_start",
            (last_line_no - F.col("last_position")).alias("shift"),
        )
        .withColumn(
            "dt", F.coalesce(parse_iso_date(partition_date), F.lit(default_date))
        )
    )
    return lookup_join(lines_df, line_offsets_df, ["file_name", "split_start"]).select(
        F.lit(feed).alias("feed"),
        "dt",
        "file_name",
        (F.col("position") + F.col("shift")).alias("line_no"),
        F.make_valid_utf8("line_text").alias("line_text"),
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a quoted field, keeping any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = F.regexp_replace(
        F.regexp_extract(field, pattern, 1), r"(?s)\\(.)", "$1"
    )
    without_quotes = F.replace(field, F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(
            ~field.contains("\\")
            & (F.octet_length(field) == F.octet_length(without_quotes) + 2),
            without_quotes,
        )
        .otherwise(F.concat(unescaped, F.regexp_extract(field, pattern, 2)))
    )


def _split_on_delimiter(line: Column, delimiter: str) -> Column:
    """Implement `split_fields` for a fixed delimiter, so the regex patterns are constants.

    Uses a fast path when a line's quotes, if any, only enclose whole fields without delimiters or escapes.
    """
    simple_field_pattern = rf'(?:"[^"\\{delimiter}]*+"|[^"{delimiter}]*+)'
    is_simple = line.rlike(
        rf"\A{simple_field_pattern}(?:[{delimiter}]{simple_field_pattern})*+\z"
    )
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{delimiter}]*+'
    all_quotes_closed = line.rlike(
        rf"(?s)\A{field_pattern}(?:[{delimiter}]{field_pattern})*+\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(f"(?s)({field_pattern})[{delimiter}]"),
        1,
    )
    return (
        F.when(~line.contains('"'), F.split(line, re.escape(delimiter)))
        .when(is_simple, F.split(F.replace(line, F.lit('"')), re.escape(delimiter)))
        .when(all_quotes_closed, F.transform(fields, _unquote))
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into an array of field values, or return null if it has an unclosed quote.

    The delimiter is ``|`` or a comma. A field that starts with a double quote is quoted: delimiters
    inside it are literal, and a backslash escapes the next character.
    """
    return F.when(delimiter == "|", _split_on_delimiter(line, "|")).otherwise(
        _split_on_delimiter(line, ",")
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with ``header_line_no``, ``delimiter`` and the normalized ``columns``.

    The header is the line with the lowest ``line_no``. The delimiter is ``|`` if the header has one, else a comma.
    A header with an unclosed quote yields no columns, so no lines are loaded from that file.
    """
    header = F.col("header")
    return (
        lines_df.groupBy(*FILE_KEY)
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("delimiter", F.when(header.contains("|"), "|").otherwise(","))
        .withColumn(
            "header", F.coalesce(split_fields(header, F.col("delimiter")), F.array())
        )
        .select(
            *FILE_KEY,
            "header_line_no",
            "delimiter",
            clean_column_names(header).alias("columns"),
        )
    )


def malformed_reason() -> Column:
    """Return the error reason for a parsed line that is malformed."""
    return (
        F.when(F.col("fields").isNull(), "unclosed_quote")
        .when(F.array_size("fields") < F.col("column_count"), "too_few_fields")
        .otherwise("too_many_fields")
    )


@dataclass(frozen=True)
class LandedFiles:
    """The raw lines of a set of landed files, with each file's parsed header."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> LandedFiles:
        """Create an instance from raw lines, materializing the parsed headers for reuse in later passes."""
        return cls(lines_df, materialize(parse_file_headers(lines_df)))

    def of_feed(self, feed: str) -> LandedFiles:
        """Filter to the files of one feed."""
        matches_feed = F.col("feed") == feed
        return LandedFiles(
            self.lines.filter(matches_feed), self.headers.filter(matches_feed)
        )

    def without(self, excluded_files_df: DataFrame) -> LandedFiles:
        """Exclude the given files from loading by dropping their headers. ``lines`` is left unchanged."""
        return LandedFiles(
            self.lines,
            materialize(
                self.headers.join(excluded_files_df, list(FILE_KEY), "left_anti")
            ),
        )

    def with_aliases(self, aliases: Mapping[str, str]) -> LandedFiles:
        """Rename the normalized header columns according to ``aliases``."""
        columns = F.transform(
            "columns", lambda name: F.coalesce(decode(name, aliases), name)
        )
        return LandedFiles(self.lines, self.headers.withColumn("columns", columns))

    def parsed(self) -> DataFrame:
        """Join each line to its file's header and add the parsed ``fields`` and the ``outcome``.

        The outcome is ``header``, ``empty``, ``loaded`` or ``malformed``.
        """
        outcome = (
            F.when(F.col("line_no") == F.col("header_line_no"), "header")
            .when(F.col("line_text") == "", "empty")
            .when(F.array_size("fields") == F.col("column_count"), "loaded")
            .otherwise("malformed")
        )
        return (
            lookup_join(
                self.lines,
                self.headers.withColumn("column_count", F.array_size("columns")),
                FILE_KEY,
            )
            .withColumn("fields", split_fields(F.col("line_text"), F.col("delimiter")))
            .withColumn("outcome", outcome)
        )

    def well_formed(self, strict: bool = False) -> DataFrame:
        """Return the valid parsed lines. If ``strict``, a malformed line raises an error at execution time."""
        valid_fields = F.when(F.col("outcome") == "loaded", F.array("fields"))
        if strict:
            location_columns = ("line_no", "feed", "file_name")
            error_message = F.format_string(
                "Line %s of %s/%s is malformed: %s.",
                *location_columns,
                malformed_reason(),
            )
            valid_fields = valid_fields.when(
                F.col("outcome") == "malformed", F.raise_error(error_message)
            )
        # Drop the other lines with explode: Spark would inline the split expression into a filter and evaluate it twice.
        return self.parsed().withColumn("fields", F.explode(valid_fields))

    def malformed(self) -> DataFrame:
        """Return the malformed lines, each with its error ``reason``."""
        malformed_df = self.parsed().filter(F.col("outcome") == "malformed")
        return malformed_df.select(
            *LINE_KEY, "line_text", malformed_reason().alias("reason")
        )

    def records(self, columns: Iterable[str], strict: bool = False) -> DataFrame:
        """Project the `well_formed` lines onto the given string columns, matched by name in each file's header.

        Empty and missing values become null. Output columns are named by `to_table_column_name`.
        """
        columns = list(columns)
        requested_columns = F.lit(columns).cast("array<string>")
        field_indexes = F.transform(
            requested_columns,
            lambda name: F.array_position("columns", name).cast("int") - 1,
        )
        files = LandedFiles(
            self.lines, self.headers.withColumn("places", field_indexes)
        )
        value_exprs = [
            f"nullif(get(fields, places[{index}]), '') AS {quoted(to_table_column_name(name))}"
            for index, name in enumerate(columns)
        ]
        return files.well_formed(strict).selectExpr(*LINE_KEY, *value_exprs)


def to_table_column_name(column: str) -> str:
    """Return a feed column's name in a table, prefixed with ``feed-`` if it is empty or reserved for metadata.

    Normalized names never contain a hyphen, so the prefixed name can't collide with another column.
    """
    return (
        f"feed-{column}"
        if column in ("", *LINE_KEY, "source_file", "batch_id", "loaded_at")
        else column
    )


def cast_to_schema(records_df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the string columns listed in ``schema`` to their declared types.

    Values are trimmed and empty strings become null. ``varchar(n)`` values are then truncated to ``n``
    characters, dates are parsed from either feed format, and values that can't be cast become null.
    """

    def cast_column(name: str, data_type: str) -> Column:
        trimmed = empty_to_null(F.trim(quoted(name)))
        if varchar_match := _VARCHAR_PATTERN.fullmatch(data_type):
            return F.substring(trimmed, 1, int(varchar_match[1]))
        return (
            parse_date(trimmed) if data_type == "date" else trimmed.try_cast(data_type)
        )

    return records_df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in schema.items()}
    )
