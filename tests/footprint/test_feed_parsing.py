"""Tests for single-pass feed parsing. The malformed lines are synthetic test data."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from muster.sources.delimited import LandedFiles, split_fields
from muster.sources.tables import create_literal_df, read_table
from tests.building import landed_file_rows


def parse_fields(line: str) -> list[str] | None:
    fields, remaining = [], line + "|"
    while match := re.match(r'(?:"((?:[^"\\]|\\.)*)"|(?!"))([^|]*)\|', remaining):
        fields.append(re.sub(r"\\(.)", r"\1", match[1] or "") + match[2])
        remaining = remaining[match.end() :]
    return None if remaining else fields


def test_fast_paths_match_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a"|\\', repeat=length)
    ]
    lines_df = create_literal_df(spark, [[line] for line in lines], {"line": "string"})
    actual = dict(
        lines_df.select("line", split_fields(F.col("line"), F.lit("|"))).collect()
    )
    assert actual == {line: parse_fields(line) for line in lines}


def test_strict_mode_raises_on_malformed_line_at_read_time(spark, tables):
    data_dir = tables(
        feed_lines=landed_file_rows(
            "sites", "2026-01-01", "a.txt", "id|name", '"1"|"x"', '"2"'
        )
    )
    files = LandedFiles.of(read_table(spark, data_dir, "feed_lines"))
    with pytest.raises(
        PySparkException, match="Line 3 of sites/a.txt is malformed: too_few_fields"
    ):
        files.records(["id"], strict=True).collect()
