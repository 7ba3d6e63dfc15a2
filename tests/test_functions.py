"""Edge-case tests for the column functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from muster.functions.dates import (
    completed_years,
    trailing_month_ends,
    parse_date,
    subtract_years,
)
from muster.functions.hashing import change_hash, surrogate_key_hash
from muster.functions.numbers import Bands, rounded_ratio
from muster.functions.text import clean_column_names, is_blank
from muster.functions.workforce import age_band, employee_status, is_manager
from muster.sources.tables import create_literal_df
from tests.building import day


def assert_expression_results(
    spark, expression, schema: dict[str, str], *cases: tuple
) -> None:
    """Assert the expression's result for each case, given as the input values followed by the expected result."""
    input_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    assert [row[0] for row in input_df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_is_blank_matches_null_empty_or_spaces(spark):
    assert_expression_results(
        spark,
        is_blank("t"),
        {"t": "string"},
        (None, True),
        ("", True),
        ("  ", True),
        ("\t", False),
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00",
        "29/02/2024",
        "0000-01-01",
        "",
    ]
    valid_cases = [("2024-02-29", day("2024-02-29")), ("02/29/2024", day("2024-02-29"))]
    assert_expression_results(
        spark,
        parse_date("t"),
        {"t": "string"},
        *valid_cases,
        *[(text, None) for text in invalid_dates],
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    assert_expression_results(
        spark,
        completed_years("born", "today"),
        {"born": "date", "today": "date"},
        ("2000-02-29", "2001-02-28", 0),
        ("2000-02-29", "2001-03-01", 1),
        ("2000-02-29", "2004-02-29", 4),
        ("2000-02-29", "2000-02-28", None),
    )


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    assert_expression_results(
        spark,
        rounded_ratio("a", "b", 1),
        {"a": "bigint", "b": "bigint"},
        (1, 4, Decimal("0.3")),
        (-1, 4, Decimal("-0.3")),
        (249_999_999_999, 1_000_000_000_000, Decimal("0.2")),
        (1, 0, None),
    )


def test_bands_include_lower_bound_and_exclude_upper_bound(spark):
    bands = Bands([("low", 1), ("middle", 3)], "rest")
    assert_expression_results(
        spark,
        bands.of("n"),
        {"n": "int"},
        (-1, "low"),
        (1, "middle"),
        (3, "rest"),
        (None, "rest"),
    )


def test_age_bands(spark):
    cases = [
        (19, "19 and under"),
        (20, "20 - 24"),
        (59, "55 - 59"),
        (60, "60 and over"),
        (None, "Unknown Age"),
    ]
    assert_expression_results(spark, age_band("n"), {"n": "int"}, *cases)


def test_column_names_are_normalized_and_duplicates_suffixed(spark):
    header = [" Sub-Type ", "A/B c", "SUB TYPE", "sub_type"]
    expected = ["sub_type", "a_b_c", "sub_type_2", "sub_type_3"]
    collision_case = ["a", "a", "a_2", "b_2", "b", "b"], [
        "a",
        "a_2",
        "a_2_2",
        "b_2",
        "b",
        "b_3",
    ]
    assert_expression_results(
        spark,
        clean_column_names(F.col("h")),
        {"h": "array<string>"},
        (header, expected),
        collision_case,
    )


def test_hashes_preserve_column_boundaries(spark):
    df = create_literal_df(
        spark,
        [("a|", "b"), ("a", "|b"), (None, "x"), ("", "x")],
        {"a": "string", "b": "string"},
    )
    assert df.select(change_hash(["a", "b"])).distinct().count() == 3
    assert df.select(surrogate_key_hash(["a", "b"])).distinct().count() == 4


def test_terminated_employee_gets_first_matching_status(spark):
    schema = {
        "worker_status": "string",
        "termination_date": "date",
        "pay_through_date": "date",
        "retired": "boolean",
        "primary_termination_reason": "string",
    }
    assert_expression_results(
        spark,
        employee_status(day("2026-02-13")),
        schema,
        ("Terminated", "2026-01-01", "2026-02-13", True, "TER-DEA", "U"),
        ("Terminated", "2026-01-01", "2026-02-12", True, "TER-DEA", "R"),
        ("Terminated", None, "2026-03-01", None, "TER-DEA", "D"),
        ("Terminated", None, None, None, None, "T"),
        ("On Leave", None, None, True, None, "L"),
        ("active", None, None, None, None, ""),
    )


def test_is_manager_accepts_levels_with_spaces(spark):
    cases = [
        ("MLH Senior Management", True),
        ("MLH_Professional", False),
        ("mlh_ceo", None),
        (None, None),
    ]
    assert_expression_results(spark, is_manager("level"), {"level": "string"}, *cases)


def test_trailing_month_ends_include_data_date_on_month_end():
    assert trailing_month_ends(day("2024-02-28"), 2) == [
        day("2023-12-31"),
        day("2024-01-31"),
    ]
    assert trailing_month_ends(day("2024-02-29"), 2) == [
        day("2024-01-31"),
        day("2024-02-29"),
    ]
    with pytest.raises(ValueError):
        trailing_month_ends(day("2024-02-29"), 0)


def test_subtract_years_from_leap_day():
    assert subtract_years(day("2024-02-29"), 1) == day("2023-02-28")
