"""String predicates and cleaning. *Blank* always means null, empty or only spaces."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, as_column


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text is not blank. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (F.trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is blank. The result is never null."""
    return ~is_not_blank(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged and untrimmed."""
    return F.when(is_not_blank(text), as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last names with a space; return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def clean_column_names(header_fields: Column) -> Column:
    """Normalize an array of header fields into unique column names.

    Names are trimmed and lower-cased, and hyphens, slashes and spaces become underscores.
    Duplicate names get the first unused numeric suffix: ``_2``, ``_3``, and so on.
    """

    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(1), F.size(used_names) + 1)
        candidates = F.transform(
            suffixes,
            lambda suffix: F.concat_ws(
                "_", name, F.when(suffix > 1, suffix.cast("string"))
            ),
        )
        unique_name = F.when(
            F.array_contains(used_names, name),
            F.array_except(candidates, used_names)[0],
        ).otherwise(name)
        return F.concat(used_names, F.array(unique_name))

    normalized_names = F.transform(
        header_fields, lambda field: F.translate(F.lower(F.trim(field)), "-/ ", "___")
    )
    return F.aggregate(
        normalized_names, F.array().cast("array<string>"), append_unique_name
    )
