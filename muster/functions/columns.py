"""Helpers for referencing and combining columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_to_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def bool_to_int(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return null_to_false(condition).cast("int")


def decode(
    code: ColumnOrName, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up a code in a small mapping, returning ``default`` for null or unmapped codes."""
    literals = [F.lit(text) for entry in mapping.items() for text in entry]
    lookup_map = F.create_map(*literals).cast("map<string,string>")
    return F.coalesce(F.try_element_at(lookup_map, as_column(code)), F.lit(default))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
