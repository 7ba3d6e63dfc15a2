"""Skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one or a few rows per key. Null keys never match.

    There is no broadcast hint, so Spark broadcasts the table only if it estimates it to be small. Otherwise it
    shuffles both sides and splits skewed partitions, which is possible only if both sides come directly
    from a shuffle. A table that was just grouped by the join key would skip its shuffle and leave each
    hot key in a single task. Adding the key's hash to the join condition forces that shuffle.
    """
    keys = to_key_list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    # Equal values of different types hash differently, so cast the lookup keys to the left side's types first.
    left_types, right_types = (side.select(*keys).dtypes for side in (df, table))
    cast_keys = [
        alias if left_type == right_type else f"try_cast({alias} AS {left_type})"
        for alias, (_, left_type), (_, right_type) in zip(
            key_aliases.values(), left_types, right_types
        )
    ]
    predicates.append(f"hash({', '.join(keys)}) = hash({', '.join(cast_keys)})")
    condition = F.expr(" AND ".join(predicates))
    joined_df = df.join(
        table.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def point_in_time_join(
    df: DataFrame, versions_df: DataFrame, on: Keys, date_col: str
) -> DataFrame:
    """Add the columns of the version whose ``valid_from`` to ``valid_to`` range (inclusive) contains ``date_col``.

    A key's versions must not overlap, which guarantees that the join neither adds nor drops rows.
    """
    versions_df = versions_df.withColumnsRenamed(
        {"valid_from": "_valid_from", "valid_to": "_valid_to"}
    )
    is_valid = F.expr(f"{date_col} >= _valid_from AND {date_col} <= _valid_to")
    return lookup_join(df, versions_df, on, where=is_valid).drop(
        "_valid_from", "_valid_to"
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup_join(
        df, other_df.select(*to_key_list(on)).distinct(), on, "left_semi"
    )


def anti_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key doesn't exist in ``other_df``, including rows with a null key."""
    return lookup_join(
        df, other_df.select(*to_key_list(on)).distinct(), on, "left_anti"
    )


def with_exists_flag(
    df: DataFrame, key_col: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether ``key_col`` exists in the single-column ``values_df``.

    The values are never broadcast: Spark greatly underestimates the size of one column of a wide, well-compressed table.
    """
    lookup_df = values_df.toDF(key_col).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_df.hint("merge"), key_col).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
