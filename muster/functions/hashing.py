"""Change detection hashes and surrogate keys.

Values are serialized as a JSON array before hashing, so column boundaries are unambiguous whatever
characters the values contain. Hashes are 128-bit because 64-bit hashes would collide within a few billion rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import quoted


def _md5_json_array(sql_exprs: Iterable[str]) -> Column:
    return F.expr(f"md5(to_json(array({', '.join(sql_exprs)})))")


def surrogate_key_hash(columns: Iterable[str]) -> Column:
    """Hash the columns to a 32-character hex key, treating null and the empty string as distinct.

    The key is deterministic and needs no sequence, so it is stable across runs and task retries.
    """
    return _md5_json_array(f"string({quoted(name)})" for name in columns)


def change_hash(columns: Iterable[str]) -> Column:
    """Hash the columns for change detection, treating null and the empty string as equal."""
    return _md5_json_array(f"coalesce(string({quoted(name)}), '')" for name in columns)


def delimited_hash(values: Iterable[Column]) -> Column:
    """Return the MD5 of the ``|``-delimited values, with nulls as empty strings; reproducible in any SQL engine."""
    return F.md5(
        F.concat_ws(
            "|", *[F.coalesce(value.cast("string"), F.lit("")) for value in values]
        )
    )
