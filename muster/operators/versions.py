"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` to ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.dates import (
    HISTORY_START_DATE,
    OPEN_END_DATE,
    end_date_from_next_start,
)
from muster.functions.hashing import change_hash

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def with_change_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``change_hash`` of all non-key columns, independent of column order."""
    return df.withColumn(
        "change_hash", change_hash(sorted(set(df.columns) - set(keys)))
    )


def as_current_versions(df: DataFrame, valid_from: Column) -> DataFrame:
    """Add validity columns that mark every row as a current, open-ended version."""
    return df.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True),
        }
    )


def merge_scd2(
    current_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    snapshot_date: date,
    in_scope: Column | None = None,
    type1_cols: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Merge a full snapshot into the current versions and return the unchanged, closed and new versions.

    Both inputs must have the same columns, one row per key and a ``change_hash``. A current version stays
    open if it is unchanged in the snapshot, and is otherwise closed on the day before ``snapshot_date``.
    An incoming version is inserted if it is new or changed. A version that started on ``snapshot_date`` is
    replaced rather than closed, so loading a corrected snapshot leaves no empty range.

    If the snapshot covers only some keys, ``in_scope`` identifies them; the others stay open. For unchanged
    versions, ``type1_cols`` are overwritten with the snapshot's values. ``cluster_by`` is a subset of
    ``keys`` used to co-locate rows, so that their repeated values compress well.
    """
    is_incoming = F.col("_incoming")
    is_unchanged = F.col("_unchanged")
    key_window = Window.partitionBy(*keys).orderBy(is_incoming)
    other_hash = F.coalesce(
        F.lead("change_hash").over(key_window), F.lag("change_hash").over(key_window)
    )
    hash_matches = other_hash.eqNullSafe(F.col("change_hash"))
    stays_open = is_incoming | is_unchanged
    return (
        current_df.withColumn("_incoming", F.lit(False))
        .unionByName(incoming_df.withColumn("_incoming", F.lit(True)))
        .repartition(*(cluster_by or keys))
        .withColumn(
            "_unchanged", hash_matches if in_scope is None else hash_matches | ~in_scope
        )
        .withColumns(
            {
                name: F.when(hash_matches, F.lead(name).over(key_window)).otherwise(
                    F.col(name)
                )
                for name in type1_cols
            }
        )
        .filter(
            F.when(is_incoming, ~is_unchanged).otherwise(
                is_unchanged | (F.col("valid_from") != snapshot_date)
            )
        )
        .withColumn(
            "valid_to",
            F.when(stays_open, F.col("valid_to")).otherwise(
                snapshot_date - timedelta(days=1)
            ),
        )
        .withColumn("is_current", stays_open)
        .drop("_incoming", "_unchanged")
    )


def build_scd2_history(
    snapshots_df: DataFrame, calendar_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the full SCD2 history in one pass, equivalent to merging every delivery in order.

    ``snapshots_df`` has one row per ``dt`` and key, with a ``change_hash``. ``calendar_df`` is the feed's
    delivery calendar, with at most one row per day.

    A version is a maximal run of consecutive deliveries in which the key is present and unchanged. It takes
    its values from the run's first delivery and is valid from that date, or from ``HISTORY_START_DATE`` if
    that was the feed's first delivery. A row that continues earlier history may supply its own ``valid_from``.
    """
    join_keys = [
        name for name in calendar_df.columns if name not in ("previous_dt", "next_dt")
    ]
    window = Window.partitionBy(*keys).orderBy("dt")
    state = F.struct("dt", "change_hash")
    matches_previous = (
        F.lag(state)
        .over(window)
        .eqNullSafe(F.struct(F.col("previous_dt").alias("dt"), "change_hash"))
    )
    matches_next = (
        F.lead(state)
        .over(window)
        .eqNullSafe(F.struct(F.col("next_dt").alias("dt"), "change_hash"))
    )
    # After filtering to the first and last row of each run, lead() on a first row returns the run's last row.
    closing_dt = F.when(F.col("_last"), F.col("next_dt")).otherwise(
        F.lead("next_dt").over(window)
    )
    valid_from = F.when(F.col("previous_dt").isNull(), HISTORY_START_DATE).otherwise(
        F.col("dt")
    )
    if "valid_from" in snapshots_df.columns:
        valid_from = F.coalesce("valid_from", valid_from)
    return (
        snapshots_df.join(F.broadcast(calendar_df), join_keys)
        .withColumns({"_first": ~matches_previous, "_last": ~matches_next})
        .filter("_first OR _last")
        .withColumn("_closed_by", closing_dt)
        .filter("_first")
        .withColumns(
            {
                "valid_from": valid_from,
                "valid_to": end_date_from_next_start("_closed_by"),
                "is_current": F.col("_closed_by").isNull(),
            }
        )
        .drop("dt", "previous_dt", "next_dt", "_first", "_last", "_closed_by")
    )


def find_invalid_history_keys(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with overlapping versions, multiple current versions, or a current version that isn't open-ended.

    Versions are pre-aggregated by key and ``valid_from``, so even a heavily duplicated key is cheap to check.
    """
    is_current_but_closed = F.col("is_current") & ~F.col("valid_to").eqNullSafe(
        F.lit(OPEN_END_DATE)
    )
    by_start_df = versions_df.groupBy(*keys, "valid_from").agg(
        ((F.count("*") > 1) | F.bool_or(is_current_but_closed)).alias("broken"),
        F.count_if("is_current").alias("current"),
        F.max("valid_to").alias("valid_to"),
    )
    overlaps_previous = F.lag("valid_to").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    ) >= F.col("valid_from")
    return (
        by_start_df.withColumn("broken", F.col("broken") | overlaps_previous)
        .groupBy(*keys)
        .agg((F.bool_or("broken") | (F.sum("current") > 1)).alias("broken"))
        .filter("broken")
        .select(*keys)
    )
