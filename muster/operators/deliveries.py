"""Feeds delivered as full snapshots: each ``dt`` contains every key, and a missing key is treated as deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.columns import matching_condition_names
from muster.functions.text import is_not_blank
from muster.operators.ranking import latest_per_group


def deduplicate_deliveries(
    feed_df: DataFrame, key_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Drop blank keys and keep the last loaded row for each delivery and key.

    ``within`` lists the columns that distinguish multiple feeds stored in one table.
    """
    return latest_per_group(
        feed_df.filter(is_not_blank(key_col)), [*within, "dt", key_col], "load_seq"
    )


def filter_latest_delivery(feed_df: DataFrame) -> DataFrame:
    """Return the raw rows of the feed's latest ``dt``. The date filter is pushed down to the scan."""
    return feed_df.filter(F.col("dt") == feed_df.select(F.max("dt")).scalar())


def get_latest_snapshot(feed_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest delivery with one row per key, cleaned as in `deduplicate_deliveries`."""
    return latest_per_group(
        filter_latest_delivery(feed_df).filter(is_not_blank(key_col)),
        [key_col],
        "load_seq",
    )


def build_delivery_calendar(
    feed_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per delivery, with the feed's ``previous_dt`` and ``next_dt``.

    A feed has at most one delivery per day, so its calendar is small enough for one window partition and a broadcast.
    """
    window = Window.partitionBy(*within).orderBy("dt")
    dates_df = feed_df.select(*within, "dt").distinct()
    return dates_df.withColumns(
        {"previous_dt": F.lag("dt").over(window), "next_dt": F.lead("dt").over(window)}
    )


def diff_deliveries(
    df: DataFrame, calendar_df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the changes between consecutive deliveries: ``dt``, the key, ``change_type`` and ``changed_columns``.

    ``df`` must have one row per delivery and key. Nulls and empty strings compare as equal.
    """
    window = Window.partitionBy(key_col).orderBy("dt")
    change_conditions = {
        name: F.expr(
            f"nvl(string({name}), '') != nvl(string(lag({name}) OVER (PARTITION BY {key_col} ORDER BY dt)), '')"
        )
        for name in tracked_cols
    }
    compared_df = df.join(F.broadcast(calendar_df), "dt").select(
        key_col,
        "dt",
        "previous_dt",
        "next_dt",
        F.lag("dt").over(window).eqNullSafe(F.col("previous_dt")).alias("stayed"),
        F.lead("dt").over(window).eqNullSafe(F.col("next_dt")).alias("stays"),
        F.array_join(matching_condition_names(change_conditions), "|").alias(
            "differences"
        ),
    )

    def build_change(
        condition: Column,
        date_col: str,
        change_type: str,
        changed_columns: Column | None = None,
    ) -> Column:
        details = F.lit(change_type).alias("change_type"), F.lit(changed_columns).cast(
            "string"
        ).alias("changed_columns")
        return F.when(
            condition, F.struct(F.col(date_col).alias("dt"), F.col(key_col), *details)
        )

    is_changed = (
        F.col("stayed")
        & F.col("previous_dt").isNotNull()
        & (F.col("differences") != "")
    )
    changes = F.array(
        build_change(~F.col("stayed"), "dt", "added"),
        build_change(is_changed, "dt", "changed", F.col("differences")),
        build_change(~F.col("stays"), "next_dt", "removed"),
    )
    return compared_df.select(F.inline(F.array_compact(changes)))
