"""Resolve corrections and rescinds in transaction feeds.

A correction is a later transaction for the same employee and effective date, and a rescind notice
withdraws a transaction from one feed. The latest unrescinded entry for each day takes effect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.text import is_not_blank
from muster.operators.joins import lookup_join
from muster.operators.ranking import top_n_per_group
from muster.session import materialize

EMPLOYEE_DAY_KEY = ("employee_id", "transaction_effective_date")

# Skew threshold: an employee with more rows than this in a feed is a hot key and is spread across tasks.
_FLOOD = 2000


def get_rescinded_transactions(notices_df: DataFrame, feed_code: str) -> DataFrame:
    """Return one row per ``transaction_wid`` rescinded from a feed, with its earliest notice time as ``obsolete_at``."""
    feed_notices_df = notices_df.filter(F.col("idp_table") == feed_code)
    return feed_notices_df.groupBy("transaction_wid").agg(
        F.min("rescinded_moment").alias("obsolete_at")
    )


def mark_rescinded(
    feed_df: DataFrame, notices_df: DataFrame, feed_code: str
) -> DataFrame:
    """Drop rows with a blank ``employee_id`` and add ``obsolete_at``, which is null for unrescinded rows."""
    return lookup_join(
        feed_df.filter(is_not_blank("employee_id")),
        get_rescinded_transactions(notices_df, feed_code),
        "transaction_wid",
    )


def aggregate_by_employee_day(
    marked_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by employee and day and compute the named ``aggregates``."""
    return marked_df.groupBy(*EMPLOYEE_DAY_KEY).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def with_daily_resolution(
    feed_df: DataFrame,
    notices_df: DataFrame,
    feed_code: str,
    aggregates: Mapping[str, Column],
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    dedup_cols: list[str] | None = None,
) -> DataFrame:
    """Deduplicate the rows with a non-blank ``employee_id``, and add ``obsolete_at`` and the daily resolution columns.

    Args:
        aggregates: Aggregate expressions over the `mark_rescinded` rows of one employee and day.
        resolve: Derives the resolution columns from the aggregates. Its input may have one row per
            employee and day, or one per feed row.
        dedup_cols: The columns that identify duplicate rows; defaults to all columns.

    Rows are shuffled once, by employee, and resolved with window functions. Skewed employees are instead
    aggregated to one row per day, resolved and joined back, which Spark can spread across tasks.
    """

    def resolve_with_window(df: DataFrame) -> DataFrame:
        day_window = Window.partitionBy(*EMPLOYEE_DAY_KEY)
        has_date = F.col(EMPLOYEE_DAY_KEY[1]).isNotNull()
        marked_df = (
            mark_rescinded(df, notices_df, feed_code)
            .repartition("employee_id")
            .dropDuplicates(dedup_cols)
        )
        return resolve(
            marked_df.withColumns(
                {
                    name: F.when(has_date, aggregate.over(day_window))
                    for name, aggregate in aggregates.items()
                }
            )
        )

    def resolve_with_join(df: DataFrame) -> DataFrame:
        daily_df = resolve(
            aggregate_by_employee_day(
                mark_rescinded(df, notices_df, feed_code), aggregates
            )
        )
        return lookup_join(
            mark_rescinded(df.dropDuplicates(dedup_cols), notices_df, feed_code),
            daily_df.hint("merge"),
            EMPLOYEE_DAY_KEY,
        )

    row_counts_df = (
        feed_df.filter(is_not_blank("employee_id")).groupBy("employee_id").count()
    )
    hot_keys_df = materialize(
        row_counts_df.filter(F.col("count") > _FLOOD).select("employee_id")
    )
    if hot_keys_df.isEmpty():
        return resolve_with_window(feed_df)
    non_skewed_df, skewed_df = (
        lookup_join(feed_df, hot_keys_df, "employee_id", how)
        for how in ("left_anti", "left_semi")
    )
    return resolve_with_window(non_skewed_df).unionByName(resolve_with_join(skewed_df))


def is_not_rescinded() -> Column:
    """Return a condition that is true for the unrescinded rows of a `mark_rescinded` result."""
    return F.col("obsolete_at").isNull()


def select_daily_winners(
    marked_df: DataFrame, precedence: Sequence[Column], include_obsolete: bool = False
) -> DataFrame:
    """Select the first unrescinded row by ``precedence`` per employee and day, falling back to a rescinded row.

    With ``include_obsolete``, rescinded rows are ranked like any other, so they hide the rows they superseded.
    """
    return top_n_per_group(
        marked_df,
        EMPLOYEE_DAY_KEY,
        precedence if include_obsolete else [is_not_rescinded().desc(), *precedence],
    )


def winner_aggregates_by_kind(
    kind_conditions: Mapping[str, Column], identity_cols: Sequence[str]
) -> dict[str, Column]:
    """Build the per-day aggregate expressions that `resolve_days_by_kind` requires."""
    precedence = F.struct(
        F.col("transaction_entry_date").alias("entry"),
        (-F.col("sequence_number").cast("long")).alias("earliness"),
    )
    candidate = F.struct(
        precedence.alias("precedence"), F.struct(*identity_cols).alias("row")
    )
    return {
        "lead": F.max(F.when(is_not_rescinded(), precedence)),
        **{
            kind: F.max(F.when(is_not_rescinded() & is_kind, candidate))
            for kind, is_kind in kind_conditions.items()
        },
    }


def resolve_days_by_kind(daily_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Resolve a feed with one row per transaction and kind, given its daily `winner_aggregates_by_kind`.

    The day's latest unrescinded entry (``max_entry_ts``) and its lowest sequence number (``min_seq_num``)
    are computed across all kinds, so a correction that omits a kind withdraws it. Each kind's column
    holds the greatest ``identity_cols`` struct among its rows that match both, or null if none match.
    """
    resolution_exprs = {
        "max_entry_ts": "lead.entry",
        "min_seq_num": "int(-lead.earliness)",
        **{
            kind: f"if({kind}.precedence = lead AND lead.earliness IS NOT NULL, {kind}.row, NULL)"
            for kind in kinds
        },
    }
    return daily_df.withColumns(
        {name: F.expr(expr) for name, expr in resolution_exprs.items()}
    ).drop("lead")


def select_daily_winners_by_kind(
    marked_df: DataFrame,
    kind_conditions: Mapping[str, Column],
    identity_cols: Sequence[str],
) -> DataFrame:
    """Return one row per employee and day, with the columns computed by `resolve_days_by_kind`."""
    daily_df = resolve_days_by_kind(
        aggregate_by_employee_day(
            marked_df, winner_aggregates_by_kind(kind_conditions, identity_cols)
        ),
        kind_conditions,
    )
    return daily_df.select(
        *EMPLOYEE_DAY_KEY, "max_entry_ts", "min_seq_num", *kind_conditions
    )
