"""Operations on effective-dated rows.

Inputs have at most one row per key and date, so the size of a window partition is bounded by the number
of calendar days, regardless of how many raw transactions the key has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.dates import OPEN_END_DATE, end_date_from_next_start
from muster.operators.joins import lookup_join
from muster.operators.ranking import top_n_per_group
from muster.operators.reshape import union_by_name


def _window_spec_sql(key: str, date_col: str) -> str:
    """Return a SQL window spec by key and date. With many expressions, SQL is much cheaper to build than Columns."""
    return f"PARTITION BY {key} ORDER BY {date_col}"


def end_date(key: str, date_col: str, starts: Column | None = None) -> Column:
    """Return the day before the key's next row, or the open end date if there is none.

    If ``starts`` is given, only rows with a later date that match this condition are considered.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    if starts is None:
        return end_date_from_next_start(F.lead(date_col).over(window))
    # Sort descending to get a growing frame, which is linear; a shrinking frame would be quadratic.
    later_dates_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return end_date_from_next_start(
        F.min(F.when(starts, F.col(date_col))).over(later_dates_window)
    )


def with_prior_values(
    df: DataFrame, key: str, date_col: str, columns: Iterable[str]
) -> DataFrame:
    """Add ``prior_<column>`` for each of ``columns``, holding its value in the key's previous row."""
    return df.selectExpr(
        "*",
        *[
            f"lag({name}) OVER ({_window_spec_sql(key, date_col)}) AS prior_{name}"
            for name in columns
        ],
    )


def with_last_change_dates(
    df: DataFrame, key: str, date_col: str, tracked_cols: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``tracked_cols``, add ``name`` with the date the column last changed.

    The date is null where the value is null. Reverting to an earlier value counts as a change.
    """
    window_spec = _window_spec_sql(key, date_col)
    change_dates = {
        name: F.expr(
            f"if({column} <=> lag({column}) OVER ({window_spec}), NULL, {date_col})"
        )
        for name, column in tracked_cols.items()
    }
    last_change_dates = {
        name: F.expr(
            f"if({column} IS NULL, NULL, max({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING))"
        )
        for name, column in tracked_cols.items()
    }
    return df.withColumns(change_dates).withColumns(last_change_dates)


def join_as_of(
    key: str,
    date_col: str,
    states: Sequence[DataFrame],
    updates: Sequence[DataFrame] = (),
) -> DataFrame:
    """As-of join multiple sources, returning the values in effect for each key and date found in any of them.

    A row from ``states`` overwrites all of that source's columns, including with nulls. A row from
    ``updates`` sets only its non-null columns. Sources must not share columns other than the key and date.
    ``next_day`` is the date of the key's next row, or null.

    The sources are unioned and forward-filled with one sort per key, which avoids the fan-out of a range
    join. Each column is filled independently, so Spark can prune unused columns all the way down to the
    scans.
    """
    sources = [*states, *updates]
    window_spec = _window_spec_sql(key, date_col)
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    fill_exprs = []
    for source_index, source_df in enumerate(sources):
        for name in source_df.columns:
            if name in (key, date_col):
                continue
            # Wrap in a struct to distinguish this source's explicit nulls from nulls added by the union.
            state_expr = f"(last(if(_source = {source_index}, struct({name}), NULL), true) {running_window}).{name}"
            update_expr = f"last({name}, true) {running_window}"
            fill_exprs.append(
                f"{state_expr if source_index < len(states) else update_expr} AS {name}"
            )
    events_df = union_by_name(
        source_df.withColumn("_source", F.lit(source_index))
        for source_index, source_df in enumerate(sources)
    )
    filled_df = events_df.selectExpr(
        key, date_col, *fill_exprs, f"lead({date_col}) OVER ({window_spec}) AS next_day"
    )
    return filled_df.filter(f"NOT next_day <=> {date_col}")


def contains_month_end(
    start_col: str, end_col: str, month_ends: Sequence[date]
) -> Column:
    """Return whether a date range contains any of ``month_ends``, which must be consecutive."""
    return F.last_day(F.greatest(start_col, F.lit(month_ends[0]))) <= F.least(
        end_col, F.lit(month_ends[-1])
    )


def explode_month_ends(
    df: DataFrame,
    start_col: str,
    end_col: str,
    month_ends: Sequence[date],
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per month-end in its date range. ``month_ends`` must be consecutive.

    Month-ends are generated per row, so no calendar join is needed and the cost scales with the output size.
    """
    first_month = F.trunc(F.greatest(start_col, F.lit(month_ends[0])), "month")
    end_month_exclusive = F.trunc(
        F.date_add(F.least(end_col, F.lit(month_ends[-1])), 1), "month"
    )
    return (
        df.filter(contains_month_end(start_col, end_col, month_ends))
        .withColumn(
            "_month",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.months_between(end_month_exclusive, first_month).cast("int"),
                )
            ),
        )
        .withColumn(output_col, F.date_sub(F.add_months(first_month, "_month"), 1))
        .drop("_month")
    )


def resolve_overlaps(
    ranges_df: DataFrame, key: str, priority_cols: Sequence[str]
) -> DataFrame:
    """Split each key's overlapping ``valid_from`` to ``valid_to`` ranges into non-overlapping segments.

    Each segment takes its values from the covering row that sorts first by ``priority_cols``. Rows with
    identical dates are deduplicated first, so the cost per key depends on its distinct dates, not its row count.
    """
    ranges_df = top_n_per_group(
        ranges_df, [key, "valid_from", "valid_to"], priority_cols
    )
    day_after_end = F.when(F.col("valid_to") < OPEN_END_DATE, F.date_add("valid_to", 1))
    segments_df = (
        ranges_df.select(
            key,
            F.explode(F.array_compact(F.array("valid_from", day_after_end))).alias(
                "_start"
            ),
        )
        .distinct()
        .withColumn("_end", end_date(key, "_start"))
    )
    candidates_df = lookup_join(
        ranges_df,
        segments_df,
        key,
        "inner",
        F.expr("_start BETWEEN valid_from AND valid_to"),
    )
    resolved_df = top_n_per_group(candidates_df, [key, "_start"], priority_cols).drop(
        "valid_from", "valid_to"
    )
    return resolved_df.withColumnsRenamed({"_start": "valid_from", "_end": "valid_to"})


def audit_range_continuity(ranges_df: DataFrame, key: str) -> DataFrame:
    """Compare each range with the key's previous one, adding ``previous_valid_to``, ``finding`` and ``gap_days``."""
    previous_end = F.lag("valid_to").over(Window.partitionBy(key).orderBy("valid_from"))
    days_between = F.datediff("valid_from", "previous_valid_to") - 1
    finding = (
        F.when(F.col("valid_to") < F.col("valid_from"), "REVERSED")
        .when(days_between.isNull(), "FIRST")
        .when(days_between < 0, "OVERLAPPING")
        .when(days_between > 0, "GAP")
        .otherwise("CONTINUOUS")
    )
    return ranges_df.withColumn("previous_valid_to", previous_end).withColumns(
        {"finding": finding, "gap_days": F.when(finding == "GAP", days_between)}
    )


def fill_range_gaps(ranges_df: DataFrame, key: str) -> DataFrame:
    """Make each key's ranges contiguous, returning the key and ``valid_from, valid_to, is_gap, was_cut``.

    Reversed ranges are dropped, a range that overlaps the next one is truncated, and each gap between two
    ranges becomes a separate row.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    max_end = F.col("_limit")
    day_before_next_start = F.date_sub(
        F.lead(start).over(Window.partitionBy(key).orderBy(start)), 1
    )

    def build_range(
        valid_from: Column, valid_to: Column, is_gap: bool, was_cut: Column
    ) -> Column:
        return F.struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            F.lit(is_gap).alias("is_gap"),
            was_cut.alias("was_cut"),
        )

    truncated_range = build_range(
        start, F.least(end, max_end), False, F.least(end, max_end) < end
    )
    gap_range = F.when(
        end < max_end, build_range(F.date_add(end, 1), max_end, True, F.lit(False))
    )
    bounded_df = ranges_df.filter(start <= end).withColumn(
        "_limit", day_before_next_start
    )
    return bounded_df.select(
        key, F.inline(F.array_compact(F.array(truncated_range, gap_range)))
    )
