"""Date parsing and arithmetic. Date ranges are inclusive at both ends."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, as_column

# Sentinel end date for open-ended ranges.
OPEN_END_DATE = date(9999, 12, 31)
# Valid-from date for a dimension's initial load, so that earlier facts also join to a version.
HISTORY_START_DATE = date(2000, 1, 1)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format; return null otherwise."""
    return parse_iso_date(
        F.regexp_replace(text, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2")
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    day = as_column(day)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def end_date_from_next_start(next_start: ColumnOrName) -> Column:
    """Return the day before ``next_start``, or `OPEN_END_DATE` if it is null."""
    return F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE))


def completed_years(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the completed years between two dates, or null if the end precedes the start.

    An anniversary of 29 February falls on 1 March in non-leap years.
    """
    key_diff = date_key(end_date) - date_key(start_date)
    return F.when(key_diff >= 0, F.floor(key_diff / 10_000)).cast("int")


def month_end(year: int, month: int) -> date:
    """Return the last day of a month."""
    return date(year, month, calendar.monthrange(year, month)[1])


def trailing_month_ends(as_of_date: date, count: int) -> list[date]:
    """Return the last ``count`` month-ends on or before ``as_of_date``, oldest first."""
    if count < 1:
        raise ValueError("At least one month is needed.")
    next_day = as_of_date + timedelta(days=1)
    open_month_index = next_day.year * 12 + next_day.month - 1
    return [
        month_end(index // 12, index % 12 + 1)
        for index in range(open_month_index - count, open_month_index)
    ]


def subtract_years(day: date, years: int) -> date:
    """Subtract years from a date, clamping 29 February to the 28th in non-leap years."""
    target_month_end = month_end(day.year - years, day.month)
    return target_month_end.replace(day=min(day.day, target_month_end.day))
