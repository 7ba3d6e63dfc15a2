"""Ratios, exact rounding and banding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage as a double, or null if the denominator is zero."""
    return safe_divide(as_column(numerator) * 100, denominator)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals exactly, truncating towards zero; return null if the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return ``numerator / denominator`` as ``decimal(20, scale)``, rounding half away from zero.

    Spark's decimal division already rounds, so rounding again can incorrectly round up a quotient just
    below the midpoint. Truncating the exact quotient to ``scale + 1`` decimal places avoids double rounding.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = integer_divide(
        as_column(numerator) * scale_factor, as_column(denominator)
    )
    return F.round(scaled_quotient.cast("decimal(20,0)") / scale_factor, scale).cast(
        f"decimal(20,{scale})"
    )


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact percentage, rounded as in `rounded_ratio`."""
    return rounded_ratio(as_column(numerator) * 100, denominator, scale)


def rounded_mean(value: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded as in `rounded_ratio`."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


class Bands(NamedTuple):
    """Labelled ranges: ascending ``(label, exclusive upper bound)`` pairs and a catch-all label."""

    below: Sequence[tuple[str, float]]
    rest: str

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the first band whose upper bound exceeds the value. Nulls get the catch-all label."""
        value = as_column(value)
        return F.coalesce(
            *[F.when(value < upper_bound, label) for label, upper_bound in self.below],
            F.lit(self.rest),
        )
