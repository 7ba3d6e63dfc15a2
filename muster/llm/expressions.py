"""Building blocks for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns in a generator so that a ``select`` evaluates each once per row.

    Otherwise the optimizer inlines a column's expression where it is used, re-evaluating it for every
    reference in a filter or every row of a later ``explode``. Generator output cannot be inlined.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def safe_sequence(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Return the integers from ``start`` to ``stop`` inclusive.

    If ``stop < start``, where ``sequence`` would fail, the result is an empty array.
    """
    start = F.lit(start)
    return F.when(stop >= start, F.sequence(start, stop, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes (Hillis-Steele scan)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        numbers,
        lambda array: F.aggregate(
            safe_sequence(0, F.length(F.bin(F.size(array))) - 1), array, scan_step
        ),
    )
