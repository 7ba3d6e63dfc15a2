"""Exact statistics computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.numbers import safe_divide, total, integer_divide
from muster.operators.joins import lookup_join
from muster.operators.ranking import with_running_total
from muster.operators.reshape import union_by_name
from muster.session import checkpoint

# Features are treated as collinear if the determinant of their correlation matrix is below this value.
# The entries come from exact sums, so the rounding error is at most about 1e-15.
_SINGULARITY_TOLERANCE = 1e-14


def describe_by_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``mean``, exact ``median``, ``min`` and ``max`` of each group's non-null values.

    Spark's built-in median buffers all of a group's values in one task. This instead counts each distinct
    value and uses a distributed running total of the counts, in value order, to find the one or two
    middle values.
    """
    counts_df = checkpoint(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_times"))
    )
    # Wrap the keys in a struct to make the join null-safe.
    group_stats_df = counts_df.groupBy(F.struct(*keys).alias("_keys")).agg(
        F.sum("_times").alias("count"),
        safe_divide(
            F.sum(F.col(value_col) * F.col("_times").cast("decimal(14,0)")),
            F.sum("_times"),
        ).alias("mean"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    cumulative_df = with_running_total(
        counts_df, keys, [value_col], F.col("_times"), "_reached"
    ).withColumn("_keys", F.struct(*keys))
    is_middle_value = F.expr(
        "2 * _reached >= count AND 2 * (_reached - _times) <= count"
    )
    return (
        lookup_join(cumulative_df, group_stats_df, "_keys", "inner", is_middle_value)
        .groupBy(*keys, "count", "mean", "min", "max")
        .agg(F.avg(value_col).cast("double").alias("median"))
        .select(*keys, "count", "mean", "median", "min", "max")
    )


def histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram of a decimal column from its min to its max, including empty bins.

    Returns ``bin_no`` (1-based), ``bin_start``, ``bin_end`` and ``count``. Values are assigned with exact
    arithmetic to half-open bins, except that the last bin includes its end. If all values are equal, the
    range is widened by 0.5 on each side. If there are no non-null values, the result is empty.
    """
    counts_df = checkpoint(
        df.filter(F.col(value_col).isNotNull()).groupBy(value_col).count()
    )
    low, high = counts_df.agg(F.min(value_col), F.max(value_col)).first()
    empty_bins_df = df.sparkSession.range(
        0 if low is None else num_bins, numPartitions=1
    ).toDF("index")
    if low == high:
        low, high = (low or 0) - Decimal("0.5"), (high or 0) + Decimal("0.5")
    bin_index = F.least(
        integer_divide((F.col(value_col) - low) * num_bins, F.lit(high - low)),
        F.lit(num_bins - 1),
    )

    def bin_edge(edge_index: Column) -> Column:
        return safe_divide(
            edge_index.cast("int") * F.lit(high - low) + low * num_bins, F.lit(num_bins)
        )

    return (
        union_by_name(
            [counts_df.select(bin_index.alias("index"), "count"), empty_bins_df]
        )
        .groupBy("index")
        .agg(total("count").alias("count"))
        .select(
            (F.col("index") + 1).cast("int").alias("bin_no"),
            bin_edge(F.col("index")).alias("bin_start"),
            bin_edge(F.col("index") + 1).alias("bin_end"),
            "count",
        )
    )


def _determinant(matrix: list[list[str]]) -> str:
    """Build the determinant of a small matrix of SQL expressions by cofactor expansion along the first row."""
    if len(matrix) == 1:
        return matrix[0][0]
    terms = [
        f"{'-' if i % 2 else '+'} {entry} * {_determinant([row[:i] + row[i + 1 :] for row in matrix[1:]])}"
        for i, entry in enumerate(matrix[0])
    ]
    return f"({' '.join(terms)})"


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], response: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear regression of ``response`` on a few integer ``features`` per group. Inputs must be non-null.

    Returns ``sample_size``, ``intercept`` and a ``<feature>_effect`` for each feature. The coefficients are
    null if there is no unique solution. A single aggregation computes the moments for all groups, and the
    normal equations are solved in column expressions using Cramer's rule.
    """

    def exact_sum(*factors: str) -> str:
        return (
            f"sum({' * '.join(f'cast({name} AS decimal(10,0))' for name in factors)})"
        )

    covariances = [[f"_cov_{a}_{b}" for b in features] for a in features]
    moments = ["count(*) AS sample_size", f"avg({response}) AS _mean"]
    for a in features:
        moments += [
            f"avg({a}) AS _mean_{a}",
            f"covar_pop({a}, {response}) AS _response_{a}",
        ]
        moments += [
            f"double(count(*) * {exact_sum(a, b)} - {exact_sum(a)} * {exact_sum(b)}) / pow(count(*), 2) AS _cov_{a}_{b}"
            for b in features
        ]
    determinant = _determinant(covariances)
    is_solvable = f"{determinant} > {_SINGULARITY_TOLERANCE} * {' * '.join(f'_cov_{a}_{a}' for a in features)}"
    coefficients = {}
    for i, name in enumerate(features):
        cramer_matrix = [
            [*row[:i], f"_response_{a}", *row[i + 1 :]]
            for a, row in zip(features, covariances)
        ]
        coefficients[f"{name}_effect"] = F.expr(
            f"if({is_solvable}, {_determinant(cramer_matrix)} / {determinant}, NULL)"
        )
    intercept = " - ".join(
        ["_mean", *[f"{name}_effect * _mean_{name}" for name in features]]
    )
    fitted_df = df.groupBy(*keys).agg(*map(F.expr, moments)).withColumns(coefficients)
    return fitted_df.selectExpr(
        *keys, "sample_size", f"{intercept} AS intercept", *coefficients
    )
