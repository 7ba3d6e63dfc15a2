"""Top-N selection, row numbering and ordered aggregation for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, quoted
from muster.session import checkpoint


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group. ``order_by`` must break all ties between distinct rows.

    Spark plans a filter on a row number as a window group limit that every task applies before the shuffle,
    so a skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")


def latest_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each group's row with the greatest ``order_col``, which must be non-null and unique within the group.

    This is an aggregation, so the optimizer knows the keys are unique and can eliminate a lookup join to
    the result when none of its columns is used.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[F.expr(f"max_by({name}, {order_col}) AS {name}") for name in value_cols]
    )


def global_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1 in ``place``. Only those rows move to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    A plain window would put a whole group in one task. Instead, the data is range-partitioned by ``keys``
    and ``order_by`` and summed per partition, and a group that spans several partitions is offset by its totals
    from the preceding ones. ``keys`` may be empty; together with ``order_by`` they must uniquely identify a row.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses and task retries.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_amount": amount}
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", F.struct(F.lit(0), *keys))
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            "_group", "_range", F.sum("_amount").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    return (
        partitioned_df.join(F.broadcast(offsets_df), ["_group", "_range"], "left")
        .withColumn(
            output_col,
            F.sum("_amount").over(local_window) + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_group", "_range", "_amount", "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1, distributing the work as in `with_running_total`."""
    return with_running_total(df, keys, order_by, F.lit(1), output_col)


def concat_sorted_by_group(
    df: DataFrame, key_col: str, text_col: str, separator: str, output_col: str
) -> DataFrame:
    """Concatenate each group's ``text_col`` values in sorted order, delimited by ``separator``.

    Range partitions are sorted and concatenated in parallel, so the final task for a skewed group
    only combines a few partial results. The concatenated value must still fit in a single row.
    """
    partials_df = (
        df.repartitionByRange(key_col, text_col)
        .withColumn("_range", F.spark_partition_id())
        .groupBy(key_col, "_range")
        .agg(
            F.array_join(F.sort_array(F.collect_list(text_col)), separator).alias(
                "_piece"
            )
        )
    )
    sorted_partials = F.sort_array(F.collect_list(F.struct("_range", "_piece")))[
        "_piece"
    ]
    return partials_df.groupBy(key_col).agg(
        F.array_join(sorted_partials, separator).alias(output_col)
    )
