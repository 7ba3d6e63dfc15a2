"""Helpers for unioning DataFrames and computing multiple groupings in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but prepend a ``source_col`` column holding each DataFrame's name."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def expand_grouping_sets(
    df: DataFrame,
    output_cols: Sequence[str],
    grouping_sets: Mapping[str, Sequence[ColumnOrName]],
) -> DataFrame:
    """Repeat each row once per grouping set, so that one scan and one ``groupBy`` cover all of them.

    The first of ``output_cols`` holds the grouping set's name. The rest hold its values cast to string,
    padded with nulls if it has fewer values than columns.
    """
    name_col, *value_cols = output_cols

    def build_grouping_struct(name: str, values: Sequence[ColumnOrName]):
        padded = [
            *map(as_column, values),
            *[F.lit(None)] * (len(value_cols) - len(values)),
        ]
        fields = [
            value.cast("string").alias(col_name)
            for col_name, value in zip(value_cols, padded, strict=True)
        ]
        return F.struct(F.lit(name).alias(name_col), *fields)

    return df.select(
        "*",
        F.inline(
            F.array(
                *[
                    build_grouping_struct(name, values)
                    for name, values in grouping_sets.items()
                ]
            )
        ),
    )


def value_counts_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compare single-column DataFrames, returning one row per ``value`` with its count in each source.

    Set difference, subset and equality checks can then be written as filters on this one aggregation.
    """
    values_df = union_with_source(
        "_source", {name: df.toDF("value") for name, df in sources.items()}
    )
    return values_df.groupBy("value").agg(
        *[F.count_if(F.col("_source") == name).alias(name) for name in sources]
    )
