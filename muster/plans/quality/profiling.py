"""Column-level data profiling for the flat HR tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.numbers import total
from muster.operators.reshape import union_by_name, union_with_source
from muster.run import Run
from muster.sources.schemas import FLAT_TABLES, SCHEMAS
from muster.sources.tables import create_literal_df

PROFILE_REPORT_TABLE = "flat_tables_profile"


def _to_sortable_value(name: str, kind: str) -> Column:
    """Build a struct with the value as ``text`` and a ``rank`` sort key that preserves its type's ordering."""
    value = F.col(name)
    text = (
        F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        if kind == "timestamp_ntz"
        else value.cast("string")
    )
    sort_keys = {
        "string": F.lit(None),
        "date": F.unix_date(value),
        "timestamp_ntz": F.unix_date(value.cast("date")),
    }
    return F.struct(
        F.lit(name).alias("column_name"),
        sort_keys.get(kind, value).cast("decimal(28,6)").alias("rank"),
        text.alias("text"),
    )


def flat_tables_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Profile each column of the flat tables: null, blank and distinct counts, min, max and most frequent value.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, and all metrics
    are derived from those counts. Ties for the most frequent value go to the smallest value.
    """
    run = Run.start(spark, data_dir, **settings)
    group_columns = ["table_name", "column_name"]
    unpivoted_dfs = {
        table: run.input(table).select(
            F.inline(
                F.array(
                    *map(_to_sortable_value, SCHEMAS[table], SCHEMAS[table].values())
                )
            )
        )
        for table in FLAT_TABLES
    }
    value_counts_df = (
        union_with_source("table_name", unpivoted_dfs)
        .groupBy(*group_columns, "rank", "text")
        .count()
    )
    schema_columns = [(table, name) for table in FLAT_TABLES for name in SCHEMAS[table]]
    text, count = F.col("text"), F.col("count")
    sortable_value = F.when(text.isNotNull(), F.struct("rank", "text"))
    profile_df = (
        union_by_name(
            [
                value_counts_df,
                create_literal_df(
                    spark, schema_columns, dict.fromkeys(group_columns, "string")
                ),
            ]
        )
        .groupBy(*group_columns)
        .agg(
            total(count).alias("row_count"),
            total(F.when(text.isNull(), count)).alias("null_count"),
            total(F.when(F.trim(text) == "", count)).alias("blank_count"),
            F.count(text).alias("distinct_count"),
            F.min(sortable_value).text.alias("min_value"),
            F.max(sortable_value).text.alias("max_value"),
            F.min(
                F.when(text.isNotNull(), F.struct(-count, "rank", "text"))
            ).text.alias("top_value"),
            F.max(F.when(text.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
    return Run.unstamped(run.store(PROFILE_REPORT_TABLE, profile_df))
