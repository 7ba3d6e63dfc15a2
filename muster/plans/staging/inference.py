"""Schema inference for feeds that have no declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from muster.functions.dates import parse_iso_date
from muster.functions.text import empty_to_null
from muster.operators.reshape import union_by_name
from muster.plans.staging.landed_feeds import (
    get_feed_columns,
    get_feed_names,
    get_staging_table_name,
    write_staging_table,
)
from muster.run import Run
from muster.session import checkpoint, run_concurrently
from muster.sources.delimited import LandedFiles, cast_to_schema, to_table_column_name

log = logging.getLogger(__name__)

_MAX_INTEGER_DIGITS = 18
_MAX_PRECISION = 38
_INTEGER_PATTERN = rf"-?\d{{1,{_MAX_INTEGER_DIGITS}}}"


def infer_types(files: LandedFiles) -> DataFrame:
    """Return the narrowest ``inferred_type`` that fits every value, with counts and sizes, per feed and column.

    No sampling is used, so a single non-conforming value widens the type. Blank values are ignored.
    """
    value = F.col("value")
    type_checks = {
        "integer": value.rlike(rf"\A{_INTEGER_PATTERN}\z"),
        "decimal": value.rlike(rf"\A{_INTEGER_PATTERN}(\.\d+)?\z"),
        "date": F.when(value.isNotNull(), parse_iso_date(value).isNotNull()),
        "boolean": value.rlike(r"(?i)\A(true|false)\z"),
    }
    values_df = (
        files.well_formed()
        .select(
            "feed",
            F.inline(F.arrays_zip("columns", "fields")).alias("column_name", "value"),
        )
        .withColumn("value", empty_to_null(F.trim(value)))
    )
    header_columns_df = files.headers.select(
        "feed", F.explode("columns").alias("column_name")
    )
    narrowest_type = F.coalesce(
        *[
            F.when(F.bool_and(condition), type_name)
            for type_name, condition in type_checks.items()
        ],
        F.lit("string"),
    )
    decimal_point_pos = F.nullif(F.instr(value, "."), F.lit(0))
    return (
        union_by_name([values_df, header_columns_df])
        .groupBy("feed", "column_name")
        .agg(
            narrowest_type.alias("inferred_type"),
            F.count(value).alias("value_count"),
            F.coalesce(F.max(F.length(value)), F.lit(0)).alias("max_length"),
            F.max(F.length(value) - decimal_point_pos).alias("scale"),
            F.max(F.length(F.regexp_extract(value, r"\A-?0*(\d*)", 1))).alias(
                "whole_digits"
            ),
        )
    )


def _exceeds_max_precision(column: Row) -> bool:
    """Return whether a decimal column exceeds Spark's maximum decimal precision."""
    return (
        column.inferred_type == "decimal"
        and column.whole_digits + column.scale > _MAX_PRECISION
    )


def _to_spark_type(column: Row) -> str:
    """Return the Spark type that holds every value of an inferred column without loss."""
    if column.inferred_type != "decimal":
        return "bigint" if column.inferred_type == "integer" else column.inferred_type
    precision = min(_MAX_INTEGER_DIGITS + column.scale, _MAX_PRECISION)
    return (
        "string"
        if _exceeds_max_precision(column)
        else f"decimal({precision},{column.scale})"
    )


def feed_schema_inference(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Infer each landed feed's column types from all its values, and stage the feed with those types.

    Decimal columns that need more than 38 digits remain strings and are listed under ``kept_as_text`` in the table metadata.
    """
    run = Run.start(spark, data_dir, **settings)
    files = LandedFiles.of(run.input("feed_lines"))
    inferred_df = checkpoint(infer_types(files))

    def stage_feed(feed: str) -> DataFrame:
        feed_files = files.of_feed(feed)
        columns = inferred_df.filter(F.col("feed") == feed).collect()
        if overflow_columns := sorted(
            column.column_name for column in columns if _exceeds_max_precision(column)
        ):
            log.warning(
                "Feed %s has decimals of over 38 digits, which stay text: %s.",
                feed,
                ", ".join(overflow_columns),
            )
        schema = {
            to_table_column_name(column.column_name): _to_spark_type(column)
            for column in columns
        }
        typed_df = cast_to_schema(
            feed_files.records(get_feed_columns(feed_files)), schema
        )
        return write_staging_table(
            run,
            get_staging_table_name(feed, "inferred"),
            typed_df,
            notes={"kept_as_text": overflow_columns},
        )

    run_concurrently(spark, stage_feed, get_feed_names(files))
    return inferred_df.drop("scale", "whole_digits")
