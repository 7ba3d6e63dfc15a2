"""Import folders of delimited files into the mart's input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.checks import DataQualityError
from muster.operators.ranking import with_row_number
from muster.operators.reshape import union_by_name
from muster.plans.staging.landed_feeds import (
    MAX_ERRORS_PER_FILE,
    POSITIONS_FEED,
    find_failed_files,
)
from muster.run import Run
from muster.session import run_concurrently
from muster.sources.delimited import (
    LINE_KEY,
    LandedFiles,
    cast_to_schema,
    read_landed_lines,
)
from muster.sources.schemas import SCHEMAS, MART_FEEDS
from muster.sources.tables import create_literal_df

# Must be non-null in any feed that has them; a transaction or notice can't be processed otherwise.
REQUIRED_COLUMNS = (
    "transaction_wid",
    "transaction_effective_date",
    "transaction_entry_date",
    "transaction_entry_moment",
    "position_id",
    "organization_id",
    "organization_type",
    "idp_table",
    "rescinded_moment",
)

# The reference feeds share one table. This maps its columns to the feed-specific header names.
REFERENCE_HEADER_ALIASES = {
    "ref_id": (
        "company_id",
        "cost_center_id",
        "location_id",
        "grade_id",
        "job_profile_id",
        "matrix_organization_id",
    ),
    "ref_name": (
        "company_name",
        "cost_center_name",
        "location_name",
        "grade_name",
        "job_profile_name",
        "matrix_organization_name",
    ),
    "subtype": ("company_subtype", "location_type", "matrix_organization_subtype"),
    "inactive": ("inactive_flag",),
    "currency_code": ("company_currency", "grade_profile_currency_code"),
    "salary_range_minimum": ("grade_profile_salary_range_minimum",),
    "salary_range_midpoint": ("grade_profile_salary_range_midpoint",),
    "salary_range_maximum": ("grade_profile_salary_range_maximum",),
    "description": ("job_profile_description",),
}


def _read_landed_files(run: Run, table: str, aliases: Mapping[str, str]) -> LandedFiles:
    lines_df = read_landed_lines(
        run.spark, table, f"{run.data_dir}/{table}", run.data_date
    )
    if table == "reference_feeds":
        lines_df = lines_df.withColumn("feed", F.substring_index("file_name", "/", 1))
        aliases = {
            header: column
            for column, headers in REFERENCE_HEADER_ALIASES.items()
            for header in headers
        } | aliases
    return LandedFiles.of(lines_df).with_aliases(aliases)


def _import_feed(
    run: Run, table: str, allowance: int, aliases: Mapping[str, str]
) -> tuple[str, int, int]:
    """Load a feed into ``table`` and its rejected lines into ``<table>_errors``; return the name and both counts."""
    if table == "feed_lines":
        lines_df = read_landed_lines(
            run.spark, POSITIONS_FEED, f"{run.data_dir}/{POSITIONS_FEED}", run.data_date
        )
        return table, run.store(table, lines_df).count(), 0

    files = _read_landed_files(run, table, aliases)
    schema = {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name not in ("feed", "dt", "load_seq")
    }
    records_df = cast_to_schema(files.records(schema), schema)
    has_required_values = F.expr(
        " AND ".join(
            [
                "true",
                *[f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS if name in schema],
            ]
        )
    )
    incomplete_df = records_df.filter(~has_required_values).select(
        *LINE_KEY, F.lit("missing_value").alias("reason")
    )
    rejected_df = run.store(
        f"{table}_errors", union_by_name([files.malformed(), incomplete_df])
    )
    # Fail the whole feed: skipping a file would make its rows look deleted in a full snapshot.
    if not find_failed_files(rejected_df, allowance).isEmpty():
        raise DataQualityError(
            f"A file of {table} has over {allowance} bad lines; see {table}_errors."
        )

    records_df = records_df.filter(has_required_values)
    if "load_seq" in SCHEMAS[table]:
        records_df = with_row_number(
            records_df, [], ["dt", "file_name", "line_no"], "load_seq"
        )
    loaded_df = run.store(
        table, records_df.selectExpr(*SCHEMAS[table], "file_name AS source_file")
    )
    return table, loaded_df.count(), rejected_df.count()


def mart_feeds_import(
    spark: SparkSession,
    data_dir: str,
    allowance: int = MAX_ERRORS_PER_FILE,
    aliases: Mapping[str, str] | None = None,
    **settings,
) -> DataFrame:
    """Import the mart's feeds from delimited files, so ``output`` can be used as the daily batch's input.

    ``data_dir`` contains one folder per input table, plus ``positions`` for the position files.
    ``reference_feeds`` contains one subfolder per feed. Full snapshots go in ``dt=yyyy-MM-dd`` partition
    folders. Columns are matched by normalized name; ``aliases`` maps alternative header names to them.
    """
    run = Run.start(spark, data_dir, **settings)
    load_counts = run_concurrently(
        spark,
        lambda table: _import_feed(run, table, allowance, dict(aliases or {})),
        MART_FEEDS,
    )
    return create_literal_df(
        spark,
        load_counts,
        {"table_name": "string", "rows_loaded": "bigint", "lines_rejected": "bigint"},
    )
