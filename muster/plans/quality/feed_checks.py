"""Data quality checks that run on the raw feeds before loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.numbers import safe_percent, total
from muster.functions.text import is_not_blank
from muster.functions.workforce import normalize_organization_type
from muster.operators.checks import (
    Check,
    MetricQuery,
    expect_all_zero,
    row_count,
    run_checks,
)
from muster.operators.deliveries import (
    deduplicate_deliveries,
    build_delivery_calendar,
    diff_deliveries,
    filter_latest_delivery,
)
from muster.operators.reshape import (
    union_by_name,
    union_with_source,
    value_counts_by_source,
)
from muster.plans.mart.reference_dimensions import read_reference_feed
from muster.plans.mart.source_tables import TransactionFeeds, get_effective_jobs
from muster.plans.quality.results import record_findings
from muster.plans.staging.landed_feeds import POSITION_SCHEMA, POSITIONS_FEED
from muster.run import FOUNDING_DATE, Run
from muster.sources.delimited import FILE_KEY, LandedFiles, cast_to_schema
from muster.sources.schemas import EMPLOYEES_TABLE, FLAT_TRANSACTION_TABLES
from muster.sources.tables import read_table

# Alert when a delivery's row count differs from the previous delivery's by at least this percentage.
VOLUME_TOLERANCE_PERCENT = 5
# Allowed size difference between related feeds, and allowed year-over-year headcount change.
SIZE_TOLERANCE_PERCENT = 15
HEADCOUNT_TOLERANCE_PERCENT = 35

# The expected unique key of each raw table.
RAW_FEED_KEYS = {
    "worker_job": ("employee_id", "transaction_wid"),
    "worker_organization": ("employee_id", "transaction_wid", "organization_type"),
    "worker_compensation": ("employee_id", "transaction_wid"),
    "rescinded_transactions": ("transaction_wid",),
    EMPLOYEES_TABLE: ("employee_id",),
    **dict.fromkeys(FLAT_TRANSACTION_TABLES, ("transaction_id",)),
}


def _build_comparison_checks(
    category: str, sources: dict[str, DataFrame], violation_exprs: dict[str, str]
) -> MetricQuery:
    """Build checks comparing single-column sources. Each violation is a SQL aggregate over their value counts."""
    metrics = [
        F.expr(agg_expr).alias(name) for name, agg_expr in violation_exprs.items()
    ]
    return expect_all_zero(category, value_counts_by_source(sources).agg(*metrics))


def _count_distinct_where(condition: str) -> str:
    """Return a SQL aggregate counting the distinct non-null, non-empty values whose counts meet the condition."""
    return f"count_if(value != '' AND ({condition}))"


def feed_validation_suite(
    spark: SparkSession, data_dir: str, founded: date = FOUNDING_DATE, **settings
) -> DataFrame:
    """Reconcile the raw feeds: check row ratios, matching transactions, referential integrity and date validity."""
    run = Run.start(spark, data_dir, **settings)
    feeds = TransactionFeeds.of(run)
    transaction_ids = {
        name: feed.select("transaction_wid") for name, feed in feeds._asdict().items()
    }
    employee_ids = {
        "job": feeds.job.select("employee_id"),
        "profile": filter_latest_delivery(run.input("worker_profile")).select(
            "worker_id"
        ),
    }

    def get_organization_ids(org_type: str) -> DataFrame:
        return feeds.organization.filter(
            normalize_organization_type("organization_type") == org_type
        ).select("organization_id")

    def build_reference_check(
        name: str, foreign_keys_df: DataFrame, feed: str, column: str = "ref_id"
    ) -> MetricQuery:
        sources = {
            "used": foreign_keys_df,
            "listed": filter_latest_delivery(read_reference_feed(run, feed)).select(
                column
            ),
        }
        return _build_comparison_checks(
            "REFERENCES", sources, {name: _count_distinct_where("listed = 0")}
        )

    reconciliation_exprs = {
        "org_rows": "abs(nvl(sum(organization - 3 * job), 0))",
        "comp_rows": "abs(nvl(sum(pay - job), 0))",
        "comp_wids": _count_distinct_where("(job = 0) != (pay = 0)"),
        "org_wids": _count_distinct_where("organization > 0 AND job = 0"),
        "rescinded_wids": _count_distinct_where("job + organization + pay = 0"),
    }
    is_before_founding = F.col("transaction_effective_date") < founded
    metric_queries = [
        _build_comparison_checks("TRANSACTIONS", transaction_ids, reconciliation_exprs),
        _build_comparison_checks(
            "PEOPLE",
            employee_ids,
            {"employees": _count_distinct_where("job = 0 OR profile = 0")},
        ),
        build_reference_check(
            "job_profiles", feeds.job.select("job_profile_id"), "job_profile"
        ),
        build_reference_check("companies", get_organization_ids("company"), "company"),
        build_reference_check(
            "cost_centers", get_organization_ids("cost_center"), "cost_center"
        ),
        build_reference_check(
            "locations", feeds.job.select("location"), "location", "ref_name"
        ),
        expect_all_zero(
            "DATES",
            feeds.job.agg(F.count_if(is_before_founding).alias("before_founding")),
        ),
    ]
    results_df = record_findings(run, "feeds", run_checks(spark, metric_queries))
    return results_df.selectExpr("check_name", "actual AS violations", "status")


def feed_size_checks(
    spark: SparkSession,
    data_dir: str,
    tolerance: int = SIZE_TOLERANCE_PERCENT,
    headcount_range: tuple[int, int] | None = None,
    **settings,
) -> DataFrame:
    """Detect truncated or duplicated feeds by comparing the row counts of related feeds.

    Each transaction should have one job row, one pay row and three organization rows, and each profile a
    loadable position. The profile count is also compared with the previous delivery. The last year-end
    headcount is compared with ``headcount_range`` if given, otherwise with the prior year's headcount,
    if any. ``tolerance`` is a percentage.
    """
    run = Run.start(spark, data_dir, **settings)
    feeds = TransactionFeeds.of(run)
    profiles_df = run.input("worker_profile")
    earlier_profiles_df = profiles_df.filter(
        F.col("dt") < profiles_df.select(F.max("dt")).scalar()
    )
    position_files = LandedFiles.of(
        filter_latest_delivery(
            run.input("feed_lines").filter(F.col("feed") == POSITIONS_FEED)
        )
    )

    def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
        return row_count(df.filter(is_not_blank(key)).select(key).distinct())

    def get_year_end_headcount(years_back: int) -> DataFrame:
        year_end = F.lit(date(run.data_date.year - years_back, 12, 31))
        is_effective = year_end.between(
            F.col("transaction_effective_date"), F.col("end_date")
        )
        return row_count(get_effective_jobs(run).filter(F.col("active") & is_effective))

    counts = {
        "job_rows": row_count(feeds.job),
        "pay_rows": row_count(feeds.pay),
        "organization_rows": row_count(feeds.organization),
        "profiles": count_distinct_keys(
            filter_latest_delivery(profiles_df), "worker_id"
        ),
        "earlier_profiles": count_distinct_keys(
            filter_latest_delivery(earlier_profiles_df), "worker_id"
        ),
        "positions": count_distinct_keys(
            cast_to_schema(position_files.records(POSITION_SCHEMA), POSITION_SCHEMA),
            "position_id",
        ),
        "headcount": get_year_end_headcount(1),
        "earlier_headcount": get_year_end_headcount(2),
    }
    min_headcount, max_headcount = headcount_range or (
        f"earlier_headcount * {100 - HEADCOUNT_TOLERANCE_PERCENT} DIV 100",
        f"if(earlier_headcount = 0, profiles, earlier_headcount * {100 + HEADCOUNT_TOLERANCE_PERCENT} DIV 100)",
    )
    bounds = {
        "enough_job_rows": (
            "job_rows",
            ">=",
            f"greatest(pay_rows * {100 - tolerance} DIV 100, 1)",
        ),
        "enough_pay_rows": ("pay_rows", ">=", f"job_rows * {100 - tolerance} DIV 100"),
        "enough_organization_rows": (
            "organization_rows",
            ">=",
            f"3 * job_rows * {100 - tolerance} DIV 100",
        ),
        "enough_profiles": (
            "profiles",
            ">=",
            f"greatest(earlier_profiles * {100 - tolerance} DIV 100, 1)",
        ),
        "enough_positions": (
            "positions",
            ">=",
            f"profiles * {100 - tolerance} DIV 100",
        ),
        "not_too_many_positions": (
            "positions",
            "<=",
            f"profiles * {100 + tolerance} DIV 100",
        ),
        "headcount_not_too_low": ("headcount", ">=", min_headcount),
        "headcount_not_too_high": ("headcount", "<=", max_headcount),
    }
    metrics_df = union_by_name(
        count_df.toDF(name) for name, count_df in counts.items()
    ).agg(*[total(name).alias(name) for name in counts])
    metrics_df = metrics_df.selectExpr(
        "*", *[f"{bound} AS {name}" for name, (_, _, bound) in bounds.items()]
    )
    checks = [
        Check("SIZE", name, metric, comparison, name)
        for name, (metric, comparison, _) in bounds.items()
    ]
    results_df = record_findings(
        run, "feed_sizes", run_checks(spark, [MetricQuery(lambda: metrics_df, checks)])
    )
    return results_df.select("check_name", "actual", "expected", "status")


def find_duplicate_keys(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Return the duplicated non-null keys with their total and distinct row counts."""
    row_counts_df = (
        df.dropna(subset=list(key_columns))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        row_counts_df.groupBy(F.concat_ws("|", *key_columns).alias("key_value"))
        .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("distinct_rows"))
        .filter("occurrences > 1")
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables, distinguishing exact duplicates from conflicting rows."""
    reports = {
        name: find_duplicate_keys(read_table(spark, data_dir, name), key_columns)
        for name, key_columns in RAW_FEED_KEYS.items()
    }
    return union_with_source("table_name", reports)


def _count_data_lines_per_file(lines_df: DataFrame) -> DataFrame:
    """Count each file's non-empty, non-header lines as ``rows``."""
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    non_empty_header_count = (
        F.min(non_empty_line_no).eqNullSafe(F.min("line_no")).cast("int")
    )
    return (
        lines_df.groupBy(*FILE_KEY)
        .agg((F.count(non_empty_line_no) - non_empty_header_count).alias("rows"))
        .drop("file_name")
    )


def load_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's row count with the feed's previous delivery to detect truncated or duplicated files."""
    volumes = {
        "feed_lines": _count_data_lines_per_file(
            read_table(spark, data_dir, "feed_lines")
        ),
        "reference_feeds": read_table(spark, data_dir, "reference_feeds").selectExpr(
            "feed", "dt", "1L AS rows"
        ),
        **{
            name: read_table(spark, data_dir, name).selectExpr(
                f"'{name}' AS feed", "dt", "1L AS rows"
            )
            for name in ("department_hierarchy", "worker_profile")
        },
    }
    previous_count = F.col("previous_count")
    difference = F.col("difference")
    within_tolerance = (difference == 0) | (
        F.abs(difference) * 100 < previous_count * VOLUME_TOLERANCE_PERCENT
    )
    return (
        union_with_source("table_name", volumes)
        .groupBy("table_name", "feed", "dt")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn(
            "previous_count",
            F.lag("row_count").over(
                Window.partitionBy("table_name", "feed").orderBy("dt")
            ),
        )
        .withColumn("difference", F.col("row_count") - previous_count)
        .withColumn("variance_percent", safe_percent(difference, previous_count))
        .withColumn(
            "status",
            F.when(previous_count.isNull(), "FIRST")
            .when(within_tolerance, "OK")
            .otherwise("ALERT"),
        )
    )


def delivery_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workers added, removed or changed between consecutive profile deliveries, with the changed columns."""
    profiles_df = read_table(spark, data_dir, "worker_profile")
    tracked_columns = [
        name
        for name in profiles_df.columns
        if name not in ("load_seq", "dt", "worker_id")
    ]
    return diff_deliveries(
        deduplicate_deliveries(profiles_df, "worker_id"),
        build_delivery_calendar(profiles_df),
        "worker_id",
        tracked_columns,
    )
