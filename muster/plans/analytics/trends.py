"""Long-term trends from the mart: attrition, fiscal quarters, restatements, value distributions and monthly movers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.dates import trailing_month_ends
from muster.functions.numbers import safe_percent
from muster.functions.text import is_not_blank
from muster.operators.joins import lookup_join
from muster.operators.ranking import top_n_per_group
from muster.operators.reshape import (
    expand_grouping_sets,
    union_by_name,
    union_with_source,
)
from muster.plans.mart.calendar import calendar_days
from muster.plans.mart.headcount import RESTATEMENT_MONTHS, build_snapshots
from muster.plans.mart.movement import get_movements
from muster.plans.mart.source_tables import TransactionFeeds, get_effective_jobs
from muster.plans.mart.worker_dimensions import (
    build_history_from_feeds,
    latest_profiles,
)
from muster.run import FOUNDING_DATE, Run
from muster.session import checkpoint
from muster.sources.tables import read_table

TOP_ETHNIC_GROUP_COUNT = 8
_MONTHS_PER_WORD = 64

# HyperLogLog with 2^14 registers is near-exact at low cardinality and has a 0.8% standard error at high cardinality.
SKETCH_PRECISION = 14


def year_end_headcount_attrition(
    spark: SparkSession, data_dir: str, first_year: int = FOUNDING_DATE.year, **settings
) -> DataFrame:
    """Return year-end headcount, hires, terminations and attrition for each year since ``first_year``."""
    run = Run.start(spark, data_dir, **settings)
    # A job row is effective at year end for every year in [own_year, next_year).
    counts_by_year_range = (
        get_effective_jobs(run)
        .groupBy(
            F.year("transaction_effective_date").alias("own_year"),
            F.expr(
                "year(end_date) + int(month(end_date) = 12 AND day(end_date) = 31)"
            ).alias("next_year"),
        )
        .agg(
            F.count_if("active").alias("active"),
            F.count_if(F.col("action") == "Hire").alias("hires"),
            F.count_if(F.col("action") == "Termination").alias("terminations"),
        )
    )
    # Add a placeholder row so that every year appears even when there are no job rows.
    return (
        union_by_name([counts_by_year_range, spark.range(1, numPartitions=1)])
        .withColumn(
            "calendar_year",
            F.explode(F.lit(list(range(first_year, run.data_date.year + 1)))),
        )
        .groupBy("calendar_year")
        .agg(
            F.expr(
                "sum(if(own_year <= calendar_year AND calendar_year < next_year, active, 0)) AS headcount"
            ),
            F.expr("sum(if(own_year = calendar_year, hires, 0)) AS hires"),
            F.expr(
                "sum(if(own_year = calendar_year, terminations, 0)) AS terminations"
            ),
        )
        .withColumn(
            "attrition_percent",
            safe_percent("terminations", F.greatest("headcount", F.lit(1))),
        )
    )


def fiscal_quarter_movements(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Count hires, terminations, promotions, and weekend and holiday movements per fiscal quarter.

    Movements with no match in the day dimension are grouped into one row with a null fiscal year.
    """
    count_columns = {
        "hires": "hire_count",
        "terminations": "termination_count",
        "promotions": "promotion_count",
    }
    daily_counts = (
        get_movements(Run.start(spark, data_dir, **settings))
        .groupBy("day_sk")
        .agg(
            F.count("*").alias("movements"),
            *[F.sum(column).alias(name) for name, column in count_columns.items()],
        )
    )
    return (
        daily_counts.join(calendar_days(spark), "day_sk", "left")
        .groupBy(
            F.col("fiscal_year_num").alias("fiscal_year"),
            F.col("fiscal_quarter_num").alias("fiscal_quarter"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("movements", *count_columns)],
            F.expr("sum(if(is_weekend, movements, 0)) AS on_weekends"),
            F.expr(
                "sum(if(is_canada_holiday OR is_us_holiday, movements, 0)) AS on_holidays"
            ),
        )
    )


def headcount_restatement_impact(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    months: int = RESTATEMENT_MONTHS,
    **settings,
) -> DataFrame:
    """Measure how late-arriving entries, corrections and rescinds changed the headcounts reported before ``since``.

    ``since`` defaults to the start of the year. Added and removed workers are counted separately because they
    can cancel out in the total.
    """
    run = Run.start(spark, data_dir, **settings)
    since = since or run.data_date.replace(month=1, day=1)
    month_ends = trailing_month_ends(since - timedelta(days=1), months)
    feeds = TransactionFeeds.of(run)
    snapshots_by_view = {
        name: build_snapshots(
            build_history_from_feeds(view_feeds, run.data_date), month_ends
        ).filter("headcount = 1")
        for name, view_feeds in (
            ("reported", feeds.known_before(since)),
            ("restated", feeds),
        )
    }
    # Encode each worker's months as a bitmask so that a task holds one entry per worker, not one per snapshot.
    month_index = F.months_between("snapshot_date", F.lit(month_ends[0])).cast("int")
    return (
        union_with_source("view", snapshots_by_view)
        .withColumns(
            {
                "first_month": month_index - month_index % _MONTHS_PER_WORD,
                "bit": month_index % _MONTHS_PER_WORD,
            }
        )
        .groupBy("employee_id", "first_month")
        .agg(
            *[
                F.expr(f"bit_or(if(view = '{name}', 1L << bit, 0L)) AS {name}")
                for name in snapshots_by_view
            ]
        )
        .withColumn("bit", F.explode(F.lit(list(range(min(months, _MONTHS_PER_WORD))))))
        .withColumns({name: F.getbit(name, "bit") == 1 for name in snapshots_by_view})
        .filter("reported OR restated")
        .withColumn(
            "snapshot_date",
            F.get(F.lit(list(month_ends)), F.col("first_month") + F.col("bit")),
        )
        .groupBy("snapshot_date")
        .agg(
            F.expr("count_if(reported) AS reported_headcount"),
            F.expr("count_if(restated) AS restated_headcount"),
            F.expr("count_if(NOT reported) AS workers_added"),
            F.expr("count_if(NOT restated) AS workers_removed"),
        )
    )


def workforce_value_shares(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return counts and shares by gender, generation, top ethnic groups, job action and termination category.

    Missing values are excluded from the output but included in the denominator.
    """
    run = Run.start(spark, data_dir, **settings)
    jobs = run.input("worker_job")
    key_columns = ["attribute", "attribute_value"]

    def unpivot_attributes(df: DataFrame, *attributes: str) -> DataFrame:
        return expand_grouping_sets(
            df, key_columns, {name: [name] for name in attributes}
        ).select(*key_columns)

    attribute_values = [
        unpivot_attributes(
            latest_profiles(run), "gender", "generation", "race_ethnicity"
        ),
        unpivot_attributes(jobs, "action"),
        unpivot_attributes(
            jobs.filter(F.col("action") == "Termination"),
            "primary_termination_category",
        ),
    ]
    counts = checkpoint(
        union_by_name(attribute_values)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    totals = counts.groupBy("attribute").agg(F.sum("row_count").alias("all_rows"))
    # The top-N limit applies only to ethnic groups; every other value gets its own window partition.
    partition_columns = [
        "attribute",
        F.when(F.col("attribute") != "race_ethnicity", F.col("attribute_value")),
    ]
    top_values = top_n_per_group(
        counts.filter("attribute_value != ''"),
        partition_columns,
        [F.desc("row_count"), "attribute_value"],
        TOP_ETHNIC_GROUP_COUNT,
    )
    share = safe_percent("row_count", "all_rows").alias("share_percent")
    return lookup_join(top_values, totals, "attribute").select(
        *key_columns, "row_count", share
    )


def approx_monthly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct workers with a transaction per month and company, per month, and per company.

    One HyperLogLog sketch is built per month and company, and the two subtotals merge those sketches.
    """
    sketches = (
        read_table(spark, data_dir, "worker_organization")
        .filter((F.col("organization_type") == "Company") & is_not_blank("employee_id"))
        .groupBy(
            F.trunc("transaction_effective_date", "month").alias("month_start"),
            F.col("organization_id").alias("company_id"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("employee_id", SKETCH_PRECISION).alias("employees"),
        )
    )
    grouping_sets = [["month_start", "company_id"], ["month_start"], ["company_id"]]
    return sketches.groupingSets(grouping_sets, "month_start", "company_id").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("approx_employees"),
    )
