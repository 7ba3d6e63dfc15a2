"""Pay changes and pay distributions from the mart's transaction feeds. No currency conversion is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.numbers import safe_percent, safe_divide
from muster.operators.corrections import EMPLOYEE_DAY_KEY, get_rescinded_transactions
from muster.operators.joins import anti_join
from muster.operators.statistics import describe_by_group, histogram
from muster.operators.temporal import with_prior_values
from muster.plans.mart.source_tables import (
    PAY_FEED_CODE,
    get_effective_jobs,
    get_latest_per_employee,
    get_effective_pay,
)
from muster.run import Run
from muster.sources.tables import read_table

# Accuracy for percentile_approx: the median's rank error is at most 1 / MEDIAN_ACCURACY of the group's rows.
MEDIAN_ACCURACY = 1000


def _get_current_pay(run: Run) -> DataFrame:
    """Return the latest pay record for each worker whose latest job record is active."""
    active_ids_df = (
        get_latest_per_employee(get_effective_jobs(run))
        .filter("active")
        .select("employee_id")
    )
    return get_latest_per_employee(get_effective_pay(run)).join(
        active_ids_df, "employee_id"
    )


def pay_change_compa_ratio(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each effective pay record's change from the prior record and compa-ratio (pay / range midpoint)."""
    pay_df = with_prior_values(
        get_effective_pay(Run.start(spark, data_dir, **settings)),
        *EMPLOYEE_DAY_KEY,
        ["base_pay"],
    )
    pay_change = F.col("base_pay") - F.col("prior_base_pay")
    return pay_df.select(
        "employee_id",
        F.col("transaction_effective_date").alias("effective_date"),
        "base_pay",
        "prior_base_pay",
        pay_change.alias("change_amount"),
        safe_percent(pay_change, "prior_base_pay").alias("change_percent"),
        safe_divide("base_pay", "pay_range_midpoint").alias("compa_ratio"),
    )


def pay_statistics_by_grade(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute the count, mean, exact median, min and max of active workers' base pay per grade."""
    stats_df = describe_by_group(
        _get_current_pay(Run.start(spark, data_dir, **settings)),
        ["grade_id"],
        "base_pay",
    )
    stat_exprs = [f"{stat} AS {stat}_pay" for stat in ("mean", "median", "min", "max")]
    return stats_df.selectExpr("grade_id", "count AS worker_count", *stat_exprs)


def base_pay_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50, **settings
) -> DataFrame:
    """Compute an equal-width histogram of active workers' base pay, from the minimum to the maximum."""
    pay_df = _get_current_pay(Run.start(spark, data_dir, **settings))
    return histogram(pay_df, "base_pay", bins).withColumnRenamed(
        "count", "worker_count"
    )


def approx_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median proposed pay per year, grade and currency, excluding rescinded records."""
    proposals_df = read_table(spark, data_dir, "worker_compensation").selectExpr(
        "employee_id",
        "transaction_wid",
        "year(transaction_effective_date) AS calendar_year",
        "compensation_grade_proposed AS grade_id",
        "base_pay_proposed_currency AS currency",
        "base_pay_proposed_amount AS pay",
    )
    rescinded_df = get_rescinded_transactions(
        read_table(spark, data_dir, "rescinded_transactions"), PAY_FEED_CODE
    )
    # Clamp to [min, max]: percentile_approx uses doubles, so a high-precision amount could fall just outside.
    median = F.least(
        F.greatest(F.percentile_approx("pay", 0.5, MEDIAN_ACCURACY), F.min("pay")),
        F.max("pay"),
    )
    return (
        anti_join(proposals_df.filter("pay > 0"), rescinded_df, "transaction_wid")
        .distinct()
        .groupBy("calendar_year", "grade_id", "currency")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pay").alias("min_pay"),
            F.max("pay").alias("max_pay"),
            median.alias("median_pay"),
        )
    )
