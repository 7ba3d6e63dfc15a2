"""Worker timelines from the mart: entry dates, job and pay periods, employment spells and status."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.columns import decode
from muster.functions.dates import end_date_from_next_start
from muster.functions.workforce import STATUS_CODES
from muster.operators.corrections import EMPLOYEE_DAY_KEY
from muster.operators.temporal import (
    join_as_of,
    audit_range_continuity,
    fill_range_gaps,
)
from muster.plans.mart.source_tables import get_effective_jobs, get_effective_pay
from muster.plans.mart.worker_dimensions import (
    ENTRY_DATE_COLUMNS,
    HISTORY_KEY,
    dated_entries,
    get_worker_history,
)
from muster.run import Run

# Maps each termination reason prefix to its exit type.
EXIT_TYPE_BY_PREFIX = {"VOL-": "Voluntary", "INV-": "Involuntary", "TER-": "Other"}


def build_employment_spells(effective_jobs: DataFrame) -> DataFrame:
    """Build one date range per employee and hire date, ending the day before the latest job row's termination date."""
    termination_date = F.max_by("termination_date", "transaction_effective_date")
    # Repartition by employee so that this aggregation and callers' window functions share one shuffle.
    return (
        effective_jobs.filter(F.col("hire_date").isNotNull())
        .repartition("employee_id")
        .groupBy("employee_id", F.col("hire_date").alias("valid_from"))
        .agg(end_date_from_next_start(termination_date).alias("valid_to"))
    )


def worker_entry_dates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the department, grade, job, position and work model entry dates for each worker history row."""
    history = get_worker_history(Run.start(spark, data_dir, **settings))
    return dated_entries(history).select(*HISTORY_KEY, *ENTRY_DATE_COLUMNS)


def job_pay_interval_overlap(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Intersect each worker's job and pay periods into intervals with one job and one pay record.

    Job periods and pay periods are each contiguous, so every interval begins on a job or pay start date.
    An as-of join on those dates therefore finds all intervals without a range join. A job period that ends
    before the first pay record is kept whole, with null pay.
    """
    run = Run.start(spark, data_dir, **settings)
    jobs = get_effective_jobs(run).selectExpr(
        *EMPLOYEE_DAY_KEY, "transaction_effective_date AS job_start", "job_profile_id"
    )
    pay = get_effective_pay(run).selectExpr(
        *EMPLOYEE_DAY_KEY,
        "transaction_effective_date AS pay_start",
        "grade_id",
        "base_pay",
    )
    next_job_start = F.lead("job_start").over(
        Window.partitionBy("employee_id").orderBy("transaction_effective_date")
    )
    return (
        join_as_of(*EMPLOYEE_DAY_KEY, states=[jobs, pay])
        .withColumn("ends_job", ~next_job_start.eqNullSafe(F.col("job_start")))
        .filter("job_start IS NOT NULL AND (pay_start IS NOT NULL OR ends_job)")
        .select(
            "employee_id",
            F.col("transaction_effective_date").alias("effective_from"),
            end_date_from_next_start("next_day").alias("effective_to"),
            "job_start",
            "pay_start",
            "job_profile_id",
            "grade_id",
            "base_pay",
        )
    )


def employment_window_audit(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Audit each worker's employment spells for overlaps, gaps and reversed dates."""
    return audit_range_continuity(
        build_employment_spells(
            get_effective_jobs(Run.start(spark, data_dir, **settings))
        ),
        "employee_id",
    )


def employment_gap_fill(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Make each worker's timeline continuous: truncate overlapping spells and fill gaps from termination to rehire."""
    timeline = fill_range_gaps(
        build_employment_spells(
            get_effective_jobs(Run.start(spark, data_dir, **settings))
        ),
        "employee_id",
    )
    period_type = F.when(F.col("is_gap"), "no_job").otherwise("employed")
    return timeline.select(
        "employee_id",
        "valid_from",
        "valid_to",
        period_type.alias("period_type"),
        "was_cut",
    )


def worker_status_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    exit_classes: Mapping[str, str] = EXIT_TYPE_BY_PREFIX,
    **settings,
) -> DataFrame:
    """Return each worker's status on ``as_of`` (default: the data date). A rehire supersedes an earlier termination."""
    run = Run.start(spark, data_dir, **settings)
    as_of = as_of or run.data_date
    effective_date = F.col("transaction_effective_date")
    exit_day = F.col("exit_day")
    latest_exit_day = F.max(
        F.when(F.col("termination_date") <= as_of, effective_date)
    ).over(Window.partitionBy("employee_id"))
    workers = (
        get_effective_jobs(run)
        .filter(effective_date <= as_of)
        .withColumn("exit_day", latest_exit_day)
        .groupBy("employee_id")
        .agg(
            decode(
                F.max_by("worker_status", effective_date), STATUS_CODES, default="U"
            ).alias("status_code"),
            F.max(F.when(effective_date == exit_day, F.col("termination_date"))).alias(
                "termination_date"
            ),
            F.max(
                F.when(effective_date == exit_day, F.col("primary_termination_reason"))
            ).alias("reason"),
            F.min(
                F.when(
                    (effective_date > exit_day)
                    & F.col("action_reason").rlike("(?i)rehire"),
                    effective_date,
                )
            ).alias("rehire_date"),
        )
    )
    has_termination = F.col("termination_date").isNotNull()
    status = F.when(
        has_termination & F.col("rehire_date").isNull(), "Terminated"
    ).otherwise(
        decode("status_code", {"A": "Active", "L": "On Leave"}, default="Inactive")
    )
    prefix_matches = [
        F.when(F.col("reason").startswith(prefix), label)
        for prefix, label in exit_classes.items()
    ]
    exit_class = F.when(has_termination, F.coalesce(*prefix_matches, F.lit("Unknown")))
    return workers.withColumns({"status": status, "exit_class": exit_class}).select(
        "employee_id",
        "status",
        "status_code",
        "termination_date",
        "rehire_date",
        "exit_class",
    )
