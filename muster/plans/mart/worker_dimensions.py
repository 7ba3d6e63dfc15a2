"""The worker dimensions: job history, employment status and personal profile."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.dates import completed_years, end_date_from_next_start, parse_date
from muster.functions.hashing import delimited_hash, surrogate_key_hash
from muster.functions.workforce import age_band, employee_status
from muster.operators.checks import require_unique
from muster.operators.corrections import EMPLOYEE_DAY_KEY
from muster.operators.deliveries import get_latest_snapshot
from muster.operators.temporal import join_as_of, with_last_change_dates
from muster.operators.versions import VALIDITY_COLUMNS
from muster.plans.mart import source_tables as source
from muster.plans.mart.versioned import Scd2Dimension
from muster.run import Run
from muster.session import sparing_disk
from muster.sources.schemas import TRANSACTION_FEEDS

HISTORY_KEY = ("employee_id", "effective_date")

DIM_WORKER_JOB = Scd2Dimension(
    "dim_worker_job",
    HISTORY_KEY,
    "worker_job_sk",
    overwritten=("job_effective_date",),
    clustered_by=("employee_id",),
)
DIM_WORKER_STATUS = Scd2Dimension(
    "dim_worker_status", HISTORY_KEY, "worker_status_sk", clustered_by=("employee_id",)
)
WORKER_PROFILE_TABLE = "dim_worker_profile"

_JOB_COLUMNS = (
    "employee_status",
    "active",
    "position_id",
    "job_profile_id",
    "manager_id",
    "supervisory_organization",
    "location",
    "work_model_type",
)
_PAY_COLUMNS = ("grade_id", "base_pay")

# Core history columns: the key, effective period, and job, pay and organization attributes.
CORE_COLUMNS = (
    *HISTORY_KEY,
    "effective_date_to",
    "is_current_job_row",
    *_JOB_COLUMNS,
    *_PAY_COLUMNS,
    *source.ORGANIZATION_COLUMNS.values(),
)
# The business process that produced the effective job record.
PROCESS_COLUMNS = (
    "action",
    "action_reason",
    "primary_termination_category",
    "primary_termination_reason",
)

_WORKER_TYPE_COLUMNS = ("worker_type", "worker_sub_type", "worker_status")
_JOB_DETAIL_COLUMNS = (
    "sequence_number",
    "business_title",
    "time_type",
    "scheduled_weekly_hours",
    "scheduled_fte",
    "stock_grants",
    "hire_date",
    "original_hire_date",
    "hire_reason",
    "rehire",
    "termination_date",
    "pay_through_date",
    "retired",
    "eligible_for_rehire",
)
_PAY_DETAIL_COLUMNS = (
    "compensation_package_proposed",
    "pay_range_minimum",
    "pay_range_midpoint",
    "pay_range_maximum",
    "base_pay_proposed_currency",
    "base_pay_proposed_frequency",
    "pay_rate_type",
)
_STATUS_COLUMNS = (
    "employee_status",
    "hire_date",
    "original_hire_date",
    "hire_reason",
    "eligible_for_rehire",
    "primary_termination_category",
    "retired",
    "termination_date",
)

# Maps each entry date column to the worker history column whose last change it tracks.
ENTRY_DATE_COLUMNS = {
    "department_entry_date": "sup_org_id",
    "grade_entry_date": "grade_id",
    "job_entry_date": "job_profile_id",
    "position_entry_date": "position_id",
    "work_model_start_date": "work_model_type",
}

# Columns returned by the status and profile load jobs.
STATUS_DISPLAY_COLUMNS = (
    *HISTORY_KEY,
    "effective_date_to",
    *_STATUS_COLUMNS,
    "hash_diff",
)
PROFILE_DISPLAY_COLUMNS = (
    "worker_id",
    "preferred_full_name",
    "gender",
    "date_of_birth",
    "age_date",
    "age",
    "age_band",
)


def build_worker_history(
    jobs_df: DataFrame, pay_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return one row per employee and effective date in any input, with all attributes as of that date.

    ``job_effective_date`` is the date of the effective job record, and so of the matching status dimension row.
    A row with a later ``effective_date`` comes from a pay or organization transaction only.
    """
    # Pack columns that are always read together into structs, which are much cheaper to forward-fill.
    jobs_df = jobs_df.select(
        *EMPLOYEE_DAY_KEY,
        *_JOB_COLUMNS,
        F.col("transaction_effective_date").alias("job_effective_date"),
        F.struct(*PROCESS_COLUMNS).alias("process"),
        F.struct(*_WORKER_TYPE_COLUMNS).alias("worker_kind"),
        F.struct(*_JOB_DETAIL_COLUMNS).alias("job_details"),
    )
    pay_df = pay_df.select(
        *EMPLOYEE_DAY_KEY,
        *_PAY_COLUMNS,
        F.struct(*_PAY_DETAIL_COLUMNS).alias("pay_details"),
    )
    period_columns = {
        "effective_date": F.col("transaction_effective_date"),
        "effective_date_to": end_date_from_next_start("next_day"),
        "is_current_job_row": F.col("next_day").isNull(),
    }
    joined_df = join_as_of(
        *EMPLOYEE_DAY_KEY, states=[jobs_df, pay_df], updates=[assignments_df]
    ).withColumns(period_columns)
    return joined_df.selectExpr(
        *CORE_COLUMNS,
        "job_effective_date",
        "process.*",
        "worker_kind.*",
        "job_details.*",
        "pay_details.*",
    )


def build_history_from_feeds(
    feeds: source.TransactionFeeds, data_date: date
) -> DataFrame:
    """Build the worker history from the raw feeds, with employee status as of ``data_date``."""
    return build_worker_history(
        source.resolve_effective_jobs(feeds.job, feeds.notices).withColumn(
            "employee_status", employee_status(data_date)
        ),
        source.resolve_effective_pay(feeds.pay, feeds.notices),
        source.resolve_effective_assignments(feeds.organization, feeds.notices),
    )


def build_history_from_sources(run: Run) -> DataFrame:
    """Build the worker history from the mart's effective records, ignoring the stored dimension."""
    return build_worker_history(
        source.get_effective_jobs(run),
        source.get_effective_pay(run),
        source.get_effective_assignments(run),
    )


def get_worker_history(run: Run) -> DataFrame:
    """Return the current version of the worker history: one row per employee and effective date.

    ``worker_job_sk`` is null unless the rows come from the stored dimension.
    """
    if run.is_up_to_date(DIM_WORKER_JOB.table):
        return run.warehouse.read(DIM_WORKER_JOB.table).filter("is_current")
    return build_history_from_sources(run).withColumn(
        DIM_WORKER_JOB.surrogate_key, F.lit(None).cast("string")
    )


def latest_profiles(run: Run) -> DataFrame:
    """Return the latest worker profile snapshot, one row per worker."""
    return get_latest_snapshot(run.input("worker_profile"), "worker_id")


def latest_jobs(run: Run) -> DataFrame:
    """Return the manager, status and termination date from each employee's latest effective job record."""
    latest_df = source.get_latest_per_employee(source.get_effective_jobs(run))
    return latest_df.select(
        "employee_id", "manager_id", "worker_status", "termination_date"
    )


def build_status_history(jobs_df: DataFrame) -> DataFrame:
    """Select each effective job record's hire and termination attributes, with a ``hash_diff`` other systems can recompute."""
    hash_columns = [
        *map(
            F.col,
            [
                "employee_id",
                "eligible_for_rehire",
                "hire_reason",
                "primary_termination_category",
            ],
        ),
        F.col("retired").cast("int"),
        F.col("termination_date"),
    ]
    return jobs_df.select(
        "employee_id",
        F.col("transaction_effective_date").alias("effective_date"),
        F.col("end_date").alias("effective_date_to"),
        *_STATUS_COLUMNS,
        "pay_through_date",
        delimited_hash(hash_columns).alias("hash_diff"),
    )


def with_ages(
    profiles_df: DataFrame, latest_jobs_df: DataFrame, data_date: date
) -> DataFrame:
    """Parse ``date_of_birth`` and add ``age`` and ``age_band`` as of ``age_date`` (the termination date for leavers)."""
    termination_date = F.when(
        F.col("worker_status") == "Terminated", F.col("termination_date")
    )
    terminations_df = latest_jobs_df.select(
        F.col("employee_id").alias("worker_id"), termination_date.alias("age_date")
    )
    return (
        profiles_df.join(terminations_df, "worker_id", "left")
        .withColumn("date_of_birth", parse_date(F.trim("date_of_birth")))
        .withColumn("age_date", F.coalesce("age_date", F.lit(data_date)))
        .withColumn("age", completed_years("date_of_birth", "age_date"))
        .withColumn("age_band", age_band("age"))
    )


def dated_entries(history_df: DataFrame) -> DataFrame:
    """Add the `ENTRY_DATE_COLUMNS` that the dimension stores to the worker history."""
    return with_last_change_dates(history_df, *HISTORY_KEY, ENTRY_DATE_COLUMNS)


def _merge_history(
    run: Run, history_df: DataFrame, metadata: dict | None = None
) -> DataFrame:
    return DIM_WORKER_JOB.merge_snapshot(
        run,
        dated_entries(history_df),
        metadata,
        check=lambda df: require_unique(df.filter("is_current"), HISTORY_KEY),
    )


def load_worker_job(run: Run) -> DataFrame:
    """Merge the worker history into its dimension, failing if current rows are not unique by employee and date."""
    return _merge_history(
        run, build_history_from_sources(run), run.provenance(*TRANSACTION_FEEDS)
    )


def load_worker_status(run: Run) -> DataFrame:
    """Merge the status history into its dimension."""
    metadata = run.provenance("worker_job", "rescinded_transactions")
    return DIM_WORKER_STATUS.merge_snapshot(
        run, build_status_history(source.get_effective_jobs(run)), metadata
    )


def load_worker_profile(run: Run) -> DataFrame:
    """Overwrite the profile dimension."""
    profiles_df = with_ages(
        run.shared(latest_profiles), run.shared(latest_jobs), run.data_date
    )
    metadata = run.provenance("worker_profile", "worker_job", "rescinded_transactions")
    return run.store(
        WORKER_PROFILE_TABLE,
        profiles_df.withColumn("worker_profile_sk", surrogate_key_hash(["worker_id"])),
        notes=metadata,
    )


def dim_worker_job_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build each worker's history of job, pay, company, cost centre and supervisory organization."""
    return (
        load_worker_job(Run.start(spark, data_dir, **settings))
        .filter("is_current")
        .select(*CORE_COLUMNS)
    )


def dim_worker_job_merge(
    spark: SparkSession, data_dir: str, since: date | None = None, **settings
) -> DataFrame:
    """Merge late-arriving entries, corrections and rescinds into the worker history, and return all versions.

    A missing dimension is first seeded with the data entered before ``since``, by default the start of the year.
    The current history is then merged in: changed or deleted rows are closed and keep their old values.
    ``is_current_job_row`` is tracked like any other column, so each employee keeps one open current row.
    """
    run = Run.start(spark, data_dir, **settings)
    with sparing_disk(spark):
        if not run.warehouse.has(DIM_WORKER_JOB.table):
            since = since or run.data_date.replace(month=1, day=1)
            initial_history_df = build_history_from_feeds(
                source.TransactionFeeds.of(run).known_before(since), run.data_date
            )
            _merge_history(replace(run, data_date=since), initial_history_df)
        versions_df = load_worker_job(run)
    return versions_df.select(
        *HISTORY_KEY,
        *VALIDITY_COLUMNS,
        "effective_date_to",
        "employee_status",
        "job_profile_id",
        "location",
        "grade_id",
        "base_pay",
        "cost_center_id",
        "action_reason",
    )


def dim_worker_status_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build the narrow status dimension: hire and termination attributes per effective date."""
    return (
        load_worker_status(Run.start(spark, data_dir, **settings))
        .filter("is_current")
        .select(*STATUS_DISPLAY_COLUMNS)
    )


def dim_worker_profile_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Build the current profile dimension with age bands; a leaver's age is as of their termination date."""
    return load_worker_profile(Run.start(spark, data_dir, **settings)).select(
        *PROFILE_DISPLAY_COLUMNS
    )
