"""Source tables: the job, organization and pay feeds with corrections and rescinds resolved.

The row that stands for an employee's day is its *winner*. Everything else in the mart is built from winners.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import null_to_false
from muster.functions.dates import OPEN_END_DATE
from muster.functions.workforce import employee_status, normalize_organization_type
from muster.operators.corrections import (
    EMPLOYEE_DAY_KEY,
    is_not_rescinded,
    resolve_days_by_kind,
    winner_aggregates_by_kind,
    select_daily_winners,
    select_daily_winners_by_kind,
    mark_rescinded,
    with_daily_resolution,
)
from muster.operators.ranking import top_n_per_group
from muster.operators.temporal import end_date
from muster.run import Run
from muster.sources.schemas import TRANSACTION_FEEDS

JOB_SOURCE_TABLE = "worker_job_source"
ORGANIZATION_SOURCE_TABLE = "worker_org_source"
PAY_SOURCE_TABLE = "worker_comp_source"

# How rescind notices name the three feeds.
JOB_FEED_CODE = "INT095E"
ORGANIZATION_FEED_CODE = "INT096"
PAY_FEED_CODE = "INT098"

# The kinds of organization, and the column that each fills in the worker history.
ORGANIZATION_COLUMNS = {
    "company": "company_id",
    "cost_center": "cost_center_id",
    "supervisory": "sup_org_id",
}

# What tells the rows of one employee and day apart. It also breaks ties: the greatest wins.
_JOB_ID_COLUMNS = ("transaction_wid", "position_id")
_ORGANIZATION_ID_COLUMNS = ("transaction_wid", "organization_id", "organization_type")
_DEDUP_INPUT_COLUMNS = {
    *EMPLOYEE_DAY_KEY,
    *_JOB_ID_COLUMNS,
    *_ORGANIZATION_ID_COLUMNS,
    "transaction_entry_date",
    "transaction_entry_moment",
    "sequence_number",
}

# What identifies a row of each source table, and what each load shows of it.
JOB_SOURCE_KEY = ("employee_id", *_JOB_ID_COLUMNS, "transaction_effective_date")
ORGANIZATION_SOURCE_KEY = ("employee_id", *_ORGANIZATION_ID_COLUMNS)
PAY_SOURCE_KEY = ("employee_id", "transaction_wid")
_DEDUP_RESULT_COLUMNS = (
    "obsolete_at",
    "max_entry_ts",
    "min_seq_num",
    "is_winner",
    "end_date",
)
JOB_SOURCE_DISPLAY_COLUMNS = (
    *JOB_SOURCE_KEY,
    *_DEDUP_RESULT_COLUMNS,
    "employee_status",
)
ORGANIZATION_SOURCE_DISPLAY_COLUMNS = (
    *ORGANIZATION_SOURCE_KEY,
    "transaction_effective_date",
    "org_kind",
    *_DEDUP_RESULT_COLUMNS,
)
PAY_SOURCE_DISPLAY_COLUMNS = (
    *PAY_SOURCE_KEY,
    "transaction_effective_date",
    "obsolete_at",
    "is_winner",
    "grade_id",
    "base_pay",
)


class TransactionFeeds(NamedTuple):
    """The three raw transaction feeds and their rescind notices."""

    job: DataFrame
    organization: DataFrame
    pay: DataFrame
    notices: DataFrame

    @classmethod
    def of(cls, run: Run) -> TransactionFeeds:
        """The feeds in a run's input."""
        return cls(*map(run.input, TRANSACTION_FEEDS))

    def known_before(self, day: date) -> TransactionFeeds:
        """The feeds as they stood before ``day``: later entries and later rescinds are left out."""
        moment = F.lit(day).cast("timestamp_ntz")
        return TransactionFeeds(
            self.job.filter(F.col("transaction_entry_date") < moment),
            self.organization.filter(F.col("transaction_entry_date") < moment),
            self.pay.filter(F.col("transaction_entry_moment") < moment),
            self.notices.filter(F.col("rescinded_moment") < moment),
        )


def _deduplicate_jobs(
    feed: DataFrame, notices: DataFrame, include_obsolete: bool = False
) -> DataFrame:
    """One job row per employee and day. It is the winner unless it is rescinded or has no sequence number."""
    precedence = [
        F.desc("transaction_entry_date"),
        F.asc_nulls_last("sequence_number"),
        *map(F.desc, _JOB_ID_COLUMNS),
    ]
    leaders = select_daily_winners(
        mark_rescinded(feed, notices, JOB_FEED_CODE), precedence, include_obsolete
    )
    return leaders.withColumn(
        "is_winner", is_not_rescinded() & F.col("sequence_number").isNotNull()
    )


def resolve_effective_jobs(
    feed: DataFrame, notices: DataFrame, include_obsolete: bool = False
) -> DataFrame:
    """The job feed's winners, each with the ``end_date`` up to which it is in force.

    Rescinding a correction restores what it corrected; with ``include_obsolete`` it voids the day instead.
    """
    winners = _deduplicate_jobs(feed, notices, include_obsolete).filter("is_winner")
    return winners.withColumn("end_date", end_date(*EMPLOYEE_DAY_KEY))


def job_source(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Every distinct job row that names an employee, with the verdict on its day."""

    def judge(days: DataFrame) -> DataFrame:
        ends = end_date(*EMPLOYEE_DAY_KEY, starts=F.col("winner").isNotNull())
        return resolve_days_by_kind(days, ["winner"]).withColumn("end_date", ends)

    key = list(JOB_SOURCE_KEY)
    leaders = winner_aggregates_by_kind({"winner": F.lit(True)}, _JOB_ID_COLUMNS)
    rows = with_daily_resolution(
        feed, notices, JOB_FEED_CODE, leaders, judge, key
    ).dropna(subset=key)
    is_winner = F.struct(*_JOB_ID_COLUMNS).eqNullSafe(F.col("winner"))
    return rows.select(
        *key, *rows.drop(*key, "winner").columns, is_winner.alias("is_winner")
    )


def _build_organization_type_filters() -> dict[str, Column]:
    return {
        kind: normalize_organization_type("organization_type") == kind
        for kind in ORGANIZATION_COLUMNS
    }


def _deduplicate_organizations(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per employee and day, with the winner of each kind of organization."""
    marked = mark_rescinded(feed, notices, ORGANIZATION_FEED_CODE)
    return select_daily_winners_by_kind(
        marked, _build_organization_type_filters(), _ORGANIZATION_ID_COLUMNS
    )


def resolve_effective_assignments(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """The organization feed's winners as one column per kind; null where the day has none of that kind."""
    assigned = [
        f"{kind}.organization_id AS {column}"
        for kind, column in ORGANIZATION_COLUMNS.items()
    ]
    days = _deduplicate_organizations(feed, notices).selectExpr(
        *EMPLOYEE_DAY_KEY, *assigned
    )
    return days.filter(F.coalesce(*ORGANIZATION_COLUMNS.values()).isNotNull())


def organization_source(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Every distinct organization row that names an employee, with its ``org_kind`` and its day's verdict."""
    verdicts = {
        kind: F.struct(
            F.col(kind).alias("winner"),
            end_date(*EMPLOYEE_DAY_KEY, F.col(kind).isNotNull()).alias("end_date"),
        )
        for kind in ORGANIZATION_COLUMNS
    }

    def judge(days: DataFrame) -> DataFrame:
        return resolve_days_by_kind(days, ORGANIZATION_COLUMNS).withColumns(verdicts)

    leaders = winner_aggregates_by_kind(
        _build_organization_type_filters(), _ORGANIZATION_ID_COLUMNS
    )
    rows = with_daily_resolution(feed, notices, ORGANIZATION_FEED_CODE, leaders, judge)
    verdict = F.coalesce(
        *[
            F.when(F.col("org_kind") == kind, F.col(kind))
            for kind in ORGANIZATION_COLUMNS
        ]
    )
    return (
        rows.withColumn("org_kind", normalize_organization_type("organization_type"))
        .withColumn(
            "is_winner",
            null_to_false(verdict["winner"] == F.struct(*_ORGANIZATION_ID_COLUMNS)),
        )
        .withColumn("end_date", F.coalesce(verdict["end_date"], F.lit(OPEN_END_DATE)))
        .drop(*ORGANIZATION_COLUMNS)
    )


def _with_pay_aliases(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "compensation_grade_proposed AS grade_id",
        "base_pay_proposed_amount AS base_pay",
    )


def _deduplicate_pay(feed: DataFrame, notices: DataFrame) -> DataFrame:
    precedence = [F.desc("transaction_entry_moment"), F.desc("transaction_wid")]
    return select_daily_winners(
        mark_rescinded(feed, notices, PAY_FEED_CODE), precedence
    ).filter(is_not_rescinded())


def resolve_effective_pay(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """The pay feed's winners, with the proposed grade and amount as ``grade_id`` and ``base_pay``."""
    return _with_pay_aliases(_deduplicate_pay(feed, notices))


def pay_source(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Every distinct pay row that names an employee, with ``obsolete_at`` and ``is_winner``."""
    latest = F.max(
        F.when(
            is_not_rescinded(), F.struct("transaction_entry_moment", "transaction_wid")
        )
    )
    rows = with_daily_resolution(feed, notices, PAY_FEED_CODE, {"winner": latest})
    return rows.withColumn(
        "is_winner", F.expr("transaction_wid <=> winner.transaction_wid")
    ).drop("winner")


def get_effective_jobs(run: Run) -> DataFrame:
    """The mart's job winners, with ``end_date`` and ``employee_status``."""
    if run.is_up_to_date(JOB_SOURCE_TABLE):
        winners = run.warehouse.read(JOB_SOURCE_TABLE).filter("is_winner")
    else:
        winners = resolve_effective_jobs(
            run.input("worker_job"), run.input("rescinded_transactions")
        )
    return winners.withColumn("employee_status", employee_status(run.data_date))


def get_effective_assignments(run: Run) -> DataFrame:
    """The mart's organization winners, with the columns of `standing_assignments`."""
    if not run.is_up_to_date(ORGANIZATION_SOURCE_TABLE):
        return resolve_effective_assignments(
            run.input("worker_organization"), run.input("rescinded_transactions")
        )
    assigned = [
        F.when(F.col("org_kind") == kind, F.col("organization_id")).alias(column)
        for kind, column in ORGANIZATION_COLUMNS.items()
    ]
    return (
        run.warehouse.read(ORGANIZATION_SOURCE_TABLE)
        .filter("is_winner")
        .select(*EMPLOYEE_DAY_KEY, *assigned)
    )


def get_effective_pay(run: Run) -> DataFrame:
    """The mart's pay winners."""
    if run.is_up_to_date(PAY_SOURCE_TABLE):
        return run.warehouse.read(PAY_SOURCE_TABLE).filter("is_winner")
    return resolve_effective_pay(
        run.input("worker_compensation"), run.input("rescinded_transactions")
    )


def get_latest_per_employee(winners: DataFrame) -> DataFrame:
    """Each employee's last winner, even if it is dated in the future."""
    return top_n_per_group(
        winners, ["employee_id"], [F.desc("transaction_effective_date")]
    )


class SourceSpec(NamedTuple):
    """A source table's raw feed, the feed's code in rescind notices, and the function that resolves it."""

    feed: str
    code: str
    resolve: Callable[[DataFrame, DataFrame], DataFrame]


SOURCE_SPECS = {
    JOB_SOURCE_TABLE: SourceSpec("worker_job", JOB_FEED_CODE, job_source),
    ORGANIZATION_SOURCE_TABLE: SourceSpec(
        "worker_organization", ORGANIZATION_FEED_CODE, organization_source
    ),
    PAY_SOURCE_TABLE: SourceSpec("worker_compensation", PAY_FEED_CODE, pay_source),
}


def get_dedup_results(run: Run, table: str) -> DataFrame:
    """Employee, day, ``transaction_wid``, ``obsolete_at`` and ``is_winner`` of every row of a source table."""
    if run.is_up_to_date(table):
        rows = run.warehouse.read(table)
    else:
        # Dropping repeats compares whole rows, so Spark can't prune the feed's other columns by itself.
        feed = run.input(SOURCE_SPECS[table].feed)
        deciding = feed.select(
            *[column for column in feed.columns if column in _DEDUP_INPUT_COLUMNS]
        )
        rows = SOURCE_SPECS[table].resolve(
            deciding, run.input("rescinded_transactions")
        )
    return rows.select(*EMPLOYEE_DAY_KEY, "transaction_wid", "obsolete_at", "is_winner")


def load_source(run: Run, table: str) -> DataFrame:
    """Replace one of the three source tables, and expose it to SQL as the view ``<table>_vw``."""
    rows = SOURCE_SPECS[table].resolve(
        run.input(SOURCE_SPECS[table].feed), run.input("rescinded_transactions")
    )
    if table == JOB_SOURCE_TABLE:
        rows = rows.withColumn("employee_status", employee_status(run.data_date))
    elif table == PAY_SOURCE_TABLE:
        rows = _with_pay_aliases(rows)
    stored = run.store(
        table,
        rows,
        notes=run.provenance(SOURCE_SPECS[table].feed, "rescinded_transactions"),
    )
    run.warehouse.publish_view(f"{table}_vw", "SELECT * FROM {source}", table)
    return stored


def worker_job_source_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the job feed, marking each day's winner, its end date and the employee's status.

    The latest unrescinded entry wins, then the lowest sequence number; a row without one never does.
    """
    return load_source(Run.start(spark, data_dir, **settings), JOB_SOURCE_TABLE).select(
        *JOB_SOURCE_DISPLAY_COLUMNS
    )


def worker_org_source_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the organization feed, dating each company, cost centre and supervisory assignment."""
    return load_source(
        Run.start(spark, data_dir, **settings), ORGANIZATION_SOURCE_TABLE
    ).select(*ORGANIZATION_SOURCE_DISPLAY_COLUMNS)


def worker_comp_source_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Load the pay feed, marking rescinded transactions and the one that stands for each day."""
    return load_source(Run.start(spark, data_dir, **settings), PAY_SOURCE_TABLE).select(
        *PAY_SOURCE_DISPLAY_COLUMNS
    )
