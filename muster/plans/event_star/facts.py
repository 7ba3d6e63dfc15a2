"""Fact tables of the event star schema: movements, compensation and statuses. Each event is stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.dates import date_key
from muster.functions.workforce import TRANSFER_TYPES, status_category
from muster.operators.joins import lookup_join, with_exists_flag
from muster.operators.ranking import top_n_per_group
from muster.operators.reshape import union_by_name
from muster.plans.event_star.dimensions import (
    JOB_DIM_TABLE,
    ORGANIZATION_DIM_TABLE,
    STATUS_DIM_TABLE,
    WORKER_DIM_TABLE,
    insert_dimension_members,
    insert_if_absent,
    dimension_key,
)
from muster.run import Run
from muster.session import run_concurrently, materialize
from muster.sources.csv_files import read_csv
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
    WORKER_MOVEMENTS_TABLE,
)

MOVEMENT_FACT_TABLE = "event_fact_movement"
COMPENSATION_FACT_TABLE = "event_fact_compensation"
STATUS_FACT_TABLE = "event_fact_status"

# Maps each pay component to its amount column.
PAY_COMPONENTS = {
    "Salary": "new_base_salary",
    "Equity": "new_annual_equity",
    "Allowance": "allowance_amount",
}

STATUS_FEED_SCHEMA = {
    "employee_id": "string",
    "source_id": "string",
    "position_id": "string",
    "date_key": "int",
    "status_code": "string",
    "organization_id": "string",
}
_STATUS_EVENT_KEY = ("employee_id", "source_id", "position_id", "date_key")


def _with_worker_known_flag(events: DataFrame, employees: DataFrame) -> DataFrame:
    return with_exists_flag(
        events, "employee_id", employees.select("employee_id"), "worker_known"
    )


def build_movement_events(
    job_movements: DataFrame, worker_movements: DataFrame, employees: DataFrame
) -> DataFrame:
    """Union hires, promotions and transfers into one schema. Events for unknown workers are kept and flagged."""
    common_columns = [
        F.col("transaction_id").alias("source_id"),
        "employee_id",
        date_key("effective_date").alias("date_key"),
    ]
    is_promotion = F.col("transaction_type") == "Promotion"
    job_events = job_movements.filter(
        F.col("transaction_type").isin("Hire", "Promotion")
    ).select(
        F.col("transaction_type").alias("movement_type"),
        *common_columns,
        F.when(is_promotion, "Promotion")
        .otherwise(F.col("reason_code"))
        .alias("movement_reason"),
        F.when(is_promotion, F.col("prior_job_profile")).alias("from_job"),
        F.col("new_job_profile").alias("to_job"),
        F.when(is_promotion, F.col("new_department")).alias("from_organization"),
        F.col("new_department").alias("to_organization"),
    )
    transfers = worker_movements.filter(
        F.col("movement_type").isin(*TRANSFER_TYPES)
    ).select(
        F.lit("Transfer").alias("movement_type"),
        *common_columns,
        F.lit("Org Transfer").alias("movement_reason"),
        F.col("prior_department").alias("from_organization"),
        F.col("new_department").alias("to_organization"),
    )
    return _with_worker_known_flag(union_by_name([job_events, transfers]), employees)


def build_compensation_events(
    pay_changes: DataFrame, employees: DataFrame
) -> DataFrame:
    """Unpivot pay changes into one event per transaction and component with a non-null amount."""
    amount_columns = [
        F.col(column).alias(component) for component, column in PAY_COMPONENTS.items()
    ]
    id_columns = [
        "transaction_id",
        "employee_id",
        "effective_date",
        "allowance_type",
        "currency",
    ]
    unpivoted = pay_changes.unpivot(
        id_columns, amount_columns, "component", "amount"
    ).filter(F.col("amount").isNotNull())
    events = unpivoted.select(
        F.col("transaction_id").alias("source_id"),
        "component",
        "employee_id",
        date_key("effective_date").alias("date_key"),
        F.expr(
            "nvl(if(component = 'Allowance', allowance_type, NULL), component)"
        ).alias("compensation_type"),
        F.col("amount").cast("decimal(18,2)"),
        "currency",
    )
    return _with_worker_known_flag(events, employees)


def _with_worker_key(run: Run, events: DataFrame) -> DataFrame:
    """Add the ``worker_sk`` of each employee's current version, or null if the worker dimension has no match."""
    if not run.warehouse.has(WORKER_DIM_TABLE):
        return events.withColumn("worker_sk", F.lit(None).cast("string"))
    current_workers = (
        run.warehouse.read(WORKER_DIM_TABLE)
        .filter("is_current")
        .select("employee_id", "worker_sk")
    )
    # Materialize first: consecutive joins on employee_id would share one shuffle, where Spark can't split a skewed key.
    return lookup_join(materialize(events), current_workers, "employee_id")


def _with_job_key(run: Run, events: DataFrame) -> DataFrame:
    """Add the ``job_sk`` of the employee's job as of the event date, looked up from the movement fact table."""
    if not run.warehouse.has(MOVEMENT_FACT_TABLE):
        return events.withColumn("job_sk", F.lit(None).cast("string"))
    job_movements = run.warehouse.read(MOVEMENT_FACT_TABLE).filter("to_job IS NOT NULL")
    job_periods = top_n_per_group(
        job_movements, ["employee_id", "date_key"], [F.desc("source_id")]
    ).select(
        "employee_id",
        F.col("to_job_sk").alias("job_sk"),
        F.col("date_key").alias("since"),
        F.lead("date_key")
        .over(Window.partitionBy("employee_id").orderBy("date_key"))
        .alias("until"),
    )
    in_period = F.expr("date_key >= since AND (until IS NULL OR date_key < until)")
    return lookup_join(
        materialize(events), job_periods, "employee_id", where=in_period
    ).drop("since", "until")


def load_movement_events(run: Run, events: DataFrame) -> DataFrame:
    """Insert new jobs and organizations into their dimensions, then new events into the movement fact table."""
    dim_tables = {"job": JOB_DIM_TABLE, "organization": ORGANIZATION_DIM_TABLE}

    def load_dimension(dim: str) -> DataFrame:
        members = events.select(
            F.explode(F.array(f"from_{dim}", f"to_{dim}")).alias(dim)
        )
        return insert_dimension_members(run, dim_tables[dim], members, dim)

    run_concurrently(run.spark, load_dimension, dim_tables)
    foreign_keys = {
        f"{prefix}_{dim}_sk": dimension_key(f"{prefix}_{dim}")
        for dim in dim_tables
        for prefix in ("from", "to")
    }
    keyed_events = _with_worker_key(run, events).withColumns(foreign_keys)
    return insert_if_absent(
        run, MOVEMENT_FACT_TABLE, keyed_events, ["movement_type", "source_id"]
    )


def load_compensation_events(run: Run, events: DataFrame) -> DataFrame:
    """Insert new events into the compensation fact table."""
    keyed_events = _with_worker_key(run, _with_job_key(run, events))
    return insert_if_absent(
        run, COMPENSATION_FACT_TABLE, keyed_events, ["source_id", "component"]
    )


def load_status_events(run: Run, events: DataFrame) -> DataFrame:
    """Insert new status codes and organizations into their dimensions, then new events into the status fact table."""
    events = events.withColumn("status_category", status_category("status_code"))
    insert_dimension_members(
        run,
        STATUS_DIM_TABLE,
        events.select("status_code", "status_category"),
        "status_code",
    )
    insert_dimension_members(
        run,
        ORGANIZATION_DIM_TABLE,
        events.selectExpr("organization_id AS organization"),
        "organization",
    )
    foreign_keys = {
        "status_code_sk": dimension_key("status_code"),
        "organization_sk": dimension_key("organization_id"),
    }
    return insert_if_absent(
        run,
        STATUS_FACT_TABLE,
        _with_worker_key(run, events).withColumns(foreign_keys),
        _STATUS_EVENT_KEY,
    )


FACT_LOADERS = {
    MOVEMENT_FACT_TABLE: load_movement_events,
    COMPENSATION_FACT_TABLE: load_compensation_events,
    STATUS_FACT_TABLE: load_status_events,
}


def backfill_and_load_fact(run: Run, fact_table: str, events: DataFrame) -> DataFrame:
    """Insert new events into a fact table. If it does not exist yet, backfill prior years as its first load."""
    if not run.warehouse.has(fact_table):
        FACT_LOADERS[fact_table](
            run, events.filter(F.col("date_key") < run.data_date.year * 10_000)
        )
    return FACT_LOADERS[fact_table](run, events)


def event_star_movement_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Append hires, promotions and transfers to the movement fact table."""
    run = Run.start(spark, data_dir, **settings)
    events = build_movement_events(
        run.input(JOB_MOVEMENTS_TABLE),
        run.input(WORKER_MOVEMENTS_TABLE),
        run.input(EMPLOYEES_TABLE),
    )
    return backfill_and_load_fact(run, MOVEMENT_FACT_TABLE, events).select(
        *events.columns, "load_no"
    )


def event_star_compensation_load(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Append salaries, equity grants and allowances to the compensation fact table."""
    run = Run.start(spark, data_dir, **settings)
    events = build_compensation_events(
        run.input(PAY_CHANGES_TABLE), run.input(EMPLOYEES_TABLE)
    )
    return backfill_and_load_fact(run, COMPENSATION_FACT_TABLE, events).select(
        *events.columns, "load_no"
    )


def event_star_status_append(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Append the status feed in ``data_dir``, a directory of CSV files, to the status fact table."""
    return load_status_events(
        Run.start(spark, data_dir, **settings),
        read_csv(spark, data_dir, STATUS_FEED_SCHEMA),
    )
