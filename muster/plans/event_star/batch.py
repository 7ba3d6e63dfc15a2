"""Batch load of the event star schema: the dimensions, then the three fact tables that reference them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from muster.functions.text import blank_to_null
from muster.operators.joins import lookup_join
from muster.operators.reshape import union_with_source
from muster.plans.event_star import facts
from muster.plans.event_star.dimensions import (
    JOB_DIM_TABLE,
    ORGANIZATION_DIM_TABLE,
    WORKER_DIM_TABLE,
    load_workers,
)
from muster.plans.mart.calendar import DAYS, load_days
from muster.run import Run
from muster.session import run_concurrently
from muster.sources.csv_files import read_csv
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    FLAT_TABLES,
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
    WORKER_MOVEMENTS_TABLE,
)
from muster.sources.tables import create_literal_df, require_tables
from muster.sources.warehouse import Warehouse

STEP_REPORT_TABLE = "event_star_report"
_REPORT_SCHEMA = {"table_name": "string", "status": "string", "row_count": "bigint"}


def load_event_star(
    run: Run, status_events: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Load the star schema from the flat tables and a status feed, and return each step's status and table row count.

    Each fact load first inserts its new jobs, organizations and statuses into their dimensions. A failed step is
    logged in the report and aborts the run. A dry run counts the distinct events and writes nothing.
    """
    require_tables(run.spark, run.data_dir, FLAT_TABLES)
    employees = run.input(EMPLOYEES_TABLE)
    events_by_table = {
        facts.MOVEMENT_FACT_TABLE: facts.build_movement_events(
            run.input(JOB_MOVEMENTS_TABLE), run.input(WORKER_MOVEMENTS_TABLE), employees
        ),
        facts.COMPENSATION_FACT_TABLE: facts.build_compensation_events(
            run.input(PAY_CHANGES_TABLE), employees
        ),
        facts.STATUS_FACT_TABLE: status_events,
    }
    if dry_run:
        counts = run_concurrently(
            run.spark,
            lambda table: (table, "DRY_RUN", events_by_table[table].distinct().count()),
            events_by_table,
        )
        return create_literal_df(run.spark, counts, _REPORT_SCHEMA)

    steps = {DAYS: load_days, WORKER_DIM_TABLE: load_workers}
    steps |= {
        table: partial(facts.FACT_LOADERS[table], events=events)
        for table, events in events_by_table.items()
    }
    step_results = dict.fromkeys(steps, ("SKIPPED", None))
    try:
        for table, load in steps.items():
            step_results[table] = ("FAILED", None)
            step_results[table] = ("SUCCESS", load(run).count())
    finally:
        report_rows = [(table, *result) for table, result in step_results.items()]
        report = run.log(
            STEP_REPORT_TABLE, create_literal_df(run.spark, report_rows, _REPORT_SCHEMA)
        )
    return report


def join_events_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Union the three fact tables and look up each row's worker version, job and organization by surrogate key."""
    common_columns = ["source_id", "employee_id", "date_key"]
    fact_specs = {
        "movement": (
            facts.MOVEMENT_FACT_TABLE,
            "movement_type",
            "to_job_sk AS job_sk",
            "to_organization_sk AS organization_sk",
        ),
        "compensation": (facts.COMPENSATION_FACT_TABLE, "component", "job_sk"),
        "status": (facts.STATUS_FACT_TABLE, "position_id", "organization_sk"),
    }
    events = union_with_source(
        "fact_name",
        {
            name: warehouse.read(table).selectExpr(
                f"{detail_column} AS detail",
                *common_columns,
                "worker_sk",
                *foreign_keys,
            )
            for name, (table, detail_column, *foreign_keys) in fact_specs.items()
        },
    )
    workers = warehouse.read(WORKER_DIM_TABLE).selectExpr(
        "worker_sk", "valid_from AS worker_version", "location AS worker_location"
    )
    events = lookup_join(events, workers, "worker_sk")
    dim_tables = {"job": JOB_DIM_TABLE, "organization": ORGANIZATION_DIM_TABLE}
    for dim, table in dim_tables.items():
        events = lookup_join(
            events,
            warehouse.read(table).select(f"{dim}_sk", blank_to_null(dim).alias(dim)),
            f"{dim}_sk",
        )
    return events.select(
        "fact_name",
        "detail",
        *common_columns,
        "worker_version",
        "worker_location",
        *dim_tables,
    )


def event_star_refresh(
    spark: SparkSession,
    data_dir: str,
    status_feed: str,
    dry_run: bool = False,
    **settings,
) -> DataFrame:
    """Load the full event star schema from the flat tables and the CSV files at ``status_feed``."""
    status_events = read_csv(spark, status_feed, facts.STATUS_FEED_SCHEMA)
    return load_event_star(
        Run.start(spark, data_dir, **settings), status_events, dry_run
    )
