"""Process employee erasure and anonymization requests.

A table is published only after its written files are verified to contain none of the requested IDs, and
the audit logs contain only counts. The input and the warehouse's earlier loads are not modified: the
operator must expire those loads, see `Warehouse.superseded_folders`.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.numbers import total
from muster.operators.checks import DataQualityError
from muster.operators.joins import semi_join, with_exists_flag
from muster.operators.reshape import union_by_name, union_with_source
from muster.plans.governance.access import PARTNER_EMPLOYEES_TABLE
from muster.run import Run
from muster.session import run_concurrently, materialize
from muster.sources.csv_files import read_csv
from muster.sources.schemas import EMPLOYEES_TABLE, FLAT_TABLES
from muster.sources.tables import create_literal_df

ERASURE_LOG_TABLE = "erasure_log"
SWEEP_LOG_TABLE = "erasure_sweep_log"
ANONYMIZATION_LOG_TABLE = "anonymization_log"

# Suffixes of columns that reference another employee, and the columns that contain PII.
EMPLOYEE_REFERENCE_SUFFIXES = ("_employee_id", "manager_id")
PII_COLUMNS = ("worker_id", "first_name", "last_name", "email_work", "comments")

_ERASURE_METRICS = (
    "rows_before",
    "rows_deleted",
    "people_deleted",
    "references_cleared",
    "rows_after",
    "remaining_mentions",
)
_ANONYMIZATION_METRICS = (
    "row_count",
    "rows_anonymized",
    "people_anonymized",
    "references_replaced",
    "values_cleared",
    "linked_rows",
    "remaining_mentions",
)

# Categories of published tables in the erasure report, each mapped to a predicate on the table name.
STORAGE_CATEGORIES = {
    "live": lambda table: table in FLAT_TABLES,
    "archive": lambda table: table.endswith("_archive"),
    "quarantine": lambda table: table.endswith("_quarantine"),
    "review": lambda table: table.endswith("_review"),
    "partner": lambda table: table == PARTNER_EMPLOYEES_TABLE,
    "event_star": lambda table: table.startswith("event_"),
}


def _get_id_columns(df: DataFrame) -> list[str]:
    """Return ``employee_id`` followed by the columns that reference other employees."""
    return [
        "employee_id",
        *[name for name in df.columns if name.endswith(EMPLOYEE_REFERENCE_SUFFIXES)],
    ]


def _flag_requested_ids(df: DataFrame, requested_ids_df: DataFrame) -> DataFrame:
    """Add a ``<column>_requested`` flag for each ID column."""
    for name in _get_id_columns(df):
        df = with_exists_flag(df, name, requested_ids_df, f"{name}_requested")
    return df


def _count_requested_ids(df: DataFrame, requested_ids_df: DataFrame) -> int:
    """Count occurrences of the requested IDs across all ID columns."""
    ids_df = df.select(F.explode(F.array(*_get_id_columns(df))).alias("employee_id"))
    return semi_join(ids_df, requested_ids_df, "employee_id").count()


def _count_flagged_references(df: DataFrame) -> Column:
    """Return an expression that counts the references in each row flagged by `_flag_requested_ids`."""
    return sum(
        (F.col(f"{name}_requested").cast("int") for name in _get_id_columns(df)[1:]),
        F.lit(0),
    )


def _overwrite_if_erased(
    run: Run,
    table: str,
    cleaned_df: DataFrame,
    requested_ids_df: DataFrame,
    in_place: bool = False,
) -> tuple[DataFrame, int]:
    """Overwrite a table unless its written files still contain requested IDs; return it and the occurrence count."""
    remaining_count = 0

    def verify_erasure(written_df: DataFrame) -> None:
        nonlocal remaining_count
        if remaining_count := _count_requested_ids(written_df, requested_ids_df):
            raise DataQualityError(
                f"{table} would still mention requested people {remaining_count} times."
            )

    stored_df = (run.warehouse.revise if in_place else run.warehouse.replace)(
        table, cleaned_df, check=verify_erasure
    )
    return stored_df, remaining_count


def _erase_from_table(
    run: Run, table: str, requested_ids_df: DataFrame, in_place: bool = False
) -> tuple:
    """Write a table without the requested employees and return its name and `_ERASURE_METRICS` values.

    The table is read from the warehouse if ``in_place`` is set, otherwise from the input.
    """
    df = run.warehouse.read(table) if in_place else run.input(table)
    flagged_df = _flag_requested_ids(df, requested_ids_df)
    is_requested = F.col("employee_id_requested")
    rows_before, *change_counts = flagged_df.agg(
        F.count("*"),
        F.count_if(is_requested),
        F.count_distinct(F.when(is_requested, F.col("employee_id"))),
        total(F.when(~is_requested, _count_flagged_references(df))),
    ).first()
    if in_place and not any(change_counts):
        return table, rows_before, *change_counts, rows_before, 0
    reference_updates = {
        name: F.when(~F.col(f"{name}_requested"), F.col(name))
        for name in _get_id_columns(df)[1:]
    }
    cleaned_df = (
        flagged_df.filter(~is_requested)
        .withColumns(reference_updates)
        .select(*df.columns)
    )
    stored_df, remaining_count = _overwrite_if_erased(
        run, table, cleaned_df, requested_ids_df, in_place
    )
    return table, rows_before, *change_counts, stored_df.count(), remaining_count


def _get_employee_tables(run: Run) -> dict[str, DataFrame]:
    """Return the warehouse tables that have an ``employee_id`` column, keyed by name."""
    tables = {name: run.warehouse.read(name) for name in run.warehouse.tables()}
    return {name: df for name, df in tables.items() if "employee_id" in df.columns}


def _erase_from_stored_tables(
    run: Run, tables: Collection[str], requested_ids_df: DataFrame
) -> dict[str, int]:
    """Erase employees from stored tables, log one row per table, and return each table's remaining ID count.

    ``folders_to_expire`` in the log counts the table's earlier loads, which only the operator removes.
    """
    metric_rows = run_concurrently(
        run.spark,
        lambda table: _erase_from_table(run, table, requested_ids_df, in_place=True),
        tables,
    )
    log_rows = [
        (*row, len(run.warehouse.superseded_folders(row[0]))) for row in metric_rows
    ]
    schema = {
        "table_name": "string",
        **dict.fromkeys([*_ERASURE_METRICS, "folders_to_expire"], "bigint"),
    }
    run.log(SWEEP_LOG_TABLE, create_literal_df(run.spark, log_rows, schema))
    return {row[0]: row[-1] for row in metric_rows}


def erase_people(run: Run, requests: DataFrame) -> DataFrame:
    """Delete the rows of the employees in ``requests.employee_id`` and null out references to them.

    The four flat tables are read from the input, and the returned log covers only those tables. Every other
    warehouse table with an ``employee_id`` column is cleaned in place.
    """
    requested_ids_df = materialize(requests.select("employee_id").distinct())
    metric_rows = run_concurrently(
        run.spark,
        lambda table: _erase_from_table(run, table, requested_ids_df),
        FLAT_TABLES,
    )
    if other_tables := [
        name for name in _get_employee_tables(run) if name not in FLAT_TABLES
    ]:
        _erase_from_stored_tables(run, other_tables, requested_ids_df)
    schema = {"table_name": "string", **dict.fromkeys(_ERASURE_METRICS, "bigint")}
    return run.log(ERASURE_LOG_TABLE, create_literal_df(run.spark, metric_rows, schema))


def _count_employees_by_category(
    run: Run, requested_ids_df: DataFrame
) -> dict[str, tuple[int, int]]:
    """Return the current (total, requested) distinct employee counts for each of the `STORAGE_CATEGORIES`."""
    tables = _get_employee_tables(run)
    ids_by_category = {
        category: union_by_name(
            [
                requested_ids_df.limit(0),
                *[
                    df.select("employee_id")
                    for name, df in tables.items()
                    if in_category(name)
                ],
            ]
        )
        for category, in_category in STORAGE_CATEGORIES.items()
    }
    flagged_df = with_exists_flag(
        union_with_source("holding", ids_by_category).distinct(),
        "employee_id",
        requested_ids_df,
        "is_requested",
    )
    counts = (
        flagged_df.groupBy("holding")
        .agg(F.count("employee_id"), F.count_if("is_requested"))
        .collect()
    )
    return dict.fromkeys(STORAGE_CATEGORIES, (0, 0)) | {
        category: (total_count, requested_count)
        for category, total_count, requested_count in counts
    }


def erase_from_published(run: Run, requests: DataFrame) -> DataFrame:
    """Erase the requested employees from every stored table with an ``employee_id``; return counts per category."""
    requested_ids_df = materialize(requests.select("employee_id").distinct())
    counts_before = _count_employees_by_category(run, requested_ids_df)
    remaining_counts = _erase_from_stored_tables(
        run, _get_employee_tables(run), requested_ids_df
    )
    counts_after = _count_employees_by_category(run, requested_ids_df)
    report_rows = [
        (
            category,
            *counts_before[category],
            counts_after[category][0],
            sum(count for name, count in remaining_counts.items() if in_category(name)),
        )
        for category, in_category in STORAGE_CATEGORIES.items()
    ]
    metric_columns = (
        "people_before",
        "people_erased",
        "people_after",
        "remaining_mentions",
    )
    return create_literal_df(
        run.spark,
        report_rows,
        {"holding": "string", **dict.fromkeys(metric_columns, "bigint")},
    )


def anonymize_people(run: Run, requests: DataFrame) -> DataFrame:
    """Pseudonymize the requested employees' IDs and null out their PII in the flat tables, keeping their rows.

    An employee gets the same pseudonym in every table, hashed with a per-run secret salt that is never stored.
    Dates, jobs and pay are retained and may allow re-identification in a small team; use erasure if that matters.
    """
    requested_ids_df = materialize(requests.select("employee_id").distinct())
    secret_salt = F.lit(secrets.token_hex())

    def pseudonymize(column_name: str) -> Column:
        return F.sha2(F.concat(secret_salt, column_name), 256)

    def anonymize_table(table: str) -> tuple[int, int]:
        df = run.input(table)
        flagged_df = _flag_requested_ids(df, requested_ids_df)
        is_requested = F.col("employee_id_requested")
        updates = {
            name: F.when(~is_requested, F.col(name))
            for name in PII_COLUMNS
            if name in df.columns
        }
        cleared_count = (
            flagged_df.filter(is_requested).agg(sum(map(F.count, updates))).first()[0]
        )
        for name in _get_id_columns(df):
            updates[name] = F.when(
                F.col(f"{name}_requested"), pseudonymize(name)
            ).otherwise(F.col(name))
        return (
            cleared_count,
            _overwrite_if_erased(
                run,
                table,
                flagged_df.withColumns(updates).select(*df.columns),
                requested_ids_df,
            )[1],
        )

    results_by_table = dict(
        zip(FLAT_TABLES, run_concurrently(run.spark, anonymize_table, FLAT_TABLES))
    )

    def compute_metrics(table: str) -> tuple:
        written_df = run.warehouse.read(table)
        employee_ids_df = run.warehouse.read(EMPLOYEES_TABLE).select("employee_id")
        flagged_df = _flag_requested_ids(
            written_df, requested_ids_df.select(pseudonymize("employee_id"))
        )
        is_anonymized = F.col("employee_id_requested")
        employee_count = F.count_distinct(F.when(is_anonymized, F.col("employee_id")))
        metrics = flagged_df.agg(
            F.count("*"),
            F.count_if(is_anonymized),
            employee_count,
            total(_count_flagged_references(written_df)),
        ).first()
        matched_df = semi_join(
            flagged_df.filter(is_anonymized).groupBy("employee_id").count(),
            employee_ids_df,
            "employee_id",
        )
        cleared_count, remaining_count = results_by_table[table]
        return (
            table,
            *metrics,
            cleared_count,
            matched_df.agg(total("count")).first()[0],
            remaining_count,
        )

    schema = {"table_name": "string", **dict.fromkeys(_ANONYMIZATION_METRICS, "bigint")}
    return run.log(
        ANONYMIZATION_LOG_TABLE,
        create_literal_df(
            run.spark, run_concurrently(run.spark, compute_metrics, FLAT_TABLES), schema
        ),
    )


def erase_requested(
    spark: SparkSession,
    data_dir: str,
    requests: str,
    anonymize: bool = False,
    **settings,
) -> DataFrame:
    """Erase or anonymize the employees listed at the path ``requests``, in CSV files with an ``employee_id`` header."""
    process_requests = anonymize_people if anonymize else erase_people
    return process_requests(
        Run.start(spark, data_dir, **settings),
        read_csv(spark, requests, {"employee_id": "string"}),
    )


def erase_requested_in_place(
    spark: SparkSession, data_dir: str, requests: str, batch_id: str | None = None
) -> DataFrame:
    """Erase the employees listed at the path ``requests`` from all tables in the warehouse at ``data_dir``."""
    run = Run.start(spark, data_dir, data_dir, batch_id=batch_id)
    return erase_from_published(
        run, read_csv(spark, requests, {"employee_id": "string"})
    )
