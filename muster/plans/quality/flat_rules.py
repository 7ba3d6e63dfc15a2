"""Record-level validation rules and data quality metrics for the four flat HR tables.

A record that violates a rule of severity *error* is quarantined. A record with only *warnings* is kept
and flagged for review.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import decode, null_to_false, matching_condition_names
from muster.functions.numbers import safe_percent
from muster.functions.text import empty_to_null
from muster.operators.joins import lookup_join, with_exists_flag
from muster.operators.reshape import union_by_name, union_with_source
from muster.run import DATA_DATE, Run
from muster.session import run_concurrently, materialize
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    FLAT_TABLES,
    FLAT_TRANSACTION_TABLES,
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
    WORKER_MOVEMENTS_TABLE,
)
from muster.sources.tables import read_table

EMPLOYEE_ID_PATTERN = r"\AEMP[0-9]{6,}\z"

RULE_SEVERITIES = {
    "duplicate_id": "error",
    "id_format": "error",
    "future_date": "error",
    "orphan": "error",
    "email": "warning",
    "salary": "warning",
    "manager": "warning",
    "promotion_level": "warning",
    "change_percent": "warning",
}

_TRANSACTION_FIELDS = ("transaction_id", "employee_id", "effective_date")
REQUIRED_FIELDS = {
    EMPLOYEES_TABLE: (
        "employee_id",
        "worker_id",
        "hire_date",
        "worker_status",
        "business_unit",
        "department",
    ),
    JOB_MOVEMENTS_TABLE: (
        *_TRANSACTION_FIELDS,
        "transaction_type",
        "transaction_status",
    ),
    PAY_CHANGES_TABLE: (*_TRANSACTION_FIELDS, "transaction_type", "transaction_status"),
    WORKER_MOVEMENTS_TABLE: (*_TRANSACTION_FIELDS, "movement_type", "movement_status"),
}
MAX_NULL_PERCENT = 1


def _build_validation_columns(failure_conditions: Mapping[str, Column]) -> list[Column]:
    """Build ``route`` (reject, flag or pass) and ``failed_rules`` from each rule's failure condition."""
    failed_rules = matching_condition_names(failure_conditions)
    error_rules = F.lit(
        [rule for rule in failure_conditions if RULE_SEVERITIES[rule] == "error"]
    )
    route = (
        F.when(F.arrays_overlap(failed_rules, error_rules), "reject")
        .when(F.array_size(failed_rules) > 0, "flag")
        .otherwise("pass")
    )
    return [
        route.alias("route"),
        empty_to_null(F.array_join(failed_rules, "|")).alias("failed_rules"),
    ]


def _write_by_route(run: Run, table: str, validated_df: DataFrame) -> DataFrame:
    """Write the clean table, ``<table>_quarantine`` and ``<table>_review``; return the rejected and flagged rows."""
    route = F.col("route")
    outputs = {
        table: validated_df.filter(route != "reject").drop("route", "failed_rules"),
        f"{table}_quarantine": validated_df.filter(route == "reject"),
        f"{table}_review": validated_df.filter(route == "flag"),
    }
    _, *failed_dfs = run_concurrently(
        run.spark, lambda name: run.warehouse.replace(name, outputs[name]), outputs
    )
    return union_by_name(failed_dfs)


def validate_employees(employees_df: DataFrame) -> DataFrame:
    """Return one validation result per ``employee_id``. An ID fails a rule if any of its ``row_count`` rows does."""
    df = with_exists_flag(
        employees_df,
        "manager_employee_id",
        employees_df.select("employee_id"),
        "manager_known",
    )
    failure_conditions = {
        "duplicate_id": F.count("*") > 1,
        "id_format": ~F.col("employee_id").rlike(EMPLOYEE_ID_PATTERN),
        "email": F.bool_or(~null_to_false(F.col("email_work").contains("@"))),
        "salary": F.bool_or(
            (F.col("worker_status") == "Active")
            & ~null_to_false(F.col("base_salary") > 0)
        ),
        "manager": F.bool_or(
            F.col("manager_employee_id").isNotNull() & ~F.col("manager_known")
        ),
    }
    return df.groupBy("employee_id").agg(
        F.count("*").alias("row_count"), *_build_validation_columns(failure_conditions)
    )


def validate_transactions(
    table: str, transactions_df: DataFrame, employees_df: DataFrame, data_date: date
) -> DataFrame:
    """Add the validation result to each row of one of the three transaction tables."""
    failure_conditions = {
        "id_format": ~F.col("employee_id").rlike(EMPLOYEE_ID_PATTERN),
        "future_date": F.col("effective_date") > data_date,
        "orphan": ~F.col("employee_known"),
    }
    if table == JOB_MOVEMENTS_TABLE:
        level_increased = null_to_false(
            F.col("new_job_level") > F.col("prior_job_level")
        )
        failure_conditions["promotion_level"] = (
            F.col("transaction_type") == "Promotion"
        ) & ~level_increased
    if table == PAY_CHANGES_TABLE:
        # Allow a tolerance of 0.01 percentage points. Cross-multiplying avoids division and keeps the comparison exact.
        failure_conditions["change_percent"] = F.expr(
            "prior_base_salary != 0 AND"
            " abs(base_change_percent * prior_base_salary - 100 * (new_base_salary - prior_base_salary))"
            " > 0.01 * abs(prior_base_salary)"
        )
    df = with_exists_flag(
        transactions_df,
        "employee_id",
        employees_df.select("employee_id"),
        "employee_known",
    )
    return df.select(
        *transactions_df.columns, *_build_validation_columns(failure_conditions)
    )


def employee_quality_routing(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Validate employees and route each ID's records as rejected, flagged or passed."""
    run = Run.start(spark, data_dir, **settings)
    employees_df = run.input(EMPLOYEES_TABLE)
    results_df = materialize(validate_employees(employees_df))
    failed_df = results_df.filter("route != 'pass'").drop("row_count")
    _write_by_route(
        run,
        EMPLOYEES_TABLE,
        lookup_join(employees_df, failed_df, "employee_id").fillna({"route": "pass"}),
    )
    return results_df


def transaction_quality_rules(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find and route transactions with malformed IDs, future dates, orphan keys, invalid promotions or wrong percentages."""
    run = Run.start(spark, data_dir, **settings)

    def validate_and_route(table: str) -> DataFrame:
        validated_df = materialize(
            validate_transactions(
                table, run.input(table), run.input(EMPLOYEES_TABLE), run.data_date
            )
        )
        rule_name = F.explode(F.split("failed_rules", r"\|")).alias("rule_name")
        return _write_by_route(run, table, validated_df).select(
            "transaction_id", rule_name, "employee_id"
        )

    violations_df = union_with_source(
        "table_name",
        dict(
            zip(
                FLAT_TRANSACTION_TABLES,
                run_concurrently(spark, validate_and_route, FLAT_TRANSACTION_TABLES),
            )
        ),
    )
    severity = decode("rule_name", RULE_SEVERITIES).alias("severity")
    return violations_df.distinct().select(
        "table_name", "transaction_id", "rule_name", severity, "employee_id"
    )


def required_field_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each required field's null rate against the 1% threshold, scanning each table once."""

    def count_nulls(table: str, fields: tuple[str, ...]) -> DataFrame:
        count_exprs = [f"count_if({name} IS NULL) AS {name}" for name in fields]
        wide_df = read_table(spark, data_dir, table).selectExpr(
            "count(*) AS row_count", *count_exprs
        )
        return wide_df.unpivot("row_count", list(fields), "column_name", "null_count")

    counts_df = union_with_source(
        "table_name",
        {
            table: count_nulls(table, fields)
            for table, fields in REQUIRED_FIELDS.items()
        },
    )
    within_limit = F.col("null_count") * 100 < F.col("row_count") * MAX_NULL_PERCENT
    return counts_df.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        safe_percent("null_count", "row_count").alias("null_percent"),
        F.when(within_limit, "PASS").otherwise("FAIL").alias("status"),
    )


def table_freshness(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Report each flat table's row count, last load time, and whether it was loaded on or after the data date."""
    metric_exprs = ["count(*) AS row_count", "max(loaded_at) AS last_load"]
    load_stats = {
        table: read_table(spark, data_dir, table).selectExpr(*metric_exprs)
        for table in FLAT_TABLES
    }
    return (
        union_with_source("table_name", load_stats)
        .withColumn(
            "days_old", F.datediff(F.lit(data_date), F.col("last_load").cast("date"))
        )
        .withColumn("is_fresh", null_to_false(F.col("days_old") <= 0))
    )
