"""Reporting lines, promotions and employee histories from the flat HR tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import null_to_false
from muster.functions.numbers import Bands
from muster.functions.text import full_name
from muster.operators.joins import anti_join, lookup_join
from muster.operators.ranking import global_top_n, with_row_number
from muster.operators.reshape import union_by_name, union_with_source
from muster.plans.analytics.people import (
    read_active_employees,
    is_active,
    read_promotions_since_year_start,
)
from muster.run import DATA_DATE
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
)
from muster.sources.tables import read_table

SPAN_OF_CONTROL_BANDS = Bands(
    [
        ("Individual Contributor", 1),
        ("1-3 reports", 4),
        ("4-7 reports", 8),
        ("8-12 reports", 13),
    ],
    "13+ reports",
)


def _with_direct_reports(managers_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Deduplicate ``managers_df`` and add ``direct_reports``, the number of manager-report row pairs.

    Both sides are pre-aggregated and their counts multiplied, so the pairs are never materialized.
    """
    manager_counts_df = managers_df.groupBy(*managers_df.columns).agg(
        F.count("*").alias("copies")
    )
    report_counts_df = employees_df.groupBy(
        F.col("manager_employee_id").alias("employee_id")
    ).agg(F.count("*").alias("reports"))
    return lookup_join(manager_counts_df, report_counts_df, "employee_id").withColumn(
        "direct_reports", F.expr("copies * nvl(reports, 0)")
    )


def top_managers_by_direct_reports(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the active managers with the most active direct reports."""
    employees_df = read_active_employees(spark, data_dir)
    manager_cols = [
        "employee_id",
        "first_name",
        "last_name",
        "business_title",
        "department",
    ]
    managers_df = _with_direct_reports(
        employees_df.select(*manager_cols), employees_df
    ).filter("reports > 0")
    return global_top_n(
        managers_df,
        [F.desc("direct_reports"), *map(F.asc_nulls_last, manager_cols)],
        count,
    ).select(
        "place",
        F.col("employee_id").alias("manager_id"),
        full_name().alias("manager_name"),
        F.col("business_title").alias("manager_title"),
        "department",
        "direct_reports",
    )


def manager_span_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees flagged as managers by span-of-control band, including those with no reports."""
    employees_df = read_active_employees(spark, data_dir)
    managers_df = _with_direct_reports(
        employees_df.filter("is_manager").select("employee_id"), employees_df
    )
    span_category = SPAN_OF_CONTROL_BANDS.of("direct_reports").alias("span_category")
    return managers_df.groupBy(span_category).agg(F.count("*").alias("manager_count"))


def org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee row to every matching manager row. Rows with no matching manager appear once."""
    base_df = read_table(spark, data_dir, EMPLOYEES_TABLE).withColumns(
        {"name": full_name(), "active": is_active()}
    )
    employees_df = base_df.selectExpr(
        "employee_id",
        "name AS employee_name",
        "business_title AS employee_title",
        "manager_employee_id AS manager_id",
        "active",
    )
    managers_df = base_df.selectExpr(
        "employee_id AS manager_id",
        "name AS manager_name",
        "business_title AS manager_title",
        "department AS manager_department",
        "active AS manager_active",
    )
    # Both sides have duplicate IDs. Spark can split a skewed key on either side of an inner join, but not of a left join.
    unmatched_df = anti_join(employees_df, managers_df, "manager_id").drop("manager_id")
    return union_by_name(
        [employees_df.join(managers_df, "manager_id"), unmatched_df]
    ).select(
        "employee_id",
        "employee_name",
        "employee_title",
        "manager_id",
        "manager_name",
        "manager_title",
        "manager_department",
        null_to_false(F.col("active") & F.col("manager_active")).alias("both_active"),
    )


def promotions_this_year(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return this year's promotions of known employees, with their name and prior and new job and level."""
    names_df = read_table(spark, data_dir, EMPLOYEES_TABLE).select(
        "employee_id", full_name().alias("employee_name")
    )
    return (
        read_promotions_since_year_start(spark, data_dir, data_date)
        .join(names_df, "employee_id")
        .select(
            "employee_id",
            "employee_name",
            "effective_date",
            "prior_job_profile",
            "new_job_profile",
            "prior_job_level",
            "new_job_level",
        )
    )


def employee_job_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each known employee's job and pay changes into one history, numbered by ``step_no`` in date order."""
    event_cols = ["transaction_id", "employee_id", "effective_date", "transaction_type"]
    job_cols = ["prior_job_profile", "new_job_profile"]
    salary_cols = ["prior_base_salary", "new_base_salary"]
    change_dfs = {
        "job": read_table(spark, data_dir, JOB_MOVEMENTS_TABLE).select(
            *event_cols, *job_cols
        ),
        "pay": read_table(spark, data_dir, PAY_CHANGES_TABLE).select(
            *event_cols, *salary_cols
        ),
    }
    names_df = (
        read_table(spark, data_dir, EMPLOYEES_TABLE)
        .groupBy("employee_id")
        .agg(F.min(full_name()).alias("employee_name"))
    )
    matched_df = lookup_join(
        union_with_source("history_kind", change_dfs).distinct(),
        names_df,
        "employee_id",
        "inner",
    )
    history_df = with_row_number(
        matched_df,
        ["employee_id"],
        ["effective_date", "history_kind", "transaction_id"],
        "step_no",
    )
    return history_df.select(
        "history_kind",
        "transaction_id",
        "employee_id",
        "employee_name",
        F.col("step_no").cast("int"),
        "effective_date",
        "transaction_type",
        *job_cols,
        *salary_cols,
    )
