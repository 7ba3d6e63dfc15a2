"""Headcount, hiring, tenure and turnover from the flat HR tables.

These reports do not deduplicate rows, and they compare strings exactly. To report on validated records
only, run them on the output of the data quality routing step.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.dates import subtract_years
from muster.functions.numbers import Bands, rounded_mean, rounded_percent, total
from muster.functions.text import full_name
from muster.functions.workforce import TRANSFER_TYPES
from muster.operators.joins import lookup_join
from muster.operators.ranking import global_top_n
from muster.operators.reshape import expand_grouping_sets, union_with_source
from muster.run import DATA_DATE
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    JOB_MOVEMENTS_TABLE,
    WORKER_MOVEMENTS_TABLE,
)
from muster.sources.tables import read_table

ACTIVE_TENURE_BANDS = Bands(
    [
        ("< 1 year", 1),
        ("1-3 years", 3),
        ("3-5 years", 5),
        ("5-10 years", 10),
        ("10-15 years", 15),
    ],
    "15+ years",
)
LEAVER_TENURE_BANDS = Bands(
    [("< 1 year", 1), ("1-2 years", 2), ("2-5 years", 5)], "5+ years"
)


def is_active() -> Column:
    """Return whether ``worker_status`` is exactly ``Active``."""
    return F.col("worker_status") == "Active"


def read_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employees table, filtered to active employees."""
    return read_table(spark, data_dir, EMPLOYEES_TABLE).filter(is_active())


def read_promotions_since_year_start(
    spark: SparkSession, data_dir: str, data_date: date
) -> DataFrame:
    """Read promotions effective in or after the year of ``data_date``, regardless of status."""
    since_year_start = F.col("effective_date") >= data_date.replace(month=1, day=1)
    return read_table(spark, data_dir, JOB_MOVEMENTS_TABLE).filter(
        (F.col("transaction_type") == "Promotion") & since_year_start
    )


def active_headcount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active headcount, manager count and average tenure by business unit, by location and by job level."""
    group_cols = ["breakdown", "group_1", "group_2"]
    grouping_sets = {
        "business_unit": ["business_unit"],
        "location": ["country", "location"],
        "job_level": ["job_level", "management_level"],
    }
    return (
        expand_grouping_sets(
            read_active_employees(spark, data_dir), group_cols, grouping_sets
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("headcount"),
            F.count_if("is_manager").alias("managers"),
            rounded_mean("years_of_service", 1).alias("avg_tenure"),
        )
    )


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender distribution of active employees within each department and each business unit."""
    group_cols = ["breakdown", "group_name"]
    grouping_sets = {"department": ["department"], "business_unit": ["business_unit"]}
    return (
        expand_grouping_sets(
            read_active_employees(spark, data_dir), group_cols, grouping_sets
        )
        .groupBy(*group_cols, "gender")
        .agg(F.count("*").alias("headcount"))
        .withColumn(
            "percentage",
            rounded_percent(
                "headcount", F.sum("headcount").over(Window.partitionBy(*group_cols)), 1
            ),
        )
    )


def recent_new_hires(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE, days: int = 30
) -> DataFrame:
    """Return active employees hired in the last ``days`` days or with a future hire date."""
    hires_df = read_active_employees(spark, data_dir).filter(
        F.col("hire_date") >= data_date - timedelta(days=days)
    )
    return hires_df.select(
        "employee_id",
        full_name().alias("employee_name"),
        "hire_date",
        "business_title",
        "department",
        "location",
    )


def monthly_workforce_flows(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Count hires, terminations and internal transfers per month and business unit, starting one year back."""
    employees_df = read_table(spark, data_dir, EMPLOYEES_TABLE)
    transfers_df = read_table(spark, data_dir, WORKER_MOVEMENTS_TABLE).filter(
        F.col("movement_type").isin(*TRANSFER_TYPES)
    )
    flow_dfs = {
        "hires": employees_df.selectExpr("hire_date AS day", "business_unit"),
        "terminations": employees_df.selectExpr(
            "termination_date AS day", "business_unit"
        ),
        "transfers": transfers_df.selectExpr(
            "effective_date AS day", "new_business_unit AS business_unit"
        ),
    }
    return (
        union_with_source("flow", flow_dfs)
        .filter(F.col("day") >= subtract_years(data_date, 1))
        .groupBy(F.trunc("day", "month").alias("month_start"), "business_unit")
        .agg(*[F.count_if(F.col("flow") == flow).alias(flow) for flow in flow_dfs])
    )


def top_hiring_departments(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE, count: int = 20
) -> DataFrame:
    """Return the departments with the most year-to-date hires who are still active."""
    hires_df = (
        read_active_employees(spark, data_dir)
        .filter(F.col("hire_date") >= data_date.replace(month=1, day=1))
        .groupBy("business_unit", "department")
        .agg(F.count("*").alias("hires_ytd"))
    )
    order_by = [
        F.desc("hires_ytd"),
        F.asc_nulls_last("business_unit"),
        F.asc_nulls_last("department"),
    ]
    return global_top_n(hires_df, order_by, count).select("place", *hires_df.columns)


def department_scorecard(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Compute active headcount, tenure, twelve-month turnover and this year's promotion rate per department.

    Terminations and promotions of employees with a null department are not counted.
    """
    promotion_counts_df = (
        read_promotions_since_year_start(spark, data_dir, data_date)
        .groupBy("employee_id")
        .count()
    )
    has_department = F.col("department").isNotNull()
    tenure = F.when(is_active(), F.col("years_of_service"))
    headcount = F.count_if(is_active())
    terminations = F.count_if(
        has_department & (F.col("termination_date") >= subtract_years(data_date, 1))
    )
    promotions = total(F.when(has_department, F.col("count")))
    return (
        lookup_join(
            read_table(spark, data_dir, EMPLOYEES_TABLE),
            promotion_counts_df,
            "employee_id",
        )
        .groupBy("department")
        .agg(
            headcount.alias("headcount"),
            rounded_mean(tenure, 1).alias("avg_tenure"),
            F.max(tenure).alias("max_tenure"),
            terminations.alias("terminations"),
            rounded_percent(terminations, headcount, 1).alias("turnover_rate"),
            promotions.alias("promotions"),
            rounded_percent(promotions, headcount, 1).alias("promotion_rate"),
        )
        .filter("headcount > 0")
    )


def tenure_bands(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Compute the tenure band distribution of active employees and of leavers in the last twelve months."""
    is_recent_leaver = F.col("termination_date") >= subtract_years(data_date, 1)
    populations = {
        "active": [F.when(is_active(), ACTIVE_TENURE_BANDS.of("years_of_service"))],
        "leavers": [
            F.when(is_recent_leaver, LEAVER_TENURE_BANDS.of("years_of_service"))
        ],
    }
    population_size = F.sum("employee_count").over(Window.partitionBy("population"))
    return (
        expand_grouping_sets(
            read_table(spark, data_dir, EMPLOYEES_TABLE),
            ["population", "tenure_band"],
            populations,
        )
        .filter(F.col("tenure_band").isNotNull())
        .groupBy("population", "tenure_band")
        .agg(F.count("*").alias("employee_count"))
        .withColumn("percentage", rounded_percent("employee_count", population_size, 1))
    )
