"""Salary, merit increase and pay equity reports from the flat HR tables. Currencies are not converted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import bool_to_int
from muster.functions.numbers import Bands, safe_percent, rounded_mean, total
from muster.functions.workforce import years_of_service
from muster.operators.statistics import describe_by_group, fit_least_squares
from muster.plans.analytics.people import read_active_employees
from muster.run import DATA_DATE
from muster.sources.schemas import PAY_CHANGES_TABLE
from muster.sources.tables import read_table

MERIT_BANDS = Bands([("< 2%", 2), ("2-3%", 3), ("3-4%", 4), ("4-5%", 5)], "5%+")
GENDERS = {"female": "F", "male": "M"}


def salary_by_job_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum salary of active employees per job level, rounded to whole units."""
    return (
        read_active_employees(spark, data_dir)
        .filter(F.col("base_salary").isNotNull())
        .groupBy("job_level")
        .agg(
            F.count("*").alias("employee_count"),
            rounded_mean("base_salary", 0).alias("avg_salary"),
            F.round(F.min("base_salary")).cast("decimal(20,0)").alias("min_salary"),
            F.round(F.max("base_salary")).cast("decimal(20,0)").alias("max_salary"),
        )
    )


def merit_increase_bands(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Count this year's merit increases per band of the stored increase percentage."""
    return (
        read_table(spark, data_dir, PAY_CHANGES_TABLE)
        .filter(F.col("transaction_type") == "Merit Increase")
        .filter(F.col("effective_date") >= data_date.replace(month=1, day=1))
        .groupBy(MERIT_BANDS.of("base_change_percent").alias("increase_band"))
        .agg(F.count("*").alias("increase_count"))
    )


def derived_pay_and_tenure(
    spark: SparkSession, data_dir: str, data_date: date = DATA_DATE
) -> DataFrame:
    """Return each active employee's bonus target, total compensation, and stored and computed tenure."""
    bonus = F.round(F.col("base_salary") * F.col("bonus_target_percent"), 2).cast(
        "decimal(20,2)"
    )
    total_compensation = F.col("base_salary") + bonus + F.col("annual_equity_grant")
    computed_years = years_of_service("original_hire_date", data_date)
    return read_active_employees(spark, data_dir).select(
        "employee_id",
        bonus.alias("bonus_target_amount"),
        total_compensation.cast("decimal(20,2)").alias("total_compensation"),
        F.col("years_of_service").alias("stored_years"),
        computed_years.alias("computed_years"),
        (data_date.year - F.year("original_hire_date")).alias("calendar_years"),
        (F.col("years_of_service") != computed_years).alias("tenure_differs"),
    )


def _read_comparable_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read active female and male employees with a positive salary."""
    return read_active_employees(spark, data_dir).filter(
        F.col("gender").isin(*GENDERS.values()) & (F.col("base_salary") > 0)
    )


def pay_equity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gender gaps in mean and exact median salary per business unit, job level and currency.

    A positive gap means that women earn less.
    """
    group_columns = ["business_unit", "job_level", "currency"]
    gender_stats = describe_by_group(
        _read_comparable_salaries(spark, data_dir),
        [*group_columns, "gender"],
        "base_salary",
    )
    pivot_aggs = [
        agg_func(F.when(F.col("gender") == code, F.col(stat))).alias(f"{gender}_{stat}")
        for stat, agg_func in (("count", total), ("mean", F.max), ("median", F.max))
        for gender, code in GENDERS.items()
    ]
    gaps = {
        f"{stat}_gap_percent": safe_percent(
            F.col(f"male_{stat}") - F.col(f"female_{stat}"), f"male_{stat}"
        )
        for stat in ("mean", "median")
    }
    return gender_stats.groupBy(*group_columns).agg(*pivot_aggs).withColumns(gaps)


def pay_equity_adjusted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gender pay gap per business unit and currency, controlling for job level and tenure.

    Uses a least squares regression of log salary. A positive gap means that women earn less.
    """
    group_columns = ["business_unit", "currency"]
    observations = (
        _read_comparable_salaries(spark, data_dir)
        .dropna(subset=[*group_columns, "job_level", "years_of_service"])
        .select(
            *group_columns,
            F.log("base_salary").alias("log_salary"),
            F.col("job_level").alias("level"),
            F.col("years_of_service").alias("tenure"),
            bool_to_int(F.col("gender") == GENDERS["female"]).alias("female"),
        )
    )
    coefficients = fit_least_squares(
        observations, group_columns, "log_salary", ["level", "tenure", "female"]
    )
    return coefficients.withColumn(
        "adjusted_gap_percent", -100 * F.expm1("female_effect")
    )
