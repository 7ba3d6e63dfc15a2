"""Composite workforce risk score for each business unit and country.

The score combines four signals, each calculated as a rate within the segment:

* *attrition*: leavers as a share of everyone employed at any point in the last twelve months;
* *hiring*: exits as a share of hires plus exits in that period, which rises when hiring lags attrition;
* *pay*: the share of active employees with over a year of service who have had no raise in two years;
* *engagement*: the share of active employees with a poor rating or no job move in three years.
  The tables have no direct measure of engagement, so these two indicators serve as a proxy.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import null_to_false
from muster.functions.dates import subtract_years
from muster.functions.numbers import Bands, safe_percent, safe_divide
from muster.operators.ranking import top_n_per_group, with_row_number
from muster.plans.analytics.people import is_active
from muster.run import DATA_DATE
from muster.session import checkpoint
from muster.sources.schemas import (
    EMPLOYEES_TABLE,
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
)
from muster.sources.tables import read_table

SIGNAL_WEIGHTS = {"attrition": 0.35, "hiring": 0.20, "pay": 0.20, "engagement": 0.25}

# The (numerator, denominator) count columns for each signal's rate.
_SIGNAL_RATIO_COLUMNS = {
    "attrition": ("leavers", "employed"),
    "hiring": ("leavers", "flows"),
    "pay": ("unraised", "established"),
    "engagement": ("disengaged", "headcount"),
}

# Segment rates are smoothed towards the company average using this many pseudo-observations, so that two
# leavers in a team of three don't outrank a real problem in a team of a thousand. Segments with fewer
# employees than this are still scored, but are flagged as too small and ranked last.
PRIOR_SAMPLE_SIZE = 25

POOR_RATINGS = ("Needs Improvement", "Unsatisfactory")
CAREER_MOVE_TYPES = ("Promotion", "Lateral Move")
RISK_LEVEL_BANDS = Bands([("low", 90), ("typical", 110), ("elevated", 125)], "high")

_SEGMENT_COLUMNS = ("business_unit", "country")


def _count_by_segment(
    employees_df: DataFrame,
    job_moves_df: DataFrame,
    pay_changes_df: DataFrame,
    data_date: date,
) -> DataFrame:
    """Aggregate the counts for each signal per segment, using only the latest record for each employee."""

    def is_within_last_years(date_col: str, years: int) -> Column:
        return null_to_false(
            F.col(date_col).between(subtract_years(data_date, years), data_date)
        )

    def flag_recent_transactions(
        transactions_df: DataFrame, years: int, flag_col: str
    ) -> DataFrame:
        recent_df = transactions_df.filter(
            (F.col("transaction_status") == "Completed")
            & is_within_last_years("effective_date", years)
        )
        return (
            recent_df.select("employee_id").distinct().withColumn(flag_col, F.lit(True))
        )

    tiebreak_cols = [
        "hire_date",
        "termination_date",
        "worker_status",
        "last_performance_rating",
        *_SEGMENT_COLUMNS,
    ]
    raises_df = pay_changes_df.filter("new_base_salary > prior_base_salary")
    career_moves_df = job_moves_df.filter(
        F.col("transaction_type").isin(*CAREER_MOVE_TYPES)
    )
    enriched_df = (
        top_n_per_group(
            employees_df,
            ["employee_id"],
            [F.desc_nulls_last(name) for name in ("loaded_at", *tiebreak_cols)],
        )
        .join(flag_recent_transactions(raises_df, 2, "raised"), "employee_id", "left")
        .join(
            flag_recent_transactions(career_moves_df, 3, "moved"), "employee_id", "left"
        )
    )
    is_recent_leaver = is_within_last_years("termination_date", 1)
    is_current_employee = is_active() & ~is_recent_leaver
    is_established = is_current_employee & (
        F.col("hire_date") < subtract_years(data_date, 1)
    )
    is_career_stalled = (F.col("hire_date") < subtract_years(data_date, 3)) & F.col(
        "moved"
    ).isNull()
    return (
        enriched_df.filter(is_current_employee | is_recent_leaver)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("employed"),
            F.count_if(is_current_employee).alias("headcount"),
            F.count_if(is_recent_leaver).alias("leavers"),
            F.count_if(is_within_last_years("hire_date", 1)).alias("hires"),
            F.count_if(is_established).alias("established"),
            F.count_if(is_established & F.col("raised").isNull()).alias("unraised"),
            F.count_if(
                is_current_employee
                & (
                    F.col("last_performance_rating").isin(*POOR_RATINGS)
                    | is_career_stalled
                )
            ).alias("disengaged"),
        )
        .withColumn("flows", F.col("leavers") + F.col("hires"))
    )


def _signal_index(segments_df: DataFrame, signal: str) -> Column:
    """Index a segment's smoothed rate against the company rate on a 0 to 200 scale, where 100 means equal."""
    numerator, denominator = map(F.col, _SIGNAL_RATIO_COLUMNS[signal])
    company_rate = segments_df.select(
        safe_divide(F.sum(numerator), F.sum(denominator))
    ).scalar()
    smoothed_rate = (numerator + company_rate * PRIOR_SAMPLE_SIZE) / (
        denominator + PRIOR_SAMPLE_SIZE
    )
    return F.coalesce(
        safe_percent(2 * smoothed_rate, smoothed_rate + company_rate), F.lit(100.0)
    )


def workforce_risk_hot_spots(
    spark: SparkSession,
    data_dir: str,
    data_date: date = DATA_DATE,
    weights: Mapping[str, float] = SIGNAL_WEIGHTS,
) -> DataFrame:
    """Rank business unit and country segments by a risk score based on attrition, hiring, pay and engagement.

    A ``risk_score`` of 100 is the company average. ``main_signal`` is the largest positive contributor, if any.
    """
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in (EMPLOYEES_TABLE, JOB_MOVEMENTS_TABLE, PAY_CHANGES_TABLE)
    ]
    segments_df = checkpoint(_count_by_segment(*input_dfs, data_date))
    contributions = {
        signal: (F.col(signal) - 100) * (weight / sum(weights.values()))
        for signal, weight in weights.items()
    }
    positive_contributions = [
        F.when(
            contribution > 1e-9, F.struct(contribution, F.lit(signal).alias("signal"))
        )
        for signal, contribution in contributions.items()
    ]
    scored_df = (
        segments_df.withColumns(
            {signal: _signal_index(segments_df, signal) for signal in weights}
        )
        .withColumn("risk_score", F.round(100 + sum(contributions.values()), 2))
        .withColumn(
            "main_signal", F.array_max(F.array(*positive_contributions))["signal"]
        )
        .withColumns(
            {
                "too_small": F.col("employed") < PRIOR_SAMPLE_SIZE,
                "safety": -F.col("risk_score"),
            }
        )
    )
    return with_row_number(
        scored_df, [], ["too_small", "safety", *_SEGMENT_COLUMNS], "risk_rank"
    ).select(
        F.col("risk_rank").cast("int"),
        *_SEGMENT_COLUMNS,
        "headcount",
        "leavers",
        "hires",
        *[
            safe_percent(*ratio_cols).alias(f"{signal}_signal_percent")
            for signal, ratio_cols in _SIGNAL_RATIO_COLUMNS.items()
        ],
        "risk_score",
        F.when(F.col("too_small"), "too_small")
        .otherwise(RISK_LEVEL_BANDS.of("risk_score"))
        .alias("risk_level"),
        "main_signal",
    )
