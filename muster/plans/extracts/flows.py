"""Movement extracts: totals, the monthly trend, and turnover and promotion rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.numbers import rounded_percent, total
from muster.functions.text import blank_to_null
from muster.operators.reshape import union_with_source
from muster.plans.mart.headcount import get_snapshots
from muster.plans.mart.movement import get_movements
from muster.run import Run
from muster.session import checkpoint, run_concurrently

TOP_N_REASONS = 15
RATE_WINDOW_MONTHS = 12

# Movement types included in the dashboard totals.
MOVEMENT_TYPES = (
    "external_hire",
    "termination",
    "promotion_process",
    "demotion",
    "lateral_move",
    "job_change",
    "base_pay_change",
    "voluntary_termination",
    "involuntary_termination",
    "regrettable_termination",
    "grade_change",
    "company_change",
    "cost_center_change",
    "sup_org_change",
    "work_model_change",
    "location_change",
)
# Maps each trend output column to the movement fact column that it sums.
TREND_COUNT_COLUMNS = {
    "hires": "external_hire_count",
    "terminations": "termination_count",
    "promotions": "promotion_process_count",
    "job_changes": "job_change_count",
    "pay_changes": "base_pay_change_count",
    "voluntary_terminations": "voluntary_termination_count",
    "involuntary_terminations": "involuntary_termination_count",
}


def _month_start() -> Column:
    return F.trunc("effective_date", "month").alias("month_start")


def movement_totals(run: Run) -> DataFrame:
    """Return totals by movement type, top termination reasons, and the count of employees with a regrettable termination."""
    reason = F.when(
        F.col("termination_count") == 1, blank_to_null("primary_termination_reason")
    )
    regrettable_employee_id = F.when(
        F.col("regrettable_termination_count") == 1, F.col("employee_id")
    )
    subtotals = checkpoint(
        get_movements(run)
        .groupBy(reason.alias("reason"), regrettable_employee_id.alias("regretted"))
        .agg(
            *[
                F.expr(f"sum({movement_type}_count) AS {movement_type}")
                for movement_type in MOVEMENT_TYPES
            ]
        )
    )
    by_type = subtotals.agg(
        *[total(movement_type).alias(movement_type) for movement_type in MOVEMENT_TYPES]
    )
    by_reason = (
        subtotals.groupBy(F.col("reason").alias("item"))
        .agg(F.sum("termination").alias("total"))
        .dropna()
    )
    sections = {
        "by_type": by_type.unpivot([], list(MOVEMENT_TYPES), "item", "total"),
        "termination_reason": by_reason.orderBy(F.desc("total"), "item").limit(
            TOP_N_REASONS
        ),
        "regrettable": subtotals.agg(
            F.lit("employees").alias("item"),
            F.count_distinct("regretted").alias("total"),
        ),
    }
    return union_with_source("section", sections)


def movement_trend(run: Run) -> DataFrame:
    """Return hires, terminations, promotions, other changes and net change for each month with movements."""
    sum_aggs = [
        F.sum(column).alias(name) for name, column in TREND_COUNT_COLUMNS.items()
    ]
    monthly_counts = (
        get_movements(run)
        .groupBy(_month_start())
        .agg(F.count_distinct("employee_id").alias("employees"), *sum_aggs)
    )
    return monthly_counts.withColumn(
        "net_change", F.col("hires") - F.col("terminations")
    )


def turnover_promotion_rates(run: Run) -> DataFrame:
    """Compute turnover and promotion rates for the last twelve months that have movements.

    The denominator is the month-end headcount, falling back to the latest available headcount and then to
    the number of employees with a movement in that month.
    """
    monthly_counts = (
        get_movements(run)
        .groupBy(_month_start())
        .agg(
            F.count_distinct("employee_id").alias("movement_employees"),
            F.sum(
                F.col("grade_increase_count") + F.col("management_level_increase_count")
            ).alias("promotions"),
            F.count_if(F.col("employee_status") == "T").alias("terminations"),
        )
    )
    active_by_month = (
        get_snapshots(run)
        .filter("headcount = 1")
        .groupBy(F.trunc("snapshot_date", "month").alias("month_start"))
    )
    monthly_counts, headcounts = run_concurrently(
        run.spark,
        checkpoint,
        [monthly_counts, active_by_month.agg(F.count("*").alias("headcount"))],
    )
    latest_headcount = headcounts.select(F.max_by("headcount", "month_start")).scalar()
    return (
        monthly_counts.orderBy(F.desc("month_start"))
        .limit(RATE_WINDOW_MONTHS)
        .join(headcounts, "month_start", "left")
        .withColumn(
            "headcount", F.coalesce("headcount", latest_headcount, "movement_employees")
        )
        .withColumn("promotion_rate", rounded_percent("promotions", "headcount", 2))
        .withColumn("turnover_rate", rounded_percent("terminations", "headcount", 2))
    )
