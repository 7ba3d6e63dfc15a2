"""Check each business unit's workforce trends against its stated strategy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import decode, bool_to_int
from muster.functions.numbers import safe_percent
from muster.functions.text import is_not_blank
from muster.operators.ranking import latest_per_group
from muster.operators.reshape import union_by_name
from muster.sources.schemas import EMPLOYEES_TABLE
from muster.sources.tables import read_table

# Business units that plan to grow or shrink; all others default to "maintain".
STRATEGY_BY_BUSINESS_UNIT = {
    "Digital Platforms": "growth",
    "Asset Care": "growth",
    "Retail Services": "growth",
    "Field Network": "reduce",
}
SURVEY_DIMENSIONS = ("Purpose", "Manager Support", "Growth", "Recognition", "Workload")
# Changes below this tolerance are treated as rounding error.
_EPSILON = 1e-9


def get_responses_by_business_unit(
    responses: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return valid survey responses, repeated for each ``business_unit`` in which the employee has a record.

    Deduplicates to the latest response per employee, year and dimension, then keeps scores from 0 to 100.
    """
    filtered_responses = responses.filter(
        is_not_blank("employee_id") & F.col("dimension").isin(*SURVEY_DIMENSIONS)
    )
    latest_responses = latest_per_group(
        filtered_responses, ["employee_id", "survey_year", "dimension"], "response_id"
    )
    employee_units = employees.select("employee_id", "business_unit").distinct()
    return latest_responses.filter(F.col("score").between(0, 100)).join(
        employee_units, "employee_id"
    )


def strategy_alignment_check(
    spark: SparkSession,
    data_dir: str,
    intents: Mapping[str, str] = STRATEGY_BY_BUSINESS_UNIT,
    first_year: int = 2023,
    last_year: int = 2025,
) -> DataFrame:
    """Compare each business unit's strategy with its change in headcount, hiring, attrition and engagement.

    Headcount and hiring changes are percentages of the first year; attrition and mean survey score changes
    are in points. A unit is ``misaligned`` if its strategy is growth and at least two of the four metrics worsened.
    """
    employees = read_table(spark, data_dir, EMPLOYEES_TABLE)
    years = {"first": first_year, "last": last_year}
    hire_year = F.year("hire_date")
    termination_year = F.year("termination_date")
    workforce_aggs, engagement_aggs = [], []
    for prefix, year in years.items():
        headcount = F.count_if(
            (hire_year <= year)
            & (termination_year.isNull() | (termination_year > year))
        )
        workforce_aggs += [
            headcount.alias(f"{prefix}_headcount"),
            F.count_if(hire_year == year).alias(f"{prefix}_hiring"),
            safe_percent(F.count_if(termination_year == year), headcount).alias(
                f"{prefix}_attrition"
            ),
        ]
        engagement_aggs.append(
            F.avg(F.when(F.col("survey_year") == year, F.col("score"))).alias(
                f"{prefix}_engagement"
            )
        )
    responses = read_table(spark, data_dir, "engagement_responses").filter(
        F.col("survey_year").isin(*years.values())
    )
    engagement = (
        get_responses_by_business_unit(responses, employees)
        .groupBy("business_unit")
        .agg(*engagement_aggs)
    )
    metrics = union_by_name(
        [employees.groupBy("business_unit").agg(*workforce_aggs), engagement]
    )
    unit_metrics = metrics.groupBy("business_unit").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )

    def metric_delta(metric: str) -> Column:
        return F.col(f"last_{metric}") - F.col(f"first_{metric}")

    changes = {
        f"{metric}_change_percent": safe_percent(
            metric_delta(metric), f"first_{metric}"
        )
        for metric in ("headcount", "hiring")
    }
    changes |= {
        f"{metric}_change": metric_delta(metric)
        for metric in ("attrition", "engagement")
    }
    worsened_count = sum(
        bool_to_int(
            value > _EPSILON if name == "attrition_change" else value < -_EPSILON
        )
        for name, value in changes.items()
    )
    intent = decode("business_unit", intents, "maintain")
    return unit_metrics.select(
        "business_unit",
        intent.alias("intent"),
        *[value.alias(name) for name, value in changes.items()],
        worsened_count.alias("worsened_metrics"),
        ((intent == "growth") & (worsened_count >= 2)).alias("misaligned"),
    )
