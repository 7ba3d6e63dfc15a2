"""Current-state workforce extracts: KPIs, headcount, compensation and organization structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.dates import trailing_month_ends
from muster.functions.numbers import Bands, rounded_mean, rounded_ratio, total
from muster.functions.text import blank_to_null
from muster.operators.joins import lookup_join
from muster.operators.ranking import top_n_per_group
from muster.operators.reshape import (
    expand_grouping_sets,
    union_by_name,
    union_with_source,
)
from muster.plans.mart.headcount import get_snapshots
from muster.plans.mart.links import build_location_lookup
from muster.plans.mart.reference_dimensions import (
    get_latest_departments,
    get_latest_reference,
)
from muster.plans.mart.source_tables import get_effective_jobs, get_latest_per_employee
from muster.plans.mart.worker_dimensions import get_worker_history
from muster.run import Run
from muster.session import checkpoint

TOP_N_DEPARTMENTS = 20
TOP_N_PROFILES_BY_PAY = 20
TOP_N_MANAGERS_BY_SPAN = 100
SPAN_BANDS = Bands([("1-3", 4), ("4-6", 7), ("7-10", 11), ("11-15", 16)], "16+")

_PAID_WORKER_FILTER = "is_current_job_row AND active AND base_pay > 0"


def kpi_summary(run: Run) -> DataFrame:
    """Compute the five workforce KPIs. The worker metrics share a single scan of the worker history."""
    (month_end,) = trailing_month_ends(run.data_date, 1)
    is_effective = F.lit(month_end).between(
        F.col("effective_date"), F.col("effective_date_to")
    )
    metric_dfs = [
        get_worker_history(run).agg(
            F.count_if(is_effective & (F.col("employee_status") == "A")).alias(
                "ActiveHeadcount"
            ),
            F.count("*").alias("TotalMovements"),
            rounded_mean(F.expr(f"if({_PAID_WORKER_FILTER}, base_pay, NULL)"), 2).alias(
                "AvgBasePay"
            ),
        ),
        get_latest_reference(run, "company").agg(F.count("*").alias("ActiveCompanies")),
        get_latest_departments(run).agg(
            F.count_if("active").alias("ActiveDepartments")
        ),
    ]
    return union_by_name(
        df.unpivot([], df.columns, "metric_name", "metric_value") for df in metric_dfs
    ).selectExpr(
        "metric_name",
        "cast(nvl(metric_value, 0) AS decimal(20,2)) AS metric_value",
        "if(metric_name = 'AvgBasePay', 'None', 'Count') AS unit",
    )


def headcount(run: Run) -> DataFrame:
    """Compute the monthly trend and the latest month-end headcount by company, largest departments and location."""
    (month_end,) = trailing_month_ends(run.data_date, 1)
    dimensions = {
        "company": F.coalesce(blank_to_null("company_id"), F.lit("Unknown")),
        "department": blank_to_null("sup_org_id"),
        "location": blank_to_null("location"),
    }
    # Pre-aggregate earlier months to one row each before the grouping sets multiply the rows.
    latest_dimensions = [
        F.when(F.col("snapshot_date") == month_end, column).alias(name)
        for name, column in dimensions.items()
    ]
    preaggregated_df = (
        get_snapshots(run)
        .filter("headcount = 1")
        .groupBy(F.col("snapshot_date").alias("trend"), *latest_dimensions)
        .count()
    )
    counts_df = (
        expand_grouping_sets(
            preaggregated_df,
            ["section", "item_id"],
            {name: [name] for name in ("trend", *dimensions)},
        )
        .filter(F.col("item_id").isNotNull())
        .groupBy("section", "item_id")
        .agg(F.sum("count").alias("headcount"))
    )
    # Apply the top-N limit to departments only; every other item is ranked in its own group.
    group_keys = ["section", F.when(F.col("section") != "department", F.col("item_id"))]
    top_items_df = top_n_per_group(
        counts_df, group_keys, [F.desc("headcount"), "item_id"], TOP_N_DEPARTMENTS
    )
    name_lookups = {
        "company": get_latest_reference(run, "company").select("ref_id", "ref_name"),
        "department": get_latest_departments(run).select(
            "department_id", "department_name"
        ),
        "location": get_latest_reference(run, "location").select("ref_id", "ref_name"),
    }
    names_df = union_with_source(
        "section",
        {
            section: df.toDF("item_id", "item_name")
            for section, df in name_lookups.items()
        },
    )
    return top_items_df.join(names_df, ["section", "item_id"], "left").select(
        "section", "item_id", "item_name", "headcount"
    )


def compensation(run: Run) -> DataFrame:
    """Aggregate active workers' base pay by grade, by job family and for the highest-paid job profiles."""
    preaggregated_df = checkpoint(
        get_worker_history(run)
        .filter(_PAID_WORKER_FILTER)
        .groupBy("grade_id", "job_profile_id")
        .agg(
            *[
                F.expr(f"{agg_name}(base_pay) AS {agg_name}")
                for agg_name in ("count", "sum", "min", "max")
            ]
        )
    )
    pay_aggs = [
        F.sum("count").alias("item_count"),
        rounded_ratio(F.sum("sum"), F.sum("count"), 2).alias("avg_pay"),
        F.min("min").alias("min_pay"),
        F.max("max").alias("max_pay"),
    ]
    range_exprs = [
        f"salary_range_{point} AS range_{point}"
        for point in ("minimum", "midpoint", "maximum")
    ]
    grades_df = get_latest_reference(run, "grade_profile").selectExpr(
        "ref_id AS item_id", "ref_name AS item_name", *range_exprs
    )
    by_grade_df = (
        preaggregated_df.groupBy(F.col("grade_id").alias("item_id"))
        .agg(*pay_aggs)
        .join(grades_df, "item_id")
    )

    profiles_df = get_latest_reference(run, "job_profile").withColumnRenamed(
        "ref_id", "job_profile_id"
    )
    job_pay_df = lookup_join(preaggregated_df, profiles_df, "job_profile_id", "inner")
    by_family_df = (
        job_pay_df.filter(F.col("job_family").isNotNull())
        .groupBy(F.col("job_family").alias("item_id"))
        .agg(F.min("job_family_name").alias("item_name"), *pay_aggs)
    )
    by_profile_df = job_pay_df.groupBy(
        F.col("job_profile_id").alias("item_id"), F.col("ref_name").alias("item_name")
    ).agg(*pay_aggs)

    grade_summary_df = by_grade_df.agg(
        F.count("*").alias("item_count"),
        rounded_mean("avg_pay", 2).alias("mean"),
        # collect_list is bounded here: one element per pay grade, regardless of the number of workers.
        F.expr("get(sort_array(collect_list(avg_pay)), int(count(*) DIV 2)) AS median"),
    )
    section_dfs = {
        "job_family": by_family_df,
        "grade": by_grade_df,
        "job_profile": by_profile_df.orderBy(F.desc("avg_pay"), "item_id").limit(
            TOP_N_PROFILES_BY_PAY
        ),
        "summary": grade_summary_df.filter("item_count > 0").unpivot(
            "item_count", ["mean", "median"], "item_id", "avg_pay"
        ),
    }
    return union_with_source("section", section_dfs)


def org_health(run: Run) -> DataFrame:
    """Count workers by department, location (including those with no workers), worker type and worker status."""
    grouping_sets = {
        "department": ["supervisory_organization", F.lit(None), "manager_id"],
        "worker_type": ["worker_type", "worker_sub_type"],
        "worker_status": ["worker_status"],
        "location": ["location"],
    }
    section = F.col("section")
    workers_df = get_worker_history(run).filter("is_current_job_row")
    counts_df = checkpoint(
        expand_grouping_sets(
            workers_df, ["section", "item", "sub_item", "manager"], grouping_sets
        )
        .filter(F.col("active") | (section == "worker_status"))
        .filter(F.col("item").isNotNull() | (section != "department"))
        .groupBy("section", "item", "sub_item")
        .agg(
            F.count("*").alias("worker_count"),
            F.when(section == "department", F.count_distinct("manager")).alias(
                "manager_count"
            ),
        )
    )
    # A location's ID always resolves to that location, so each keeps at least one label and appears in the output.
    labels_df = top_n_per_group(
        build_location_lookup(get_latest_reference(run, "location")),
        ["location"],
        ["label_rank", "ref_id"],
    )
    by_label_df = counts_df.filter(section == "location").selectExpr(
        "item AS location", "worker_count"
    )
    by_location_df = (
        labels_df.join(by_label_df, "location", "left")
        .groupBy(
            F.lit("location").alias("section"),
            F.col("ref_id").alias("item"),
            F.col("ref_name").alias("sub_item"),
        )
        .agg(total("worker_count").alias("worker_count"))
    )
    return union_by_name([counts_df.filter(section != "location"), by_location_df])


def span_of_control(run: Run) -> DataFrame:
    """Return the top active managers by active direct reports, and manager counts by span-of-control band."""
    workers_df = get_latest_per_employee(get_effective_jobs(run)).filter("active")
    # Emit each worker under both their own ID and their manager's ID to avoid a self-join.
    roles_df = workers_df.selectExpr(
        "stack(2, employee_id, business_title, false, manager_id, NULL, true) AS (item, manager_title, is_report)"
    )
    report_counts_df = roles_df.groupBy("item").agg(
        F.max("manager_title").alias("manager_title"),
        F.count_if("is_report").alias("total"),
        F.bool_or(~F.col("is_report")).alias("is_worker"),
    )
    spans_df = checkpoint(
        report_counts_df.filter("is_worker AND total > 0").drop("is_worker")
    )
    section_dfs = {
        "manager": spans_df.orderBy(F.desc("total"), "item").limit(
            TOP_N_MANAGERS_BY_SPAN
        ),
        "band": spans_df.groupBy(SPAN_BANDS.of("total").alias("item")).agg(
            F.count("*").alias("total")
        ),
    }
    return union_with_source("section", section_dfs)
