"""Referential integrity and consistency audits for the data mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.columns import null_to_false
from muster.functions.numbers import safe_percent, total
from muster.functions.text import blank_to_null, is_blank
from muster.operators.corrections import (
    EMPLOYEE_DAY_KEY,
    is_not_rescinded,
    get_rescinded_transactions,
)
from muster.operators.hierarchy import find_roots
from muster.operators.reshape import (
    expand_grouping_sets,
    union_by_name,
    union_with_source,
)
from muster.plans.mart.headcount import HEADCOUNT_TABLE, is_restated, restate_headcount
from muster.plans.mart.hierarchies import MAX_DEPTH
from muster.plans.mart.links import (
    DIMENSION_LOOKUPS,
    get_lookup_tables,
    with_dimension_keys,
)
from muster.plans.mart.reference_dimensions import get_latest_departments
from muster.plans.mart.source_tables import SOURCE_SPECS, get_dedup_results
from muster.plans.mart.worker_dimensions import get_worker_history
from muster.run import Run
from muster.session import materialize
from muster.sources.tables import create_literal_df

# Minimum share of fact rows that must match a dimension version, in tenths of a percent.
MIN_MATCH_RATE_PER_MILLE = 999


def _build_lookup_outcome_columns(dimension: str) -> list[Column]:
    """Build columns for a fact row's dimension lookup outcome and its unmatched key, if any."""
    is_resolved = F.col(f"{dimension}_version").isNotNull()
    lookup_key = DIMENSION_LOOKUPS[dimension].column
    outcome = (
        F.when(is_resolved, "resolved")
        .when(is_blank(lookup_key), "missing_key")
        .otherwise("orphan")
    )
    return [outcome, F.when(~is_resolved, blank_to_null(lookup_key))]


def fk_resolution_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the movement rows with a resolved, missing or orphaned foreign key for each dimension."""
    run = Run.start(spark, data_dir, **settings)
    fact_df = with_dimension_keys(
        get_worker_history(run), "effective_date", get_lookup_tables(run)
    )
    group_columns = ["dimension_name", "outcome", "orphan_key"]
    counts_df = (
        expand_grouping_sets(
            fact_df,
            group_columns,
            {name: _build_lookup_outcome_columns(name) for name in DIMENSION_LOOKUPS},
        )
        .groupBy(*group_columns)
        .count()
    )
    all_dimensions_df = create_literal_df(
        spark, [[name] for name in DIMENSION_LOOKUPS], {"dimension_name": "string"}
    )
    meets_threshold = F.expr(
        f"fact_rows > 0 AND resolved_rows * 1000 >= fact_rows * {MIN_MATCH_RATE_PER_MILLE}"
    )
    return (
        union_by_name([counts_df, all_dimensions_df])
        .groupBy("dimension_name")
        .agg(
            total("count").alias("fact_rows"),
            *[
                total(F.when(F.col("outcome") == outcome, F.col("count"))).alias(
                    f"{outcome}_rows"
                )
                for outcome in ("resolved", "missing_key", "orphan")
            ],
            F.count("orphan_key").alias("orphan_keys"),
        )
        .withColumn("resolution_percent", safe_percent("resolved_rows", "fact_rows"))
        .withColumn("status", F.when(meets_threshold, "PASS").otherwise("FAIL"))
    )


def headcount_key_population(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Report the percentage of headcount rows with a non-null surrogate key, per month-end and dimension.

    A month-over-month drop suggests a bad delivery of that dimension.
    """
    run = Run.start(spark, data_dir, **settings)
    if is_restated(run) and set(DIMENSION_LOOKUPS) <= set(
        run.warehouse.notes(HEADCOUNT_TABLE)["links"]
    ):
        fact_df = run.warehouse.read(HEADCOUNT_TABLE)
    else:
        fact_df = restate_headcount(run, links=DIMENSION_LOOKUPS)
    return (
        fact_df.groupBy("snapshot_date")
        .agg(
            F.count("*").alias("fact_rows"),
            *[F.count(f"{name}_sk").alias(name) for name in DIMENSION_LOOKUPS],
        )
        .unpivot(
            ["snapshot_date", "fact_rows"],
            list(DIMENSION_LOOKUPS),
            "dimension_name",
            "populated_rows",
        )
        .select("snapshot_date", "dimension_name", "fact_rows", "populated_rows")
        .withColumn("populated_percent", safe_percent("populated_rows", "fact_rows"))
    )


def _build_daily_feed_coverage(dedup_df: DataFrame) -> DataFrame:
    """Return rescind counts and coverage flags per employee and day for each of the three feeds.

    ``stands`` is true if the feed has a row that survived deduplication on that day. ``covered`` is true
    from the employee's first such day onward.
    """

    def aggregate_feed(code: str) -> Column:
        is_from_feed = F.col("idp_table") == code
        return F.struct(
            F.count_if(is_from_feed & ~is_not_rescinded()).alias("obsolete_rows"),
            F.count_if(is_from_feed & ~is_not_rescinded() & F.col("is_winner")).alias(
                "rescinded_winners"
            ),
            F.bool_or(is_from_feed & F.col("is_winner")).alias("stands"),
        ).alias(code)

    codes = [source.code for source in SOURCE_SPECS.values()]
    cumulative_window = Window.partitionBy("employee_id").orderBy(
        "transaction_effective_date"
    )
    feed_structs = [
        F.struct(
            F.lit(code).alias("idp_table"),
            f"{code}.*",
            F.bool_or(f"{code}.stands").over(cumulative_window).alias("covered"),
        )
        for code in codes
    ]
    return (
        dedup_df.groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.bool_or("is_winner").alias("in_history"), *map(aggregate_feed, codes))
        .select("in_history", F.array(*feed_structs).alias("feeds"))
        .select("in_history", F.inline("feeds"))
    )


def rescind_propagation_check(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Report rescinded rows, any that wrongly survived deduplication, and history gaps for each transaction feed.

    A date with a rescinded row is *kept* if another transaction replaces it, otherwise *lost*. A history row
    is *uncovered* if the employee has no surviving row in the feed on or before its date.
    """
    run = Run.start(spark, data_dir, **settings)
    sources = {
        source.code: get_dedup_results(run, table)
        for table, source in SOURCE_SPECS.items()
    }
    rescinded_wid = F.when(~is_not_rescinded(), F.col("transaction_wid"))
    dedup_df = union_with_source("idp_table", sources).withColumn(
        "rescinded_wid", rescinded_wid
    )
    dedup_df = materialize(dedup_df.drop("transaction_wid"))
    rescinds_df = run.input("rescinded_transactions")
    rescind_counts = {
        code: get_rescinded_transactions(rescinds_df, code).agg(
            F.count("*").alias("noticed")
        )
        for code in sources
    }
    matched_counts_df = (
        dedup_df.filter(~is_not_rescinded())
        .groupBy("idp_table")
        .agg(F.count_distinct("rescinded_wid").alias("matched"))
    )
    return (
        union_by_name(
            [
                _build_daily_feed_coverage(dedup_df),
                union_with_source("idp_table", rescind_counts),
                matched_counts_df,
            ]
        )
        .groupBy("idp_table")
        .agg(
            total("noticed").alias("rescinded_wids"),
            (total("noticed") - total("matched")).alias("unmatched_wids"),
            total("obsolete_rows").alias("obsolete_rows"),
            total("rescinded_winners").alias("rescinded_winners"),
            F.expr("count_if(obsolete_rows > 0 AND stands) AS dates_kept"),
            F.expr("count_if(obsolete_rows > 0 AND NOT stands) AS dates_lost"),
            F.expr("count_if(in_history AND NOT covered) AS uncovered_rows"),
        )
    )


def hierarchy_defect_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flag departments that the flattened hierarchy misplaces or omits: orphans, cycles and excessive depth."""
    roots_df = find_roots(
        get_latest_departments(Run.start(spark, data_dir, **settings)),
        "department_id",
        "parent_dept_id",
    )
    finding = (
        F.when(F.col("in_cycle"), "in_cycle")
        .when(F.col("top_id").isNull(), "below_cycle")
        .when(is_blank("top_parent"), "rooted")
        .otherwise("orphaned")
    )
    return roots_df.select(
        "department_id",
        finding.alias("finding"),
        "top_id",
        F.col("levels_from_top").cast("int"),
        null_to_false(F.col("levels_from_top") >= MAX_DEPTH).alias("too_deep"),
    )
