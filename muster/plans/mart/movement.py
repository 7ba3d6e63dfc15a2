"""The movement fact: each worker history row with its prior values and 0/1 change indicators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import bool_to_int
from muster.functions.dates import date_key
from muster.functions.hashing import surrogate_key_hash
from muster.functions.text import contains_any, is_blank
from muster.functions.workforce import EMPLOYED_STATUS_CODES
from muster.operators.joins import lookup_join
from muster.operators.reshape import expand_grouping_sets, union_with_source
from muster.operators.temporal import with_prior_values
from muster.plans.mart.links import (
    LOOKUP_COLUMN_SCHEMA,
    DIMENSION_LOOKUPS,
    VERSIONED_LOOKUPS,
    get_fact_lookups,
    add_missing_lookup_columns,
    with_dimension_keys,
)
from muster.plans.mart.reference_dimensions import get_latest_reference
from muster.plans.mart.worker_dimensions import (
    HISTORY_KEY,
    PROCESS_COLUMNS,
    get_worker_history,
)
from muster.run import Run
from muster.session import run_concurrently, materialize
from muster.sources.schemas import TRANSACTION_FEEDS

MOVEMENT_TABLE = "fact_movement"
MOVEMENT_REJECTS_TABLE = "fact_movement_rejects"

# A movement row is rejected if any of these lookups has no matching dimension version.
REQUIRED_LOOKUPS = ("company", "cost_center", "job_profile", "department")

# Termination reason keywords that classify an involuntary termination as a restructuring.
RESTRUCTURING_KEYWORDS = ("LAYOFF", "RESTRUCTUR", "REDUCTION", "REDUNDAN")

CHANGE_COUNT_COLUMNS = (
    "base_pay_change_count",
    "company_change_count",
    "cost_center_change_count",
    "grade_change_count",
    "grade_increase_count",
    "grade_decrease_count",
    "job_change_count",
    "location_change_count",
    "management_level_change_count",
    "management_level_increase_count",
    "management_level_decrease_count",
    "matrix_organization_change_count",
    "sup_org_change_count",
    "work_model_change_count",
    "promotion_count",
    "demotion_count",
    "lateral_move_count",
)
PROCESS_COUNT_COLUMNS = (
    "external_hire_count",
    "internal_hire_count",
    "hire_count",
    "rehire_count",
    "promotion_process_count",
    "termination_count",
    "voluntary_termination_count",
    "regrettable_termination_count",
    "involuntary_termination_count",
    "structured_termination_count",
    "unstructured_termination_count",
)

# Columns returned by each of the three load jobs.
CHANGE_DISPLAY_COLUMNS = (*HISTORY_KEY, "prior_effective_date", *CHANGE_COUNT_COLUMNS)
PROCESS_DISPLAY_COLUMNS = (*HISTORY_KEY, *PROCESS_COUNT_COLUMNS)
VERSION_DISPLAY_COLUMNS = (
    *HISTORY_KEY,
    "day_sk",
    "location_id",
    *[
        f"{prefix}{name}_version"
        for prefix in ("", "prior_")
        for name in DIMENSION_LOOKUPS
    ],
)

# String columns compared for changes, keyed by the prefix of their count column.
_COMPARED_STRING_COLUMNS = {
    "company": "company_id",
    "cost_center": "cost_center_id",
    "grade": "grade_id",
    "job": "job_profile_id",
    "location": "location",
    "management_level": "management_level_code",
    "matrix_organization": "job_matrix",
    "sup_org": "sup_org_id",
    "work_model": "work_model_type",
}
# The fact holds IDs and codes only, no names or other personal details.
_STATE_COLUMNS = (
    "worker_job_sk",
    "job_effective_date",
    "employee_status",
    "position_id",
    "job_profile_id",
    "location",
    "work_model_type",
    "grade_id",
    "base_pay",
    "company_id",
    "cost_center_id",
    "sup_org_id",
)
_PROFILE_COLUMNS = ("management_level_code", "job_matrix")


def _grade_rank(column: str, grade_order: Sequence[str]) -> Column:
    """Return a grade's sort key: its position in ``grade_order`` (null if unlisted), or the grade itself if no order is given."""
    grade = F.col(column)
    return (
        F.nullif(F.array_position(F.lit(list(grade_order)), grade), F.lit(0))
        if grade_order
        else grade
    )


def _build_change_counts(grade_order: Sequence[str]) -> dict[str, Column]:
    """Build 0/1 change indicators, counting only rows where the worker was employed both before and after."""
    conditions = {
        f"{name}_change": F.expr(f"nvl({column}, '') != nvl(prior_{column}, '')")
        for name, column in _COMPARED_STRING_COLUMNS.items()
    }
    conditions["base_pay_change"] = F.expr("nvl(base_pay, 0) != nvl(prior_base_pay, 0)")
    grade, prior_grade = (
        _grade_rank(column, grade_order) for column in ("grade_id", "prior_grade_id")
    )
    conditions["grade_increase"] = grade > prior_grade
    conditions["grade_decrease"] = grade < prior_grade
    conditions["management_level_increase"] = F.expr(
        "management_level_code > prior_management_level_code"
    )
    conditions["management_level_decrease"] = F.expr(
        "management_level_code < prior_management_level_code"
    )
    conditions["promotion"] = conditions["job_change"] & conditions["grade_increase"]
    conditions["demotion"] = conditions["job_change"] & conditions["grade_decrease"]
    conditions["lateral_move"] = conditions["job_change"] & ~conditions["grade_change"]
    stayed_employed = F.col("employee_status").isin(*EMPLOYED_STATUS_CODES) & F.col(
        "prior_employee_status"
    ).isin(*EMPLOYED_STATUS_CODES)
    return {
        count_col: bool_to_int(
            stayed_employed & conditions[count_col.removesuffix("_count")]
        )
        for count_col in CHANGE_COUNT_COLUMNS
    }


def _build_process_counts() -> dict[str, Column]:
    """Build 0/1 indicators for the business process of the day's job transaction. Matching is case-insensitive."""
    action, reason, category, termination_reason = (
        F.expr(f"upper(nvl({column}, ''))") for column in PROCESS_COLUMNS
    )
    is_external_hire = reason == "HIRE"
    is_internal_hire = (reason == "CHANGE JOB") & action.contains("JOB APPLICATION")
    became_terminated = (F.col("employee_status") == "T") & F.col(
        "prior_employee_status"
    ).isin(*EMPLOYED_STATUS_CODES)
    is_voluntary = category == "VOLUNTARY"
    is_involuntary = category == "INVOLUNTARY"
    is_restructuring = contains_any(termination_reason, RESTRUCTURING_KEYWORDS)
    conditions = {
        "external_hire": is_external_hire,
        "internal_hire": is_internal_hire,
        "hire": is_external_hire | is_internal_hire,
        "rehire": reason.contains("REHIRE"),
        "promotion_process": reason.contains("PROMOTION"),
        "termination": action.contains("TERMINAT") | became_terminated,
        "voluntary_termination": is_voluntary,
        "regrettable_termination": is_voluntary,
        "involuntary_termination": is_involuntary,
        "structured_termination": is_involuntary & is_restructuring,
        "unstructured_termination": is_involuntary & ~is_restructuring,
    }
    return {
        f"{name}_count": bool_to_int(condition)
        for name, condition in conditions.items()
    }


def build_movements(
    history: DataFrame,
    job_profiles: DataFrame,
    links: Mapping[str, DataFrame],
    grade_order: Sequence[str] = (),
) -> DataFrame:
    """Build the movement fact, with one row per worker history row.

    Dimensions are looked up once, as of each row's effective date. A single window then copies the previous
    row's attributes and keys into the ``prior_`` columns, which avoids a second set of lookups.

    Grades and management levels are compared lexicographically, so G9 ranks above G10. To override this
    for grades, list them from lowest to highest in ``grade_order``.
    """
    df = history.selectExpr(
        *HISTORY_KEY,
        "effective_date_to",
        *_STATE_COLUMNS,
        # Keep process columns only on the job transaction's date, so later pay or organization rows don't count it again.
        *[
            f"if(job_effective_date = effective_date, {column}, NULL) AS {column}"
            for column in PROCESS_COLUMNS
        ],
    )
    df = lookup_join(
        df,
        job_profiles.selectExpr("ref_id AS job_profile_id", *_PROFILE_COLUMNS),
        "job_profile_id",
    )
    base_cols, df = df.columns, with_dimension_keys(df, "effective_date", links)
    added_cols = [name for name in df.columns if name not in base_cols]
    df, key_cols = df.select(*base_cols, *added_cols), [
        name for name in added_cols if name in LOOKUP_COLUMN_SCHEMA
    ]
    df = with_prior_values(
        df,
        *HISTORY_KEY,
        ["effective_date", *_STATE_COLUMNS, *_PROFILE_COLUMNS, *key_cols],
    )
    date_keys = {
        "day_sk": date_key("effective_date"),
        "prior_day_sk": date_key("prior_effective_date"),
    }
    return df.withColumns(
        {**date_keys, **_build_change_counts(grade_order), **_build_process_counts()}
    )


def _build_movements_for_run(run: Run, links: Mapping[str, DataFrame]) -> DataFrame:
    return build_movements(
        get_worker_history(run), get_latest_reference(run, "job_profile"), links
    )


def _build_movement_table(run: Run, links: Mapping[str, DataFrame]) -> DataFrame:
    """Build the fact with the common schema that all its load jobs write."""
    fact = _build_movements_for_run(run, links).withColumn(
        "movement_sk", surrogate_key_hash(HISTORY_KEY)
    )
    return add_missing_lookup_columns(fact, "prior_")


def get_movements(run: Run) -> DataFrame:
    """Return the complete movement fact, recomputing it if missing or stale. Dimension keys may be absent."""
    return (
        run.warehouse.read(MOVEMENT_TABLE)
        if run.is_up_to_date(MOVEMENT_TABLE)
        else _build_movements_for_run(run, {})
    )


def load_movements(run: Run, links: Iterable[str] = ()) -> DataFrame:
    """Overwrite the movement fact, resolving keys for every existing dimension and the lookups named in ``links``."""
    provenance = run.provenance(*TRANSACTION_FEEDS, "reference_feeds")
    return run.store(
        MOVEMENT_TABLE,
        _build_movement_table(run, get_fact_lookups(run, links)),
        notes=provenance,
    )


def explain_unresolved_lookups(
    fact: DataFrame, links: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact row and failed lookup, with ``dimension_name``, ``business_key`` and ``reason``."""
    lookup_results = expand_grouping_sets(
        fact,
        ["dimension_name", "business_key", "found"],
        {name: [DIMENSION_LOOKUPS[name].column, f"{name}_sk"] for name in links},
    )
    keys_by_dimension = {
        name: table.selectExpr(f"{DIMENSION_LOOKUPS[name].column} AS business_key")
        for name, table in links.items()
    }
    known_keys = (
        union_with_source("dimension_name", keys_by_dimension)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    reason = (
        F.when(is_blank("business_key"), "missing_key")
        .when(F.col("known"), "not_valid_on_date")
        .otherwise("unknown_key")
    )
    failures = lookup_join(
        lookup_results.filter("found IS NULL"),
        known_keys,
        ["dimension_name", "business_key"],
    )
    return failures.withColumn("reason", reason).drop("found", "known")


def fact_movement_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the movement fact and return its pay, job, grade and organization change counts."""
    return load_movements(Run.start(spark, data_dir, **settings)).select(
        *CHANGE_DISPLAY_COLUMNS
    )


def fact_movement_process_metrics(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Load the movement fact and return its counts of hires, rehires, promotions and terminations by type."""
    return load_movements(Run.start(spark, data_dir, **settings)).select(
        *PROCESS_DISPLAY_COLUMNS
    )


def fact_movement_dimension_keys(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Load the SCD2 dimensions and the movement fact, and return the start date of each referenced version."""
    return load_movements(
        Run.start(spark, data_dir, **settings), VERSIONED_LOOKUPS
    ).select(*VERSION_DISPLAY_COLUMNS)


def unresolved_fact_rejects(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Load the movement fact in strict mode, routing rows that fail a required lookup to a reject table.

    Reports need all movements, so they recompute them instead of reading this partial fact.
    """
    run = Run.start(spark, data_dir, **settings)
    links = get_fact_lookups(run, REQUIRED_LOOKUPS)
    fact = materialize(_build_movement_table(run, links))
    is_resolved = F.expr(
        " AND ".join(f"{name}_sk IS NOT NULL" for name in REQUIRED_LOOKUPS)
    )
    tables = {
        MOVEMENT_REJECTS_TABLE: explain_unresolved_lookups(
            fact.filter(~is_resolved), {name: links[name] for name in REQUIRED_LOOKUPS}
        ),
        MOVEMENT_TABLE: fact.filter(is_resolved),
    }
    rejects, _ = run_concurrently(
        spark, lambda name: run.store(name, tables[name]), tables
    )
    return rejects.select(*HISTORY_KEY, "dimension_name", "business_key", "reason")
