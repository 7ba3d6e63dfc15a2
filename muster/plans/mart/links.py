"""Surrogate key lookups that join fact rows to the dimension versions valid on their dates.

A fact table always has every foreign key column. A key is null if its dimension table doesn't exist.
Existing dimensions are refreshed before the lookup, so every non-null key references a stored row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.text import is_not_blank
from muster.operators.joins import lookup_join, point_in_time_join
from muster.operators.temporal import resolve_overlaps
from muster.plans.mart import hierarchies
from muster.plans.mart import worker_dimensions as workers
from muster.plans.mart.reference_dimensions import (
    DIM_DEPARTMENT,
    DIM_JOB_PROFILE,
    DIM_POSITION,
    DIM_REFERENCE,
    get_dimension_versions,
)
from muster.plans.mart.versioned import Scd2Dimension
from muster.run import Run
from muster.session import run_concurrently, materialize


class DimensionLookup(NamedTuple):
    """A fact's business key column and the SCD2 dimension it references, optionally filtered to one feed."""

    column: str
    dimension: Scd2Dimension
    feed: str | None = None


DIMENSION_LOOKUPS = {
    "company": DimensionLookup("company_id", DIM_REFERENCE, "company"),
    "cost_center": DimensionLookup("cost_center_id", DIM_REFERENCE, "cost_center"),
    "grade": DimensionLookup("grade_id", DIM_REFERENCE, "grade_profile"),
    "job_profile": DimensionLookup("job_profile_id", DIM_JOB_PROFILE),
    "department": DimensionLookup("sup_org_id", DIM_DEPARTMENT),
    "position": DimensionLookup("position_id", DIM_POSITION),
    "location": DimensionLookup("location", DIM_REFERENCE, "location"),
}
# The matrix organization isn't in the worker history; the facts get it from the job profile.
VERSIONED_LOOKUPS = {
    **DIMENSION_LOOKUPS,
    "matrix_org": DimensionLookup("job_matrix", DIM_REFERENCE, "matrix_organization"),
}


class CurrentRowLookup(NamedTuple):
    """A dimension with one current row per key: its table, load function, and dimension-to-fact join key mapping."""

    table: str
    load: Callable[[Run], DataFrame]
    columns: Mapping[str, str]


# The worker history already includes its surrogate key, so worker_job needs no join.
CURRENT_ROW_LOOKUPS = {
    "worker_job": CurrentRowLookup(
        workers.DIM_WORKER_JOB.table, workers.load_worker_job, {}
    ),
    "supervisory_org": CurrentRowLookup(
        hierarchies.SUPERVISORY_ORG_TABLE,
        hierarchies.load_supervisory_org,
        {"department_id": "sup_org_id"},
    ),
    "worker_status": CurrentRowLookup(
        workers.DIM_WORKER_STATUS.table,
        workers.load_worker_status,
        {"employee_id": "employee_id", "effective_date": "job_effective_date"},
    ),
    "worker_profile": CurrentRowLookup(
        workers.WORKER_PROFILE_TABLE,
        workers.load_worker_profile,
        {"worker_id": "employee_id"},
    ),
    "report_to": CurrentRowLookup(
        hierarchies.REPORT_TO_TABLE,
        hierarchies.load_report_to,
        {"employee_id": "employee_id"},
    ),
}

# Maps each fact foreign key to the table and column it references.
FOREIGN_KEY_TARGETS = {
    **{
        f"{name}_sk": (lookup.dimension.table, lookup.dimension.surrogate_key)
        for name, lookup in VERSIONED_LOOKUPS.items()
    },
    **{
        f"{name}_sk": (lookup.table, f"{name}_sk")
        for name, lookup in CURRENT_ROW_LOOKUPS.items()
    },
}
LOOKUP_COLUMN_SCHEMA = dict.fromkeys(FOREIGN_KEY_TARGETS, "string") | {
    f"{name}_version": "date" for name in VERSIONED_LOOKUPS
}


def build_location_lookup(locations: DataFrame) -> DataFrame:
    """Explode each location into two ``location`` join keys: its ID (``label_rank`` 0) and its name (1).

    Job records may reference a location by either one.
    """
    exploded = locations.select(
        "*", F.posexplode(F.array("ref_id", "ref_name")).alias("label_rank", "location")
    )
    return exploded.filter(is_not_blank("location"))


def _build_lookup_table(name: str, versions: DataFrame) -> DataFrame:
    lookup = VERSIONED_LOOKUPS[name]
    if lookup.feed:
        versions = versions.filter(F.col("feed") == lookup.feed)
    version_exprs = [
        "valid_from",
        "valid_to",
        f"{lookup.dimension.surrogate_key} AS {name}_sk",
        f"valid_from AS {name}_version",
    ]
    if name != "location":
        return versions.selectExpr(
            f"{lookup.dimension.key[-1]} AS {lookup.column}", *version_exprs
        )
    # Location names aren't unique. Resolve each label to one location per day to avoid fan-out in the fact join.
    labels = build_location_lookup(versions).selectExpr(
        "location", "label_rank", "ref_id AS location_id", *version_exprs
    )
    return materialize(
        resolve_overlaps(labels, "location", ["label_rank", "location_id"]).drop(
            "label_rank"
        )
    )


def get_lookup_tables(
    run: Run, names: Iterable[str] = DIMENSION_LOOKUPS
) -> dict[str, DataFrame]:
    """Return the dimension versions for each named lookup, with the join key renamed to match the fact.

    All tables are read from files, so Spark has accurate size statistics and broadcasts only the small ones.
    """
    names = list(names)

    def build_dimension_lookups(dimension: Scd2Dimension) -> dict[str, DataFrame]:
        versions = get_dimension_versions(run, dimension)
        return {
            name: _build_lookup_table(name, versions)
            for name in names
            if VERSIONED_LOOKUPS[name].dimension == dimension
        }

    dimensions = list(
        dict.fromkeys(VERSIONED_LOOKUPS[name].dimension for name in names)
    )
    tables_by_dimension = dict(
        zip(
            dimensions, run_concurrently(run.spark, build_dimension_lookups, dimensions)
        )
    )
    return {
        name: tables_by_dimension[VERSIONED_LOOKUPS[name].dimension][name]
        for name in names
    }


def get_fact_lookups(run: Run, required: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Return the ``required`` lookup tables, plus all others whose dimension exists in the warehouse."""
    required, table_exists = set(required), run.warehouse.has
    current_row_names = [
        name
        for name, lookup in CURRENT_ROW_LOOKUPS.items()
        if name in required or table_exists(lookup.table)
    ]
    versioned_names = [
        name
        for name, lookup in VERSIONED_LOOKUPS.items()
        if name in required or table_exists(lookup.dimension.table)
    ]

    def get_current_keys(name: str) -> DataFrame:
        lookup = CURRENT_ROW_LOOKUPS[name]
        dim_df = (
            run.warehouse.read(lookup.table)
            if run.is_up_to_date(lookup.table)
            else lookup.load(run)
        )
        current_df = (
            dim_df.filter("is_current") if "is_current" in dim_df.columns else dim_df
        )
        return current_df.selectExpr(
            *[
                f"{dim_col} AS {fact_col}"
                for dim_col, fact_col in lookup.columns.items()
            ],
            f"{name}_sk",
        )

    key_tables = dict(
        zip(
            current_row_names,
            run_concurrently(run.spark, get_current_keys, current_row_names),
        )
    )
    return get_lookup_tables(run, versioned_names) | {
        name: table
        for name, table in key_tables.items()
        if CURRENT_ROW_LOOKUPS[name].columns
    }


def _is_small_dimension(name: str) -> bool:
    """Return whether the lookup's dimension is reference data, which doesn't grow with the workforce."""
    return name in VERSIONED_LOOKUPS and VERSIONED_LOOKUPS[name].dimension in (
        DIM_REFERENCE,
        DIM_JOB_PROFILE,
    )


def _join_by_employee(
    df: DataFrame, table: DataFrame, join_keys: Iterable[str]
) -> DataFrame:
    """Left join on ``employee_id`` and the remaining join keys, which must be dates.

    Rows per employee are bounded by the number of dates, so these joins aren't skewed. Comparing dates with
    ``datediff`` keeps them out of the partitioning key, which lets all such joins share one shuffle.
    """
    aliases = {name: f"_linked_{name}" for name in join_keys}
    date_conditions = [
        f"datediff({name}, {alias}) = 0"
        for name, alias in aliases.items()
        if name != "employee_id"
    ]
    join_condition = F.expr(
        " AND ".join(["employee_id = _linked_employee_id", *date_conditions])
    )
    return df.join(
        table.withColumnsRenamed(aliases).hint("merge"), join_condition, "left"
    ).drop(*aliases.values())


def with_dimension_keys(
    df: DataFrame, date_col: str, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``<lookup>_sk`` and, for versioned lookups, ``<lookup>_version`` as of ``date_col``; null if unmatched.

    The row count is preserved. Each key widens the rows, so small dimensions, which need no shuffle, are joined last.
    """
    for name in sorted(lookup_tables, key=_is_small_dimension):
        table = lookup_tables[name]
        if name in VERSIONED_LOOKUPS:
            df = point_in_time_join(df, table, VERSIONED_LOOKUPS[name].column, date_col)
        elif "employee_id" in (
            join_keys := list(CURRENT_ROW_LOOKUPS[name].columns.values())
        ):
            df = _join_by_employee(df, table, join_keys)
        else:
            df = lookup_join(df, table, join_keys)
    return df


def add_missing_lookup_columns(df: DataFrame, *prefixes: str) -> DataFrame:
    """Add any missing lookup columns as typed nulls, both unprefixed and with each of the ``prefixes``."""
    schema = {
        f"{prefix}{name}": dtype
        for prefix in ("", *prefixes)
        for name, dtype in LOOKUP_COLUMN_SCHEMA.items()
    }
    schema["location_id"] = "string"
    existing_cols = set(df.columns)
    lookup_exprs = [
        name if name in existing_cols else f"cast(NULL AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    ]
    return df.selectExpr(
        *[name for name in df.columns if name not in schema], *lookup_exprs
    )
