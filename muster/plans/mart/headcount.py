"""The headcount fact table: month-end snapshots of employed workers, restated when history is corrected."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import bool_to_int
from muster.functions.dates import date_key, trailing_month_ends
from muster.functions.hashing import surrogate_key_hash
from muster.functions.workforce import EMPLOYED_STATUS_CODES
from muster.operators.joins import lookup_join
from muster.operators.reshape import union_by_name
from muster.operators.temporal import explode_month_ends, contains_month_end
from muster.plans.mart.links import (
    LOOKUP_COLUMN_SCHEMA,
    DIMENSION_LOOKUPS,
    CURRENT_ROW_LOOKUPS,
    get_fact_lookups,
    add_missing_lookup_columns,
    with_dimension_keys,
)
from muster.plans.mart.reference_dimensions import get_latest_reference
from muster.plans.mart.worker_dimensions import get_worker_history
from muster.run import Run
from muster.session import materialize
from muster.sources.schemas import MART_FEEDS

HEADCOUNT_TABLE = "fact_headcount"
HEADCOUNT_KEY = ("snapshot_date", "employee_id")
RESTATEMENT_MONTHS = 24

# Join key for each dimension that grows with the size of the workforce.
_LARGE_DIMENSION_JOIN_KEYS = {"department": "department_id", "position": "position_id"}

_EFFECTIVE_RANGE_COLUMNS = ("effective_date", "effective_date_to")
_SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "employee_id",
    "day_sk",
    "employee_status",
    "headcount",
    "company_id",
    "cost_center_id",
    "sup_org_id",
    "job_profile_id",
    "grade_id",
    "location",
    "department_id",
)
HEADCOUNT_DISPLAY_COLUMNS = (*_SNAPSHOT_COLUMNS, "department_version")


def _filter_employed(history_df: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Return the history rows in which a worker is employed on at least one of the month-ends."""
    is_employed = F.col("employee_status").isin(
        *EMPLOYED_STATUS_CODES
    ) & contains_month_end(*_EFFECTIVE_RANGE_COLUMNS, month_ends)
    return history_df.filter(is_employed).withColumns(
        {
            "headcount": bool_to_int(F.col("employee_status") == "A"),
            # Older job rows use CC instead of DPT in department IDs.
            "department_id": F.replace(
                "supervisory_organization", F.lit("CC"), F.lit("DPT")
            ),
        }
    )


def _expand_to_month_ends(
    employed_df: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    snapshots_df = explode_month_ends(
        employed_df, *_EFFECTIVE_RANGE_COLUMNS, month_ends, "snapshot_date"
    )
    return snapshots_df.withColumn("day_sk", date_key("snapshot_date"))


def build_snapshots(history_df: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Return one history row per employed worker and month-end; ``headcount`` is 1 if active, 0 if on leave."""
    return _expand_to_month_ends(_filter_employed(history_df, month_ends), month_ends)


def is_restated(run: Run, months: int = RESTATEMENT_MONTHS) -> bool:
    """Return whether the fact table's last ``months`` snapshots were built from this run's input."""
    return (
        run.is_up_to_date(HEADCOUNT_TABLE)
        and run.warehouse.notes(HEADCOUNT_TABLE)["months"] >= months
    )


def get_snapshots(run: Run, months: int = RESTATEMENT_MONTHS) -> DataFrame:
    """Return the mart's last ``months`` snapshots. Dimension keys may be absent."""
    month_ends = trailing_month_ends(run.data_date, months)
    if is_restated(run, months):
        return run.warehouse.read(HEADCOUNT_TABLE).filter(
            F.col("snapshot_date").between(month_ends[0], month_ends[-1])
        )
    return build_snapshots(get_worker_history(run), month_ends)


def _collect_month_end_versions(
    name: str, versions_df: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Collect the versions valid at a month-end into ``<name>_versions`` per join key (at most one per month)."""
    version_struct = F.struct(f"{name}_sk", f"{name}_version", "valid_from", "valid_to")
    return (
        versions_df.filter(contains_month_end("valid_from", "valid_to", month_ends))
        .groupBy(
            F.col(DIMENSION_LOOKUPS[name].column).alias(
                _LARGE_DIMENSION_JOIN_KEYS[name]
            )
        )
        .agg(F.collect_list(version_struct).alias(f"{name}_versions"))
    )


def _build_snapshots_with_keys(
    run: Run, month_ends: Sequence[date], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Build snapshots with the keys from `get_fact_lookups` resolved as of each month-end. Other keys are null.

    Joins that may shuffle run before the rows are exploded by month: each history row is joined to an array of
    dimension versions, and each snapshot then selects the version valid on its date. Each month is read from the
    materialized rows by separate tasks, which produces well-sized files without shuffling the snapshots.
    """
    large_dimensions = [name for name in lookups if name in _LARGE_DIMENSION_JOIN_KEYS]
    current_row_lookups = {
        name: lookup_df
        for name, lookup_df in lookups.items()
        if name in CURRENT_ROW_LOOKUPS
    }
    small_lookups = {
        name: lookup_df
        for name, lookup_df in lookups.items()
        if name not in (*large_dimensions, *current_row_lookups)
    }
    df = with_dimension_keys(
        _filter_employed(get_worker_history(run), month_ends),
        "effective_date",
        current_row_lookups,
    )
    if "matrix_org" in lookups:
        job_matrix_df = get_latest_reference(run, "job_profile").selectExpr(
            "ref_id AS job_profile_id", "job_matrix"
        )
        df = lookup_join(df, job_matrix_df, "job_profile_id")
    for name in large_dimensions:
        df = lookup_join(
            df,
            _collect_month_end_versions(name, lookups[name], month_ends),
            _LARGE_DIMENSION_JOIN_KEYS[name],
        )
    as_of_predicate = (
        "version -> snapshot_date BETWEEN version.valid_from AND version.valid_to"
    )
    required_columns = {
        *_SNAPSHOT_COLUMNS,
        *_EFFECTIVE_RANGE_COLUMNS,
        *LOOKUP_COLUMN_SCHEMA,
        "position_id",
        "job_effective_date",
        "job_matrix",
    }
    required_columns.update(f"{name}_versions" for name in large_dimensions)
    df = materialize(
        df.select(*[name for name in df.columns if name in required_columns])
    )
    df = (
        with_dimension_keys(
            union_by_name(
                _expand_to_month_ends(df, [month_end]) for month_end in month_ends
            ),
            "snapshot_date",
            small_lookups,
        )
        .selectExpr(
            "*",
            *[
                f"get(filter({name}_versions, {as_of_predicate}), 0) AS {name}_link"
                for name in large_dimensions
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{name}_link.{name}_{suffix}"
                for name in large_dimensions
                for suffix in ("sk", "version")
            ],
        )
        .withColumn("headcount_sk", surrogate_key_hash(HEADCOUNT_KEY))
    )
    return add_missing_lookup_columns(df).select(
        *_SNAPSHOT_COLUMNS,
        "position_id",
        "job_effective_date",
        "headcount_sk",
        *LOOKUP_COLUMN_SCHEMA,
    )


def restate_headcount(
    run: Run, months: int = RESTATEMENT_MONTHS, links: Iterable[str] = ()
) -> DataFrame:
    """Atomically overwrite the last ``months`` snapshot partitions, including empty ones; return the full fact table.

    Keys are resolved for every stored dimension and for the dimensions named in ``links``.
    """
    month_ends = trailing_month_ends(run.data_date, months)
    lookups = get_fact_lookups(run, links)
    snapshots_df = _build_snapshots_with_keys(run, month_ends, lookups)
    return run.warehouse.append(
        HEADCOUNT_TABLE,
        run.stamp(snapshots_df),
        superseding=[{"snapshot_date": month_end} for month_end in month_ends],
        partition_by=["snapshot_date"],
        notes={**run.provenance(*MART_FEEDS), "months": months, "links": list(lookups)},
    )


def fact_headcount_restatement(
    spark: SparkSession, data_dir: str, months: int = RESTATEMENT_MONTHS, **settings
) -> DataFrame:
    """Restate the last ``months`` headcount snapshots from corrected history, leaving older ones unchanged."""
    run = Run.start(spark, data_dir, **settings)
    restate_headcount(run, months, links=["department"])
    return get_snapshots(run, months).select(*HEADCOUNT_DISPLAY_COLUMNS)
