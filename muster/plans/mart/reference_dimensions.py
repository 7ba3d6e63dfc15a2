"""SCD Type 2 dimensions loaded from full snapshots: reference data, job profiles, departments and positions.

A version stays open while consecutive snapshots contain its key with unchanged attributes. If a key is
missing from a snapshot, its version is closed, and a new one starts if the key reappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.workforce import is_manager, is_people_manager
from muster.operators.deliveries import deduplicate_deliveries, get_latest_snapshot
from muster.operators.ranking import top_n_per_group
from muster.operators.reshape import union_by_name
from muster.operators.versions import VALIDITY_COLUMNS
from muster.plans.mart.versioned import Deliveries, Scd2Dimension
from muster.plans.staging.landed_feeds import (
    POSITION_SCHEMA,
    POSITIONS_FEED,
    find_failed_files,
)
from muster.run import Run
from muster.sources.delimited import LandedFiles, cast_to_schema

DIM_REFERENCE = Scd2Dimension("dim_reference", ("feed", "ref_id"), "reference_sk")
DIM_JOB_PROFILE = Scd2Dimension(
    "dim_job_profile", ("job_profile_id",), "job_profile_sk"
)
DIM_DEPARTMENT = Scd2Dimension("dim_department", ("department_id",), "department_sk")
DIM_POSITION = Scd2Dimension("dim_position", ("position_id",), "position_sk")

SKIPPED_POSITION_DAYS_TABLE = "dim_position_skipped_days"

# Feeds stored in the shared reference dimension, and the classification columns joined onto job profiles.
REFERENCE_FEEDS = (
    "company",
    "cost_center",
    "location",
    "grade_profile",
    "matrix_organization",
)
CLASSIFICATION_COLUMNS = ("bonus_eligibility", "customer_facing", "occupation_code")

# Columns returned by each load job.
REFERENCE_DISPLAY_COLUMNS = ("feed", "ref_id", *VALIDITY_COLUMNS, "ref_name")
JOB_PROFILE_DISPLAY_COLUMNS = (
    "job_profile_id",
    *VALIDITY_COLUMNS,
    "job_profile_name",
    "management_level_code",
    *CLASSIFICATION_COLUMNS,
    "is_manager",
    "is_people_manager",
)
DEPARTMENT_DISPLAY_COLUMNS = (
    "department_id",
    *VALIDITY_COLUMNS,
    "department_name",
    "parent_dept_id",
    "owner_ein",
    "active",
)
POSITION_DISPLAY_COLUMNS = (
    "position_id",
    *VALIDITY_COLUMNS,
    "supervisory_organization",
    "effective_date",
    "job_profile",
    "business_title",
    "location",
)


def read_reference_feed(run: Run, feed: str) -> DataFrame:
    """Read all raw rows of one reference feed."""
    return run.input("reference_feeds").filter(F.col("feed") == feed)


def get_latest_reference(run: Run, feed: str) -> DataFrame:
    """Return the latest snapshot of a reference feed, with one row per ``ref_id``."""
    return get_latest_snapshot(read_reference_feed(run, feed), "ref_id")


def get_latest_departments(run: Run) -> DataFrame:
    """Return the latest department snapshot, with one row per department."""
    return get_latest_snapshot(run.input("department_hierarchy"), "department_id")


def reference_deliveries(run: Run) -> Deliveries:
    """Return deduplicated snapshots of companies, cost centers, locations, grades and matrix organizations."""
    raw_df = run.input("reference_feeds").filter(F.col("feed").isin(*REFERENCE_FEEDS))
    return Deliveries(
        "reference_feeds",
        deduplicate_deliveries(raw_df, "ref_id", within=["feed"]),
        raw_df,
    )


def job_profile_deliveries(run: Run) -> Deliveries:
    """Return job profile snapshots enriched with the same day's classification and the two manager flags."""
    profiles = read_reference_feed(run, "job_profile").drop(
        "feed", *CLASSIFICATION_COLUMNS
    )
    classifications = deduplicate_deliveries(
        read_reference_feed(run, "job_classification"), "ref_id"
    )
    enriched_profiles = (
        deduplicate_deliveries(profiles, "ref_id")
        .join(
            classifications.select("dt", "ref_id", *CLASSIFICATION_COLUMNS),
            ["dt", "ref_id"],
            "left",
        )
        .withColumnsRenamed(
            {"ref_id": "job_profile_id", "ref_name": "job_profile_name"}
        )
        .withColumn("is_manager", is_manager("management_level_code"))
        .withColumn("is_people_manager", is_people_manager("job_category_code"))
    )
    raw_classifications = read_reference_feed(run, "job_classification").join(
        profiles.select("dt"), "dt", "left_semi"
    )
    return Deliveries(
        "reference_feeds",
        enriched_profiles,
        union_by_name([profiles, raw_classifications]),
    )


def department_deliveries(run: Run) -> Deliveries:
    """Return deduplicated department snapshots."""
    raw_df = run.input("department_hierarchy")
    return Deliveries(
        "department_hierarchy", deduplicate_deliveries(raw_df, "department_id"), raw_df
    )


def position_deliveries(run: Run) -> Deliveries:
    """Parse position snapshots from the landed files of new and changed days, and record skipped days with reasons.

    A day with any failed file is skipped entirely: merging a partial snapshot would close that file's positions.
    """
    lines = run.input("feed_lines").filter(F.col("feed") == POSITIONS_FEED)
    lines = lines.filter(~F.col("dt").isin(DIM_POSITION.unchanged_days(run, lines)))
    files = LandedFiles.of(lines)
    failed_files = run.store(
        SKIPPED_POSITION_DAYS_TABLE, find_failed_files(files.malformed())
    )
    skipped_days = [row.dt for row in failed_files.select("dt").distinct().collect()]
    records = cast_to_schema(files.records(POSITION_SCHEMA), POSITION_SCHEMA).filter(
        F.col("position_id").isNotNull()
    )
    deduplicated = top_n_per_group(
        records, ["dt", "position_id"], [F.desc("file_name"), F.desc("line_no")]
    )
    return Deliveries(
        "feed_lines",
        deduplicated.select("dt", *POSITION_SCHEMA),
        lines.filter(~F.col("dt").isin(skipped_days)),
        skipped_days,
    )


_DELIVERY_READERS = {
    DIM_REFERENCE: reference_deliveries,
    DIM_JOB_PROFILE: job_profile_deliveries,
    DIM_DEPARTMENT: department_deliveries,
    DIM_POSITION: position_deliveries,
}


def get_dimension_versions(run: Run, dimension: Scd2Dimension) -> DataFrame:
    """Return all versions of one of the four dimensions, loading it first if it is missing or stale."""
    if run.is_up_to_date(dimension.table):
        return run.warehouse.read(dimension.table)
    return dimension.merge_deliveries(
        run, _DELIVERY_READERS[dimension](run), in_one_pass=True
    )


def load_reference(run: Run) -> DataFrame:
    """Merge snapshots into the reference dimension."""
    return DIM_REFERENCE.merge_deliveries(run, reference_deliveries(run))


def load_job_profiles(run: Run) -> DataFrame:
    """Merge snapshots into the job profile dimension."""
    return DIM_JOB_PROFILE.merge_deliveries(run, job_profile_deliveries(run))


def load_departments(run: Run) -> DataFrame:
    """Merge snapshots into the department dimension."""
    return DIM_DEPARTMENT.merge_deliveries(run, department_deliveries(run))


def load_positions(run: Run) -> DataFrame:
    """Merge snapshots into the position dimension, and record the skipped days and their failed files."""
    return DIM_POSITION.merge_deliveries(run, position_deliveries(run))


def dim_reference_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the SCD2 history of companies, cost centers, locations, grades and matrix organizations."""
    return load_reference(Run.start(spark, data_dir, **settings)).select(
        *REFERENCE_DISPLAY_COLUMNS
    )


def dim_job_profile_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the SCD2 history of job profiles, with their classification and manager flags."""
    return load_job_profiles(Run.start(spark, data_dir, **settings)).select(
        *JOB_PROFILE_DISPLAY_COLUMNS
    )


def dim_department_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the SCD2 history of departments, tracking renames, parent changes, closures and reopenings."""
    return load_departments(Run.start(spark, data_dir, **settings)).select(
        *DEPARTMENT_DISPLAY_COLUMNS
    )


def dim_position_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Load the SCD2 history of positions from the daily landed files."""
    return load_positions(Run.start(spark, data_dir, **settings)).select(
        *POSITION_DISPLAY_COLUMNS
    )
