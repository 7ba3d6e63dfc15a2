"""Schema migrations for the worker profile, department and job classification feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.hashing import surrogate_key_hash
from muster.functions.text import is_not_blank
from muster.operators.joins import lookup_join
from muster.operators.ranking import top_n_per_group, with_row_number
from muster.plans.mart.reference_dimensions import get_latest_reference
from muster.plans.migration.outbox import publish_feed
from muster.run import Run
from muster.session import checkpoint


@dataclass(frozen=True)
class SchemaChange:
    """Columns to rename, drop and add. ``added`` maps each new column to the column it is inserted after."""

    renamed: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()
    added: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the new schema. Added columns are null strings unless ``df`` already has them."""
        df = df.withColumnsRenamed(dict(self.renamed)).drop(*self.dropped)
        column_order = [name for name in df.columns if name not in self.added]
        for name, preceding_column in self.added.items():
            column_order.insert(column_order.index(preceding_column) + 1, name)
        missing_columns = {
            name: F.lit(None).cast("string")
            for name in self.added
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(*column_order)


PROFILE_SCHEMA_CHANGE = SchemaChange(
    renamed={"home_addres_postal_code": "home_address_postal_code"},
    dropped=["indigenous_2"],
    added={
        "address_line_1": "primary_work_email_address",
        "address_line_2": "address_line_1",
    },
)
DEPARTMENT_SCHEMA_CHANGE = SchemaChange(added={"owner_ein_wid": "owner_ein"})


def normalize_classifications(profiles_df: DataFrame) -> DataFrame:
    """Derive one classification per job profile, numbering classifications and their groups in load order."""
    # Wrap the join key in a struct so that the join is null-safe.
    family_key = F.struct("job_family_group").alias("family")
    profiles_df = checkpoint(
        profiles_df.select(
            "load_seq", "ref_id", "ref_name", family_key, "job_family_group_name"
        )
    )
    families_df = profiles_df.groupBy("family").agg(
        F.min("load_seq").alias("first_seen"),
        F.min_by("job_family_group_name", "load_seq").alias("family_name"),
    )
    families_df = with_row_number(families_df, [], ["first_seen"], "family_no")
    return lookup_join(
        with_row_number(profiles_df, [], ["load_seq"], "place"), families_df, "family"
    ).select(
        F.col("ref_id").alias("job_profile_id"),
        F.format_string("JC_%04d", "place").alias("job_classification_id"),
        surrogate_key_hash(["ref_id"]).alias("job_classification_wid"),
        F.col("ref_name").alias("job_classification_name"),
        F.format_string("JCG_%04d", "family_no").alias("job_classification_group_id"),
        F.col("family_name").alias("job_classification_group_name"),
    )


def worker_profile_layout_migration(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Migrate all worker profile deliveries to the new schema and publish each as CSV files."""
    run = Run.start(spark, data_dir, **settings)
    profiles_df = PROFILE_SCHEMA_CHANGE.apply(run.input("worker_profile"))
    publish_feed(run.warehouse, "worker_profile", profiles_df, partition_by=["dt"])
    return profiles_df


def department_layout_migration(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Migrate all department deliveries to the new schema, which adds the owner's internal ID."""
    run = Run.start(spark, data_dir, **settings)
    profiles_df = run.input("worker_profile").filter(is_not_blank("worker_id"))
    owners_df = top_n_per_group(
        profiles_df, ["worker_id"], [F.desc("dt"), F.desc("load_seq")]
    ).selectExpr("worker_id AS owner_ein", "worker_wid AS owner_ein_wid")
    departments_df = checkpoint(
        DEPARTMENT_SCHEMA_CHANGE.apply(
            lookup_join(run.input("department_hierarchy"), owners_df, "owner_ein")
        )
    )
    publish_feed(
        run.warehouse, "department_hierarchy", departments_df, partition_by=["dt"]
    )
    return departments_df.select(
        "load_seq",
        "dt",
        "department_id",
        "parent_dept_id",
        "owner_ein",
        "owner_ein_wid",
    )


def job_classification_normalize(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Derive the normalized job classification feed from the latest job profiles and publish it."""
    run = Run.start(spark, data_dir, **settings)
    classifications_df = checkpoint(
        normalize_classifications(get_latest_reference(run, "job_profile"))
    )
    publish_feed(run.warehouse, "job_classification", classifications_df)
    return classifications_df
