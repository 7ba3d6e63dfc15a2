"""Dimensions of the event star schema, and the insert-if-absent step shared by its loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.hashing import surrogate_key_hash
from muster.operators.ranking import top_n_per_group
from muster.operators.versions import VALIDITY_COLUMNS, with_change_hash
from muster.run import Run
from muster.sources.schemas import EMPLOYEES_TABLE, WORKER_MOVEMENTS_TABLE

WORKER_DIM_TABLE = "event_dim_worker"
JOB_DIM_TABLE = "event_dim_job"
ORGANIZATION_DIM_TABLE = "event_dim_organization"
STATUS_DIM_TABLE = "event_dim_status"

_VERSION_KEY = ["employee_id", "valid_from"]


def insert_if_absent(
    run: Run, table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append the distinct rows whose key is not in the table, and return the table. Existing rows are never updated.

    New rows get audit columns and ``load_no``, the table's load sequence number starting at 1.
    """
    load_no = run.warehouse.notes(table).get("loads", 0) + 1
    df = df.distinct()
    if load_no > 1:
        # The key is unique on both sides, so the join has no skew. Comparing keys as structs makes it null-safe.
        existing_keys = run.warehouse.read(table).select(
            F.struct(*key_columns).alias("stored_key")
        )
        df = df.join(
            existing_keys, F.struct(*key_columns) == F.col("stored_key"), "left_anti"
        )
    new_rows = run.stamp(df.withColumn("load_no", F.lit(load_no)))
    return run.warehouse.append(table, new_rows, notes={"loads": load_no})


def dimension_key(column: str) -> Column:
    """Return the surrogate key for a natural key column, or null if the natural key is null.

    The surrogate key is a hash of the natural key, so fact loads can derive it without a join.
    """
    return F.when(F.col(column).isNotNull(), surrogate_key_hash([column]))


def insert_dimension_members(
    run: Run, table: str, members: DataFrame, natural_key: str
) -> DataFrame:
    """Insert new members, identified by the ``natural_key`` column, into a dimension that tracks no history."""
    keyed_members = (
        members.filter(F.col(natural_key).isNotNull())
        .distinct()
        .withColumn(f"{natural_key}_sk", dimension_key(natural_key))
    )
    return insert_if_absent(run, table, keyed_members, [natural_key])


def build_worker_versions(movements: DataFrame, employees: DataFrame) -> DataFrame:
    """Build one version with a surrogate key per employee and movement date, keeping the highest transaction ID."""
    versions = top_n_per_group(
        movements, ["employee_id", "effective_date"], [F.desc("transaction_id")]
    ).selectExpr(
        "employee_id",
        "effective_date AS valid_from",
        "new_department AS organization_name",
        "new_location AS location",
    )
    employee_attributes = employees.groupBy("employee_id").agg(
        F.min("email_work").alias("email"), F.min("hire_date").alias("hire_date")
    )
    hashed_versions = with_change_hash(
        versions.join(employee_attributes, "employee_id", "left"), _VERSION_KEY
    )
    return hashed_versions.withColumn("worker_sk", surrogate_key_hash(_VERSION_KEY))


def load_workers(run: Run) -> DataFrame:
    """Insert new versions into the SCD Type 2 worker dimension, and return it.

    Existing versions keep their attributes, keys and audit columns; only ``valid_to`` and ``is_current``
    change when a later version arrives.
    """
    versions = run.stamp(
        build_worker_versions(
            run.input(WORKER_MOVEMENTS_TABLE), run.input(EMPLOYEES_TABLE)
        )
    )
    if run.warehouse.has(WORKER_DIM_TABLE):
        existing_versions = run.warehouse.read(WORKER_DIM_TABLE).select(
            *versions.columns
        )
        versions = existing_versions.unionByName(
            versions.join(existing_versions, _VERSION_KEY, "left_anti")
        )
    valid_to = F.date_sub(
        F.lead("valid_from").over(
            Window.partitionBy("employee_id").orderBy("valid_from")
        ),
        1,
    )
    worker_dim = versions.withColumn("valid_to", valid_to).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
    return run.warehouse.replace(WORKER_DIM_TABLE, worker_dim)


def event_star_worker_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Insert new versions into the worker dimension. A worker's latest version is current and has a null ``valid_to``."""
    worker_dim = load_workers(Run.start(spark, data_dir, **settings))
    return worker_dim.select(
        "employee_id",
        *VALIDITY_COLUMNS,
        "organization_name",
        "location",
        "email",
        "hire_date",
    )
