"""Streaming upsert of effective job rows from transactions, corrections and rescinds.

Each micro-batch writes rows only for the affected employees, as a new *revision* of each. The
``standing_jobs`` view selects the latest revision per employee. The table is compacted once the revisions
outnumber the base data, so the amortized cost of a batch scales with its changes, not with the table size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.text import is_not_blank
from muster.operators.joins import semi_join
from muster.operators.reshape import union_by_name
from muster.plans.mart.source_tables import JOB_FEED_CODE, resolve_effective_jobs
from muster.run import Run
from muster.session import run_concurrently, materialize
from muster.sources.tables import read_table_stream
from muster.streaming.batches import process_available_batches

RECEIVED_JOBS_TABLE = "received_job_transactions"
RECEIVED_RESCINDS_TABLE = "received_job_rescinds"
TRANSACTION_OWNERS_TABLE = "received_job_owners"
REVISIONS_TABLE = "standing_job_revisions"
EFFECTIVE_JOBS_VIEW = "standing_jobs"

# Received transactions are hash-partitioned into this many buckets, so a batch reads only the buckets it affects.
NUM_BUCKETS = 8

# Each revision includes a marker row with a null date, which acts as a tombstone if the employee has no rows left.
_LATEST_REVISIONS_SQL = """
SELECT * EXCEPT (revision, newest)
FROM (SELECT *, max(revision) OVER (PARTITION BY employee_id) AS newest FROM {source})
WHERE revision = newest AND effective_date IS NOT NULL
"""

_PASSTHROUGH_COLUMNS = (
    "transaction_wid",
    "worker_status",
    "job_profile_id",
    "manager_id",
)
_TRANSACTION_COLUMNS = (
    "employee_id",
    "transaction_effective_date",
    "transaction_entry_date",
    "sequence_number",
    "position_id",
    *_PASSTHROUGH_COLUMNS,
)
_RESCIND_COLUMNS = ("transaction_wid", "idp_table", "rescinded_moment")


def _hash_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")


def _filter_by_bucketed_keys(
    table: DataFrame, keys_df: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Semi-join ``table`` to ``keys_df``, pruning partitions by the key's hash bucket."""
    bucket_ids = [
        row.bucket
        for row in keys_df.select(_hash_bucket(key, buckets)).distinct().collect()
    ]
    return semi_join(table.filter(F.col("bucket").isin(bucket_ids)), keys_df, key)


def upsert_corrections(run: Run, batch: DataFrame, buckets: int = NUM_BUCKETS) -> None:
    """Recompute the effective job rows of every employee affected by a batch of transactions and rescinds.

    All received records are retained, since a rescind can restore a superseded row or arrive before
    its transaction. Replaying a batch only adds duplicates, which don't change the deduplicated result.
    The number of ``buckets`` is fixed by the first batch.
    """
    warehouse = run.warehouse
    buckets = warehouse.notes(RECEIVED_JOBS_TABLE).get("buckets", buckets)

    def append_bucketed(table: str, df: DataFrame, key: str) -> DataFrame:
        bucketed_df = df.select("*", _hash_bucket(key, buckets)).hint(
            "rebalance", "bucket"
        )
        return warehouse.append(
            table, bucketed_df, partition_by=["bucket"], notes={"buckets": buckets}
        )

    new_jobs = batch.filter("idp_table IS NULL").select(*_TRANSACTION_COLUMNS)
    new_rescinds = batch.filter("idp_table IS NOT NULL").select(*_RESCIND_COLUMNS)
    append_tasks = [
        partial(append_bucketed, RECEIVED_JOBS_TABLE, new_jobs, "employee_id"),
        partial(
            append_bucketed,
            TRANSACTION_OWNERS_TABLE,
            new_jobs.select("transaction_wid", "employee_id"),
            "transaction_wid",
        ),
        partial(warehouse.append, RECEIVED_RESCINDS_TABLE, new_rescinds),
    ]
    jobs, transaction_owners, rescinds = run_concurrently(
        run.spark, lambda task: task(), append_tasks
    )

    rescinded_transactions = _filter_by_bucketed_keys(
        transaction_owners, new_rescinds, "transaction_wid", buckets
    )
    affected_employees = materialize(
        union_by_name([new_jobs, rescinded_transactions])
        .select("employee_id")
        .distinct()
    )
    effective_jobs = resolve_effective_jobs(
        _filter_by_bucketed_keys(jobs, affected_employees, "employee_id", buckets),
        rescinds,
    ).selectExpr(
        "employee_id",
        "transaction_effective_date AS effective_date",
        "end_date AS effective_date_to",
        *_PASSTHROUGH_COLUMNS,
    )
    _append_revision(
        run,
        union_by_name([effective_jobs, affected_employees]),
        affected_employees.count(),
    )


def _append_revision(run: Run, df: DataFrame, employee_count: int) -> None:
    """Append a revision, and compact the table once employee revisions exceed its baseline employee count."""
    warehouse = run.warehouse
    metadata = warehouse.notes(REVISIONS_TABLE) or {
        "revision": 0,
        "settled": employee_count,
        "revised": -employee_count,
    }
    metadata |= {
        "revision": metadata["revision"] + 1,
        "revised": metadata["revised"] + employee_count,
    }
    revision = F.lit(metadata["revision"])
    revisions = warehouse.append(
        REVISIONS_TABLE,
        df.withColumn("revision", revision).hint("rebalance"),
        notes=metadata,
    )
    if metadata["revised"] > metadata["settled"]:
        compacted_df = run.spark.sql(
            _LATEST_REVISIONS_SQL, source=revisions
        ).withColumn("revision", revision)
        metadata |= {
            "settled": revisions.select("employee_id").distinct().count(),
            "revised": 0,
        }
        warehouse.replace(REVISIONS_TABLE, compacted_df, notes=metadata)


def stream_correction_upsert(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    buckets: int = NUM_BUCKETS,
    **settings,
) -> DataFrame:
    """Apply new job transactions and rescinds, and return all effective job rows."""
    run = Run.start(spark, data_dir, **settings)
    jobs = read_table_stream(spark, data_dir, "worker_job", files_per_batch).filter(
        is_not_blank("employee_id")
    )
    rescinds = read_table_stream(
        spark, data_dir, "rescinded_transactions", files_per_batch
    )
    changes = union_by_name(
        [
            jobs.select(*_TRANSACTION_COLUMNS),
            rescinds.filter(F.col("idp_table") == JOB_FEED_CODE),
        ]
    )
    revisions = process_available_batches(
        run, REVISIONS_TABLE, changes, partial(upsert_corrections, buckets=buckets)
    )
    run.warehouse.publish_view(
        EFFECTIVE_JOBS_VIEW, _LATEST_REVISIONS_SQL, REVISIONS_TABLE
    )
    return spark.sql(_LATEST_REVISIONS_SQL, source=revisions)
