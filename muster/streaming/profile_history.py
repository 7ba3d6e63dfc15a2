"""Streaming SCD Type 2 worker profile history, built from full snapshots that may arrive in parts or out of order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.dates import OPEN_END_DATE
from muster.operators.deliveries import deduplicate_deliveries
from muster.operators.reshape import union_by_name
from muster.operators.versions import (
    VALIDITY_COLUMNS,
    build_scd2_history,
    with_change_hash,
)
from muster.run import Run
from muster.sources.tables import create_literal_df, read_table_stream
from muster.streaming.batches import process_available_batches

RECEIVED_PROFILES_TABLE = "received_worker_profiles"
PROFILE_HISTORY_TABLE = "worker_profile_history"


def merge_profiles(run: Run, batch: DataFrame) -> None:
    """Merge a batch of profile rows into the SCD Type 2 history table.

    The history is rolled back to the last snapshot before the batch's earliest date, and all later
    snapshots (usually just the latest) are replayed from the received rows. A worker who appeared to be
    deleted in a partial snapshot is therefore restored when the rest of it arrives.
    """
    warehouse = run.warehouse
    batch_dates = {row.dt for row in batch.select("dt").distinct().collect()}
    snapshot_dates = sorted(
        batch_dates.union(
            map(
                date.fromisoformat,
                warehouse.notes(RECEIVED_PROFILES_TABLE).get("days", []),
            )
        )
    )
    received_profiles = warehouse.append(
        RECEIVED_PROFILES_TABLE,
        batch,
        partition_by=["dt"],
        notes={"days": [dt.isoformat() for dt in snapshot_dates]},
    )
    min_batch_date = min(batch_dates, default=OPEN_END_DATE)
    snapshots = deduplicate_deliveries(
        received_profiles.filter(F.col("dt") >= min_batch_date), "worker_id"
    ).drop("load_seq")
    snapshots = with_change_hash(snapshots, ["worker_id", "dt"])
    if baseline_date := max(
        (dt for dt in snapshot_dates if dt < min_batch_date), default=None
    ):
        is_valid_at_baseline = F.lit(baseline_date).between(
            F.col("valid_from"), F.col("valid_to")
        )
        baseline_versions = (
            warehouse.read(PROFILE_HISTORY_TABLE)
            .filter(is_valid_at_baseline)
            .drop("valid_to", "is_current")
        )
        snapshots = union_by_name(
            [snapshots, baseline_versions.withColumn("dt", F.lit(baseline_date))]
        )
    calendar_rows = zip(
        snapshot_dates, [None, *snapshot_dates], [*snapshot_dates[1:], None]
    )
    calendar = create_literal_df(
        run.spark,
        calendar_rows,
        dict.fromkeys(["dt", "previous_dt", "next_dt"], "date"),
    )
    # The history is partitioned by end date, so versions closed by older snapshots aren't rewritten.
    affected_end_dates = [
        *[dt - timedelta(days=1) for dt in snapshot_dates if dt >= min_batch_date],
        OPEN_END_DATE,
    ]
    warehouse.append(
        PROFILE_HISTORY_TABLE,
        build_scd2_history(snapshots, calendar, ["worker_id"]),
        superseding=[{"valid_to": end_date} for end_date in affected_end_dates],
        partition_by=["valid_to"],
    )


def stream_worker_profile_history(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **settings
) -> DataFrame:
    """Merge new worker profile snapshots, and return the full version history of every profile."""
    run = Run.start(spark, data_dir, **settings)
    profiles = read_table_stream(spark, data_dir, "worker_profile", files_per_batch)
    return process_available_batches(
        run, PROFILE_HISTORY_TABLE, profiles, merge_profiles
    ).select(
        "worker_id",
        *VALIDITY_COLUMNS,
        "preferred_full_name",
        "home_address_city",
        "preferred_language",
    )
