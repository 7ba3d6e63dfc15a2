"""Lineage of rescinded, corrected and ineligible transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.joins import lookup_join
from muster.operators.reshape import union_with_source
from muster.plans.mart.source_tables import (
    JOB_SOURCE_TABLE,
    ORGANIZATION_SOURCE_TABLE,
    PAY_SOURCE_TABLE,
    get_dedup_results,
)
from muster.plans.mart.worker_dimensions import HISTORY_KEY
from muster.run import Run
from muster.session import materialize

LINEAGE_TABLE = "movement_lineage"
_SOURCE_TABLES_BY_FEED = {
    "job": JOB_SOURCE_TABLE,
    "organization": ORGANIZATION_SOURCE_TABLE,
    "compensation": PAY_SOURCE_TABLE,
}


def movement_correction_lineage(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Map each rescinded or corrected transaction to the one that supersedes it in the same feed.

    A dropped transaction that was neither rescinded nor superseded is ``ineligible``. A rescinded one is
    ``soft_deleted`` if no feed has a surviving transaction for that employee and date, which leaves the
    movement fact without a row there. The table joins to that fact on employee and date.
    """
    run = Run.start(spark, data_dir, **settings)
    dedup_results = union_with_source(
        "feed",
        {
            feed: get_dedup_results(run, table)
            for feed, table in _SOURCE_TABLES_BY_FEED.items()
        },
    )
    transactions = materialize(
        dedup_results.withColumnRenamed("transaction_effective_date", "effective_date")
        .groupBy("feed", *HISTORY_KEY, "transaction_wid")
        .agg(
            F.min("obsolete_at").alias("obsolete_at"),
            F.bool_or("is_winner").alias("stands"),
        )
    )
    wid_per_feed = [
        F.max(F.when(F.col("feed") == feed, F.col("transaction_wid"))).alias(feed)
        for feed in _SOURCE_TABLES_BY_FEED
    ]
    surviving_wids = (
        transactions.filter("stands").groupBy(*HISTORY_KEY).agg(*wid_per_feed)
    )
    successor_wid = F.coalesce(
        *[F.when(F.col("feed") == feed, F.col(feed)) for feed in _SOURCE_TABLES_BY_FEED]
    )
    is_rescinded = F.col("obsolete_at").isNotNull()
    lineage = lookup_join(
        transactions.filter("NOT stands"), surviving_wids, HISTORY_KEY
    ).select(
        "feed",
        *HISTORY_KEY,
        "transaction_wid",
        "obsolete_at",
        successor_wid.alias("standing_wid"),
        F.when(is_rescinded, "rescinded")
        .when(successor_wid.isNotNull(), "corrected")
        .otherwise("ineligible")
        .alias("reason"),
        (is_rescinded & F.coalesce(*_SOURCE_TABLES_BY_FEED).isNull()).alias(
            "soft_deleted"
        ),
    )
    return Run.unstamped(run.store(LINEAGE_TABLE, lineage))
