"""Publish feeds as CSV files for downstream consumers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from muster.operators.checks import DataQualityError
from muster.session import run_concurrently
from muster.sources.csv_files import count_csv_rows, write_csv
from muster.sources.warehouse import MissingTableError, Warehouse


def publish_feed(
    warehouse: Warehouse, feed: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> str:
    """Write a feed to a new directory, one subdirectory per partition, and return its path.

    The files are read back and validated before publishing. `get_published_feed_path` returns the new path
    only if every header has the expected columns in order and every partition has the expected row count.
    """
    spark = warehouse.spark
    output_path = f"{warehouse.location}/outbox/{feed}/{uuid.uuid4().hex}"
    write_csv(df.hint("rebalance", *partition_by), output_path, partition_by)
    count_dfs = [
        df.groupBy(*partition_by).count(),
        count_csv_rows(spark, output_path, dict(df.dtypes), partition_by),
    ]
    expected_counts, actual_counts = run_concurrently(
        spark, lambda count_df: set(count_df.collect()), count_dfs
    )
    if actual_counts != expected_counts:
        raise DataQualityError(
            f"The files in {output_path} don't hold the rows of {feed}: {actual_counts ^ expected_counts}."
        )
    warehouse.folder.publish(f"outbox/{feed}", json.dumps({"folder": output_path}))
    return output_path


def get_published_feed_path(warehouse: Warehouse, feed: str) -> str:
    """Return the directory of the feed's most recently published files."""
    manifest_json = warehouse.folder.newest(f"outbox/{feed}")
    if manifest_json is None:
        raise MissingTableError(
            f"Feed {feed} has not been published in {warehouse.location}."
        )
    return json.loads(manifest_json)["folder"]
