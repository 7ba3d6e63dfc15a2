"""Micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from muster.run import Run
from muster.sources.warehouse import Warehouse


def process_available_batches(
    run: Run,
    table: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Run, DataFrame], None],
) -> DataFrame:
    """Pass each available micro-batch to ``batch_handler``, which updates ``table``, then return that table.

    The stream's checkpoint is stored in the run's warehouse, alongside the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to the stream's own SparkSession, so tables joined to it must use that session too.
        batch_session = batch_df.sparkSession
        warehouse = Warehouse(batch_session, run.warehouse.location)
        batch_handler(
            replace(
                run,
                spark=batch_session,
                warehouse=warehouse,
                batch_id=f"{run.batch_id}.{batch_id}",
            ),
            batch_df,
        )

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{run.warehouse.location}/streams/{table}"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not run.warehouse.has(table):
        batch_handler(run, run.spark.createDataFrame([], stream_df.schema).limit(0))
    return run.warehouse.read(table)
