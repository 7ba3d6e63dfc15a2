"""Run context shared by all steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.session import materialize, new_scratch_path
from muster.sources.tables import read_table
from muster.sources.warehouse import Warehouse

# Default business date for a run. Results never depend on the system clock.
DATA_DATE = date(2026, 2, 13)
# The company's founding date, which is the expected start of its history.
FOUNDING_DATE = date(2016, 2, 13)


@dataclass(frozen=True)
class Run:
    """Context for one job run: input and output locations, business date and audit metadata."""

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse
    data_date: date
    batch_id: str
    started_at: datetime
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        data_date: date = DATA_DATE,
        batch_id: str | None = None,
    ) -> Run:
        """Create a run context. Every job that writes output forwards its ``**settings`` to this method.

        Args:
            data_dir: Folder of the input tables, or the ``output`` of an upstream job.
            output: Target warehouse folder. Defaults to a new folder under ``spark.checkpoint.dir``.
            data_date: Business date of the run.
            batch_id: Batch identifier added to written rows. Generated if omitted.
        """
        return cls(
            spark=spark,
            data_dir=data_dir,
            warehouse=Warehouse(spark, output or new_scratch_path(spark)),
            data_date=data_date,
            batch_id=batch_id or f"{data_date:%Y%m%d}-{uuid.uuid4().hex[:8]}",
            started_at=datetime.now(timezone.utc),
        )

    @property
    def load_time(self) -> Column:
        """The run's start time in UTC, as a literal so that retried tasks write the same timestamp."""
        return F.expr(f"TIMESTAMP_NTZ '{self.started_at:%Y-%m-%d %H:%M:%S.%f}'")

    def input(self, name: str) -> DataFrame:
        """Read one of the run's input tables."""
        return read_table(self.spark, self.data_dir, name)

    def shared(self, build_df: Callable[[Run], DataFrame]) -> DataFrame:
        """Materialize ``build_df(run)`` once per run and reuse the result across steps. Thread-safe."""
        lock, cache = self._shared.setdefault(build_df, (Lock(), []))
        with lock:
            if not cache:
                cache.append(materialize(build_df(self)))
        return cache[0]

    def provenance(self, *input_tables: str) -> dict[str, Any]:
        """Return the lineage metadata (data date and input table versions) that `is_up_to_date` checks."""
        source = Warehouse(self.spark, self.data_dir)
        return {
            "data_date": self.data_date.isoformat(),
            "inputs": {name: source.edition(name) for name in input_tables},
        }

    def is_up_to_date(self, table: str) -> bool:
        """Return whether the warehouse table was built from this run's inputs and data date.

        If none of its source tables exist in the input, it can't be rebuilt and is considered up to date.
        """
        stored_metadata = self.warehouse.notes(table)
        if "inputs" not in stored_metadata:
            return False
        current_metadata = self.provenance(*stored_metadata["inputs"])
        return not any(current_metadata["inputs"].values()) or all(
            stored_metadata[key] == value for key, value in current_metadata.items()
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns ``batch_id`` and ``loaded_at``."""
        return df.withColumns(
            {"batch_id": F.lit(self.batch_id), "loaded_at": self.load_time}
        )

    @staticmethod
    def unstamped(df: DataFrame) -> DataFrame:
        """Drop the audit columns."""
        return df.drop("batch_id", "loaded_at")

    def store(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite a warehouse table with ``df`` plus audit columns, and return the written table."""
        return self.warehouse.replace(name, self.stamp(df), **options)

    def log(self, name: str, df: DataFrame, **labels: str) -> DataFrame:
        """Append ``df`` plus audit columns to a log table partitioned by batch, and return the written rows.

        Rerunning a batch overwrites its partition. ``labels`` are extra partition columns that distinguish
        entries within a batch.
        """
        partition_spec = {**labels, "batch_id": self.batch_id}
        labelled_df = self.stamp(df).withColumns(
            {column: F.lit(value) for column, value in partition_spec.items()}
        )
        log_df = self.warehouse.append(
            name,
            labelled_df,
            superseding=[partition_spec],
            partition_by=list(partition_spec),
        )
        for column, value in partition_spec.items():
            log_df = log_df.filter(F.col(column) == value)
        return log_df.select(*df.columns)
