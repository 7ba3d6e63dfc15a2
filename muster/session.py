"""Helpers for Spark session setup, checkpointing and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Exceptions a Spark job raises on invalid or missing input, or on a failed write.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)

# Tuning only; job results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Avoid a sort when a task writes to only a few partitions, such as a dimension's current and closed ones.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch runs hundreds of stages that share generated code; these speed up compilation and avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Feed rows are many times larger in memory than in Parquet. A task can sort a split this size without spilling.
_SPLIT_SIZE_BYTES = 16 << 20
# Per session: the number of active `sparing_disk` contexts, and the original config values to restore.
_conf_override_counts: Counter[SparkSession] = Counter()
_original_confs: dict[SparkSession, dict[str, str]] = {}
_conf_override_lock = Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the mart. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("muster").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="muster-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/muster-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, using a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read them back.

    Unlike `checkpoint`, this allows column and partition pruning, and gives Spark accurate size statistics
    for planning broadcast joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage within this context by using small input splits and deleting shuffle files after each job.

    Spark otherwise keeps shuffle files until garbage collection, so disk usage accumulates across a batch's steps.
    Contexts may overlap, including across threads; the last one to exit restores the session's original config.
    """
    with _conf_override_lock:
        if not _conf_override_counts[spark]:
            _original_confs[spark] = {
                key: spark.conf.get(key)
                for key in (_SHUFFLE_CLEANUP_CONF, _MAX_PARTITION_BYTES_CONF)
            }
            parse_bytes = getattr(
                spark._jvm, "org.apache.spark.network.util.JavaUtils"
            ).byteStringAsBytes
            spark.conf.set(
                _MAX_PARTITION_BYTES_CONF,
                str(
                    min(
                        parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_CONF)),
                        _SPLIT_SIZE_BYTES,
                    )
                ),
            )
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _conf_override_counts[spark] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            _conf_override_counts[spark] -= 1
            if not _conf_override_counts[spark]:
                del _conf_override_counts[spark]
                for key, value in _original_confs.pop(spark).items():
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item in a thread pool and return the results in input order.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
