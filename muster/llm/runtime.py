"""Cluster utilities for the operators: shipping code to workers and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.session import new_scratch_path
from muster.sources.files import HadoopFolder

_PACKAGE_ARCHIVE_NAME = "muster-package.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths written by `materialize` within the innermost `staged` function.
_staged_paths: ContextVar[list[str]] = ContextVar("made")


def ship_package(spark: SparkSession) -> None:
    """Make Muster importable in the Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    if any(name.endswith(_PACKAGE_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    sc.addPyFile(
        HadoopFolder(spark, new_scratch_path(spark)).create(
            _PACKAGE_ARCHIVE_NAME, buffer.getvalue()
        )
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, letting Spark clean up its shuffle files.

    Later steps recover from the written table, so a job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(scratch_path)
    _staged_paths.get([]).append(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def staged(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to `materialize` its result and then delete the intermediate tables it materialized."""

    @wraps(steps)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediate_paths = []
        token = _staged_paths.set(intermediate_paths)
        try:
            df = steps(*args, **kwargs)
        finally:
            _staged_paths.reset(token)
        result, spark = materialize(df), df.sparkSession
        for path in intermediate_paths:
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        return result

    return wrapper


def run_in_passes(
    step: Callable[[DataFrame], DataFrame], df: DataFrame, key: str, num_passes: int
) -> DataFrame:
    """Run ``step`` as `staged` on one hash partition of ``key`` at a time, limiting shuffle files to one pass."""
    pass_id = F.pmod(F.xxhash64(key), F.lit(num_passes))
    return reduce(
        DataFrame.unionByName,
        [staged(step)(df.filter(pass_id == i)) for i in range(num_passes)],
    )


def shuffle_hash_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow ``lookup_df`` (one row per key) to ``df`` without sorting ``df``, which may hold long texts."""
    return df.join(lookup_df.hint("shuffle_hash"), on, how)
