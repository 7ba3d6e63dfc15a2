"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from muster.session import build_session
from muster.sources.files import HadoopFolder
from muster.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset (about 1,000 workers)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes only the given rows to a new input directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, output)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for one test, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[..., None]:
    """Return a function that simulates a crash in one table load, after writing its files but before publishing."""

    def inject_failure(table: str, after_loads: int = 0) -> None:
        original_publish = HadoopFolder.publish
        load_counter = count()

        def failing_publish(folder: HadoopFolder, series: str, text: str) -> str:
            if series == f"{table}/_manifests" and next(load_counter) == after_loads:
                raise OSError("stopped for the test")
            return original_publish(folder, series, text)

        monkeypatch.setattr(HadoopFolder, "publish", failing_publish)

    return inject_failure
