"""Tests that warehouse tables and documents are updated atomically."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from muster.operators.checks import DataQualityError, require_unique
from muster.run import Run
from muster.session import JOB_ERRORS
from muster.sources.documents import publish_document, read_document
from muster.sources.tables import create_literal_df
from muster.sources.warehouse import MissingTableError, Warehouse
from tests.comparing import collect_sorted_rows

SCHEMA = {"part": "string", "n": "int"}


def test_replace_accepts_dataframe_derived_from_same_table(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(warehouse.read("t")) == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_failed_write_or_check_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(JOB_ERRORS):
        warehouse.replace(
            "t",
            spark.range(50).selectExpr("if(id = 49, raise_error('broken'), id) AS id"),
        )
    with pytest.raises(DataQualityError):
        warehouse.append(
            "t", spark.range(1), check=lambda df: require_unique(df, ["id"])
        )
    assert collect_sorted_rows(warehouse.read("t")) == [(0,)]


def test_append_drops_superseded_partitions_even_without_replacement_rows(
    spark, warehouse
):
    special_chars = "a/b {c}=100%"
    rows = [("kept", 1), ("emptied", 2), (special_chars, 3), (None, 4)]
    warehouse.replace(
        "t", create_literal_df(spark, rows, SCHEMA), partition_by=["part"]
    )
    overwrite_partitions = [{"part": part} for part in ("emptied", special_chars, None)]
    result_df = warehouse.append(
        "t",
        create_literal_df(spark, [(special_chars, 5)], SCHEMA),
        overwrite_partitions,
        partition_by=["part"],
    )
    assert collect_sorted_rows(result_df) == [(special_chars, 5), ("kept", 1)]
    superseded_dirs = [
        Path(folder.removeprefix("file:"))
        for folder in warehouse.superseded_folders("t")
    ]
    assert len(superseded_dirs) == 3 and all(
        folder.exists() and folder.name != "part=kept" for folder in superseded_dirs
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="layout"):
        warehouse.append("t", spark.range(1).select(F.col("id").cast("string")))


def test_reading_unpublished_table_raises_missing_table_error(warehouse):
    assert not warehouse.has("t")
    with pytest.raises(MissingTableError):
        warehouse.read("t")


def test_location_supports_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd [1] {a,b} *"))
    warehouse.replace("t", spark.range(1))
    assert collect_sorted_rows(warehouse.read("t")) == [(0,)]


def test_batch_rerun_overwrites_its_own_log_entry(spark, output, warehouse):
    for batch_id, row_count in (("monday", 1), ("tuesday", 5), ("tuesday", 2)):
        assert (
            Run.start(spark, output, output, batch_id=batch_id)
            .log("t", spark.range(row_count))
            .count()
            == row_count
        )
    assert collect_sorted_rows(warehouse.read("t"), "batch_id", "id") == [
        ("monday", 0),
        ("tuesday", 0),
        ("tuesday", 1),
    ]


@pytest.mark.parametrize("size", [0, 10, 20_000])
def test_document_structure_is_independent_of_row_count(spark, warehouse, size):
    publish_document(
        warehouse, "report", {"old": spark.range(1)}, datetime(2026, 2, 12)
    )
    results = {
        "odd": create_literal_df(spark, [("é\u2028\n", None)], SCHEMA),
        "numbers": spark.range(size, numPartitions=12),
    }
    publish_document(warehouse, "report", results, datetime(2026, 2, 13))
    assert read_document(warehouse, "report") == {
        "extraction_type": "report",
        "timestamp": "2026-02-13T00:00:00",
        "data": {
            "odd": [{"part": "é\u2028\n", "n": None}],
            "numbers": [{"id": i} for i in range(size)],
        },
    }


def test_register_views_restores_published_views_in_new_session(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    warehouse.publish_view("doubled", "SELECT 2 * id FROM {source}", "t")
    warehouse.replace("t", spark.range(3))
    new_session = spark.newSession()
    assert sorted(Warehouse(new_session, warehouse.location).register_views()) == [
        "doubled",
        "t",
    ]
    assert collect_sorted_rows(new_session.table("doubled")) == [(0,), (2,), (4,)]
