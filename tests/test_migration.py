"""Tests for the CSV files published by schema migrations."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from muster.operators.checks import DataQualityError
from muster.plans.migration import layouts, outbox
from muster.session import JOB_ERRORS
from muster.sources.csv_files import write_csv
from muster.sources.tables import read_table
from muster.sources.warehouse import MissingTableError
from tests.comparing import assert_same_rows, collect_sorted_rows


def read_published_records(warehouse, feed: str) -> list[dict]:
    """Read the feed's CSV files independently of Spark, adding the `dt` partition value to each record."""
    records = []
    for path in Path(
        outbox.get_published_feed_path(warehouse, feed).removeprefix("file:")
    ).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                {**record, "dt": path.parent.name.removeprefix("dt=")}
                for record in csv.DictReader(file)
            ]
    return records


def test_profile_files_preserve_values_and_write_nulls_as_empty_fields(
    spark, awkward_dir, warehouse
):
    migrated_df = layouts.worker_profile_layout_migration(
        spark, awkward_dir, output=warehouse.location
    )
    written_rows = [
        [record[name] for name in migrated_df.columns]
        for record in read_published_records(warehouse, "worker_profile")
    ]
    assert_same_rows(
        written_rows,
        [
            ["" if value is None else str(value) for value in row]
            for row in migrated_df.collect()
        ],
    )


def test_migration_is_idempotent(spark, awkward_dir):
    profiles_df = read_table(spark, awkward_dir, "worker_profile")
    migrated_df = layouts.PROFILE_SCHEMA_CHANGE.apply(profiles_df).fillna(
        "1 Road", "address_line_1"
    )
    remigrated_df = layouts.PROFILE_SCHEMA_CHANGE.apply(migrated_df)
    assert (remigrated_df.columns, collect_sorted_rows(remigrated_df)) == (
        migrated_df.columns,
        collect_sorted_rows(migrated_df),
    )


def test_owner_ein_wid_column_is_inserted_after_owner_ein(
    spark, awkward_dir, warehouse
):
    layouts.department_layout_migration(spark, awkward_dir, output=warehouse.location)
    header = ",".join(read_published_records(warehouse, "department_hierarchy")[0])
    assert "parent_dept_id,owner_ein,owner_ein_wid,department_level" in header


@pytest.mark.parametrize(
    "spoil", [lambda df: df.limit(1), lambda df: df.toDF("b", "a")]
)
def test_corrupted_files_are_not_published(spark, warehouse, monkeypatch, spoil):
    monkeypatch.setattr(
        outbox, "write_csv", lambda df, *args: write_csv(spoil(df), *args)
    )
    with pytest.raises((DataQualityError, *JOB_ERRORS)):
        outbox.publish_feed(
            warehouse, "feed", spark.range(3).selectExpr("id AS a", "id AS b")
        )
    with pytest.raises(MissingTableError):
        outbox.get_published_feed_path(warehouse, "feed")
