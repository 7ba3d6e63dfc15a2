"""Tests for shuffles and skew handling when resolving transaction feeds."""

from __future__ import annotations

import pytest

from muster.plans.mart.source_tables import SOURCE_SPECS
from muster.run import Run
from tests.comparing import assert_same_rows
from tests.test_plan_shapes import get_query_plan


@pytest.mark.parametrize("table", SOURCE_SPECS)
def test_feed_is_shuffled_once_and_skew_handling_preserves_results(
    spark, awkward_dir, monkeypatch, table
):
    run = Run.start(spark, awkward_dir)
    spec = SOURCE_SPECS[table]
    inputs = run.input(spec.feed), run.input("rescinded_transactions")
    baseline_df = spec.resolve(*inputs)
    assert (
        get_query_plan(baseline_df).count("Exchange hashpartitioning(employee_id") == 1
    )
    monkeypatch.setattr("muster.operators.corrections._FLOOD", 3)
    assert_same_rows(spec.resolve(*inputs).collect(), baseline_df.collect())
