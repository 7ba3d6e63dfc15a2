"""Tests for referential integrity checks against the employee table."""

from __future__ import annotations

from muster.plans.quality.flat_rules import validate_transactions
from muster.run import Run
from muster.sources.schemas import EMPLOYEES_TABLE, JOB_MOVEMENTS_TABLE
from tests.building import flat_row
from tests.test_plan_shapes import get_query_plan


def test_employee_ids_are_not_broadcast_even_when_file_is_small(spark, tables):
    movements = [
        flat_row(f"EMP00000{i}", transaction_id=f"T{i}", effective_date="2025-01-01")
        for i in (1, 2)
    ]
    run = Run.start(
        spark,
        tables(
            **{EMPLOYEES_TABLE: [flat_row("EMP000001")], JOB_MOVEMENTS_TABLE: movements}
        ),
    )
    validated_df = validate_transactions(
        JOB_MOVEMENTS_TABLE,
        run.input(JOB_MOVEMENTS_TABLE),
        run.input(EMPLOYEES_TABLE),
        run.data_date,
    )
    assert {row.transaction_id: row.failed_rules for row in validated_df.collect()} == {
        "T1": None,
        "T2": "orphan",
    }
    assert "Broadcast" not in get_query_plan(validated_df)
