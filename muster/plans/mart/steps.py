"""The mart's load steps by layer. Steps depend only on earlier layers, so those within a layer run concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from muster.plans.mart import calendar, headcount, hierarchies, movement
from muster.plans.mart import reference_dimensions as reference
from muster.plans.mart import source_tables as source
from muster.plans.mart import worker_dimensions as workers
from muster.plans.mart.versioned import Scd2Dimension
from muster.run import Run
from muster.session import run_concurrently, sparing_disk


class LoadStep(NamedTuple):
    """A target table with its load function, business and surrogate keys, and display columns."""

    table: str
    load: Callable[[Run], DataFrame]
    key: tuple[str, ...]
    surrogate_key: str | None
    shown: tuple[str, ...]
    is_versioned: bool = False


def _make_source_step(
    table: str, key: tuple[str, ...], display_columns: tuple[str, ...]
) -> LoadStep:
    return LoadStep(
        table, partial(source.load_source, table=table), key, None, display_columns
    )


def _make_scd2_step(
    dimension: Scd2Dimension,
    load_fn: Callable[[Run], DataFrame],
    display_columns: tuple[str, ...],
) -> LoadStep:
    return LoadStep(
        dimension.table,
        load_fn,
        dimension.key,
        dimension.surrogate_key,
        display_columns,
        is_versioned=True,
    )


LAYERS: dict[str, dict[str, LoadStep]] = {
    "source": {
        "worker_job_source_load": _make_source_step(
            source.JOB_SOURCE_TABLE,
            source.JOB_SOURCE_KEY,
            source.JOB_SOURCE_DISPLAY_COLUMNS,
        ),
        "worker_org_source_load": _make_source_step(
            source.ORGANIZATION_SOURCE_TABLE,
            source.ORGANIZATION_SOURCE_KEY,
            source.ORGANIZATION_SOURCE_DISPLAY_COLUMNS,
        ),
        "worker_comp_source_load": _make_source_step(
            source.PAY_SOURCE_TABLE,
            source.PAY_SOURCE_KEY,
            source.PAY_SOURCE_DISPLAY_COLUMNS,
        ),
    },
    "dimension": {
        "dim_position_load": _make_scd2_step(
            reference.DIM_POSITION,
            reference.load_positions,
            reference.POSITION_DISPLAY_COLUMNS,
        ),
        "dim_reference_load": _make_scd2_step(
            reference.DIM_REFERENCE,
            reference.load_reference,
            reference.REFERENCE_DISPLAY_COLUMNS,
        ),
        "dim_job_profile_load": _make_scd2_step(
            reference.DIM_JOB_PROFILE,
            reference.load_job_profiles,
            reference.JOB_PROFILE_DISPLAY_COLUMNS,
        ),
        "dim_department_load": _make_scd2_step(
            reference.DIM_DEPARTMENT,
            reference.load_departments,
            reference.DEPARTMENT_DISPLAY_COLUMNS,
        ),
        "dim_worker_job_load": _make_scd2_step(
            workers.DIM_WORKER_JOB, workers.load_worker_job, workers.CORE_COLUMNS
        ),
        "dim_supervisory_org_load": LoadStep(
            hierarchies.SUPERVISORY_ORG_TABLE,
            hierarchies.load_supervisory_org,
            ("department_id",),
            "supervisory_org_sk",
            hierarchies.SUPERVISORY_ORG_DISPLAY_COLUMNS,
        ),
        "dim_report_to_load": LoadStep(
            hierarchies.REPORT_TO_TABLE,
            hierarchies.load_report_to,
            ("employee_id",),
            "report_to_sk",
            hierarchies.REPORT_TO_DISPLAY_COLUMNS,
        ),
        "dim_worker_status_load": _make_scd2_step(
            workers.DIM_WORKER_STATUS,
            workers.load_worker_status,
            workers.STATUS_DISPLAY_COLUMNS,
        ),
        "dim_worker_profile_load": LoadStep(
            workers.WORKER_PROFILE_TABLE,
            workers.load_worker_profile,
            ("worker_id",),
            "worker_profile_sk",
            workers.PROFILE_DISPLAY_COLUMNS,
        ),
        "dim_day_load": LoadStep(
            calendar.DAYS, calendar.load_days, ("calendar_date",), "day_sk", ()
        ),
        "dim_supervisory_org_layers_load": LoadStep(
            hierarchies.SUPERVISORY_ORG_LAYERS_TABLE,
            hierarchies.load_supervisory_org_layers,
            hierarchies.SUPERVISORY_ORG_LAYERS_KEY,
            "supervisory_org_layers_sk",
            hierarchies.SUPERVISORY_ORG_LAYERS_DISPLAY_COLUMNS,
        ),
        "dim_report_to_layers_load": LoadStep(
            hierarchies.REPORT_TO_LAYERS_TABLE,
            hierarchies.load_report_to_layers,
            hierarchies.REPORT_TO_LAYERS_KEY,
            "report_to_layers_sk",
            hierarchies.REPORT_TO_LAYERS_DISPLAY_COLUMNS,
        ),
    },
    "fact": {
        "fact_movement_load": LoadStep(
            movement.MOVEMENT_TABLE,
            movement.load_movements,
            workers.HISTORY_KEY,
            "movement_sk",
            movement.CHANGE_DISPLAY_COLUMNS,
        ),
        "fact_headcount_restatement": LoadStep(
            headcount.HEADCOUNT_TABLE,
            headcount.restate_headcount,
            headcount.HEADCOUNT_KEY,
            "headcount_sk",
            headcount.HEADCOUNT_DISPLAY_COLUMNS,
        ),
    },
}
STEPS = {name: step for steps in LAYERS.values() for name, step in steps.items()}


def run_steps(run: Run, step_names: Collection[str] = STEPS) -> None:
    """Run the named steps. If one fails, its table is left unchanged and later layers are not run."""
    with sparing_disk(run.spark):
        for steps in LAYERS.values():
            selected_steps = [
                step for name, step in steps.items() if name in step_names
            ]
            run_concurrently(run.spark, lambda step: step.load(run), selected_steps)


def load_missing_tables(run: Run, step_names: Collection[str]) -> None:
    """Run the named steps whose target table doesn't exist yet."""
    run_steps(
        run, [name for name in step_names if not run.warehouse.has(STEPS[name].table)]
    )
