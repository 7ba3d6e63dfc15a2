"""Restricted views of the employee table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import matching_condition_names
from muster.run import Run
from muster.sources.schemas import EMPLOYEES_TABLE

MASKED_VIEW = "employees_general_vw"
PARTNER_EMPLOYEES_TABLE = "partner_employees"

# Column allowlist for general analysts. Unlisted columns, including any added later, stay hidden.
VISIBLE_COLUMNS = (
    "employee_id",
    "worker_id",
    "first_name",
    "last_name",
    "hire_date",
    "worker_status",
    "business_title",
    "business_unit",
    "division",
    "department",
    "location",
    "country",
)
MASKED_COLUMNS = ("base_salary", "total_compensation")

# The business units assigned to each HR business partner, and the columns partners can access.
PARTNER_BUSINESS_UNITS = {
    "north": ("Retail Services", "Field Network"),
    "south": ("Field Network", "Asset Care", "Business Lending"),
    "central": ("Group Functions",),
}
PARTNER_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "worker_status",
    "business_title",
    "business_unit",
    "department",
    "manager_employee_id",
)


def analyst_masked_view(
    spark: SparkSession, data_dir: str, view: str = MASKED_VIEW, **settings
) -> DataFrame:
    """Publish a view of the employee table without pay or performance data, and return its rows.

    The view is defined in SQL, so each query reads the table's current contents.
    The definition is persisted in the warehouse so `Warehouse.register_views` can restore it in later sessions.
    """
    select_exprs = [
        *VISIBLE_COLUMNS,
        *[f"'RESTRICTED' AS {name}" for name in MASKED_COLUMNS],
    ]
    warehouse = Run.start(spark, data_dir, **settings).warehouse
    return warehouse.publish_view(
        view,
        f"SELECT {', '.join(select_exprs)} FROM {{source}}",
        EMPLOYEES_TABLE,
        data_dir,
    )


def partner_unit_slice(
    spark: SparkSession,
    data_dir: str,
    assignments: Mapping[str, Collection[str]] = PARTNER_BUSINESS_UNITS,
    **settings,
) -> DataFrame:
    """Write the employees in each HR business partner's assigned business units, partitioned by partner."""
    run = Run.start(spark, data_dir, **settings)
    business_unit = F.col("business_unit")
    matching_partners = matching_condition_names(
        {
            partner: business_unit.isin(list(units))
            for partner, units in assignments.items()
        }
    )
    assigned_df = run.input(EMPLOYEES_TABLE).filter(
        business_unit.isin([unit for units in assignments.values() for unit in units])
    )
    partner_employees_df = assigned_df.select(
        F.explode(matching_partners.cast("array<string>")).alias("partner"),
        *PARTNER_COLUMNS,
    )
    return run.warehouse.replace(
        PARTNER_EMPLOYEES_TABLE, partner_employees_df, partition_by=["partner"]
    )
