"""HR reference codes and the business rules that use them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, as_column, decode, null_to_false
from muster.functions.numbers import Bands

# Employee statuses that count as employed: active and on leave.
EMPLOYED_STATUS_CODES = ("A", "L")

# Maps the feed's worker statuses to one-letter codes.
STATUS_CODES = {"Active": "A", "On Leave": "L", "Terminated": "T"}

# Maps status event codes to categories.
STATUS_CATEGORIES = {
    "ACTIVE": "Active",
    "LEAVE_OF_ABSENCE": "On Leave",
    "UNPAID_LEAVE": "On Leave",
    "TERM": "Terminated",
    "TERMINATED": "Terminated",
}

# Maps the organization type spellings seen in the feeds to canonical values.
ORGANIZATION_TYPE_MAP = {
    "Company": "company",
    "Cost Centre": "cost_center",
    "Cost Center": "cost_center",
    "Cost_Center": "cost_center",
    "Supervisory": "supervisory",
    "Supervisory Organization": "supervisory",
}

# Manager levels, the non-manager level, and the job category for people managers.
MANAGER_LEVELS = (
    "MLH_Management_Hierarchy",
    "MLH_Management",
    "MLH_Senior_Management",
    "MLH_Senior_Leadership",
    "MLH_Executive",
    "MLH_Senior_Executive",
    "MLH_Group_Head",
    "MLH_CEO",
)
PROFESSIONAL_LEVEL = "MLH_Professional"
PEOPLE_MANAGER_CATEGORY = "JC_People_Manager"

# Worker movement types that count as transfers between organizations.
TRANSFER_TYPES = ("Department Transfer", "Division Transfer")

# Termination reason code for a deceased worker.
DEATH_REASON = "TER-DEA"

AGE_BANDS = Bands(
    [
        ("19 and under", 20),
        *[(f"{age} - {age + 4}", age + 5) for age in range(20, 60, 5)],
    ],
    "60 and over",
)


def employee_status(data_date: date) -> Column:
    """Derive the employee status code for a job record.

    Codes are A (active), L (on leave) and, for terminated workers, U (still paid), R (retired),
    D (deceased) or T (other). An unknown worker status returns an empty string.
    """
    pay_through_date = F.col("pay_through_date")
    terminated_status = (
        F.when(
            (pay_through_date >= data_date)
            & (pay_through_date > F.col("termination_date")),
            "U",
        )
        .when(F.col("retired"), "R")
        .when(F.col("primary_termination_reason") == DEATH_REASON, "D")
        .otherwise("T")
    )
    status_code = decode("worker_status", STATUS_CODES, default="")
    return F.when(status_code == "T", terminated_status).otherwise(status_code)


def normalize_organization_type(organization_type: ColumnOrName) -> Column:
    """Normalize the type to ``company``, ``cost_center`` or ``supervisory``; return null for other types."""
    return decode(organization_type, ORGANIZATION_TYPE_MAP)


def status_category(status_code: ColumnOrName) -> Column:
    """Map a status event code to its category, defaulting to ``Inactive`` for null or unknown codes."""
    return decode(status_code, STATUS_CATEGORIES, default="Inactive")


def is_manager(management_level_code: ColumnOrName) -> Column:
    """Return whether the code is a manager level, or null if the level is unknown."""
    level = F.translate(management_level_code, " ", "_")
    return F.when(level == PROFESSIONAL_LEVEL, False).when(
        level.isin(*MANAGER_LEVELS), True
    )


def is_people_manager(job_category_code: ColumnOrName) -> Column:
    """Return whether the code is the people manager job category. The result is never null."""
    return null_to_false(
        F.translate(job_category_code, " ", "_") == PEOPLE_MANAGER_CATEGORY
    )


def age_band(age: ColumnOrName) -> Column:
    """Return the five-year band for an age in whole years."""
    return F.when(as_column(age).isNull(), "Unknown Age").otherwise(AGE_BANDS.of(age))


def years_of_service(start_date: ColumnOrName, data_date: date) -> Column:
    """Return tenure in completed 365-day years, with a minimum of 0, or null if the start date is null."""
    service_days = F.datediff(F.lit(data_date), start_date)
    return (
        F.when(service_days < 0, 0).otherwise(F.floor(service_days / 365)).cast("int")
    )
