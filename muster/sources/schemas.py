"""Explicit schemas for the thirteen input tables. Reads never use schema inference."""

from __future__ import annotations

Schema = dict[str, str]


def _string_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


_PAY_TYPE = "decimal(19,4)"
_SALARY_TYPE = "decimal(15,2)"
_TRANSACTION_FIELDS = {
    **_string_columns("employee_id", "transaction_wid"),
    "transaction_effective_date": "date",
}
_DELIVERY_FIELDS = {"load_seq": "bigint", "dt": "date"}
_FLAT_AUDIT_FIELDS = {"loaded_at": "timestamp_ntz", "source_file": "string"}
_FLAT_LEADING_FIELDS = {
    **_string_columns("transaction_id", "employee_id"),
    "effective_date": "date",
}
_FLAT_TRAILING_FIELDS = {
    "initiated_date": "date",
    "completed_date": "date",
    "comments": "string",
    **_FLAT_AUDIT_FIELDS,
}

SCHEMAS: dict[str, Schema] = {
    "worker_job": {
        **_TRANSACTION_FIELDS,
        "transaction_entry_date": "timestamp_ntz",
        "transaction_type": "string",
        "sequence_number": "int",
        **_string_columns(
            "position_id",
            "worker_type",
            "worker_sub_type",
            "business_title",
            "worker_status",
        ),
        "active": "boolean",
        "hire_date": "date",
        "original_hire_date": "date",
        "hire_reason": "string",
        "retired": "boolean",
        "termination_date": "date",
        "pay_through_date": "date",
        **_string_columns("primary_termination_reason", "primary_termination_category"),
        "rehire": "boolean",
        **_string_columns(
            "eligible_for_rehire",
            "action",
            "action_reason",
            "manager_id",
            "job_profile_id",
        ),
        **_string_columns(
            "stock_grants", "time_type", "supervisory_organization", "location"
        ),
        "scheduled_weekly_hours": "decimal(3,1)",
        "scheduled_fte": "decimal(5,2)",
        "work_model_type": "string",
    },
    "worker_organization": {
        **_TRANSACTION_FIELDS,
        "transaction_entry_date": "timestamp_ntz",
        **_string_columns("transaction_type", "organization_id", "organization_type"),
        "sequence_number": "int",
    },
    "worker_compensation": {
        **_TRANSACTION_FIELDS,
        "transaction_entry_moment": "timestamp_ntz",
        **_string_columns(
            "transaction_type",
            "compensation_package_proposed",
            "compensation_grade_proposed",
        ),
        "pay_range_minimum": _PAY_TYPE,
        "pay_range_midpoint": _PAY_TYPE,
        "pay_range_maximum": _PAY_TYPE,
        "base_pay_proposed_amount": _PAY_TYPE,
        **_string_columns(
            "base_pay_proposed_currency", "base_pay_proposed_frequency", "pay_rate_type"
        ),
    },
    "rescinded_transactions": {
        **_string_columns("transaction_wid", "idp_table"),
        "rescinded_moment": "timestamp_ntz",
    },
    "department_hierarchy": {
        **_DELIVERY_FIELDS,
        **_string_columns(
            "department_id",
            "department_wid",
            "department_name",
            "dept_name_with_manager_name",
        ),
        "active": "boolean",
        **_string_columns("parent_dept_id", "owner_ein"),
        "department_level": "int",
        **_string_columns("primary_location_code", "subtype"),
    },
    "worker_profile": {
        **_DELIVERY_FIELDS,
        **_string_columns(
            "worker_id",
            "worker_wid",
            "date_of_birth",
            "gender",
            "race_ethnicity",
            "generation",
        ),
        **_string_columns(
            "indigenous", "legal_first_name", "last_name", "preferred_full_name"
        ),
        **_string_columns(
            "primary_work_email_address", "home_addres_postal_code", "home_address_city"
        ),
        **_string_columns(
            "home_address_country", "preferred_language", "admin_fte", "indigenous_2"
        ),
    },
    "reference_feeds": {
        **_DELIVERY_FIELDS,
        **_string_columns(
            "feed",
            "ref_id",
            "ref_name",
            "subtype",
            "inactive",
            "currency_code",
            "business_unit",
        ),
        **_string_columns("hierarchy", "city", "region_name", "country_name"),
        "salary_range_minimum": _PAY_TYPE,
        "salary_range_midpoint": _PAY_TYPE,
        "salary_range_maximum": _PAY_TYPE,
        **_string_columns(
            "compensation_grade", "job_category_code", "job_family", "job_family_name"
        ),
        **_string_columns(
            "job_family_group",
            "job_family_group_name",
            "management_level_code",
            "job_matrix",
        ),
        **_string_columns(
            "description", "bonus_eligibility", "customer_facing", "occupation_code"
        ),
    },
    "feed_lines": {
        "feed": "string",
        "dt": "date",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "core_hr_employees": {
        **_string_columns(
            "employee_id",
            "worker_id",
            "first_name",
            "last_name",
            "email_work",
            "gender",
        ),
        "original_hire_date": "date",
        "hire_date": "date",
        "termination_date": "date",
        **_string_columns(
            "worker_status",
            "worker_type",
            "business_title",
            "job_profile",
            "job_family",
        ),
        "job_level": "int",
        **_string_columns(
            "management_level",
            "manager_employee_id",
            "business_unit",
            "division",
            "department",
        ),
        **_string_columns("cost_center", "location", "country"),
        "fte": "decimal(5,2)",
        "base_salary": _SALARY_TYPE,
        "bonus_target_percent": "decimal(5,4)",
        "annual_equity_grant": _SALARY_TYPE,
        **_string_columns("currency", "last_performance_rating"),
        "years_of_service": "int",
        "is_manager": "boolean",
        **_FLAT_AUDIT_FIELDS,
    },
    "job_movement_transactions": {
        **_FLAT_LEADING_FIELDS,
        **_string_columns(
            "transaction_type",
            "transaction_status",
            "reason_code",
            "prior_job_profile",
            "new_job_profile",
        ),
        "prior_job_level": "int",
        "new_job_level": "int",
        **_string_columns(
            "prior_department", "new_department", "prior_manager_id", "new_manager_id"
        ),
        **_FLAT_TRAILING_FIELDS,
    },
    "compensation_change_transactions": {
        **_FLAT_LEADING_FIELDS,
        **_string_columns("transaction_type", "transaction_status", "reason_code"),
        "prior_base_salary": _SALARY_TYPE,
        "new_base_salary": _SALARY_TYPE,
        "base_change_percent": "decimal(8,2)",
        "new_annual_equity": _SALARY_TYPE,
        "allowance_type": "string",
        "allowance_amount": _SALARY_TYPE,
        **_string_columns("currency", "performance_rating"),
        **_FLAT_TRAILING_FIELDS,
    },
    "worker_movement_transactions": {
        **_FLAT_LEADING_FIELDS,
        **_string_columns(
            "movement_type",
            "movement_status",
            "reason_code",
            "prior_location",
            "new_location",
        ),
        **_string_columns(
            "prior_business_unit",
            "new_business_unit",
            "prior_department",
            "new_department",
        ),
        **_string_columns(
            "prior_manager_id", "new_manager_id", "remote_work_arrangement"
        ),
        **_FLAT_TRAILING_FIELDS,
    },
    "engagement_responses": {
        "response_id": "bigint",
        "employee_id": "string",
        "survey_year": "int",
        "dimension": "string",
        "score": "int",
        "submitted_at": "timestamp_ntz",
    },
}

# Raw source feeds for the data mart.
TRANSACTION_FEEDS = (
    "worker_job",
    "worker_organization",
    "worker_compensation",
    "rescinded_transactions",
)
MART_FEEDS = (
    *TRANSACTION_FEEDS,
    "department_hierarchy",
    "worker_profile",
    "reference_feeds",
    "feed_lines",
)

# The flat HR export, which covers a separate employee population with its own IDs.
EMPLOYEES_TABLE = "core_hr_employees"
JOB_MOVEMENTS_TABLE = "job_movement_transactions"
PAY_CHANGES_TABLE = "compensation_change_transactions"
WORKER_MOVEMENTS_TABLE = "worker_movement_transactions"
FLAT_TRANSACTION_TABLES = (
    JOB_MOVEMENTS_TABLE,
    PAY_CHANGES_TABLE,
    WORKER_MOVEMENTS_TABLE,
)
FLAT_TABLES = (EMPLOYEES_TABLE, *FLAT_TRANSACTION_TABLES)
FLAT_AUDIT_COLUMNS = tuple(_FLAT_AUDIT_FIELDS)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
