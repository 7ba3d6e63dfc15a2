"""Helpers for building small test input tables. All people, names and amounts in the tests are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from muster.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` string into a date."""
    return date.fromisoformat(text)


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        parse, arrow_type = Decimal, pa.decimal128(
            int(decimal_match[1]), int(decimal_match[2])
        )
    else:
        parse, arrow_type = _PARSERS.get(data_type), _ARROW_TYPES[data_type]
    return pa.array(
        [
            parse(str(value)) if parse and value is not None else value
            for value in values
        ],
        arrow_type,
    )


def add_parquet_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table. Missing columns default to null; dates may be passed as strings."""
    rows, schema = list(rows), SCHEMAS[table]
    assert all(name in schema for row in rows for name in row)
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        name: _to_arrow_array([row.get(name) for row in rows], data_type)
        for name, data_type in schema.items()
    }
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        add_parquet_file(folder, table, tables.get(table, ()))
    return str(folder)


def job(
    employee: str | None,
    effective: str,
    wid: str,
    entered: str | None = None,
    **columns,
) -> dict:
    """Build a ``worker_job`` row for an active worker. The entry date defaults to the effective date."""
    return {
        "employee_id": employee,
        "transaction_wid": wid,
        "transaction_effective_date": effective,
        "transaction_entry_date": entered or effective,
        "sequence_number": 1,
        "position_id": "P1",
        "worker_status": "Active",
        "active": True,
        **columns,
    }


def organization_row(
    employee: str, effective: str, wid: str, org_type: str, org_id: str, **columns
) -> dict:
    """Build a ``worker_organization`` row."""
    return {
        "employee_id": employee,
        "transaction_wid": wid,
        "transaction_effective_date": effective,
        "transaction_entry_date": effective,
        "sequence_number": 1,
        "organization_type": org_type,
        "organization_id": org_id,
        **columns,
    }


def pay(
    employee: str,
    effective: str,
    wid: str,
    amount: float | None,
    grade: str | None = "G01",
    **columns,
) -> dict:
    """Build a ``worker_compensation`` row."""
    return {
        "employee_id": employee,
        "transaction_wid": wid,
        "transaction_effective_date": effective,
        "transaction_entry_moment": effective,
        "base_pay_proposed_amount": amount,
        "compensation_grade_proposed": grade,
        **columns,
    }


def rescind_row(wid: str, code: str = "INT095E", moment: str = "2026-02-01") -> dict:
    """Build a ``rescinded_transactions`` row."""
    return {"transaction_wid": wid, "idp_table": code, "rescinded_moment": moment}


def flat_row(employee_id: str, **columns) -> dict:
    """Build a row for any of the flat tables, with default load metadata."""
    return {
        "employee_id": employee_id,
        "loaded_at": "2026-02-13 06:00",
        "source_file": "export.csv",
        **columns,
    }


def with_load_seq(rows: Iterable[Mapping]) -> list[dict]:
    """Add an increasing ``load_seq`` to snapshot rows, in input order."""
    return [{"load_seq": i * 10, **row} for i, row in enumerate(rows)]


def landed_file_rows(
    feed: str, dt: str, file_name: str, *lines: str, first_line_no: int = 1
) -> list[dict]:
    """Build the ``feed_lines`` rows for one landed file."""
    return [
        {
            "feed": feed,
            "dt": dt,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first_line_no)
    ]
