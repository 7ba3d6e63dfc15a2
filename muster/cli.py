"""Command-line interface to list jobs, run a job, or query a warehouse with Spark SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from typing import Any

from muster.jobs import JOBS_BY_AREA, JOBS
from muster.session import build_session
from muster.sources.warehouse import Warehouse


def _option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, reading the value as JSON or an ISO date and falling back to a string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="muster", description="A workforce data mart on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="folder of the input tables, or an earlier job's output",
    )
    run_parser.add_argument(
        "--output", help="folder of the warehouse to load, or of a loaded mart to read"
    )
    run_parser.add_argument(
        "--data-date", type=date.fromisoformat, help="the business day of the run"
    )
    run_parser.add_argument("--batch-id", help="the label stamped on stored rows")
    run_parser.add_argument(
        "--dry-run",
        action="store_true",
        default=None,
        help="check the input and write nothing",
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    sql_parser = subparsers.add_parser("sql", help="query the tables of a warehouse")
    sql_parser.add_argument("query")
    sql_parser.add_argument("--input", required=True, help="folder of the warehouse")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
    return parser


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(f"{area}:")
        for job in jobs:
            print(f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}")


def _resolve_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    """Return the selected job's keyword arguments. Exit on unsupported options or a missing required date."""
    common_options = {
        name: getattr(args, name)
        for name in ("output", "data_date", "batch_id", "dry_run")
    }
    options = {
        name: value for name, value in common_options.items() if value is not None
    } | dict(args.set)
    accepted_params = set(inspect.signature(JOBS[args.job]).parameters)
    if "settings" in accepted_params:
        accepted_params |= {"output", "data_date", "batch_id"}
    if unknown_options := sorted(set(options) - accepted_params):
        parser.error(f"{args.job} doesn't take {', '.join(unknown_options)}")
    if "data_date" in accepted_params - set(options):
        parser.error(f"{args.job} needs --data-date")
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.command == "sql":
        spark = build_session()
        Warehouse(spark, args.input).register_views()
        result_df = spark.sql(args.query)
    else:
        options = _resolve_job_options(parser, args)
        result_df = JOBS[args.job](build_session(), args.input, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=False)
    return 0
