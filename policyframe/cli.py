"""Command-line interface to run the full pipeline, a single job or a SQL query, or to list the jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace

from policyframe.catalog import JOBS, Job
from policyframe.functions.rules import parse_list
from policyframe.plans.run import run_claims
from policyframe.plans.settings import (
    DATABASE_TABLES,
    TRUTHY_VALUES,
    Environment,
    Settings,
)
from policyframe.reports.totals import publish_view
from policyframe.session import build_session
from policyframe.sinks.console import preview
from policyframe.sinks.parquet import export
from policyframe.sources.tables import ParquetFolder, TableSource, load_claims

DEFAULT_OUTPUT_DIR = "output"


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run the selected command. ``jobs`` holds the jobs available to list and run."""
    parser = argparse.ArgumentParser(
        prog="policyframe", description="Insurance claims analytics on Spark."
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log table sizes, hot keys and intermediate tables",
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="run the sections chosen by environment variables"
    )
    run_parser.add_argument(
        "data_dir",
        nargs="?",
        help="folder of Parquet tables; without it, read the database",
    )
    run_parser.add_argument(
        "--summary", action="store_true", help="also count the rows of every result"
    )
    run_parser.set_defaults(command=_run_sections)

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument("name", choices=jobs, metavar="name")
    job_parser.add_argument("data_dir", help="folder of Parquet tables")
    job_parser.add_argument(
        "--output-dir",
        help="keep the job's tables, and its result, in a subfolder of this folder",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="set an option of the job",
    )
    job_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    job_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="run a SQL query on the view 'claims', which has net_claim"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "data_dir",
        nargs="?",
        help="folder of Parquet tables; without it, read the database",
    )
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    sql_parser.set_defaults(command=_run_sql)

    list_parser = subparsers.add_parser("list", help="list the jobs")
    list_parser.add_argument(
        "--options",
        action="store_true",
        help="also show each job's options and their defaults",
    )
    list_parser.set_defaults(command=_list_jobs)

    arguments = parser.parse_args(argv)
    if arguments.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("policyframe").setLevel(logging.INFO)
    arguments.command(arguments)


def _resolve_source_and_settings(data_dir: str | None) -> tuple[TableSource, Settings]:
    spark = build_session()
    environment = Environment(os.environ)
    if data_dir:
        return ParquetFolder(spark, data_dir), environment.settings()
    return environment.database(spark), environment.settings(DATABASE_TABLES)


def _run_sections(arguments: argparse.Namespace) -> None:
    source, settings = _resolve_source_and_settings(arguments.data_dir)
    settings = replace(settings, output_dir=settings.output_dir or DEFAULT_OUTPUT_DIR)
    with run_claims(source, settings, console=sys.stdout) as run:
        if arguments.summary:
            print(preview("summary", run.summary(), len(run.results)))
    if settings.export and "joins" in settings.sections:
        print(f"The export is in {settings.output_dir}.")


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.name]
    options = dict(_parse_option(job, assignment) for assignment in arguments.set)
    parameters = inspect.signature(job).parameters
    job_dir = f"{arguments.output_dir or DEFAULT_OUTPUT_DIR}/{arguments.name}"
    if "output_dir" in parameters:
        options["output_dir"] = job_dir
    if "settings" in parameters:
        settings = Environment(os.environ).settings()
        use_configured_dir = settings.output_dir and not arguments.output_dir
        options["settings"] = (
            settings if use_configured_dir else replace(settings, output_dir=job_dir)
        )

    result = job(build_session(), arguments.data_dir, **options)
    if arguments.output_dir:
        result = export(result, f"{job_dir}/result")
    print(preview(arguments.name, result, arguments.rows))


def _run_sql(arguments: argparse.Namespace) -> None:
    source, settings = _resolve_source_and_settings(arguments.data_dir)
    claims = publish_view(load_claims(source, settings.tables.claims))
    print(preview("result", claims.sparkSession.sql(arguments.query), arguments.rows))


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in arguments.jobs.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        for option, default in (
            _get_job_options(job).items() if arguments.options else ()
        ):
            display_value = (
                ",".join(map(str, default)) if isinstance(default, tuple) else default
            )
            print(f"{'':<32}{option}={display_value}")


def _get_job_options(job: Job) -> dict[str, object]:
    """Return the job parameters that can be set from the command line, with their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "output_dir"
        and isinstance(parameter.default, int | float | str | tuple)
    }


def _parse_option(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``OPTION=VALUE``, casting the value to the type of the option's default. Lists are comma-separated."""
    name, _, raw_value = assignment.partition("=")
    options = _get_job_options(job)
    if name not in options:
        raise SystemExit(
            f"{job.__name__} has no option {name!r}; it has {list(options)}."
        )
    default = options[name]
    if isinstance(default, bool):
        return name, raw_value.strip().lower() in TRUTHY_VALUES
    try:
        if isinstance(default, tuple):
            return name, tuple(map(type(default[0]), parse_list(raw_value)))
        return name, type(default)(raw_value)
    except ValueError:
        raise SystemExit(
            f"{raw_value!r} is not a value for {name}, whose default is {default}."
        ) from None
