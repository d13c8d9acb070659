"""Command-line interface: ``python -m formtally JOB DATA_DIR [options]``, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formtally.plans import (
    billing,
    daily,
    database,
    forecasts,
    geography,
    imports,
    intake,
    migration,
    normalised,
    projects,
    quality,
    registrants,
    returns,
    snapshots,
)
from formtally.runtime import build_session
from formtally.sources.database import Database
from formtally.streaming import files, records
from formtally.streaming.runner import Pace
from formtally.workspace import Workspace

_JOB_MODULES = (
    intake,
    returns,
    geography,
    quality,
    billing,
    daily,
    projects,
    migration,
    normalised,
    snapshots,
    registrants,
    forecasts,
    records,
    files,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    job_params = inspect.signature(job).parameters
    command.add_argument("data_dir", help="folder that holds the input tables")
    command.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )
    if "output_root" in job_params:
        required = job_params["output_root"].default is inspect.Parameter.empty
        help_text = "folder for stored tables and sent files; reuse it to carry on"
        command.add_argument("--output-root", required=required, help=help_text)
    if "run_date" in job_params:
        today = datetime.now(UTC).date()
        command.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="YYYY-MM-DD; default: today",
        )
    if "cutoff" in job_params:
        command.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            required=True,
            help="first day to score, YYYY-MM-DD",
        )
    if "folder" in job_params:
        command.add_argument(
            "--folder",
            help="read the received files from this folder tree and not the file table",
        )
    if "workbook_folder" in job_params:
        command.add_argument(
            "--workbook-folder",
            help="read the returned workbooks from this folder tree",
        )
    if "pace" in job_params:
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="micro-batch limit",
        )
        command.add_argument(
            "--interval",
            help="keep running and look for new input this often, such as '1 minute'",
        )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, result: str | None, **options
) -> None:
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    result_df = job(spark, **options)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=40)


def _import_ledger(
    spark: SparkSession, url: str, data_dir: str, column: list[list[str]]
) -> None:
    """Import the legacy database into the legacy input tables."""
    imports.import_ledger(Database(spark, url), data_dir, dict(column))


def _sync_database(
    spark: SparkSession, url: str, data_dir: str, output_root: str
) -> None:
    """Sync the stored ledger's new orders, parts and batches, plus its bill dates and returns, to the live database."""
    ledger = Workspace(spark, data_dir, output_root).ledger()
    database.sync_ledger(Database(spark, url), ledger).groupBy(
        "table_name", "action"
    ).count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formtally")
    subparsers = parser.add_subparsers(metavar="JOB", dest="name", required=True)

    def add_command(
        name: str, handler: Callable, description: str, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument)
        return command

    for name, job in discover_jobs().items():
        _add_job_options(add_command(name, partial(_run_job, job), job.__doc__), job)
    geography_arguments = ("county_file", "crosswalk_folder", "data_dir")
    add_command(
        "import_geography",
        imports.import_geography,
        imports.import_geography.__doc__,
        *geography_arguments,
    )
    add_command(
        "import_ledger", _import_ledger, _import_ledger.__doc__, "url", "data_dir"
    ).add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "NAME_IN_DATABASE"),
    )
    add_command(
        "sync_database",
        _sync_database,
        _sync_database.__doc__,
        "url",
        "data_dir",
        "output_root",
    )
    add_command(
        "restore_ledger",
        migration.restore_ledger,
        migration.restore_ledger.__doc__,
        "output_root",
    ).add_argument("day", type=date.fromisoformat, help="YYYY-MM-DD")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(arguments))
    handler = options.pop("run")
    name = options.pop("name")
    handler(build_session(f"formtally {name}"), **options)
