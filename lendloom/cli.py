"""Command-line interface: ``python -m lendloom JOB --input DIR [--output DIR] [job options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lendloom.jobs import JOBS, Job, get_job_summary
from lendloom.session import build_session
from lendloom.sources.store import publish

_COMMON_JOB_PARAMS = ("spark", "input_dir", "output_dir")


def _job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _COMMON_JOB_PARAMS
    ]


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a job parameter's type annotation to ``add_argument`` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"type": type_args[0] if type_args else annotation}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="lendloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--input", required=True, help="the folder with the source tables"
        )
        subparser.add_argument(
            "--output", help="the folder to store tables in; else none are kept"
        )
        subparser.add_argument(
            "--show", type=int, default=5, help="how many result rows to print"
        )
        for option in _job_options(job):
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=required,
                default=None if required else option.default,
                help=None if required else "default: %(default)s",
                **_argparse_kwargs(option.annotation),
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job. With ``--output``, publish report results under the job name."""
    job = arguments.function
    options = {
        option.name: getattr(arguments, option.name) for option in _job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, arguments.input, output_dir=arguments.output, **options)
    result = job(spark, arguments.input, **options)
    return (
        publish(result, arguments.output, arguments.job) if arguments.output else result
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command line, run the job and print the first rows of its result."""
    parser = build_parser(jobs)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendloom").setLevel(logging.INFO)
    try:
        result = run(build_session(), arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{arguments.job}: {error}\n")
    if arguments.show:
        result.show(arguments.show)
