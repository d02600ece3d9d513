"""Expose jobs as CLI subcommands, with their keyword parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from tillworks.session import build_session
from tillworks.sources.sinks import OutputSink

Jobs = Mapping[str, Callable[..., DataFrame]]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option with the name, type and default of a job's keyword parameter."""
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = datetime.fromisoformat if param_type is datetime else param_type
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, type=converter, default=parameter.default, help="default: %(default)s"
    )


def _build_parser(
    program: str, description: str, jobs: Jobs
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "input_dir", help="the folder with the <table>.parquet inputs"
        )
        subparser.add_argument("output_dir", nargs="?", help="the folder to write to")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "input_dir", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def run_job(
    program: str, description: str, jobs: Jobs, argv: Sequence[str] | None = None
) -> None:
    """Run the selected job and show the first rows of its result.

    If an output directory is given and the job does not write its own output, save the result there.
    """
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    name = options.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)

    spark = build_session()
    job_writes_output = "output_dir" in inspect.signature(jobs[name]).parameters
    output_dir = None if job_writes_output else options.pop("output_dir")
    result = jobs[name](spark, **options)
    (OutputSink(spark, output_dir).write(name, result) if output_dir else result).show()
