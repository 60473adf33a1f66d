"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from starmart.jobs import JOBS
from starmart.session import build_session


def day(text: str) -> date:
    """Parse an ISO date such as 2026-02-28, or `now` for the current UTC date."""
    return (
        datetime.now(timezone.utc).date() if text == "now" else date.fromisoformat(text)
    )


def build_parser(jobs: Mapping[str, Callable[..., DataFrame]] = JOBS) -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parameters = inspect.signature(job).parameters
    subparser.add_argument("data_dir", help="folder of the input tables")
    if "out_dir" in parameters:
        subparser.add_argument(
            "out_dir", help="folder of the tables that the job stores"
        )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder, not a preview",
    )
    for parameter in parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if param_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            converter = day if param_type is date else param_type
            subparser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
