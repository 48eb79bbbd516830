"""Command-line interface: ``python -m ringsieve JOB --input FOLDER --output FOLDER --as-of DATE``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from ringsieve.catalog import JOBS
from ringsieve.investigation.devices import with_stored_tiers
from ringsieve.session import build_session
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.store import OutputStore

# argparse options for a job's keyword-only parameters, by type annotation. Other types are not exposed in the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "str": {},
    "date": {"type": date.fromisoformat},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input",
        required=True,
        help="folder with one <table>.parquet per warehouse table",
    )
    common_parser.add_argument(
        "--output",
        required=True,
        dest="output_dir",
        help="folder for outputs, models and progress",
    )
    common_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the date of the run"
    )
    common_parser.add_argument(
        "--days", type=int, default=DEFAULT_SETTINGS.days, help="length of a period"
    )
    common_parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    common_parser.add_argument(
        "--training-partitions", type=int, help="the tasks in which models are fitted"
    )
    common_parser.add_argument(
        "--features-per-tree",
        action="store_true",
        help="boost with one draw of features per tree",
    )
    common_parser.add_argument(
        "--backfill",
        action="store_true",
        help="end the current period before the as-of date",
    )
    common_parser.add_argument(
        "--from-stored",
        action="store_true",
        help="build on the outputs of a finished run",
    )
    common_parser.add_argument(
        "--with-tiers",
        action="store_true",
        help="add each returned device's stored risk tier",
    )
    common_parser.add_argument(
        "--save",
        action="store_true",
        help="also store the returned rows, under results/<job>",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="how many of the returned rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="ringsieve", description="Find risky devices and fraud rings in bookings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if parameter.kind is parameter.KEYWORD_ONLY and argparse_kwargs is not None:
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **argparse_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, with_tiers, save, show_rows = (
        options.pop(key) for key in ("job", "input", "with_tiers", "save", "show")
    )
    settings = Settings(
        **{
            field.name: options.pop(field.name)
            for field in fields(Settings)
            if field.name in options
        }
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringsieve").setLevel(logging.INFO)

    spark = build_session(f"ringsieve {job_name}")
    result = JOBS[job_name](spark, data_dir, settings, **options)
    if with_tiers:
        result = with_stored_tiers(result, settings)
    if save:
        result = (
            OutputStore(spark, settings.output_dir)
            .snapshot(f"results/{job_name}", settings.as_of)
            .write(result)
        )
    if show_rows:
        result.show(show_rows, truncate=40)
