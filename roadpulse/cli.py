"""Command-line interface: ``python -m roadpulse JOB --data FOLDER [options]``.

Each job's keyword arguments become its CLI options, and its docstring becomes its help text.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from roadpulse.models import tuning
from roadpulse.models.settings import BoostSettings
from roadpulse.plans.catalog import JOBS, Job
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.session import build_session
from roadpulse.sources.storage import Location
from roadpulse.sources.tables import Inputs

_HELP = {
    "output": "folder for what the job stores; default: a new one under spark.checkpoint.dir",
    "feed": "folder to take new files from; default: follow the stored table",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified in ``argv``, then save the result or show its first rows."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    spark = build_session(f"roadpulse {args.job}")
    job = jobs[args.job]
    job_kwargs = {
        param.name: (
            _resolve_boost_settings(spark, args)
            if param.name == "settings"
            else getattr(args, param.name)
        )
        for param in _get_job_parameters(job)
    }
    inputs = Inputs(args.data, dict(args.table), args.built_in_renames)
    result_df = job(spark, inputs, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Freeway traffic jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=_parse_table_path,
            action="append",
            default=[],
            help="an input table that lies elsewhere; may be repeated",
        )
        subparser.add_argument(
            "--built-in-renames",
            action="store_true",
            help="do without a table of station aliases",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new folder for the result, as Parquet"
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters
    return [
        param for name, param in parameters.items() if name not in ("spark", "data")
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.name == "settings":
        parser.add_argument(
            "--tuned",
            metavar="FOLDER",
            help="start from the best settings of this search's output",
        )
        for field in fields(BoostSettings):
            default = field.default
            parser.add_argument(
                _to_cli_flag(field.name), type=type(default), help=f"default: {default}"
            )
        return
    param_type = (typing.get_args(param.annotation) or [param.annotation])[0]
    parser.add_argument(
        _to_cli_flag(param.name),
        type=dt.date.fromisoformat if param_type is dt.date else param_type,
        default=param.default,
        help=_HELP.get(param.name, "default: %(default)s"),
    )


def _resolve_boost_settings(
    spark: SparkSession, args: argparse.Namespace
) -> BoostSettings:
    base = BoostSettings()
    if args.tuned:
        candidates_dir = Location(spark, args.tuned) / "candidates"
        base = tuning.best_settings(spark.read.parquet(candidates_dir.path))
    overrides = {
        field.name: getattr(args, field.name) for field in fields(BoostSettings)
    }
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name from {list(TABLE_SCHEMAS)}"
        )
    return name, path
