"""CLI: ``python -m voltfare JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import ast
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from voltfare.plans import (
    backtests,
    congestion,
    conversion,
    exchange,
    incremental,
    modelling,
    outages,
    preprocess,
    pricing,
    pricing_loop,
    profiling,
    publishing,
    reports,
    what_if,
)
from voltfare.session import build_session
from voltfare.sources.csv_tables import write_csv
from voltfare.streaming import alerts
from voltfare.streaming import pricing as pricing_streams
from voltfare.streaming import readings as reading_streams
from voltfare.streaming import sessions as session_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    conversion,
    preprocess,
    outages,
    exchange,
    profiling,
    reports,
    congestion,
    modelling,
    pricing,
    what_if,
    backtests,
    pricing_loop,
    publishing,
    incremental,
    session_streams,
    reading_streams,
    pricing_streams,
    alerts,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions whose required parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Job) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def parse_job_options(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse settings like ``deliveries=1`` or ``bandit.seed=7`` into kwargs for ``job``."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    options = {}
    for setting in settings:
        key, _, raw_value = setting.partition("=")
        name, _, field = key.partition(".")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no option {name!r}")
        try:
            default = getattr(defaults[name], field) if field else defaults[name]
            is_string = isinstance(default, str) or name.endswith("_dir")
            value = raw_value if is_string else ast.literal_eval(raw_value)
            if field:
                value = dataclasses.replace(
                    options.get(name, defaults[name]), **{field: value}
                )
        except (AttributeError, SyntaxError, TypeError, ValueError) as error:
            raise ValueError(f"cannot apply {setting!r}: {error}") from error
        options[name] = value
    return options


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voltfare", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, out=None)
        subparser.add_argument("data_dir", help="folder with the input tables")
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out", required=True, help="folder for the stored tables"
            )
        subparser.add_argument(
            "--csv", metavar="DIR", help="also write the result to DIR/JOB.csv"
        )
        subparser.add_argument(
            "--show", type=int, default=30, help="result rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run by spark-submit"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job option, such as assume.elasticity=-0.2",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named in ``argv`` and print the first rows of its result."""
    parser = _build_parser(modules)
    args = parser.parse_args(argv)
    try:
        options = parse_job_options(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.out:
        options["out_dir"] = args.out

    result_df = args.job(build_session(args.master), args.data_dir, **options)
    if args.csv:
        write_csv(result_df, args.csv, args.job.__name__)
    if args.show:
        result_df.show(args.show, truncate=60)
