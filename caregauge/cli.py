"""Command-line interface. Each public ``queries`` function becomes a subcommand, with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from caregauge.session import start_session
from caregauge.sources.buckets import load_into_catalog
from caregauge.sources.storage import output_folder, write_table
from caregauge.sources.tables import Site

PACKAGES = (
    "plans",
    "audit",
    "quality",
    "compliance",
    "history",
    "problems",
    "identity",
    "estimates",
    "models",
    "streaming",
)
OPTION_HELP = {
    "start": "first day of the period",
    "end": "last day of the period",
    "output": "where the job keeps its tables",
    "stage": "run only this stage, from the stored stages before it",
    "rerun": "also make again what is already finished",
    "first_month": "any day of the first month",
    "last_month": "any day of the last month",
    "run_date": "the day after the audited week; today if left out",
    "late_hours": "a document is late this long after its visit's admission",
    "as_of": "the day on which patients are due",
    "shortest": "fewest visits that make a streak",
    "top": "problems to list per clinic and band",
    "min_visits": "fewest visits that make a set frequent",
    "min_percent": "lowest percentage of visits that makes a set frequent",
    "min_share": "lowest share of all words that makes a word frequent",
    "per_stratum": "visits to draw per clinic, month and outcome",
    "seed": "the same seed gives the same result",
    "cutoff": "learn from the visits before this day, and score the others",
    "reuse_model": "score with the stored model instead of training",
    "clusters": "number of profiles",
    "themes": "most themes to look for",
    "feature_slots": "weights that the model's features are hashed into",
    "max_iterations": "most passes of the fit",
    "months_per_pass": "months that share one pass over the sources; a stop loses at most these",
    "care_levels": "the care levels that the first filter keeps",
    "visit_prefixes": "the starts of the visit numbers that the second filter drops",
    "services": "the services that the third filter drops",
    "ranges": "into how many runs of admission days the tables are clustered; by default it suits their size",
    "load_from": "the first day of admission to load",
    "baseline_months": "how many months a month is compared with",
    "threshold": "a month has drifted if more than this share of its rows would have to change their value",
    "secret": "the study's key for pseudonyms",
    "files_per_batch": "take in at most this many files at a time",
    "every": 'keep running and poll at this interval, such as "1 minute"',
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"caregauge.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.name not in ("spark", "folder")
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = next(iter(get_args(param.annotation)), param.annotation)
    add_argument = partial(
        parser.add_argument,
        f"--{param.name.replace('_', '-')}",
        help=OPTION_HELP.get(param.name),
    )
    if dataclasses.is_dataclass(param_type):
        for field in _get_cli_parameters(param_type):
            _add_option(parser, field)
    elif param_type is bool:
        add_argument(action="store_true")
    elif param_type is date:
        # Scheduled jobs must not fall back to a hard-coded date. Only run_date is optional, defaulting to today.
        add_argument(
            type=date.fromisoformat,
            required=param.name != "run_date",
            metavar="YYYY-MM-DD",
        )
    elif param.name == "output":
        add_argument(required=True, metavar="FOLDER")
    elif param.name == "secret":
        add_argument(required=True)
    elif isinstance(param.default, tuple):
        add_argument(nargs="+", default=param.default)
    elif param.default is None:
        add_argument(type=param_type)
    else:
        add_argument(
            type=param_type,
            default=param.default,
            help=f"{OPTION_HELP[param.name]} (default: %(default)s)",
        )


def _build_arguments(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    return {
        param.name: (
            param.annotation(**_build_arguments(param.annotation, options))
            if dataclasses.is_dataclass(param.annotation)
            else getattr(options, param.name)
        )
        for param in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caregauge",
        description="Audit distress screening across outpatient visits.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the source tables, or catalog:DATABASE",
        )
        for param in _get_cli_parameters(function):
            _add_option(subparser, param)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help=f"write the result as Parquet to FOLDER/results/{name}",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print some rows; they may identify patients",
        )
    load_parser = subparsers.add_parser(
        "load_catalog",
        help="Copy the tables into a catalog database, bucketed by visit.",
    )
    load_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the source tables"
    )
    load_parser.add_argument(
        "--database",
        required=True,
        help="later commands read it as --data catalog:DATABASE",
    )
    load_parser.add_argument(
        "--buckets",
        required=True,
        type=int,
        help="about as many as there are shuffle partitions",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caregauge").setLevel(logging.INFO)
    spark = start_session(f"caregauge {options.command}")
    try:
        if options.command == "load_catalog":
            load_into_catalog(
                Site.from_folder(spark, options.data), options.database, options.buckets
            )
            return 0
        function = discover_commands()[options.command]
        result = function(spark, options.data, **_build_arguments(function, options))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"caregauge: {error}", file=sys.stderr)
        return 1
    if options.save:
        result = write_table(
            result, output_folder(spark, options.save, f"results/{options.command}")
        )
    if options.show:
        result.show(options.show)
    else:
        print(f"{options.command}: {result.count()} rows")
    return 0
