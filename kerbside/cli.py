"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from kerbside.errors import KerbsideError
from kerbside.plans import (
    build,
    cleaning,
    dimensions,
    landing,
    loading,
    publishing,
    reports,
    routing,
    scoring,
    study,
    training,
    update,
)
from kerbside.queries.catalog import all_queries, run_query
from kerbside.runtime import build_session
from kerbside.sources.datasets import read_dataset
from kerbside.streaming import quotes, requests, totals, trips
from kerbside.streaming.base import await_all

COMMANDS: dict[str, Callable] = {
    "land": landing.land_months,
    "drift": cleaning.report_drift,
    "unify": cleaning.unify_files,
    "clean": cleaning.clean_files,
    "quarantine": cleaning.quarantine_files,
    "replace-month": cleaning.replace_month,
    "create": dimensions.create_warehouse,
    "update-zones": dimensions.update_zones,
    "load": loading.load_warehouse,
    "merge": loading.merge_new_files,
    "load-numbered": loading.load_numbered,
    "backfill": loading.backfill,
    "check": build.check_warehouse,
    "publish": publishing.publish_warehouse,
    "publish-all": publishing.publish_full_warehouse,
    "build": build.build_from_file,
    "update": update.update_from_file,
    "sql": reports.query_warehouse,
    "dashboard": reports.refresh_dashboard,
    "dataset": read_dataset,
    "metrics": reports.show_metrics,
    "summary": reports.store_summary,
    "explore": reports.write_exploration_report,
    "map-layer": reports.publish_map_layer,
    "train": training.train_fare_model,
    "backtest": training.backtest_latest_file,
    "study": study.run_study,
    "validate": scoring.validate_requests,
    "score": scoring.score_requests,
    "fetch-routes": routing.fetch_routes_from,
    "quote": scoring.quote_fares,
    "fetch-and-quote": scoring.fetch_and_price_from,
    "follow-clean": trips.follow_and_clean,
    "follow-load": trips.follow_and_load,
    "follow-borough-hours": totals.follow_borough_hours,
    "follow-zone-hours": totals.follow_zone_hours,
    "follow-score": requests.follow_and_score,
    "follow-routes": quotes.follow_and_match,
    "query": run_query,
}


def inclusive_range(text: str) -> range:
    """Parse a string such as '2025' or '2024-2025' into an inclusive range."""
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    range: {"type": inclusive_range, "metavar": "FIRST[-LAST]"},
    Sequence[str]: {"nargs": "+"},
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters the CLI can set: simple types and dataclasses of simple types."""
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        or dataclasses.is_dataclass(parameter.annotation)
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation], **option_kwargs
        )


def _build_kwargs(
    function: Callable, options: argparse.Namespace
) -> dict[str, typing.Any]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Taxi-trip analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=25, help="result rows to print (default: 25)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_options(subparser, job)
    subparsers.choices["query"].epilog = "queries:" + "".join(
        f"\n  {name}\n      {_get_docstring_summary(query)}"
        for name, query in all_queries().items()
    )
    return parser


def _format_error(error: BaseException) -> str:
    """Format an error message with its cause. Stack traces are left to Spark's own log."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString().splitlines()[0]
    return (
        f"{error} ({_format_error(error.__cause__)})" if error.__cause__ else str(error)
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    job = COMMANDS[options.command]
    try:
        job_kwargs = _build_kwargs(job, options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        result = job(build_session(f"kerbside {options.command}"), **job_kwargs)
        if isinstance(result, DataFrame):
            result.show(options.show, truncate=40)
        else:
            await_all(result)
    except (KerbsideError, PySparkException, Py4JJavaError) as error:
        print(f"kerbside {options.command}: {_format_error(error)}", file=sys.stderr)
        return 1
    return 0
