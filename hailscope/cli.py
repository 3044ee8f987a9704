"""Ride-hailing demand analytics on Apache Spark."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hailscope.jobs import demand, exploration, feed, trips, zones
from hailscope.operators.cleaning import Limits
from hailscope.period import Period
from hailscope.plans.catalog import Query, discover_queries
from hailscope.plans.forecasting import scoring
from hailscope.plans.study import Study
from hailscope.runtime import literal_rows
from hailscope.session import build_session
from hailscope.sources import schemas
from hailscope.sources.table import Table, load, store
from hailscope.sources.trips import read_trips
from hailscope.sources.zones import read_zones

Command = Callable[[SparkSession, Namespace], DataFrame]

_PATH_OPTIONS = {
    "--trips": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "monthly Parquet files or folders",
    },
    "--zones": {"metavar": "FILE", "help": "the zone lookup, as CSV or Parquet"},
    "--messages": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "Parquet files of feed messages",
    },
    "--output": {"metavar": "FOLDER", "help": "where to publish tables"},
    "--table": {"metavar": "FOLDER", "help": "a published table"},
    "--model": {"metavar": "FOLDER", "help": "a saved next-hour model"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. Returns the exit status."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.master, dict(options.conf))
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.command(spark, options).show(options.rows, truncate=60)
    except (ValueError, FileNotFoundError, AnalysisException) as problem:
        print(f"hailscope: {problem}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Commands on explicit files, and ``query`` with one subcommand per named query."""
    parser = ArgumentParser(prog="hailscope", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser.add_argument(
        "--log-level", choices=("ERROR", "WARN", "INFO"), default="ERROR"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to show (default 20)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for flag in paths:
            own.add_argument(flag, required=True, **_PATH_OPTIONS[flag])
        own.set_defaults(command=command)
        return own

    _add_limit_options(add(_explore, "--trips", "--zones", "--output"))
    _add_limit_options(add(_clean, "--trips", "--zones", "--output"))
    add(_ingest, "--trips", "--zones", "--output")
    add(_load_zones, "--zones", "--output")
    add(_merge_months, "--trips", "--table")
    add(_apply_feed, "--messages", "--table")
    training = _add_study_options(add(_train, "--model"))
    training.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, metavar="DATE"
    )
    _add_study_options(add(_score, "--model", "--output")).add_argument(
        "--hours",
        required=True,
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FIRST", "LAST"),
    )
    add(_show, "--table")
    add(_superseded, "--table")
    queries = add(_query).add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        text = inspect.getdoc(query)
        summary = text.splitlines()[0].replace("%", "%%")
        _add_query_options(
            queries.add_parser(name, help=summary, description=text), query
        )
    return parser


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish every exploration report and the cleaned trips."""
    limits = _get_limits(options)
    return exploration.explore(
        spark, options.trips, options.zones, options.output, limits
    )


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the clean trips and the removed ones, and show the rows left after each rule."""
    rows = read_trips(spark, *options.trips)
    lookup = read_zones(spark, options.zones)
    return trips.clean(rows, lookup, options.output, _get_limits(options))[
        "cleaning_report"
    ]


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the trip files as one enriched table, divided by request month."""
    return trips.ingest(
        spark, options.trips, read_zones(spark, options.zones), options.output
    )


def _load_zones(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check a zone lookup in CSV and publish it as a typed table."""
    return zones.load_lookup(spark, options.zones, options.output)


def _merge_months(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add trip files to a table of demand per date and zone, skipping those it already holds."""
    table = Table(spark, options.table)
    for path in options.trips:
        demand.merge_monthly_file(spark, path, table)
    return table.read()


def _apply_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a batch of feed messages to a table of rides."""
    rides = Table(spark, options.table)
    feed.apply_batch(
        spark.read.schema(schemas.FEED_SCHEMA).parquet(*options.messages), rides
    )
    return feed.get_current_rides(rides)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train the next-hour model on the hours before a date, and save it."""
    study = Study(spark, options.data, **_get_study_settings(options))
    scoring.train_model(study, options.model, options.cutoff)
    return load(spark, options.model)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast hours with a saved model, up to the one that follows the period."""
    study = Study(
        spark, options.data, output_dir=options.output, **_get_study_settings(options)
    )
    return scoring.score_hours(study, options.model, *options.hours)


def _superseded(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the folders of a table's earlier versions, which may be removed."""
    table = Table(spark, options.table)
    names = [
        folder.removeprefix(f"{table.path}/") for folder in table.superseded_folders
    ]
    return literal_rows(spark, zip(names), "folder string")


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the current rows of a published table."""
    return load(spark, options.table)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    result = options.query(
        spark,
        options.data,
        output_dir=options.output,
        files_per_batch=options.files_per_batch,
        bytes_per_batch=options.bytes_per_batch,
        **_get_study_settings(options),
        **{name: getattr(options, name) for name in options.query.__kwdefaults__ or ()},
    )
    return store(result, options.save_as) if options.save_as else result


def _add_query_options(parser: ArgumentParser, query: Query) -> None:
    """The study's settings, and one option for each keyword parameter of the query."""
    parser.set_defaults(query=query)
    _add_study_options(parser)
    parser.add_argument("--output", **_PATH_OPTIONS["--output"])
    parser.add_argument(
        "--save-as", metavar="FOLDER", help="also publish the result as this table"
    )
    for name in ("files_per_batch", "bytes_per_batch"):
        _add_typed_option(parser, name, int, getattr(Study, name))
    hints = get_type_hints(query)
    for name, default in (query.__kwdefaults__ or {}).items():
        kind = (get_args(hints[name]) or [hints[name]])[0]
        _add_typed_option(parser, name, kind, default)


def _add_study_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--monthly-tables",
        nargs="+",
        default=Study.monthly_tables,
        metavar="NAME",
        help="the trip tables in the data folder, oldest first",
    )
    parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        default=(Study.period.start, Study.period.end),
        metavar=("START", "END"),
        help="the first date, and the date after the last",
    )
    _add_limit_options(parser)
    return parser


def _add_limit_options(parser: ArgumentParser) -> None:
    for limit in fields(Limits):
        _add_typed_option(parser, limit.name, type(limit.default), limit.default)


def _add_typed_option(
    parser: ArgumentParser, name: str, kind: type, default: object
) -> None:
    special = {
        bool: {"action": BooleanOptionalAction},
        datetime: {"type": datetime.fromisoformat},
    }
    reading = special.get(kind, {"type": kind})
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help=f"default {default}", **reading)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return name, value


def _get_study_settings(options: Namespace) -> dict:
    return {
        "monthly_tables": options.monthly_tables,
        "period": Period(*options.period),
        "limits": _get_limits(options),
    }


def _get_limits(options: Namespace) -> Limits:
    return Limits(
        **{limit.name: getattr(options, limit.name) for limit in fields(Limits)}
    )
