"""Command-line interface: ``clickwake query NAME ...`` and ``clickwake job NAME ...``.

Each job's flags are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickwake import schemas
from clickwake.plans import catalog
from clickwake.scratch import temporary_tables
from clickwake.session import build_session
from clickwake.sources.feeds import Feed, TableFeed, TextFeed, TopicDumpFeed, TopicFeed
from clickwake.streaming.options import Clock, Mode, RunOptions

# Flag value parsers by parameter annotation. Any other parameter is parsed as a string.
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Mapping[str, str]: json.loads,
    Mapping[str, str] | None: json.loads,
}

_TABLE_FORMATS = {
    "messages": schemas.MESSAGES,
    "decoded": schemas.DECODED_MESSAGES,
    "lines": schemas.LINES,
    "profile-updates": schemas.PROFILE_UPDATES,
}
_FILE_FEEDS = {"text": TextFeed, "kafka-dump": TopicDumpFeed}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickwake").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"clickwake {args.name}")
    with temporary_tables(spark):
        result_df = _run_command(spark, args)
        if args.save_to:
            result_df.write.parquet(args.save_to)
        elif args.show:
            result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickwake", description="Clickstream and sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)
    _add_subcommands(
        subparsers.add_parser(
            "query", help="answer a query over the tables of a data folder"
        ),
        catalog.discover_queries(),
    )
    _add_subcommands(
        subparsers.add_parser(
            "job", help="run a job on inputs and outputs of your choice"
        ),
        catalog.discover_jobs(),
    )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser, functions: Mapping[str, catalog.Runnable]
) -> None:
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in sorted(functions.items()):
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_arguments(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: %(default)s"
        )


def _add_arguments(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Feed:
        parser.add_argument(
            "--source", required=True, help="a file or folder, or the name of a topic"
        )
        parser.add_argument(
            "--source-format",
            choices=[*_TABLE_FORMATS, *_FILE_FEEDS, "kafka"],
            required=True,
        )
        parser.add_argument("--brokers", help="the Kafka bootstrap servers")
        parser.add_argument(
            "--disorder-seconds",
            type=float,
            help="how far out of order arrival times can be",
        )
        parser.add_argument(
            "--batch-limit", type=int, help="the most files or messages per batch"
        )
    elif parameter.annotation is RunOptions:
        defaults = parameter.default
        parser.add_argument(
            "--mode", type=Mode, choices=list(Mode), default=defaults.mode
        )
        parser.add_argument(
            "--clock", type=Clock, choices=list(Clock), default=defaults.clock
        )
        parser.add_argument(
            "--interval-seconds", type=float, default=defaults.interval_seconds
        )
        parser.add_argument("--stop-when-idle", action="store_true")
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_PARSERS.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parameters = list(inspect.signature(args.function).parameters.values())[1:]
    return args.function(
        spark,
        **{
            parameter.name: _resolve_argument(parameter, args)
            for parameter in parameters
        },
    )


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if parameter.annotation is Feed:
        return _feed(args)
    if parameter.annotation is RunOptions:
        return RunOptions(
            args.mode, args.clock, args.interval_seconds, args.stop_when_idle
        )
    return getattr(args, parameter.name)


def _feed(args: argparse.Namespace) -> Feed:
    feed_options = {"batch_limit": args.batch_limit}
    if args.disorder_seconds is not None:
        feed_options["disorder_seconds"] = args.disorder_seconds
    if args.source_format in _FILE_FEEDS:
        return _FILE_FEEDS[args.source_format](args.source, **feed_options)
    if args.source_format in _TABLE_FORMATS:
        return TableFeed(
            args.source, _TABLE_FORMATS[args.source_format], **feed_options
        )
    if not args.brokers:
        raise SystemExit("--source-format kafka needs --brokers")
    return TopicFeed(args.brokers, args.source, **feed_options)
