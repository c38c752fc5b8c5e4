"""Command-line interface: `python -m airledger COMMAND ...`."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from airledger.catalog import REPORTS
from airledger.plans.clean import export_weather, export_weather_downloads
from airledger.plans.compact import TARGET_FILE_BYTES, compact_days
from airledger.plans.enrich import Options, enrich_folder
from airledger.plans.enrich_days import enrich_day_folders, partition_and_enrich
from airledger.plans.estimates import fetch_estimates
from airledger.plans.land import parse_uploads
from airledger.plans.partition import (
    load_new_uploads,
    partition_uploads,
    reload_affected_days,
)
from airledger.plans.refresh import refresh
from airledger.plans.typed_days import type_uploads
from airledger.problems import CountMismatch, UnusableInput
from airledger.reports.bucket import check_enrichable
from airledger.scratch import temporary_tables
from airledger.session import build_session
from airledger.sources.days import Days
from airledger.sources.estimate_service import EstimateService
from airledger.sources.http import Client, token_from_environment
from airledger.sources.objects import list_objects, read_texts
from airledger.sources.todo_service import TodoService
from airledger.storage import contains, qualify_path
from airledger.streaming import ingest, recovery, timelines, windows
from airledger.streaming.arrivals import Arrivals, await_queries
from airledger.tables import FEEDS, POLLUTION, SENSOR, WEATHER, read_table

Arguments = argparse.Namespace

_HANDLED_ERRORS = (
    UnusableInput,
    CountMismatch,
    StreamingQueryException,
    AnalysisException,
    FileNotFoundError,
    ValueError,
)

STREAMS = {
    "partition-sensor": (ingest.start_partitioning, [SENSOR]),
    "clean-weather": (ingest.start_cleaning, [WEATHER]),
    "enrich-pollution": (ingest.start_enriching, [POLLUTION]),
    "enrich-or-hold": (recovery.start_recovering, [POLLUTION]),
    "latest-weather": (ingest.start_latest_weather, [WEATHER]),
    "audit-weather": (ingest.start_auditing, [WEATHER]),
    "city-hours": (windows.start_city_hours, [POLLUTION]),
    "dedupe-pollution": (windows.start_deduplicating, [POLLUTION]),
    "pair-weather": (windows.start_pairing, [POLLUTION, WEATHER]),
    "sensor-sessions": (timelines.start_sessions, [SENSOR]),
    "pollution-alerts": (timelines.start_alerts, [POLLUTION]),
}


def _utc_time(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=datetime.timezone.utc)
    )


_ARGUMENTS = {
    "feed": {"choices": FEEDS},
    "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "job": {"choices": STREAMS},
    "call": {"choices": ("by-user", "by-id", "create")},
    "folders": {
        "nargs": "+",
        "help": "where files arrive, one folder per feed of the job",
    },
    "--output": {"help": "write Parquet here instead of showing the first rows"},
    "--by": {"default": "date", "help": "the column that names the folders"},
    "--append": {
        "action": "store_true",
        "help": "add to the folders instead of replacing them",
    },
    "--types": {
        "help": "'infer', or Spark DDL for some columns; by default cells stay text"
    },
    "--columns": {
        "help": "Spark DDL with the header names; by default the types are inferred"
    },
    "--attempts": {"type": int, "default": 1, "help": "how often to ask for each date"},
    "--since": {
        "required": True,
        "type": _utc_time,
        "help": "an ISO time, UTC unless it says",
    },
    "--schema": {"required": True, "help": "the files' columns in order, as Spark DDL"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a file",
    },
    "--many-files": {
        "action": "store_true",
        "help": "write parts in parallel, not one file",
    },
    "--gzip": {
        "action": "store_true",
        "help": "compress the CSV files of the day folders",
    },
    "--uniform-line-ends": {
        "action": "store_true",
        "help": "no file mixes them; spares a read",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at unusable input instead of reporting it",
    },
    "--by-row": {"action": "store_true", "help": "look rows up under their own date"},
    "--resume": {
        "action": "store_true",
        "help": "continue the last run into this output",
    },
    "--dates": {"nargs": "+", "help": "yyyy-MM-dd; by default today"},
    "--endpoint": {"help": "the URL of the estimate service"},
    "--token-variable": {
        "help": "the executors' environment variable with the bearer token"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most requests open at once",
    },
    "--retries": {
        "type": int,
        "default": 0,
        "help": "repeats after a timeout, 429 or 5xx",
    },
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--every": {
        "help": "keep running, with this pause between batches, such as '1 minute'"
    },
}
_CLIENT_OPTIONS = ("--token-variable", "--connections", "--retries")
_SERVICE_OPTIONS = ("--endpoint", *_CLIENT_OPTIONS)

_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]] = []


def command(*arguments: str) -> Callable:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        _COMMANDS.append((handler, arguments))
        return handler

    return register


def _build_client(args: Arguments) -> Client:
    token_source = (
        token_from_environment(args.token_variable) if args.token_variable else None
    )
    return Client(
        token_source=token_source,
        connections=args.connections,
        attempts=args.retries + 1,
    )


def _build_estimate_service(args: Arguments) -> EstimateService:
    if not args.endpoint:
        raise ValueError("--endpoint is required")
    return EstimateService(args.endpoint, _build_client(args))


def _show_or_write(df: DataFrame, output: str | None, *input_paths: str) -> None:
    """Show the first rows, or overwrite `output` if given. Raise if it contains an input path."""
    if not output:
        df.show(truncate=80)
        return
    spark = df.sparkSession
    if any(
        contains(qualify_path(spark, output), qualify_path(spark, path))
        for path in input_paths
    ):
        raise ValueError(f"writing {output} would remove the input")
    df.write.mode("overwrite").parquet(output)


@command(
    "feed", "source", "target", "--by", "--append", "--types", "--uniform-line-ends"
)
def partition(spark: SparkSession, args: Arguments) -> None:
    """Partition the CSV files two levels below SOURCE by day into TARGET."""
    options = args.by, args.append, args.types, args.uniform_line_ends
    partition_uploads(spark, FEEDS[args.feed], args.source, args.target, *options)


@command("feed", "source", "target", "--uniform-line-ends")
def load_new(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new files into the daily partitions in TARGET."""
    feed = FEEDS[args.feed]
    uniform_line_ends = args.uniform_line_ends
    load_new_uploads(
        spark, feed, args.source, args.target, uniform_line_ends=uniform_line_ends
    )


@command("feed", "source", "target", "--columns")
def type_days(spark: SparkSession, args: Arguments) -> None:
    """Write the CSV files below SOURCE as typed daily partitions in TARGET; headers may differ."""
    type_uploads(spark, FEEDS[args.feed], args.source, args.target, args.columns)


@command("data_dir", "target")
def refresh_days(spark: SparkSession, args: Arguments) -> None:
    """Refresh the daily city table in TARGET from the new uploads and polls in DATA_DIR."""
    table_names = ("pollution_readings", "estimate_responses", "estimate_polls")
    refresh(
        spark,
        args.target,
        *(read_table(spark, args.data_dir, name) for name in table_names),
    )


@command("feed", "data_dir", "target", "--since")
def reload_days(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the daily partitions in TARGET affected by recently uploaded readings."""
    feed = FEEDS[args.feed]
    reload_affected_days(feed.read(spark, args.data_dir), feed, args.target, args.since)


@command("root", "--schema", "--target-bytes", "--output")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact daily partitions into large Parquet files and list the superseded files."""
    compact_days(spark, args.root, args.schema, args.target_bytes)
    _show_or_write(Days.at(spark, args.root).superseded_files(), args.output, args.root)


@command("feed", "source", "data_dir")
def land(spark: SparkSession, args: Arguments) -> None:
    """Write the CSV files below SOURCE as the feed's readings table in DATA_DIR."""
    readings = parse_uploads(list_objects(spark, args.source), FEEDS[args.feed])
    _show_or_write(
        readings, f"{args.data_dir}/{args.feed}_readings.parquet", args.source
    )


@command("input", "output", "--many-files", "--uniform-line-ends")
def clean(spark: SparkSession, args: Arguments) -> None:
    """Export weather CSV with ISO timestamps and km/h as one semicolon-delimited file."""
    single_file = not args.many_files
    uniform_line_ends = args.uniform_line_ends
    export_weather(
        spark, args.input, args.output, single_file, uniform_line_ends=uniform_line_ends
    )


@command("links", "output", "--strict", "--many-files", *_CLIENT_OPTIONS)
def clean_downloads(spark: SparkSession, args: Arguments) -> None:
    """Download and clean the weather files in LINKS, a Parquet table of download_id and url."""
    links = spark.read.parquet(args.links)
    export_weather_downloads(
        links, args.output, _build_client(args), args.strict, not args.many_files
    )


@command("input", "--strict", "--output")
def check(spark: SparkSession, args: Arguments) -> None:
    """Check every file below INPUT for the columns required for enrichment."""
    files = check_enrichable(list_objects(spark, args.input), args.strict)
    _show_or_write(files, args.output, args.input)


@command("input", "output", "--strict", "--by-row", "--resume", *_SERVICE_OPTIONS)
def enrich(spark: SparkSession, args: Arguments) -> None:
    """Enrich each pollution file in INPUT with cities and visitor estimates, writing to OUTPUT."""
    options = Options(strict=args.strict, by_row=args.by_row, resume=args.resume)
    enrich_folder(
        spark, args.input, args.output, _build_estimate_service(args), options
    )


@command("source", "days", "output", "--strict", "--gzip", *_SERVICE_OPTIONS)
def partition_enrich(spark: SparkSession, args: Arguments) -> None:
    """Partition pollution files by day into DAYS, then enrich those partitions into OUTPUT."""
    partition_and_enrich(
        spark,
        args.source,
        args.days,
        args.output,
        _build_estimate_service(args),
        args.strict,
        args.gzip,
    )


@command("days", "output", "--strict", "--gzip", *_SERVICE_OPTIONS)
def enrich_days(spark: SparkSession, args: Arguments) -> None:
    """Run only the second stage of partition-enrich."""
    service = _build_estimate_service(args)
    enrich_day_folders(
        spark, args.days, args.output, service, args.strict, gzip=args.gzip
    )


@command("output", "--dates", "--strict", *_SERVICE_OPTIONS)
def estimates(spark: SparkSession, args: Arguments) -> None:
    """Fetch visitor estimates for the given dates into a flat table and show its first rows."""
    dates = args.dates or [datetime.date.today().isoformat()]
    dates_df = spark.createDataFrame([(day,) for day in dates], "request_date string")
    fetch_estimates(
        dates_df, _build_estimate_service(args), args.output, args.strict
    ).show()


@command("requests", "root", "--strict", "--output")
def read_objects(spark: SparkSession, args: Arguments) -> None:
    """Read as text the objects named in REQUESTS, a Parquet table of request_id and object_key."""
    texts = read_texts(spark.read.parquet(args.requests), args.root, args.strict)
    _show_or_write(texts, args.output, args.requests, args.root)


@command("call", "url", "input", "output", *_CLIENT_OPTIONS)
def todos(spark: SparkSession, args: Arguments) -> None:
    """Call the to-do API at URL for each user_id, todo_id or draft in a Parquet table."""
    service = TodoService(args.url, _build_client(args))
    input_df = spark.read.parquet(args.input)
    if args.call == "create":
        service.create(input_df, args.output)
    else:
        fetch = service.fetch_by_user if args.call == "by-user" else service.fetch_by_id
        _show_or_write(fetch(input_df), args.output, args.input)


@command("name", "data_dir", "--output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run an audit, analysis or model on the tables in DATA_DIR."""
    _show_or_write(REPORTS[args.name](spark, args.data_dir), args.output, args.data_dir)


@command(
    "job", "folders", "output", "--format", "--every", "--strict", *_SERVICE_OPTIONS
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that have arrived since it last ran."""
    start_job, feeds = STREAMS[args.job]
    if len(args.folders) != len(feeds):
        raise ValueError(
            f"{args.job} needs a folder for each of {[feed.name for feed in feeds]}"
        )
    sources = [
        Arrivals(feed, folder, args.format, every=args.every)
        for feed, folder in zip(feeds, args.folders)
    ]
    needs_service = start_job in (ingest.start_enriching, recovery.start_recovering)
    extra_args = [_build_estimate_service(args), args.strict] if needs_service else []
    await_queries(start_job(spark, *sources, args.output, *extra_args))


@command("output", "--attempts", *_SERVICE_OPTIONS)
def release(spark: SparkSession, args: Arguments) -> None:
    """Retry enrichment of the readings that the enrich-or-hold stream left pending in OUTPUT."""
    recovery.retry_pending(
        spark, args.output, _build_estimate_service(args), args.attempts
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        with temporary_tables():
            args.run(SparkSession.getActiveSession() or build_session(), args)
    except _HANDLED_ERRORS as error:
        print(f"airledger: {error}", file=sys.stderr)
        return 1
    return 0
