"""Enrich pollution files with each reading's city and visitor estimate.

Each input file is written to the same key under the output root, preserving its columns, raw
values and row order and adding `date`, `city` and `estimated_no_people`. Readings are not shuffled
as long as the estimates are small enough to broadcast.

Each byte is fetched once: the start of a file for its header, and the rest with its rows. Encoding
is validated while rows are written to a staging file, so non-UTF-8 files are never published.
"""

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.keys import key_date
from airledger.functions.places import city_of
from airledger.functions.text import csv_line
from airledger.functions.times import date_prefix
from airledger.operators.estimates import ESTIMATE, add_estimates, build_estimate_lookup
from airledger.operators.lookup import Lookup
from airledger.problems import report_problems
from airledger.scratch import split_into_batches, materialize, temporary_tables
from airledger.sinks.mirror import write_files
from airledger.sources.csv_objects import cell_at, position_of, read_records
from airledger.sources.estimate_service import EstimateService, read_saved_responses
from airledger.sources.inspection import inspect_files
from airledger.sources.objects import filter_data_objects, list_objects
from airledger.storage import (
    exists,
    literal,
    qualify_path,
    read_marker,
    require_disjoint_paths,
    write_marker,
)

log = logging.getLogger(__name__)

ADDED_COLUMNS = ("date", "city", ESTIMATE)

_FINISHED_SCHEMA = "object_key string, size_bytes bigint, row_count bigint"
_POSITION_COLUMNS = (
    "time_at",
    "location_at",
    "date_at",
    "city_at",
    "estimate_at",
    "width",
)


@dataclass(frozen=True)
class Options:
    """Options for an enrichment run.

    strict: fail on an invalid file or service response before any output is published. All files
        are staged first, so they are processed as a single batch.
    by_row: if a file's key has no date, use each row's own date for the lookup. By default, all
        rows in such a file use the date of its first row.
    resume: resume the last run for this output root, reusing its responses and completed files.
    files_per_wave: approximate number of files per batch. Progress is checkpointed after each.
    max_waves: stop after this many batches, leaving the rest for a resumed run.
    """

    strict: bool = False
    by_row: bool = False
    resume: bool = False
    files_per_wave: int = 100_000
    max_waves: int | None = None


@dataclass(frozen=True)
class EnrichmentResult:
    """The `finished` files with row counts, `rejected` files, and service responses (`answers`)."""

    finished: DataFrame
    rejected: DataFrame
    answers: DataFrame
    is_complete: bool


def check_files(files: DataFrame) -> DataFrame:
    """Validate inspected files, adding `key_date` and `problem` (null for valid files)."""
    problem = (
        F.when(~F.col("is_utf8"), "not_utf8")
        .when(F.col("key_date").isNull() & (position_of("time_date") < 0), "no_date")
        .when(position_of("location_name") < 0, "no_location_name")
    )
    path = F.col("uri" if "uri" in files.columns else "object_key")
    return files.withColumn("key_date", key_date(path)).withColumn("problem", problem)


def _date_of(cells_col: str) -> Column:
    return F.coalesce("key_date", date_prefix(cell_at(cells_col, F.col("time_at"))))


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add each file's input and output column positions, and its `file_date`."""
    output_header = F.concat(
        "header", F.array_except(F.lit(list(ADDED_COLUMNS)), "header")
    )
    positions = [
        position_of("time_date"),
        position_of("location_name"),
        *(position_of(name, output_header) for name in ADDED_COLUMNS),
        F.size(output_header),
    ]
    files_with_positions = files.withColumns(dict(zip(_POSITION_COLUMNS, positions)))
    return files_with_positions.withColumn("file_date", _date_of("first_row"))


def _lookup_dates(files: DataFrame, by_row: bool) -> DataFrame:
    dates = files.select("file_date")
    if not by_row:
        return dates
    records = read_records(
        files.filter(F.col("key_date").isNull()), ["key_date", "time_at"]
    )
    return dates.union(records.filter(F.col("row_no") > 0).select(_date_of("cells")))


def _enriched_lines(files: DataFrame, lookup: Lookup, by_row: bool) -> DataFrame:
    records = read_records(
        files, ["key_date", "file_date", *_POSITION_COLUMNS]
    ).withColumns(
        {
            "date": _date_of("cells"),
            "city": city_of(F.get("cells", F.col("location_at"))),
        }
    )
    records = add_estimates(records, lookup, "date" if by_row else "file_date")

    def get_header_or_value(name: str) -> Column:
        return F.when(F.col("row_no") == 0, name).otherwise(F.col(name).cast("string"))

    def get_output_cell(position: Column) -> Column:
        return (
            F.when(position == F.col("date_at"), get_header_or_value("date"))
            .when(position == F.col("city_at"), get_header_or_value("city"))
            .when(position == F.col("estimate_at"), get_header_or_value(ESTIMATE))
            .otherwise(F.get("cells", position))
        )

    cells = F.transform(F.sequence(F.lit(0), F.col("width") - 1), get_output_cell)
    line = F.when(F.is_valid_utf8("record"), csv_line(cells))
    return records.select("object_key", "row_no", line.alias("line"))


def _enrich_batch(
    files: DataFrame, lookup: Lookup, root: str, run: str, options: Options
) -> None:
    """Enrich and write a batch of files, recording completed and rejected ones under `run`."""
    lines = _enriched_lines(files, lookup, options.by_row)
    write_results = write_files(lines, root, lookup.is_broadcast, options.strict)
    non_utf8_files = write_results.filter(F.isnull("line_count"))
    if not non_utf8_files.isEmpty():
        rejected = non_utf8_files.select(
            "object_key", F.lit("not_utf8").alias("problem")
        )
        rejected.write.mode("append").parquet(f"{run}/rejected")
        report_problems(rejected, "files that cannot be enriched", options.strict)
    finished = write_results.dropna().join(files, "object_key")
    finished = finished.select(
        "object_key", "size_bytes", F.expr("line_count - 1 AS row_count")
    )
    finished.write.mode("append").parquet(f"{run}/finished")


def _run_folder(output_root: str, resume: bool) -> str:
    marker = f"{output_root}/_enrichment/current"
    if not (resume and read_marker(marker)):
        write_marker(marker, f"run-{uuid.uuid4().hex}")
    return f"{output_root}/_enrichment/{read_marker(marker)}"


def _read_finished_files(spark: SparkSession, ledger: str) -> DataFrame:
    if not exists(ledger):
        return spark.createDataFrame([], _FINISHED_SCHEMA).limit(0)
    return spark.read.schema(_FINISHED_SCHEMA).parquet(literal(ledger))


def enrich_objects(
    objects: DataFrame,
    output_root: str,
    service: EstimateService,
    options: Options = Options(),
) -> EnrichmentResult:
    """Enrich the files in `objects`. Files without data rows produce no output.

    The service is called once per distinct lookup date. Its responses, the list of rejected files
    and the checkpoint of completed files are stored in `_enrichment` under the output root. A file
    is checkpointed only after it has been fully written.
    """
    spark = objects.sparkSession
    output_root = qualify_path(spark, output_root)
    run = _run_folder(output_root, options.resume)
    ledger = f"{run}/finished"
    if exists(ledger):
        objects = objects.join(
            _read_finished_files(spark, ledger),
            ["object_key", "size_bytes"],
            "left_anti",
        )

    with temporary_tables():
        files = inspect_files(
            filter_data_objects(objects), check_encoding=False, number_rows=False
        )
        files = check_files(files)
        rejected = files.filter(F.col("problem").isNotNull()).select(
            "object_key", "problem"
        )
        rejected = materialize(rejected, f"{run}/rejected")
        report_problems(rejected, "files that cannot be enriched", options.strict)

        files = _with_column_positions(
            files.filter(F.isnull("problem") & F.isnotnull("first_row"))
        )
        dates = _lookup_dates(files, options.by_row)
        lookup = build_estimate_lookup(
            service.ask(dates, f"{run}/answers", options.strict)
        )

        batches = split_into_batches(
            files, files.count(), "object_key", options.files_per_wave
        )
        scheduled = batches[: options.max_waves]
        scheduled = (
            [reduce(DataFrame.union, scheduled)]
            if options.strict and scheduled
            else scheduled
        )
        for batch_no, batch in enumerate(scheduled, 1):
            _enrich_batch(batch, lookup, output_root, run, options)
            log.info("finished wave %d of %d", batch_no, len(scheduled))

    rejected = spark.read.schema(rejected.schema).parquet(literal(f"{run}/rejected"))
    is_complete = options.max_waves is None or len(batches) <= options.max_waves
    responses = read_saved_responses(spark, f"{run}/answers")
    return EnrichmentResult(
        _read_finished_files(spark, ledger), rejected, responses, is_complete
    )


def enrich_folder(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    service: EstimateService,
    options: Options = Options(),
) -> EnrichmentResult:
    """Enrich every CSV file under `input_root` into `output_root`. The paths must not overlap."""
    input_root = qualify_path(spark, input_root)
    output_root = qualify_path(spark, output_root)
    require_disjoint_paths(input_root, output_root)
    with temporary_tables():
        return enrich_objects(
            list_objects(spark, input_root), output_root, service, options
        )
