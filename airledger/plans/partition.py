"""Partition raw uploads by date and load new uploads incrementally."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.csv_format import SOURCE_FILE_COLUMN
from airledger.problems import UnusableInput
from airledger.scratch import temporary_tables
from airledger.sinks.folders import date_in, write_partitions
from airledger.sources.csv_scan import Uploads, two_level_objects, cast_columns
from airledger.sources.days import read_finished_loads, read_days
from airledger.sources.objects import list_objects
from airledger.storage import (
    literal,
    qualify_path,
    require_disjoint_paths,
    write_marker,
)
from airledger.tables import Feed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadAudit:
    """Load metrics. `files` counts files with rows; null-date rows are counted, not dropped."""

    rows: int
    files: int
    null_dates: int
    days: list[datetime.date | None]


def _load(
    rows: DataFrame, uploads: Uploads, feed: Feed, root: str, *by: str, **options: bool
) -> LoadAudit:
    result = write_partitions(rows, root, *by, spellings=uploads.spellings, **options)
    file_count = uploads.file_count
    log.info(
        "%s: loaded %d rows from %d files, %d without a date",
        feed.name,
        result.rows,
        file_count,
        result.null_dates,
    )
    return LoadAudit(result.rows, file_count, result.null_dates, result.days)


def partition_uploads(
    spark: SparkSession,
    feed: Feed,
    source_root: str,
    target_root: str,
    by: str = "date",
    append: bool = False,
    types: str | None = None,
    uniform_line_ends: bool = False,
    gzip: bool = False,
) -> LoadAudit:
    """Rewrite the CSV files two levels below `source_root`, partitioned on the `by` column.

    All columns, including unknown ones, pass through as strings, and `_input_file` and `date` are
    added. Mismatched headers fail the job before anything is written. A rerun overwrites only the
    partitions it writes to, or appends to them if `append` is set. With `types`, values are cast
    by `cast_columns` and written in the default format for their type.

    The header is preserved, including duplicate names and names that differ only in case. Only
    columns named exactly `date`, `run_no` or `_input_file` are renamed, to avoid a collision.

    Supports LF, CRLF and CR. If no file mixes them, set `uniform_line_ends` to skip an extra scan.
    `gzip` writes `.csv.gz` files, which all readers of date-partitioned datasets support.
    """
    source_root = qualify_path(spark, source_root)
    target_root = qualify_path(spark, target_root)
    require_disjoint_paths(source_root, target_root)
    with temporary_tables():
        files = two_level_objects(list_objects(spark, source_root))
        uploads = Uploads.of(files, feed.cells, uniform_line_ends=uniform_line_ends)
        typed_df = cast_columns(uploads.rows().withColumn("date", feed.date()), types)
        return _load(typed_df, uploads, feed, target_root, by, append=append, gzip=gzip)


def load_new_uploads(
    spark: SparkSession,
    feed: Feed,
    source_root: str,
    target_root: str,
    run_no: int | None = None,
    uniform_line_ends: bool = False,
) -> LoadAudit:
    """Like `partition_uploads`, but incremental: read only files no previous run has loaded.

    A run adds a `run_no=` subpartition to each affected date, records its files, and then commits.
    Until then `read_loaded` ignores its rows and its files count as new, so an interrupted run
    causes no data loss or duplicates. `run_no` defaults to the highest committed run plus one.
    """
    source_root = qualify_path(spark, source_root)
    target_root = qualify_path(spark, target_root)
    require_disjoint_paths(source_root, target_root)
    checkpoint = read_finished_loads(target_root)
    runs = checkpoint["runs"]
    ledger = f"{target_root}/_loads/files"
    run_no = max(runs, default=0) + 1 if run_no is None else run_no
    if run_no in runs:
        raise ValueError(f"run {run_no} has finished already")

    with temporary_tables():
        new_files = two_level_objects(list_objects(spark, source_root))
        if runs:
            loaded = spark.read.schema("object_key string, run_no int").parquet(
                literal(ledger)
            )
            new_files = new_files.join(
                loaded.filter(F.col("run_no").isin(runs)), "object_key", "left_anti"
            )
        uploads = Uploads.of(new_files, feed.cells, uniform_line_ends=uniform_line_ends)
        if not uploads.file_count:
            log.info("%s: no new rows", feed.name)
            return LoadAudit(0, 0, 0, [])
        if checkpoint["header"] not in (None, uploads.header):
            raise UnusableInput(
                f"new files have the header {uploads.header}, not {checkpoint['header']}"
            )

        rows = uploads.rows().withColumns(
            {"date": feed.date(), "run_no": F.lit(run_no)}
        )
        audit = _load(rows, uploads, feed, target_root, "date", "run_no")
        new_keys = uploads.files.select("object_key")
        new_keys.write.mode("overwrite").parquet(f"{ledger}/run_no={run_no}")
    new_checkpoint = {"runs": [*runs, run_no], "header": uploads.header}
    write_marker(f"{target_root}/_loads/finished", new_checkpoint)
    return audit


def read_loaded(spark: SparkSession, target_root: str, cell_schema: str) -> DataFrame:
    """Read all committed `load_new_uploads` runs. `cell_schema` must match the CSV column order."""
    target_root = qualify_path(spark, target_root)
    schema = f"{cell_schema}, {SOURCE_FILE_COLUMN} string"
    if not read_finished_loads(target_root)["runs"]:
        return spark.createDataFrame([], f"{schema}, date date, run_no int")
    return read_days(spark, target_root, schema)


def reload_affected_days(
    readings: DataFrame, feed: Feed, root: str, since: datetime.datetime
) -> list[datetime.date | None]:
    """Rebuild date partitions with rows uploaded at or after `since`, using all `readings`.

    Returns the rebuilt dates, with None for the null-date partition. Others are left unchanged.
    """
    dated_df = readings.withColumn("date", feed.date())
    late_df = dated_df.filter(F.col("uploaded_at") >= F.lit(since))
    days = [day for (day,) in late_df.select("date").distinct().collect()]
    result = write_partitions(dated_df.filter(date_in(days)), root, "date")
    log.info(
        "%s: rebuilt %d day folders with %d rows", feed.name, len(days), result.rows
    )
    return days
