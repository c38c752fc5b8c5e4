"""Incrementally refresh the daily city aggregates from uploads and polls.

The root holds the current `readings` and `estimates`, the derived `daily` table, and a checkpoint
of processed input in `taken`. Input is checkpointed only after it has been merged, and merges are
idempotent, so a run that fails at any point can safely be retried.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import parse_strict_date, utc_day
from airledger.operators.estimates import ESTIMATE
from airledger.operators.lookup import Lookup
from airledger.operators.readings import filter_has_city, filter_valid_measure
from airledger.plans.corrections import current_readings_table, merge_readings
from airledger.plans.estimates import as_polls, estimate_table, merge_polls
from airledger.scratch import temporary_tables
from airledger.sinks.stored_table import StoredTable
from airledger.storage import qualify_path

log = logging.getLogger(__name__)

_DAILY_SCHEMA = (
    f"city string, date date, reading_count bigint, mean_pm25 double, {ESTIMATE} bigint"
)
_UPLOAD_KEY = ["file_key", "uploaded_at"]


def daily_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table `refresh` maintains: daily reading count, mean PM2.5 and visitors by city."""
    return StoredTable(spark, f"{root}/daily", _DAILY_SCHEMA, F.col("date"))


def _record_processed(taken: StoredTable, new_inputs: Lookup, run_no: int) -> None:
    taken.merge(new_inputs.table, lambda df: df.distinct(), run_no=run_no)


def _next_run_no(taken: StoredTable) -> int:
    return (taken.note("run_no") or 0) + 1


def _merge_new_uploads(readings: StoredTable, uploads: DataFrame, root: str) -> None:
    """Merge unprocessed files. A file is reprocessed if its row count has changed."""
    schema = "file_key string, uploaded_at timestamp, row_count bigint"
    upload_day = utc_day(F.col("uploaded_at"))
    checkpoint = StoredTable(
        readings.spark, f"{root}/taken/uploads", schema, upload_day
    )
    files = uploads.groupBy(*_UPLOAD_KEY).agg(F.count("*").alias("row_count"))
    new_files = Lookup.of(files.join(checkpoint.read(), files.columns, "left_anti"))
    if not new_files.row_count:
        return
    # Filter on the earliest new upload time so the scan can skip older data.
    min_upload_micros = F.lit(
        new_files.table.agg(F.min(F.unix_micros("uploaded_at"))).first()[0]
    )
    recent_uploads = uploads.filter(
        F.col("uploaded_at") >= F.timestamp_micros(min_upload_micros)
    )
    run_no = _next_run_no(checkpoint)
    new_uploads = new_files.attach(recent_uploads, _UPLOAD_KEY, "left_semi")
    merge_readings(readings, new_uploads, f"{root}/rejected/readings/run_no={run_no}")
    _record_processed(checkpoint, new_files, run_no)


def _merge_new_polls(estimates: StoredTable, polls: DataFrame, root: str) -> None:
    """Merge unprocessed polls. Initial responses are identified by request date alone."""
    schema = "call string, fetched_at timestamp"
    month = F.trunc(utc_day(F.col("fetched_at")), "month")
    checkpoint = StoredTable(estimates.spark, f"{root}/taken/polls", schema, month)
    calls = polls.withColumn("call", F.to_json(F.struct("request_date", "poll_id")))
    unprocessed = (
        calls.select("call", "fetched_at")
        .distinct()
        .join(checkpoint.read(), "call", "left_anti")
    )
    new_calls = Lookup.of(unprocessed)
    if not new_calls.row_count:
        return
    run_no = _next_run_no(checkpoint)
    new_polls = new_calls.attach(calls, "call", "left_semi").drop("call")
    merge_polls(estimates, new_polls, f"{root}/rejected/polls/run_no={run_no}")
    _record_processed(checkpoint, new_calls, run_no)


def _city_days(readings: DataFrame, estimates: DataFrame) -> DataFrame:
    valid_df = filter_has_city(filter_valid_measure(readings, "pm25"))
    daily_stats = valid_df.groupBy(
        "city", utc_day(F.col("reading_time")).alias("date")
    ).agg(F.count("*").alias("reading_count"), F.avg("pm25").alias("mean_pm25"))
    visitors = estimates.select(
        "city", parse_strict_date(F.col("request_date")).alias("date"), ESTIMATE
    )
    return daily_stats.join(visitors, ["city", "date"], "left")


def refresh(
    spark: SparkSession,
    root: str,
    uploads: DataFrame,
    first_answers: DataFrame,
    polls: DataFrame,
) -> list[str]:
    """Refresh `daily_table` and return the recomputed dates.

    Inputs may be full or incremental; already processed input is skipped. The latest upload per
    station and timestamp is kept, so a correction can move a reading to another city or invalidate
    it, and daily rows with no remaining readings are removed. Each estimate comes from the latest
    valid response that includes the city, even if its value is null.

    The daily table tracks the source versions of each date's readings and estimates. It is updated
    atomically, only for partitions whose source versions differ, and not at all if nothing is new.
    """
    root = qualify_path(spark, root)
    readings = current_readings_table(spark, f"{root}/readings")
    estimates = estimate_table(spark, f"{root}/estimates", by_day=True)
    daily = daily_table(spark, root)
    with temporary_tables():
        _merge_new_uploads(readings, uploads, root)
        _merge_new_polls(estimates, polls.unionByName(as_polls(first_answers)), root)

    estimate_versions = estimates.versions()
    previous_versions = daily.note("sources") or {}
    source_versions = {
        day: [version, estimate_versions.get(day)]
        for day, version in readings.versions().items()
    }
    stale_days = sorted(
        day
        for day in source_versions
        if source_versions[day] != previous_versions.get(day)
    )
    if stale_days:
        daily_stats = _city_days(readings.read(stale_days), estimates.read(stale_days))
        daily.replace(daily_stats, stale_days, sources=source_versions)
    log.info("computed %d of %d days again", len(stale_days), len(source_versions))
    return stale_days
