"""Ingestion audits: volume, late arrivals, data quality and duplicate uploads."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.keys import key_date
from airledger.functions.measures import is_valid, null_if_out_of_range
from airledger.functions.times import day_of_text, utc_day
from airledger.operators.groups import number_rows, weighted_count_if
from airledger.operators.lookup import Lookup
from airledger.operators.readings import filter_has_name
from airledger.operators.weather import RAW_COLUMNS, clean_weather
from airledger.scratch import materialize, materialize_with_metrics
from airledger.sources.csv_objects import count_rows
from airledger.sources.downloads import inspect_downloads
from airledger.tables import FEEDS, POLLUTION, WEATHER, Feed, read_table


def for_each_feed(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Run `report` on each feed's readings and union the results, tagged by a `dataset` column."""
    feed_reports = [
        report(feed.read(spark, data_dir), feed).select(
            F.lit(feed.name).alias("dataset"), "*"
        )
        for feed in FEEDS.values()
    ]
    return reduce(DataFrame.union, feed_reports)


def ingest_counts(readings: DataFrame, feed: Feed) -> DataFrame:
    """Count rows, source files and null dates in a single pass, returning one row."""
    return readings.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_key").alias("file_count"),
        F.count_if(feed.date().isNull()).alias("null_date_count"),
    )


def audit_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `ingest_counts` for each feed."""
    return for_each_feed(spark, data_dir, ingest_counts)


def source_files(readings: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each source file's row count, null date count and date coverage."""
    daily_counts = readings.groupBy("file_key", feed.date().alias("date")).count()
    return daily_counts.groupBy("file_key").agg(
        F.sum("count").alias("row_count"),
        weighted_count_if(F.isnull("date")).alias("null_date_count"),
        F.count("date").alias("date_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `source_files` for each feed, to trace a load problem to its file."""
    return for_each_feed(spark, data_dir, source_files)


def _upload_delay_distribution(readings: DataFrame, feed: Feed) -> DataFrame:
    days_late = F.date_diff(
        utc_day(F.col("uploaded_at")), day_of_text(F.col("time_date"))
    )
    return readings.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_key").alias("file_count"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-to-upload delay in calendar days, to show how long to allow for late data."""
    total = F.sum("row_count").over(Window.partitionBy("dataset"))
    return for_each_feed(spark, data_dir, _upload_delay_distribution).withColumn(
        "share", F.col("row_count") / total
    )


def value_profile(readings: DataFrame, feed: Feed) -> DataFrame:
    """Count null, NaN, out-of-range and valid values per measure, and summarize the valid ones."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(F.isnan(value)).alias("nan_count"),
            F.count_if(~F.isnan(value) & ~is_valid(name)).alias("out_of_range_count"),
            F.count_if(is_valid(name)).alias("valid_count"),
            F.min(null_if_out_of_range(name)).alias("min_value"),
            F.max(null_if_out_of_range(name)).alias("max_value"),
            F.avg(null_if_out_of_range(name)).alias("mean_value"),
        )

    profiles = readings.agg(
        F.array(*map(profile_column, feed.measures)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def profile_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the `value_profile` of each feed."""
    return for_each_feed(spark, data_dir, value_profile)


def find_date_mismatches(pollution: DataFrame) -> DataFrame:
    """Count rows per station whose `time_nano` date or path date differs from `time_date`.

    Partitioning uses `time_nano`, enrichment uses the path date, and reports use `time_date`.
    A row with mismatched dates is counted on different days in different outputs.
    """
    grouped = filter_has_name(pollution).groupBy(
        "name",
        day_of_text(F.col("time_date")).alias("own_day"),
        POLLUTION.date().alias("nano_day"),
        key_date(F.col("file_key")).alias("path_day"),
    )
    event_date = F.col("own_day")
    return (
        grouped.count()
        .groupBy("name")
        .agg(
            F.sum("count").alias("row_count"),
            weighted_count_if(event_date.isNull()).alias("undated_rows"),
            weighted_count_if(event_date != F.col("nano_day")).alias(
                "other_nano_day_rows"
            ),
            weighted_count_if(event_date.cast("string") != F.col("path_day")).alias(
                "other_path_day_rows"
            ),
        )
    )


def audit_pollution_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_date_mismatches` on the pollution feed."""
    return find_date_mismatches(POLLUTION.read(spark, data_dir))


def audit_weather_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved weather download with its `problem` if rejected, or `row_count` if valid."""
    downloads = read_table(spark, data_dir, "weather_downloads").dropDuplicates(
        ["download_id"]
    )
    files = inspect_downloads(downloads, RAW_COLUMNS)
    counts = count_rows(files.filter(F.isnull("problem")))
    return files.join(counts, "object_key", "left").select(
        "download_id", "problem", "row_count"
    )


def _fingerprint_files(readings: DataFrame, feed: Feed) -> DataFrame:
    """Compute a 128-bit fingerprint per file from each row's values and `line_no`."""
    # xxhash64 skips nulls, so add null indicators to capture their positions.
    hash_inputs = [
        "line_no",
        *feed.cells,
        *(F.col(name).isNull() for name in feed.cells),
    ]
    return readings.groupBy("file_key").agg(
        F.count("*").alias("row_count"),
        F.max("uploaded_at").alias("arrived_at"),
        F.bit_xor(F.xxhash64(F.lit(1), *hash_inputs)).alias("high_bits"),
        F.bit_xor(F.xxhash64(F.lit(2), *hash_inputs)).alias("low_bits"),
        ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
            "has_gaps"
        ),
    )


def find_duplicate_files(readings: DataFrame, feed: Feed) -> DataFrame:
    """Find files that repeat an earlier file's rows in the same order, with the original's key.

    Files are compared by a fingerprint built by partial aggregation, so readings aren't shuffled.
    """
    files, metrics = materialize_with_metrics(
        _fingerprint_files(readings, feed), gaps=F.count_if("has_gaps")
    )
    if metrics["gaps"]:
        files_with_gaps = Lookup.of(files.filter("has_gaps").select("file_key"))
        renumbered = number_rows(
            files_with_gaps.attach(readings, "file_key", "left_semi"),
            "file_key",
            "line_no",
            "line_no",
        )
        files = files.filter(~F.col("has_gaps")).union(
            materialize(_fingerprint_files(renumbered, feed))
        )

    fingerprint_columns = ["row_count", "high_bits", "low_bits"]
    groups = files.groupBy(*fingerprint_columns).agg(
        F.min_by("file_key", F.struct("arrived_at", "file_key")).alias("original_key"),
        F.count("*").alias("copies"),
    )
    matched = Lookup.of(groups.filter(F.col("copies") > 1)).attach(
        files, fingerprint_columns, "inner"
    )
    duplicates = matched.filter(F.col("file_key") != F.col("original_key"))
    return duplicates.select("file_key", "original_key", "row_count")


def find_duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution files that were re-uploaded under a different key."""
    return find_duplicate_files(POLLUTION.read(spark, data_dir), POLLUTION)


def preview_clean_weather(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Clean and return the first `count` weather readings by file and line, as a quick check."""
    first_rows = (
        WEATHER.read(spark, data_dir).orderBy("file_key", "line_no").limit(count)
    )
    position = F.row_number().over(Window.orderBy("file_key", "line_no"))
    return clean_weather(first_rows.withColumn("position", position), "position")
