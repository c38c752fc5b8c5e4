"""Summaries of large tables: sketches, top-N rankings and samples."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.operators.groups import top_n_per_key
from airledger.operators.readings import (
    filter_city_pm25,
    filter_has_city,
    filter_has_name,
    filter_valid_time,
)
from airledger.scratch import materialize, materialize_with_metrics
from airledger.tables import POLLUTION, read_table

# Limits the rank error to 0.05% of a city's readings.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers, about 8 kB, for a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def pm25_percentiles(pollution: DataFrame) -> DataFrame:
    """Compute the approximate 50th, 90th and 98th percentiles of PM2.5 per city."""
    quantiles = F.percentile_approx("pm25", [0.5, 0.9, 0.98], _QUANTILE_ACCURACY)
    return (
        filter_city_pm25(pollution)
        .groupBy("city")
        .agg(
            F.count("*").alias("reading_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p98"))
            ],
        )
    )


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pm25_percentiles` on the pollution table."""
    return pm25_percentiles(POLLUTION.read(spark, data_dir))


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build daily HLL sketches of stations and locations that can be merged across any days."""

    def build_sketch(col_name: str) -> Column:
        return F.hll_sketch_agg(null_if_empty(F.col(col_name)), _DISTINCT_PRECISION)

    return (
        filter_valid_time(readings)
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("name").alias("stations"),
            build_sketch("location_name").alias("locations"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily distinct counts from the output of `build_daily_sketches`.

    Also estimates the distinct stations in the `window_days` days ending on each date.
    """
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    rolling_counts = (
        sketches.withColumn("days_later", day_offset)
        .groupBy(F.date_add("date", "days_later").alias("date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "week_station_count"
            )
        )
    )
    return sketches.select(
        "date",
        "row_count",
        F.hll_sketch_estimate("stations").alias("station_count"),
        F.hll_sketch_estimate("locations").alias("location_count"),
    ).join(rolling_counts, "date")


def approx_daily_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the daily pollution sketches and estimate distinct counts from them alone."""
    return estimate_distinct_counts(
        materialize(build_daily_sketches(POLLUTION.read(spark, data_dir)), output)
    )


def top_devices_by_row_count(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` devices by row count, with `total_rows` across all named devices.

    Exact counts cost no more than a sketch here: partial aggregation emits one counter per device
    per task, and the ranking keeps only the top rows.
    """
    device_counts, metrics = materialize_with_metrics(
        filter_has_name(readings).groupBy("name").agg(F.count("*").alias("row_count")),
        total=F.sum("row_count"),
    )
    sort_order = [F.desc("row_count"), "name"]
    return (
        device_counts.orderBy(*sort_order)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
            "name",
            "row_count",
            F.lit(metrics["total"]).cast("bigint").alias("total_rows"),
        )
    )


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most pollution rows, to detect excessive reporting."""
    return top_devices_by_row_count(POLLUTION.read(spark, data_dir))


def sample_per_city(readings: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample `size` readings per city, adding `sample_no` and the total `city_rows`.

    Rows are ranked by a seeded hash of their file and line, so the sample is independent of input
    partitioning.
    """
    city_readings = filter_has_city(readings)
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), "file_key", "line_no")
    sampled = top_n_per_key(
        city_readings,
        ["city"],
        [row_hash, "file_key", "line_no"],
        size,
        position="sample_no",
    )
    return sampled.join(
        city_readings.groupBy("city").agg(F.count("*").alias("city_rows")), "city"
    )


def sample_readings_per_city(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each city's pollution readings for manual review."""
    sample = sample_per_city(POLLUTION.read(spark, data_dir), size, seed)
    return sample.select(
        "city", "sample_no", "file_key", "line_no", "time_date", "pm25", "city_rows"
    )


def first_todos_per_user(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Return the first `count` to-dos, ordered by id, for each user in `todo_lookups`."""
    users = read_table(spark, data_dir, "todo_lookups").select("user_id").distinct()
    first_todos = top_n_per_key(
        read_table(spark, data_dir, "todos"), ["user_id"], ["id"], count
    )
    # Use an inner join: Spark would push a semi-join below the ranking, where user_id is skewed.
    return first_todos.join(users, "user_id").select(
        "user_id", "position", "id", "title", "completed"
    )
