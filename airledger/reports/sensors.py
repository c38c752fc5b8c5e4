"""Health reports for low-cost sensors: outages, stuck values and hourly resampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.times import HOUR_SECONDS, seconds_between, time_bucket_index
from airledger.operators.groups import latest_per_key
from airledger.operators.readings import (
    UPLOAD_ORDER,
    filter_valid_measure,
    filter_has_name,
    filter_valid_time,
    filter_timely,
)
from airledger.operators.runs import find_equal_value_runs
from airledger.tables import SENSOR


def find_outages(sensors: DataFrame, max_gap_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Find gaps longer than `max_gap_seconds` between a sensor's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are kept, regardless of how often a sensor reports.
    """
    buckets = (
        filter_timely(filter_has_name(sensors))
        .groupBy(
            "name",
            time_bucket_index(F.col("reading_time"), max_gap_seconds).alias("slot"),
        )
        .agg(
            F.min("reading_time").alias("first"),
            F.max("reading_time").alias("last_seen"),
        )
    )
    next_seen = F.lead("first").over(Window.partitionBy("name").orderBy("slot"))
    gaps = buckets.select("name", "last_seen", next_seen.alias("next_seen")).withColumn(
        "gap_seconds",
        seconds_between(F.col("last_seen"), F.col("next_seen")).cast("bigint"),
    )
    return gaps.filter(F.col("gap_seconds") > max_gap_seconds)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensor outages longer than one hour."""
    return find_outages(SENSOR.read(spark, data_dir))


def resample_hourly(sensors: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Average dust per sensor and hour, linearly interpolating short gaps (`reading_count` 0)."""
    hourly_means = (
        filter_valid_time(filter_has_name(filter_valid_measure(sensors, "dust")))
        .groupBy(
            "name", time_bucket_index(F.col("reading_time"), HOUR_SECONDS).alias("hour")
        )
        .agg(F.avg("dust").alias("dust"), F.count("*").alias("reading_count"))
    )
    sensor_window = Window.partitionBy("name").orderBy("hour")
    hourly_means = hourly_means.withColumns(
        {
            "span": F.lead("hour").over(sensor_window) - F.col("hour"),
            "rise": F.lead("dust").over(sensor_window) - F.col("dust"),
        }
    )
    hours_to_fill = F.when(
        F.col("span") <= max_gap_hours + 1, F.col("span") - 1
    ).otherwise(0)
    step = F.col("step")
    interpolated_dust = F.col("dust") + F.col("rise") * step / F.col("span")
    return hourly_means.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "name",
        F.timestamp_seconds((F.col("hour") + step) * HOUR_SECONDS).alias("hour_start"),
        F.when(step == 0, F.col("dust")).otherwise(interpolated_dust).alias("dust"),
        F.when(step == 0, F.col("reading_count")).otherwise(0).alias("reading_count"),
    )


def resample_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's dust readings to hourly means, filling gaps of up to six hours."""
    return resample_hourly(SENSOR.read(spark, data_dir))


def find_flatline_runs(sensors: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of identical temperatures, using the latest upload per sensor and timestamp."""
    readings = filter_valid_time(
        filter_has_name(filter_valid_measure(sensors, "temperature"))
    )
    deduplicated = latest_per_key(
        readings, ["name", "reading_time"], UPLOAD_ORDER, ["temperature"]
    )
    runs = find_equal_value_runs(deduplicated, "name", "reading_time", ["temperature"])
    return runs.filter(F.col("reading_count") >= min_readings).select(
        "name", "start_time", "end_time", "reading_count", "temperature"
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of eight or more identical temperature readings from a sensor."""
    return find_flatline_runs(SENSOR.read(spark, data_dir))
