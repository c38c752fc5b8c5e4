"""Data quality filters for the readings used in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import is_valid
from airledger.functions.places import city_of, has_gps_fix
from airledger.functions.times import (
    DAY_SECONDS,
    seconds_between,
    time_of_text,
    utc_day,
    utc_hour,
)

# When rows conflict, the latest by these columns is treated as the correction.
UPLOAD_ORDER = ("uploaded_at", "file_key", "line_no")

# An upload delay above this indicates an incorrect device clock rather than late-arriving data.
BACKLOG_SECONDS = 30 * DAY_SECONDS


def _with_column_evaluated_once(
    readings: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` only once per row.

    Spark would inline a regular column expression into every filter and join that uses it, parsing
    the same string repeatedly. Wrapping it in a generator acts as an optimization barrier.
    """
    return readings.withColumn(col_name, F.explode(F.array(expr)))


def with_time_columns(readings: DataFrame) -> DataFrame:
    """Add `reading_time`, `date` and `hour_start`, all null if there is no valid timestamp."""
    reading_time = F.col("reading_time")
    parsed = _with_column_evaluated_once(
        readings, "reading_time", time_of_text(F.col("time_date"))
    )
    return parsed.withColumns(
        {"date": utc_day(reading_time), "hour_start": utc_hour(reading_time)}
    )


def filter_valid_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp, adding the columns from `with_time_columns`."""
    return with_time_columns(readings).filter(F.col("reading_time").isNotNull())


def upload_delay() -> Column:
    """Return seconds from `reading_time` to upload; negative if the device's clock runs ahead."""
    return seconds_between(F.col("reading_time"), F.col("uploaded_at"))


def filter_timely(
    readings: DataFrame, max_delay_seconds: int = BACKLOG_SECONDS
) -> DataFrame:
    """Like `filter_valid_time`, but also require an upload delay of 0 to `max_delay_seconds`."""
    return with_time_columns(readings).filter(
        upload_delay().between(0, max_delay_seconds)
    )


def filter_has_name(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-empty device name."""
    return readings.filter(F.col("name") != "")


def filter_has_city(readings: DataFrame) -> DataFrame:
    """Extract `city` from the address and keep readings where it is non-empty."""
    with_city = _with_column_evaluated_once(
        readings, "city", city_of(F.col("location_name"))
    )
    return with_city.filter(F.col("city") != "")


def filter_valid_measure(readings: DataFrame, measure: str) -> DataFrame:
    """Keep readings with a valid value for `measure`."""
    return readings.filter(is_valid(measure))


def filter_has_position(readings: DataFrame) -> DataFrame:
    """Keep readings with a GPS fix, renaming the coordinates to `latitude` and `longitude`."""
    renamed = readings.withColumnsRenamed(
        {"location_latitude": "latitude", "location_longitude": "longitude"}
    )
    return renamed.filter(has_gps_fix(F.col("latitude"), F.col("longitude")))


def filter_city_pm25(pollution: DataFrame) -> DataFrame:
    """Keep pollution readings that are valid for city-level PM2.5 aggregation."""
    return filter_has_city(filter_valid_time(filter_valid_measure(pollution, "pm25")))


def filter_station_pm25(pollution: DataFrame) -> DataFrame:
    """Keep pollution readings that are valid for station-level PM2.5 aggregation."""
    return filter_valid_time(filter_has_name(filter_valid_measure(pollution, "pm25")))
