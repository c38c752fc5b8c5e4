"""Cleaning transformations for weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import to_kmh
from airledger.functions.times import iso_text

# Required input columns, named as they appear in the device CSV headers.
RAW_COLUMNS = ("name", "time_date", "weather_temperature", "weather_windSpeed")
CLEAN_SCHEMA = (
    "name string, datetime_iso string, temperature double, wind_speed_kmh double"
)
EXPORT_DELIMITER = ";"


def clean_weather(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert timestamps to ISO format in UTC and wind speeds to km/h.

    `passthrough_cols` come first in the output. No rows are filtered: invalid timestamps become
    null, and NaN values and error codes pass through.
    """
    return readings.select(
        *passthrough_cols,
        "name",
        iso_text(F.col("time_date")).alias("datetime_iso"),
        F.col("weather_temperature").try_cast("double").alias("temperature"),
        to_kmh(F.col("weather_windspeed").try_cast("double")).alias("wind_speed_kmh"),
    )
