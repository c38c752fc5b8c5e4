"""Evaluate low-cost sensors in field trials where they are collocated with a reference station.

Metrics and target values follow the US EPA's "Performance Testing Protocols, Metrics, and Target
Values for Fine Particulate Matter Air Sensors" (2021), which compares daily means.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import utc_day
from airledger.models.drift import remove_drift, sensor_drift
from airledger.operators.lookup import Lookup
from airledger.operators.readings import (
    filter_valid_measure,
    filter_has_name,
    filter_timely,
)
from airledger.tables import read_table

# Completeness thresholds: hours per valid daily mean (75% of a day) and valid days per regression.
MIN_HOURS = 18
MIN_DAYS = 3

# EPA targets. Intercept, error and deviation are in ug/m^3; relative ones are fractions of the mean.
SLOPE_RANGE = (0.65, 1.35)
MAX_INTERCEPT = 5.0
MIN_R_SQUARED = 0.7
MAX_ERROR, MAX_RELATIVE_ERROR = 7.0, 0.3
MAX_DEVIATION, MAX_RELATIVE_DEVIATION = 5.0, 0.3

_DEVICE_KEY = ["name", "location_name"]
_ADDRESS_HOUR_KEY = ["location_name", "hour_start"]


def read_trial(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's trial readings, normalizing each device's name and address.

    Names are trimmed and lowercased. Devices do not move during a trial, so each is assigned its
    most frequently reported address. Ties go to the address that sorts last.
    """
    readings = read_table(spark, data_dir, f"trial_{feed}_readings")
    readings = readings.withColumn("name", F.lower(F.trim("name")))
    address_counts = (
        filter_has_name(readings)
        .filter(F.col("location_name") != "")
        .groupBy(*_DEVICE_KEY)
        .count()
    )
    top_address = F.max(F.struct("count", "location_name"))["location_name"]
    with_site = Lookup.of(
        address_counts.groupBy("name").agg(top_address.alias("site"))
    ).attach(readings, "name")
    return with_site.withColumn(
        "location_name", F.coalesce("site", "location_name")
    ).drop("site")


def _hourly_means(readings: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    valid_readings = filter_timely(filter_valid_measure(readings, measure)).filter(
        F.col("location_name") != ""
    )
    return valid_readings.groupBy(*keys, "hour_start").agg(
        F.avg(measure).alias(measure)
    )


def _date() -> Column:
    return utc_day(F.col("hour_start")).alias("date")


def sensor_accuracy(
    sensors: DataFrame, pollution: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Compute the accuracy of each sensor's daily mean dust against the stations at its address.

    Daily means use only hours with both sensor and station data, and require at least `min_hours`
    such hours. Returns the linear regression of sensor on station values, its `r_squared`, the RMSE
    (`error`), and whether all targets are met. Sensors with too few days or no collocated station
    are included with null metrics.
    """
    station_lookup = Lookup.of(_hourly_means(pollution, "pm25", ["location_name"]))
    hourly = station_lookup.attach(
        _hourly_means(filter_has_name(sensors), "dust", _DEVICE_KEY), _ADDRESS_HOUR_KEY
    )
    is_complete_day = F.count("pm25") >= min_hours
    daily = hourly.groupBy(*_DEVICE_KEY, _date()).agg(
        F.when(
            is_complete_day, F.avg(F.when(F.isnotnull("pm25"), F.col("dust")))
        ).alias("dust"),
        F.when(is_complete_day, F.avg("pm25")).alias("pm25"),
    )

    covariance = F.covar_pop("dust", "pm25")
    slope = F.try_divide(covariance, F.var_pop("pm25"))
    rmse = F.sqrt(F.avg((F.col("dust") - F.col("pm25")) ** 2))
    metrics = {
        "slope": slope,
        "intercept": F.avg("dust") - slope * F.avg("pm25"),
        "r_squared": F.try_divide(slope * covariance, F.var_pop("dust")),
        "error": rmse,
        "relative_error": F.try_divide(rmse, F.avg("pm25")),
    }
    sensor_metrics = daily.groupBy(*_DEVICE_KEY).agg(
        F.count("pm25").alias("days_compared"),
        *(
            F.when(F.count("pm25") >= MIN_DAYS, expr).alias(name)
            for name, expr in metrics.items()
        ),
    )
    return sensor_metrics.withColumn(
        "meets_targets",
        F.col("slope").between(*SLOPE_RANGE)
        & (F.abs("intercept") <= MAX_INTERCEPT)
        & (F.col("r_squared") >= MIN_R_SQUARED)
        & (
            (F.col("error") <= MAX_ERROR)
            | (F.col("relative_error") <= MAX_RELATIVE_ERROR)
        ),
    )


def sensor_precision(sensors: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute the precision of the sensors at each address. No reference station is required.

    `deviation` is the between-sensor standard deviation of daily means, pooled over days on which
    at least two sensors have `min_hours` of data. It is null if no day qualifies.
    """
    hourly = _hourly_means(filter_has_name(sensors), "dust", _DEVICE_KEY)
    daily = hourly.groupBy(*_DEVICE_KEY, _date()).agg(
        F.when(F.count("*") >= min_hours, F.avg("dust")).alias("dust")
    )
    sensor_count = F.count("dust")
    daily_stats = daily.groupBy("location_name", "date").agg(
        F.when(sensor_count > 1, sensor_count).alias("n"),
        F.when(sensor_count > 1, F.sum("dust")).alias("total"),
        F.when(sensor_count > 1, F.var_pop("dust") * sensor_count).alias("squares"),
    )
    pooled_stddev = F.sqrt(F.sum("squares") / F.sum(F.col("n") - 1))
    address_metrics = daily_stats.groupBy("location_name").agg(
        F.count("n").alias("days_compared"),
        F.max("n").alias("most_sensors"),
        pooled_stddev.alias("deviation"),
        F.try_divide(pooled_stddev, F.sum("total") / F.sum("n")).alias(
            "relative_deviation"
        ),
    )
    return address_metrics.withColumn(
        "meets_targets",
        (F.col("deviation") <= MAX_DEVIATION)
        | (F.col("relative_deviation") <= MAX_RELATIVE_DEVIATION),
    )


def trial_sensor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trial sensor matches its station well enough to be used uncorrected."""
    sensors = read_trial(spark, data_dir, "sensor")
    return sensor_accuracy(sensors, read_trial(spark, data_dir, "pollution"))


def trial_sensor_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the sensors at each trial address agree well enough to share a calibration."""
    return sensor_precision(read_trial(spark, data_dir, "sensor"))


def detect_trial_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trial sensors that drift from their station, with the drift onset and rate."""
    sensors = read_trial(spark, data_dir, "sensor")
    return sensor_drift(sensors, read_trial(spark, data_dir, "pollution"))


def correct_trial_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trial sensor reading with its drift-corrected dust value."""
    sensors = read_trial(spark, data_dir, "sensor")
    drift = sensor_drift(sensors, read_trial(spark, data_dir, "pollution"))
    return remove_drift(sensors, drift).select(
        "file_key", "line_no", "name", "time_date", "dust", "gain", "steady_dust"
    )
