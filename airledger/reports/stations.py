"""Per-station reports: daily and hourly aggregates, outliers and location history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.measures import to_kmh, null_if_out_of_range
from airledger.functions.times import HOUR_SECONDS, hour_of_day, time_bucket_index
from airledger.operators.groups import latest_per_key
from airledger.operators.lookup import Lookup
from airledger.operators.outliers import sigma_clip, with_median_and_mad
from airledger.operators.proximity import cluster_by_distance, pairs_within
from airledger.operators.readings import (
    UPLOAD_ORDER,
    filter_has_position,
    filter_valid_measure,
    filter_has_name,
    filter_station_pm25,
    filter_valid_time,
    filter_timely,
)
from airledger.operators.runs import find_equal_value_runs
from airledger.operators.smoothing import with_exponential_smoothing
from airledger.scratch import materialize
from airledger.tables import POLLUTION, WEATHER

# A daily value requires data for at least 75% of the day's hours.
MIN_HOURS_PER_DAY = 18
NEIGHBOUR_KM = 1.0

_POSITION = ("latitude", "longitude")


def weather_days(weather: DataFrame) -> DataFrame:
    """Aggregate temperature and wind per station and day, ignoring invalid values per measure."""
    temperature = null_if_out_of_range("weather_temperature")
    wind = to_kmh(null_if_out_of_range("weather_windspeed"))
    return (
        filter_valid_time(filter_has_name(weather))
        .groupBy("name", "date")
        .agg(
            F.count("*").alias("reading_count"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.avg(wind).alias("mean_wind_kmh"),
            F.max(wind).alias("max_wind_kmh"),
        )
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `weather_days` on the weather table."""
    return weather_days(WEATHER.read(spark, data_dir))


def find_spikes(
    pollution: DataFrame, mad_threshold: float = 6, min_readings: int = 12
) -> DataFrame:
    """Return readings more than `mad_threshold` MADs above their station's daily median."""
    readings = filter_station_pm25(pollution).select(
        "name", "date", "file_key", "line_no", "pm25"
    )
    median, mad = F.col("median"), F.col("mad")
    with_stats = with_median_and_mad(readings, ["name", "date"], "pm25")
    has_valid_stats = (F.col("group_size") >= min_readings) & (mad > 0)
    return with_stats.filter(
        has_valid_stats & (F.col("pm25") - median > mad_threshold * mad)
    ).select(
        "file_key",
        "line_no",
        "name",
        "pm25",
        median.alias("day_median"),
        mad.alias("day_mad"),
    )


def detect_pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollution readings far above their station's daily median."""
    return find_spikes(POLLUTION.read(spark, data_dir))


def compute_baselines(pollution: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each station's PM2.5 mean and spread after sigma-clipping outliers."""
    clipped = sigma_clip(filter_station_pm25(pollution), "name", "pm25", sigmas)
    return clipped.withColumnsRenamed(
        {"mean": "baseline_pm25", "spread": "spread_pm25"}
    )


def clipped_pm25_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline PM2.5 level of each pollution station."""
    return compute_baselines(POLLUTION.read(spark, data_dir))


def hourly_mean_pm25(pollution: DataFrame) -> DataFrame:
    """Compute `hourly_pm25`, with one row per station and hour regardless of reporting rate."""
    return (
        filter_station_pm25(pollution)
        .groupBy("name", "hour_start")
        .agg(F.avg("pm25").alias("hourly_pm25"))
    )


def rolling_mean_pm25(pollution: DataFrame) -> DataFrame:
    """Add a rolling 24-hour mean to `hourly_mean_pm25`, null if too few hours have readings."""
    hour_index = time_bucket_index(F.col("hour_start"), HOUR_SECONDS)
    window_24h = Window.partitionBy("name").orderBy(hour_index).rangeBetween(-23, 0)
    hourly = hourly_mean_pm25(pollution).withColumns(
        {
            "hours_present": F.count("*").over(window_24h).cast("int"),
            "rolling_pm25": F.avg("hourly_pm25").over(window_24h),
        }
    )
    has_enough_hours = F.col("hours_present") >= MIN_HOURS_PER_DAY
    return hourly.withColumn(
        "rolling_pm25", F.when(has_enough_hours, F.col("rolling_pm25"))
    )


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollution station's hourly PM2.5 and its rolling 24-hour mean."""
    return rolling_mean_pm25(POLLUTION.read(spark, data_dir))


def smooth_pm25_exponential(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Exponentially smooth each station's hourly PM2.5, giving `weight` to the latest hour."""
    hourly = hourly_mean_pm25(POLLUTION.read(spark, data_dir))
    return with_exponential_smoothing(
        hourly, "name", "hour_start", "hourly_pm25", weight, into="smoothed_pm25"
    )


def daily_completeness(pollution: DataFrame) -> DataFrame:
    """Count the hours with valid data per station for every day from its first to its last."""
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), hour_of_day(F.col("reading_time"))
    )
    daily = (
        filter_timely(filter_has_name(filter_valid_measure(pollution, "pm25")))
        .groupBy("name", "date")
        .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
    )
    span_end = F.coalesce(
        F.lead("date").over(Window.partitionBy("name").orderBy("date")) - 1, "date"
    )
    date_spine = daily.withColumn("span", F.date_diff(span_end, "date")).withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), "span"))
    )
    hours_covered = F.when(F.col("days_later") == 0, F.col("hours")).otherwise(0)
    return date_spine.select(
        "name",
        F.date_add("date", "days_later").alias("date"),
        hours_covered.alias("hours_covered"),
        (hours_covered >= MIN_HOURS_PER_DAY).alias("complete"),
    )


def daily_station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_completeness` on the pollution table, including days with no readings."""
    return daily_completeness(POLLUTION.read(spark, data_dir))


def location_periods(pollution: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 location history: contiguous periods, the last open-ended."""
    positions = latest_per_key(
        filter_has_position(filter_timely(filter_has_name(pollution))),
        ["name", "reading_time"],
        UPLOAD_ORDER,
        _POSITION,
    )
    return find_equal_value_runs(positions, "name", "reading_time", _POSITION).select(
        "name",
        F.col("start_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        *_POSITION,
        "reading_count",
    )


def station_location_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the `location_periods` of the pollution stations."""
    return materialize(location_periods(POLLUTION.read(spark, data_dir)), output)


def current_positions(pollution: DataFrame) -> DataFrame:
    """Return each station's latest known `latitude` and `longitude`."""
    positions = filter_has_position(filter_timely(filter_has_name(pollution)))
    return latest_per_key(
        positions, ["name"], ["reading_time", *UPLOAD_ORDER], _POSITION
    )


def nearby_station_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return pairs of pollution stations within `radius_km`, whose readings are comparable."""
    return pairs_within(current_positions(POLLUTION.read(spark, data_dir)), radius_km)


def cluster_neighbourhoods(
    positions: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Label each station with the name and size of its cluster.

    Clusters are connected components of stations within `radius_km` of one another, named after
    their alphabetically first station.
    """
    members = cluster_by_distance(positions, radius_km)
    clusters = members.groupBy("group").agg(
        F.min("name").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return Lookup.of(clusters).attach(members, "group").drop("group")


def station_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Run `cluster_neighbourhoods` on the current positions of the pollution stations."""
    return cluster_neighbourhoods(
        current_positions(POLLUTION.read(spark, data_dir)), radius_km
    )


def neighbour_agreement(
    pollution: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Compare each station's hourly PM2.5 with the mean of the other stations in its cluster.

    `bias_pm25` is the mean difference and `error_pm25` the mean absolute difference, over hours in
    which a neighbour also reported. The leave-one-out mean subtracts the station's own value from
    the cluster total, which avoids a pairwise self-join.
    """
    clusters = cluster_neighbourhoods(current_positions(pollution), radius_km)
    cluster_lookup = Lookup.of(
        clusters.filter(F.col("cluster_size") > 1).drop("cluster_size")
    )
    hourly = materialize(
        cluster_lookup.attach(hourly_mean_pm25(pollution), "name", "inner")
    )
    join_keys = ["cluster_name", "hour_start"]
    totals = hourly.groupBy(*join_keys).agg(
        F.sum("hourly_pm25").alias("total"), F.count("*").alias("stations")
    )

    station_pm25 = F.col("hourly_pm25")
    difference = station_pm25 - (F.col("total") - station_pm25) / (
        F.col("stations") - 1
    )
    return (
        Lookup.of(totals.filter(F.col("stations") > 1))
        .attach(hourly, join_keys, "inner")
        .groupBy("name", "cluster_name")
        .agg(
            F.count("*").alias("hours_compared"),
            F.avg(difference).alias("bias_pm25"),
            F.avg(F.abs(difference)).alias("error_pm25"),
        )
    )


def station_neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pollution station's bias and error relative to its neighbours."""
    return neighbour_agreement(POLLUTION.read(spark, data_dir))
