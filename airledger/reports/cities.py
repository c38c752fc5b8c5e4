"""City-level reports on PM2.5 and its relationship to visitor counts and weather.

Readings are pre-aggregated by city and day or hour before joining or ranking, so large cities do
not cause data skew in those steps.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.measures import compass_sector, to_kmh, null_if_out_of_range
from airledger.functions.places import city_of, country_of
from airledger.functions.text import null_if_empty
from airledger.functions.times import HOUR_SECONDS
from airledger.operators.as_of import join_as_of
from airledger.operators.estimates import ESTIMATE, daily_estimates
from airledger.operators.groups import top_n_per_key, latest_per_key
from airledger.operators.readings import (
    UPLOAD_ORDER,
    filter_city_pm25,
    filter_has_city,
    filter_valid_measure,
    filter_valid_time,
    with_time_columns,
)
from airledger.reports.visitors import read_pollution_and_responses
from airledger.scratch import materialize
from airledger.tables import POLLUTION, SENSOR, WEATHER


def daily_means(pollution: DataFrame) -> DataFrame:
    """Compute `mean_pm25` per `city` and `date`."""
    return (
        filter_city_pm25(pollution)
        .groupBy("city", "date")
        .agg(F.avg("pm25").alias("mean_pm25"))
    )


def daily_city_table(pollution: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize readings, stations and PM2.5 per city and day, with visitor estimates if known."""
    daily_stats = (
        filter_city_pm25(pollution)
        .groupBy("city", "date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct(null_if_empty(F.col("name"))).alias("station_count"),
            F.avg("pm25").alias("mean_pm25"),
            F.max("pm25").alias("max_pm25"),
        )
    )
    return daily_stats.join(daily_estimates(responses), ["city", "date"], "left")


def daily_city_pollution_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the `daily_city_table`."""
    return materialize(
        daily_city_table(*read_pollution_and_responses(spark, data_dir)), output
    )


def _has_variance(column_name: str) -> Column:
    """Check whether a group's values differ by more than the rounding error of a mean."""
    value = F.col(column_name).cast("double")
    return F.max(value) - F.min(value) > 1e-13 * F.max(F.abs(value))


def visitor_correlation(
    pollution: DataFrame, responses: DataFrame, min_days: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of daily PM2.5 and visitors per city, or null if undefined."""
    pairs = daily_means(pollution).join(daily_estimates(responses), ["city", "date"])
    pearson = F.try_divide(
        F.covar_pop("mean_pm25", ESTIMATE),
        F.stddev_pop("mean_pm25") * F.stddev_pop(ESTIMATE),
    )
    is_defined = (
        (F.count("*") >= min_days)
        & _has_variance("mean_pm25")
        & _has_variance(ESTIMATE)
    )
    return pairs.groupBy("city").agg(
        F.count("*").alias("day_count"),
        F.when(is_defined, pearson).alias("correlation"),
    )


def pollution_visitor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between daily PM2.5 and visitor counts for each city."""
    return visitor_correlation(*read_pollution_and_responses(spark, data_dir))


def top_exposure(
    pollution: DataFrame, responses: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's `top_n` cities by `exposure` (mean PM2.5 times visitors)."""
    city_days = daily_means(pollution).join(
        daily_estimates(responses), ["city", "date"]
    )
    with_exposure = city_days.withColumn(
        "exposure", F.col("mean_pm25") * F.col(ESTIMATE)
    )
    ranked = top_n_per_key(with_exposure, ["date"], [F.desc("exposure"), "city"], top_n)
    return ranked.select("date", "position", "city", "mean_pm25", ESTIMATE, "exposure")


def top_exposure_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five cities with the highest visitor exposure to PM2.5 each day."""
    return top_exposure(*read_pollution_and_responses(spark, data_dir))


def pm25_rollup(pollution: DataFrame) -> DataFrame:
    """Roll up PM2.5 by country, city and day; `level` is each row's aggregation level."""
    country = null_if_empty(country_of(F.col("location_name"))).alias("country")
    station_days = (
        filter_city_pm25(pollution)
        .groupBy(country, "city", "date", null_if_empty(F.col("name")).alias("name"))
        .agg(
            F.count("*").alias("count"),
            F.sum("pm25").alias("sum"),
            F.max("pm25").alias("max"),
        )
    )
    level = F.get(
        F.lit(["day", "city", "country", "all"]), F.bit_count(F.grouping_id())
    )
    totals = station_days.rollup("country", "city", "date").agg(
        level.alias("level"),
        F.sum("count").alias("reading_count"),
        F.count_distinct("name").alias("station_count"),
        (F.sum("sum") / F.sum("count")).alias("mean_pm25"),
        F.max("max").alias("max_pm25"),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def pollution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PM2.5 by day and city, with city and country subtotals and a grand total."""
    return pm25_rollup(POLLUTION.read(spark, data_dir))


def find_pollution_episodes(
    pollution: DataFrame, threshold: float = 25, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days on which a city's mean PM2.5 exceeded `threshold`."""
    exceedances = daily_means(pollution).filter(F.col("mean_pm25") > threshold)
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("city").orderBy("date")
    )
    runs = (
        exceedances.withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("mean_pm25").alias("peak_pm25"),
        )
    )
    return runs.filter(F.col("day_count") >= min_days).drop("run")


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's multi-day episodes of mean PM2.5 above 25 micrograms per cubic meter."""
    return find_pollution_episodes(POLLUTION.read(spark, data_dir))


def city_conditions(
    pollution: DataFrame, weather: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Summarize the three feeds per city and hour, using a union so one aggregation suffices."""

    def select_measures(readings: DataFrame, feed: str, *measures: str) -> DataFrame:
        values = [null_if_out_of_range(name).alias(name) for name in measures]
        return filter_has_city(filter_valid_time(readings)).select(
            "city", "hour_start", F.lit(feed).alias("feed"), *values
        )

    combined = (
        select_measures(pollution, "pollution", "pm25")
        .unionByName(
            select_measures(
                weather, "weather", "weather_temperature", "weather_windspeed"
            ),
            True,
        )
        .unionByName(select_measures(sensors, "sensor", "dust"), True)
    )
    feeds = ("pollution", "weather", "sensor")
    return combined.groupBy("city", "hour_start").agg(
        *[F.count_if(F.col("feed") == feed).alias(f"{feed}_rows") for feed in feeds],
        F.avg("pm25").alias("mean_pm25"),
        F.avg("weather_temperature").alias("mean_temperature"),
        to_kmh(F.avg("weather_windspeed")).alias("mean_wind_kmh"),
        F.avg("dust").alias("mean_dust"),
    )


def hourly_city_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the `city_conditions`."""
    feeds = [feed.read(spark, data_dir) for feed in (POLLUTION, WEATHER, SENSOR)]
    return materialize(city_conditions(*feeds), output)


def pm25_by_wind_sector(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Average PM2.5 per city and compass `sector`, using each hour's latest wind direction."""
    join_keys = ["city", "hour_start"]
    reports = filter_has_city(
        filter_valid_time(filter_valid_measure(weather, "weather_winddeg"))
    )
    latest_wind = latest_per_key(
        reports, join_keys, ["reading_time", *UPLOAD_ORDER], ["weather_winddeg"]
    )
    hourly_totals = (
        filter_city_pm25(pollution)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("count"), F.sum("pm25").alias("sum"))
    )
    return (
        hourly_totals.join(latest_wind, join_keys)
        .groupBy("city", compass_sector(F.col("weather_winddeg")).alias("sector"))
        .agg(
            F.sum("count").alias("reading_count"),
            (F.sum("sum") / F.sum("count")).alias("mean_pm25"),
        )
    )


def pollution_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's mean PM2.5 by wind direction."""
    return pm25_by_wind_sector(
        POLLUTION.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )


def with_latest_weather(
    readings: DataFrame, weather: DataFrame, max_age_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """As-of join each reading to its city's latest weather within `max_age_seconds`, if any."""
    reports = filter_has_city(filter_valid_time(weather)).select(
        "city",
        "reading_time",
        *UPLOAD_ORDER,
        "name",
        "weather_temperature",
        "weather_windspeed",
    )
    keyed_readings = with_time_columns(readings).withColumn(
        "city", city_of(F.col("location_name"))
    )
    joined = join_as_of(
        keyed_readings, reports, "city", "reading_time", max_age_seconds, UPLOAD_ORDER
    )
    report = F.col("event")
    return joined.select(
        *readings.columns,
        report["reading_time"].alias("weather_time"),
        report["name"].alias("weather_name"),
        report["weather_temperature"].alias("temperature"),
        to_kmh(report["weather_windspeed"]).alias("wind_speed_kmh"),
    )


def pollution_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollution reading with its city's latest weather from the preceding two hours."""
    joined = with_latest_weather(
        POLLUTION.read(spark, data_dir), WEATHER.read(spark, data_dir)
    )
    weather_columns = ["weather_time", "weather_name", "temperature", "wind_speed_kmh"]
    return joined.select("file_key", "line_no", "pm25", *weather_columns)
