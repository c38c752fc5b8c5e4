"""Event-time streaming jobs: hourly aggregation, deduplication and interval joins.

They process readings uploaded within 48 hours. State is kept in date-partitioned tables, and each
batch reads only the partitions it needs. Nothing is held in memory between batches, and results
do not depend on file order or batch size.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.measures import to_kmh
from airledger.functions.text import null_if_empty
from airledger.functions.times import (
    HOUR_SECONDS,
    seconds_between,
    time_bucket_index,
    utc_day,
)
from airledger.operators.lookup import Lookup
from airledger.operators.readings import (
    filter_has_city,
    filter_valid_measure,
    filter_timely,
)
from airledger.sinks.batches import DayPartitionedLog, append_batch, read_appended
from airledger.sinks.stored_table import StoredTable
from airledger.streaming.arrivals import MAX_DELAY_SECONDS, Arrivals

# A (location, hour) join key that can produce more pairs than this is salted across tasks.
PAIRS_PER_SALT_BUCKET = 1_000_000

_HOURLY_STATS_SCHEMA = "city string, hour_start timestamp, reading_count bigint, mean_pm25 double, max_pm25 double"
_READING_SCHEMA = "name string, reading_time timestamp, location_name string, pm25 double, pm10 double"
_BUFFER_SCHEMA = """
    location_name string, reading_time timestamp, file_key string, line_no bigint,
    is_weather boolean, pm25 double, temperature double, wind_speed_kmh double
"""
_PAIR_SCHEMA = """
    file_key string, line_no bigint, weather_file_key string, weather_line_no bigint,
    pm25 double, temperature double, wind_speed_kmh double
"""


def city_hours(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by `start_city_hours`, partitioned by date."""
    return StoredTable(
        spark, f"{output}/hours", _HOURLY_STATS_SCHEMA, utc_day(F.col("hour_start"))
    )


def start_city_hours(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Maintain hourly PM2.5 statistics per city in `hours`, including incomplete hours."""
    table = city_hours(spark, output)
    reading_count = F.col("reading_count")

    def merge_hourly_stats(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy("city", "hour_start").agg(
            F.sum(reading_count).alias("reading_count"),
            (F.sum(reading_count * F.col("mean_pm25")) / F.sum(reading_count)).alias(
                "mean_pm25"
            ),
            F.max("max_pm25").alias("max_pm25"),
        )

    def update_hourly_stats(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        hourly_df = (
            filter_has_city(filter_valid_measure(batch_df, "pm25"))
            .groupBy("city", "hour_start")
            .agg(
                F.count("*").alias("reading_count"),
                F.avg("pm25").alias("mean_pm25"),
                F.max("pm25").alias("max_pm25"),
            )
        )
        table.merge(hourly_df, merge_hourly_stats, batch_id=batch_id)

    return [arrivals.start_on_time(spark, update_hourly_stats, output, "hours")]


def read_deduplicated_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows appended so far by `start_deduplicating`."""
    return read_appended(spark, f"{output}/readings", _READING_SCHEMA)


def start_deduplicating(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> list[StreamingQuery]:
    """Deduplicate pollution readings, appending the first occurrence of each to `readings`.

    Duplicates within a batch are combined map-side before the shuffle. The same shuffle also
    matches each reading against any duplicate in the existing date partitions.
    """
    readings_log = DayPartitionedLog(spark, f"{output}/readings", _READING_SCHEMA)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = batch_df.select(
            null_if_empty(F.col("name")).alias("name"),
            "reading_time",
            null_if_empty(F.col("location_name")).alias("location_name"),
            "pm25",
            "pm10",
        )
        days = batch_df.agg(F.collect_set(utc_day(F.col("reading_time")))).first()[0]
        existing_df = readings_log.before(batch_id, days).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = readings_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df
        )
        distinct_df = combined_df.groupBy(*readings_df.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        readings_log.append(distinct_df.filter("is_new").drop("is_new"), batch_id)

    return [arrivals.start_on_time(spark, deduplicate_batch, output, "readings")]


def read_weather_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows appended so far by `start_pairing`."""
    return read_appended(spark, f"{output}/pairs", _PAIR_SCHEMA)


def _find_skewed_hours(rows: DataFrame, pairs_per_lane: int) -> Lookup:
    """Return the number of salt buckets (`lanes`) for each skewed (location, hour) key.

    An hour can only be skewed if its day is, so days are counted first. There are nearly as many
    hourly keys as rows, and counting them all would cost another full shuffle.
    """
    n_readings = F.count_if(~F.col("is_weather"))
    n_reports = F.count_if("is_weather")
    n_buckets = F.least(
        n_readings, F.ceil(n_readings / pairs_per_lane * n_reports)
    ).alias("lanes")

    def find_skewed_keys(rows: DataFrame, period: str) -> Lookup:
        return Lookup.of(
            rows.groupBy("location_name", period).agg(n_buckets).filter("lanes > 1")
        )

    rows = rows.withColumn("day", F.floor(F.col("hour") / 24))
    skewed_days = find_skewed_keys(rows, "day")
    rows = (
        skewed_days.attach(rows, ["location_name", "day"], "semi")
        if skewed_days.row_count
        else rows.limit(0)
    )
    return find_skewed_keys(rows, "hour")


def new_pairs(
    new: DataFrame, held: DataFrame, pairs_per_lane: int = PAIRS_PER_SALT_BUCKET
) -> DataFrame:
    """Join readings to weather reports, returning the pairs with at least one side from `new`.

    `held` contains the rows buffered by earlier batches. The join key includes the hour, so each
    reading is compared with only two hours of reports. Skewed keys are salted: readings are hashed
    into salt buckets and reports are replicated to every bucket.
    """
    is_weather = F.col("is_weather")
    hour = time_bucket_index(F.col("reading_time"), HOUR_SECONDS)
    join_hours = F.when(is_weather, F.array(hour, hour + 1)).otherwise(F.array(hour))
    df = new.withColumn("is_new", F.lit(True))
    df = df.unionByName(held.withColumn("is_new", F.lit(False)))
    df = df.withColumn("hour", F.explode(join_hours))
    join_keys = ["location_name", "hour"]
    df = (
        _find_skewed_hours(df, pairs_per_lane)
        .attach(df, join_keys)
        .fillna(1, ["lanes"])
    )

    salt = F.pmod(F.xxhash64("file_key", "line_no"), "lanes").alias("lane")
    pollution_df = df.filter(~is_weather).select(
        *join_keys, salt, "is_new", "reading_time", "file_key", "line_no", "pm25"
    )
    weather_df = df.filter(is_weather).select(
        *join_keys,
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        F.col("is_new").alias("is_new_report"),
        F.col("reading_time").alias("weather_time"),
        F.col("file_key").alias("weather_file_key"),
        F.col("line_no").alias("weather_line_no"),
        "temperature",
        "wind_speed_kmh",
    )
    salted_keys = [*join_keys, "lane"]
    pairs_df = pollution_df.filter("is_new").join(weather_df, salted_keys)
    pairs_df = pairs_df.union(
        pollution_df.filter("NOT is_new").join(
            weather_df.filter("is_new_report"), salted_keys
        )
    )
    report_age = seconds_between(F.col("weather_time"), F.col("reading_time"))
    return pairs_df.filter((report_age >= 0) & (report_age < HOUR_SECONDS)).select(
        "file_key",
        "line_no",
        "weather_file_key",
        "weather_line_no",
        "pm25",
        "temperature",
        "wind_speed_kmh",
    )


def start_pairing(
    spark: SparkSession, pollution: Arrivals, weather: Arrivals, output: str
) -> list[StreamingQuery]:
    """Join each pollution reading to its location's weather reports from the hour up to it.

    Matches are appended to `pairs`. Both streams are buffered by date in `held`, so either side
    may arrive first.
    """
    join_buffer = DayPartitionedLog(spark, f"{output}/held", _BUFFER_SCHEMA)

    def read_join_input(arrivals: Arrivals, **columns) -> DataFrame:
        df = filter_timely(arrivals.read(spark), MAX_DELAY_SECONDS).filter(
            F.col("location_name") != ""
        )
        return df.withColumns(columns).select(
            "location_name", "reading_time", "file_key", "line_no", *columns
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = join_buffer.append(batch_df, batch_id)
        candidate_days = [
            day + datetime.timedelta(offset) for day in days for offset in (-1, 0, 1)
        ]
        pairs_df = new_pairs(
            join_buffer.added_by(batch_id, days),
            join_buffer.before(batch_id, candidate_days),
        )
        append_batch(pairs_df, f"{output}/pairs", batch_id)

    pollution_df = read_join_input(
        pollution, is_weather=F.lit(False), pm25=F.col("pm25")
    )
    weather_df = read_join_input(
        weather,
        is_weather=F.lit(True),
        temperature=F.col("weather_temperature"),
        wind_speed_kmh=to_kmh(F.col("weather_windspeed")),
    )
    combined_df = pollution_df.unionByName(weather_df, allowMissingColumns=True)
    return [
        pollution.start_batches(combined_df, join_batch, f"{output}/progress/pairs")
    ]
