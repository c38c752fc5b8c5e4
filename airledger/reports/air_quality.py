"""Daily air quality reports: a per-station index and an interpolated PM2.5 grid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.measures import is_valid, null_if_out_of_range
from airledger.operators.interpolation import inverse_distance_grid
from airledger.operators.readings import (
    filter_has_position,
    filter_valid_measure,
    filter_has_name,
    filter_valid_time,
)
from airledger.reports.stations import MIN_HOURS_PER_DAY
from airledger.scratch import materialize, scratch_folder
from airledger.sinks.folders import date_in, write_partitions
from airledger.storage import literal
from airledger.tables import POLLUTION

# Upper bounds of each pollutant's bands 1 to 5, as daily means in micrograms per cubic meter.
BAND_LIMITS = {"pm25": (10, 20, 25, 50, 75), "pm10": (20, 40, 50, 100, 150)}

# Exceeding a limit by no more than this is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-6


def _band(pollutant: str) -> Column:
    mean = F.col(f"mean_{pollutant}")
    return sum(
        (
            (mean - limit > _ROUNDING_TOLERANCE).cast("int")
            for limit in BAND_LIMITS[pollutant]
        ),
        1,
    )


def air_quality_index(pollution: DataFrame) -> DataFrame:
    """Compute each station's daily means, index (the highest band) and dominant pollutant.

    Clock hours are weighted equally, regardless of their reading counts. A pollutant with too few
    hours has a null mean and band. The index is null if all bands are null.
    """
    readings = filter_valid_time(
        filter_has_name(pollution).filter(is_valid("pm25") | is_valid("pm10"))
    )
    hourly_means = readings.groupBy("name", "date", "hour_start").agg(
        *(
            F.avg(null_if_out_of_range(pollutant)).alias(pollutant)
            for pollutant in BAND_LIMITS
        )
    )
    mean_columns = [
        F.when(F.count(pollutant) >= MIN_HOURS_PER_DAY, F.avg(pollutant)).alias(
            f"mean_{pollutant}"
        )
        for pollutant in BAND_LIMITS
    ]
    pm25_band, pm10_band = map(_band, BAND_LIMITS)
    aqi = F.greatest(pm25_band, pm10_band)
    main_pollutant = (
        F.when(pm25_band == pm10_band, "both")
        .when(pm25_band == aqi, "pm25")
        .when(pm10_band == aqi, "pm10")
    )
    daily_means = hourly_means.groupBy("name", "date").agg(*mean_columns)
    return daily_means.withColumns({"air_index": aqi, "main_pollutant": main_pollutant})


def daily_air_quality_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the `air_quality_index` of all pollution stations."""
    return materialize(air_quality_index(POLLUTION.read(spark, data_dir)), output)


def interpolate_pm25_grid(
    pollution: DataFrame,
    radius_km: float = 5,
    cells_per_degree: int = 50,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate the sites' daily mean PM2.5 onto a grid by inverse distance weighting."""
    readings = filter_valid_time(
        filter_has_position(filter_valid_measure(pollution, "pm25"))
    )
    site_means = readings.groupBy("date", "latitude", "longitude").agg(
        F.avg("pm25").alias("pm25")
    )
    return inverse_distance_grid(
        site_means, "pm25", ["date"], radius_km, cells_per_degree, min_distance_km
    )


def map_daily_pm25(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the PM2.5 grid to Parquet, overwriting the affected date partitions, and return it."""
    root = output or scratch_folder(spark, "map")
    grid = interpolate_pm25_grid(POLLUTION.read(spark, data_dir))
    written = write_partitions(grid, root, "date", format="parquet")
    stored_grid = spark.read.schema(grid.schema).parquet(literal(root))
    return stored_grid.filter(date_in(written.days)).select(*grid.columns)
