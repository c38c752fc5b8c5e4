"""Imputation of each station's hourly PM2.5 across outages of any length.

The model is additive on a log scale: a station's hour-of-day level, an hourly effect shared by all
stations, daily and hourly city effects, and the station's own residual, which decays into a gap
from both sides. Each effect is a mean of the residuals left by the others, so a station needs no
neighbours, but benefits from any that report.

Only a single station's hours, bounded by the date range, must share a partition. Each task sorts
its rows several times, so the partition count scales with the number of hours, including gaps.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.places import city_of
from airledger.functions.text import null_if_empty
from airledger.functions.times import HOUR_SECONDS, time_bucket_index, utc_day
from airledger.models.regression import log_to_concentration, report_errors
from airledger.operators.lookup import Lookup
from airledger.operators.readings import (
    filter_valid_measure,
    filter_has_name,
    filter_timely,
)
from airledger.scratch import materialize, scratch_folder, temporary_tables
from airledger.tables import POLLUTION
from airledger.tasks import get_default_parallelism

MIN_TRAINING_HOURS = 48
HOURS_PER_TASK = 250_000

# Clip log-scale residuals to this bound so that spikes don't propagate to other estimates.
_MAX_RESIDUAL = 1.0
# Shrinkage pseudo-count: means are computed as if this many extra hours had zero residual.
_PRIOR_HOURS = 1.5
# The fraction of a station's residual carried into a gap, and its decay time constant in hours.
_CARRIED, _FADE_HOURS = 0.25, 12


def is_holdout_day() -> Column:
    """Return a predicate that holds out whole days for testing, varying the days by station."""
    return (F.dayofmonth("date") + F.ascii(F.right("name", F.lit(1)))) % 10 == 0


def _nearest_non_null_values(value: Column) -> tuple[Column, Column]:
    """Return `value` forward-filled and backward-filled within each station."""
    windows = (
        Window.partitionBy("name").orderBy(order) for order in ("hour", F.desc("hour"))
    )
    return tuple(F.last(value, ignorenulls=True).over(window) for window in windows)


def _aggregate_observed_hours(pollution: DataFrame) -> DataFrame:
    readings = filter_timely(filter_has_name(filter_valid_measure(pollution, "pm25")))
    grouped = readings.groupBy(
        "name", time_bucket_index(F.col("reading_time"), HOUR_SECONDS).alias("first")
    )
    return grouped.agg(
        F.avg("pm25").alias("pm25"), F.min("location_name").alias("address")
    )


def _estimate_partition_count(observed: DataFrame) -> int:
    """Size partitions for the full series; Spark would use only the observed rows' byte size."""
    spans = observed.groupBy("name").agg(
        (F.max("first") - F.min("first") + 1).alias("hours")
    )
    total_hours = spans.agg(F.sum("hours")).first()[0] or 0
    return max(
        get_default_parallelism(observed), math.ceil(total_hours / HOURS_PER_TASK)
    )


def _build_hourly_grid(observed: DataFrame, held_out: Column) -> DataFrame:
    """Expand each station's time range to one row per hour, with `city` and a nullable `target`."""
    gap_end = F.lead("first").over(Window.partitionBy("name").orderBy("first")) - 1
    observed = observed.withColumn("last", F.coalesce(gap_end, "first"))
    hourly = observed.withColumn("hour", F.explode(F.sequence("first", "last")))
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS)
    observed_pm25 = F.when(F.col("hour") == F.col("first"), F.col("pm25"))
    hourly = hourly.withColumns(
        {
            "hour_start": hour_start,
            "date": utc_day(hour_start),
            "known_pm25": observed_pm25,
        }
    )
    hourly = hourly.withColumn("target", F.when(~held_out, F.log1p("known_pm25")))

    # The daily mode of the city name is robust to typos and still tracks a relocated station.
    city_name = F.when(
        F.isnotnull("target"), null_if_empty(F.lower(city_of(F.col("address"))))
    )
    city_mode = F.mode(city_name, deterministic=True)
    hourly = hourly.withColumn(
        "n_training", F.count("target").over(Window.partitionBy("name"))
    )
    hourly = hourly.filter(F.col("n_training") >= MIN_TRAINING_HOURS)
    hourly = hourly.withColumn(
        "city", city_mode.over(Window.partitionBy("name", "date"))
    )
    city = F.coalesce(*_nearest_non_null_values(F.col("city"))).alias("city")
    return hourly.select(
        "name", "hour", "hour_start", "date", "known_pm25", "target", city
    )


def _clipped_residual() -> Column:
    residual = F.col("target") - F.col("fitted")
    return F.when(
        F.abs(residual) > _MAX_RESIDUAL, F.signum(residual) * _MAX_RESIDUAL
    ).otherwise(residual)


def _add_station_effect(hourly: DataFrame, window: WindowSpec) -> DataFrame:
    total = F.sum(_clipped_residual()).over(window)
    count = F.count("target").over(window)
    effect = F.coalesce(total / (count + _PRIOR_HOURS), F.lit(0.0))
    return hourly.withColumn("fitted", F.col("fitted") + effect)


def _add_shared_effect(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    effect = (F.sum(_clipped_residual()) / (F.count("target") + _PRIOR_HOURS)).alias(
        "part"
    )
    effect_lookup = Lookup.of(
        hourly.dropna(subset=["target", *keys]).groupBy(*keys).agg(effect)
    )
    fitted = F.col("fitted") + F.coalesce("part", F.lit(0.0))
    return (
        effect_lookup.attach(hourly, list(keys))
        .withColumn("fitted", fitted)
        .drop("part")
    )


def _decayed_residual(departure: Column) -> Column:
    decay = F.exp(-F.abs(departure["hour"] - F.col("hour")) / _FADE_HOURS)
    return F.coalesce(_CARRIED * decay * departure["size"], F.lit(0.0))


def impute_hourly_series(
    pollution: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return a complete hourly `pm25` series for each station with enough training data.

    `known_pm25` is the observed value, and `is_filled` flags hours without one. `filled_pm25` is
    the estimate for missing hours and for those matching `held_out`, a predicate on `name` and
    `date` that excludes rows from training. `median_pm25`, the station's training median, is the
    baseline.
    """
    station_window = Window.partitionBy("name")
    hour_of_day_window = Window.partitionBy("name", F.col("hour") % 24)
    observed = materialize(_aggregate_observed_hours(pollution))
    num_partitions = _estimate_partition_count(observed)
    held_out = F.lit(False) if held_out is None else held_out
    hourly = _build_hourly_grid(observed.repartition(num_partitions, "name"), held_out)
    hourly = hourly.withColumn(
        "median_pm25", F.median(F.expm1("target")).over(station_window)
    )
    hourly = hourly.withColumn("fitted", F.log1p("median_pm25"))
    hourly = materialize(_add_station_effect(hourly, hour_of_day_window))
    for keys in (["hour"], ["city", "date"], ["city", "hour"]):
        hourly = _add_shared_effect(hourly, keys)
    hourly = _add_station_effect(
        _add_station_effect(hourly.repartition(num_partitions, "name"), station_window),
        hour_of_day_window,
    )

    residual = F.when(
        F.isnotnull("target"), F.struct("hour", _clipped_residual().alias("size"))
    )
    estimate = log_to_concentration(
        F.col("fitted")
        + sum(map(_decayed_residual, _nearest_non_null_values(residual)))
    )
    return hourly.withColumn(
        "filled_pm25", F.when(F.isnull("target"), estimate)
    ).select(
        "name",
        "hour_start",
        F.coalesce("known_pm25", "filled_pm25").alias("pm25"),
        F.isnull("known_pm25").alias("is_filled"),
        "known_pm25",
        "filled_pm25",
        "median_pm25",
    )


def fill_station_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return estimates for all missing hours and for the holdout set (every tenth day).

    Writes the imputed `series` and the holdout `errors` under `output`.
    """
    output = output or scratch_folder(spark, "gaps")
    with temporary_tables():
        series = impute_hourly_series(POLLUTION.read(spark, data_dir), is_holdout_day())
        estimated = materialize(series, f"{output}/series").dropna(subset="filled_pm25")
    test_df = estimated.filter("NOT is_filled")
    report_errors(
        test_df, "known_pm25", ["filled_pm25", "median_pm25"], f"{output}/errors"
    )
    return estimated.select("name", "hour_start", "known_pm25", "filled_pm25")
