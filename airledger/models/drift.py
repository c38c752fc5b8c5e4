"""Detection of gradual drift in low-cost sensors relative to nearby devices."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.measures import null_if_out_of_range
from airledger.functions.times import day_of_text, utc_day
from airledger.operators.lookup import Lookup
from airledger.operators.readings import (
    filter_has_city,
    filter_valid_measure,
    filter_has_name,
    filter_timely,
)
from airledger.scratch import materialize, materialize_with_metrics
from airledger.tables import POLLUTION, SENSOR

MIN_DAYS = 7
# Below this fraction of its original gain, a sensor's signal is too weak to correct.
MIN_GAIN = 0.1

_MIN_HOURS_PER_DAY = 6
_MIN_DRIFTING_DAYS = 4
_MIN_PEER_SENSORS = 3
_ADDRESS_HOUR_KEYS = ["city", "location_name", "hour_start"]
_CITY_HOUR_KEYS = ["city", "hour_start"]
_CONFOUNDERS = ("humidity", "expected")


def _hourly_log_means(
    readings: DataFrame, measure: str, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Average `measure` on a log scale, where a gain error becomes an additive offset."""
    valid_readings = filter_has_city(
        filter_timely(filter_valid_measure(readings, measure))
    )
    return materialize(
        valid_readings.groupBy(*keys).agg(
            F.avg(F.log1p(measure)).alias("level"), *extra_aggs
        )
    )


def _aggregate_city_levels(hourly: DataFrame, min_count: int) -> DataFrame:
    levels = hourly.groupBy(*_CITY_HOUR_KEYS).agg(
        F.percentile_approx("level", 0.5).alias("city_level"),
        F.count("*").alias("count"),
    )
    return levels.filter(F.col("count") >= min_count).drop("count")


def _daily_peer_differences(
    sensor_hours: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Compute `gap`, the median log difference in shared hours, per sensor, day and peer group."""
    address_lookup = Lookup.of(
        station_hours.withColumnRenamed("level", "address_level")
    )
    city_levels = _aggregate_city_levels(station_hours, 1).join(
        _aggregate_city_levels(sensor_hours, _MIN_PEER_SENSORS).withColumnRenamed(
            "city_level", "sensor_level"
        ),
        _CITY_HOUR_KEYS,
        "full",
    )
    hourly = Lookup.of(city_levels).attach(
        address_lookup.attach(sensor_hours, _ADDRESS_HOUR_KEYS), _CITY_HOUR_KEYS
    )
    peer_levels = F.stack(
        F.lit(3),
        *(F.lit("stations at the address"), F.col("address_level")),
        *(F.lit("stations in the city"), F.col("city_level")),
        *(F.lit("sensors in the city"), F.col("sensor_level")),
    )
    return (
        hourly.select(
            "name",
            "hour_start",
            "level",
            "humidity",
            peer_levels.alias("peers", "expected"),
        )
        .dropna(subset="expected")
        .groupBy("name", "peers", utc_day(F.col("hour_start")).alias("date"))
        .agg(
            F.median(F.col("level") - F.col("expected")).alias("gap"),
            F.avg("expected").alias("expected"),
            F.avg("humidity").alias("humidity"),
            F.count("*").alias("hours"),
        )
        .filter(F.col("hours") >= _MIN_HOURS_PER_DAY)
    )


def _select_best_peers(peer_diffs: DataFrame) -> DataFrame:
    """Keep one peer group per sensor, since switching groups would look like a step change.

    Groups are ranked by the number of days they cover, weighted in favour of closer peers.
    """
    proximity_weight = F.when(F.col("peers").endswith("address"), 1.5).when(
        F.col("peers").startswith("stations"), 1.25
    )
    score = F.count("*").over(Window.partitionBy("name", "peers")) * F.coalesce(
        proximity_weight, F.lit(1.0)
    )
    best_peers = F.max_by("peers", F.struct("merit", "peers")).over(
        Window.partitionBy("name")
    )
    scored = peer_diffs.withColumn("merit", score).withColumn("best", best_peers)
    return scored.filter(F.col("peers") == F.col("best")).drop("merit", "best")


def compute_daily_excess(sensors: DataFrame, pollution: DataFrame) -> DataFrame:
    """Compute each sensor's daily log ratio to its `peers`.

    Healthy sensors also read high in humid and in clean air. These effects are estimated from
    day-to-day differences, where drift is negligible, and subtracted when the peers are stations.
    """
    humidity = F.avg(null_if_out_of_range("humidity")).alias("humidity")
    sensor_hours = _hourly_log_means(
        filter_has_name(sensors), "dust", ["name", *_ADDRESS_HOUR_KEYS], humidity
    )
    peer_diffs = _select_best_peers(
        _daily_peer_differences(
            sensor_hours, _hourly_log_means(pollution, "pm25", _ADDRESS_HOUR_KEYS)
        )
    )

    sensor_window = Window.partitionBy("name")
    columns = [*_CONFOUNDERS, "gap"]
    first_diffs = [
        F.coalesce(
            F.col(name) - F.lag(name).over(sensor_window.orderBy("date")), F.lit(0.0)
        )
        for name in columns
    ]
    diff_array = F.col("steps")
    has_station_peers = F.col("peers").startswith("stations")
    products = {
        f"{i}{j}": F.coalesce(
            F.sum(F.when(has_station_peers, diff_array[i] * diff_array[j])), F.lit(0.0)
        )
        for i in range(len(_CONFOUNDERS))
        for j in range(len(columns))
    }
    peer_diffs, sums = materialize_with_metrics(
        peer_diffs.withColumn("steps", F.array(*first_diffs)), **products
    )
    normal_equations = np.reshape(
        [sums[name] for name in products], (len(_CONFOUNDERS), len(columns))
    )
    slopes = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0]

    confounder_effect = sum(
        float(slope)
        * F.coalesce(F.col(name) - F.avg(name).over(sensor_window), F.lit(0.0))
        for name, slope in zip(_CONFOUNDERS, slopes)
    )
    excess = F.col("gap") - F.when(has_station_peers, confounder_effect).otherwise(0)
    return peer_diffs.select("name", "peers", "date", excess.alias("excess"))


def fit_drift_onsets(excess: DataFrame) -> DataFrame:
    """Fit a hinge regression per sensor: constant up to `drift_start` and linear afterwards.

    Every day is a candidate changepoint. Each least-squares fit needs only running sums over the
    later days, so all candidates are evaluated in one pass.
    """
    sensor_window = Window.partitionBy("name")
    day_index = (
        F.unix_date("date") - F.min(F.unix_date("date")).over(sensor_window)
    ).cast("double")
    daily = excess.withColumns(
        {
            "t": day_index,
            "y": F.exp(F.col("excess") - F.avg("excess").over(sensor_window)),
        }
    )
    t, y = F.col("t"), F.col("y")

    def sum_later_days(value: Column) -> Column:
        return F.sum(value).over(
            sensor_window.orderBy(F.desc("t")).rowsBetween(
                Window.unboundedPreceding, -1
            )
        )

    sums = daily.withColumns(
        {
            "days_compared": F.count("*").over(sensor_window),
            "mean": F.avg(y).over(sensor_window),
            "variance": F.var_pop(y).over(sensor_window),
            "span": F.max(t).over(sensor_window) - t,
            "n": sum_later_days(F.lit(1)),
            "sum_t": sum_later_days(t),
            "sum_tt": sum_later_days(t * t),
            "sum_y": sum_later_days(y),
            "sum_ty": sum_later_days(t * y),
        }
    )
    count = F.col("days_compared")
    mean = F.col("mean")
    n = F.col("n")
    hinge_sum = F.col("sum_t") - n * t
    hinge_scatter = (
        F.col("sum_tt")
        - 2 * t * F.col("sum_t")
        + n * t * t
        - hinge_sum * hinge_sum / count
    )
    covariance = F.col("sum_ty") - t * F.col("sum_y") - hinge_sum * mean
    slope = F.try_divide(covariance, hinge_scatter)
    daily_change = F.try_divide(slope, mean - slope * hinge_sum / count)
    r_squared = F.try_divide(slope * covariance, F.col("variance") * count)
    fit = F.struct(
        F.coalesce(r_squared, F.lit(0.0)).alias("explained"),
        F.col("date").alias("drift_start"),
        daily_change.alias("daily_change"),
        (daily_change * F.col("span")).alias("total_change"),
    )
    is_valid_onset = (count >= MIN_DAYS) & (n >= _MIN_DRIFTING_DAYS)
    best_fits = sums.groupBy("name", "peers", "days_compared").agg(
        F.max(F.when(is_valid_onset, fit)).alias("fit")
    )
    return best_fits.select("name", "peers", "days_compared", "fit.*")


def sensor_drift(
    sensors: DataFrame,
    pollution: DataFrame,
    min_change: float = 0.35,
    min_explained: float = 0.7,
) -> DataFrame:
    """Assign each sensor a `verdict`: 'drifting', 'steady' or 'unknown' (too few days with peers).

    `daily_change` and `total_change` are fractions of the pre-drift level. `explained` is the
    fraction of daily variance explained by the fit (R-squared), which separates drift from noise.
    For a drifting sensor, `drift_start` is its last healthy day.
    """
    fits = fit_drift_onsets(compute_daily_excess(sensors, pollution))
    is_drifting = (F.abs("total_change") >= min_change) & (
        F.col("explained") >= min_explained
    )
    verdict = (
        F.when(is_drifting, "drifting")
        .when(F.isnotnull("explained"), "steady")
        .otherwise("unknown")
    )
    return (
        filter_has_name(sensors)
        .select("name")
        .distinct()
        .join(fits, "name", "left")
        .select(
            "name",
            verdict.alias("verdict"),
            F.when(is_drifting, F.col("drift_start")).alias("drift_start"),
            "daily_change",
            "total_change",
            "explained",
            "peers",
            F.coalesce("days_compared", F.lit(0)).alias("days_compared"),
        )
    )


def remove_drift(sensors: DataFrame, drift: DataFrame) -> DataFrame:
    """Add the sensor's daily `gain` and the drift-corrected `steady_dust` to each reading.

    `drift` is the output of `sensor_drift`. The gain is 1 for non-drifting sensors, and null for
    undated readings from drifting ones. `steady_dust` is null if dust or gain is invalid.
    """
    drifting = drift.filter(F.col("verdict") == "drifting")
    onsets = drifting.select(
        "name", F.struct("drift_start", "daily_change").alias("onset")
    )
    days_since_onset = F.datediff(
        day_of_text(F.col("time_date")), F.col("onset.drift_start")
    )
    gain = F.when(F.isnull("onset") | (days_since_onset <= 0), 1.0).otherwise(
        1 + F.col("onset.daily_change") * days_since_onset
    )
    with_gain = (
        Lookup.of(onsets).attach(sensors, "name").withColumn("gain", gain).drop("onset")
    )
    corrected_dust = F.when(
        F.col("gain") >= MIN_GAIN, null_if_out_of_range("dust") / F.col("gain")
    )
    return with_gain.withColumn("steady_dust", corrected_dust)


def detect_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each sensor's dust readings, and report its onset and rate."""
    return sensor_drift(SENSOR.read(spark, data_dir), POLLUTION.read(spark, data_dir))
