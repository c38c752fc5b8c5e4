"""Calibration for low-cost sensors, which read high, especially in humid air, and can drift."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.measures import null_if_out_of_range
from airledger.functions.times import utc_day
from airledger.models.regression import log_to_concentration, fit_linear, report_errors
from airledger.operators.readings import filter_valid_measure, filter_valid_time
from airledger.scratch import materialize, materialize_with_metrics, scratch_folder
from airledger.tables import POLLUTION, SENSOR

# Days of the month divisible by this are held out as the test set.
TEST_DAY_STEP = 5

_ADDRESS_HOUR_KEYS = ["location_name", "hour_start"]
_FEATURES = ("log_dust", "faintness", "dampness", "dampness_squared")
_REFERENCE_HUMIDITY = 65.0
# A day counts as drifted if its log ratio to the station is further than this from the median.
_HEALTHY_SENSOR_TOLERANCE = 0.35


def _group_by_address_hour(readings: DataFrame, measure: str) -> GroupedData:
    return (
        filter_valid_time(filter_valid_measure(readings, measure))
        .filter(F.col("location_name") != "")
        .groupBy(*_ADDRESS_HOUR_KEYS)
    )


def build_hourly_features(sensors: DataFrame) -> DataFrame:
    """Compute mean dust and model features per address and hour. No station data is required."""
    hourly = _group_by_address_hour(sensors, "dust").agg(
        F.avg("dust").alias("mean_dust"),
        F.avg(null_if_out_of_range("humidity")).alias("humidity"),
    )
    centred_humidity = (
        F.coalesce("humidity", F.lit(_REFERENCE_HUMIDITY)) - _REFERENCE_HUMIDITY
    ) / 100
    return hourly.withColumns(
        {
            "date": utc_day(F.col("hour_start")),
            "log_dust": F.log1p("mean_dust"),
            "faintness": 1 / (5 + F.col("mean_dust")),
            "dampness": centred_humidity,
            "dampness_squared": centred_humidity * centred_humidity,
        }
    )


def apply_calibration(model: PipelineModel, hourly: DataFrame) -> DataFrame:
    """Add `calibrated_pm25` to `build_hourly_features` output, using a model from `calibrate`."""
    calibrated_pm25 = log_to_concentration(F.col("log_dust") + F.col("prediction"))
    return model.transform(hourly).select(
        *hourly.columns, calibrated_pm25.alias("calibrated_pm25")
    )


def calibrate(sensors: DataFrame, pollution: DataFrame, output: str) -> DataFrame:
    """Fit and evaluate a sensor calibration against reference stations at the same address.

    A single linear model of dust and humidity applies to all sensors, co-located or not.
    Writes `model`, `calibrated` (all sensor hours) and `errors` under `output`, and returns the
    hourly test rows that have a reference value.
    """
    stations = _group_by_address_hour(pollution, "pm25").agg(
        F.avg("pm25").alias("reference_pm25")
    )
    is_test = F.dayofmonth("date") % TEST_DAY_STEP == 0
    target = F.when(~is_test, F.log1p("reference_pm25") - F.col("log_dust"))
    hourly, metrics = materialize_with_metrics(
        build_hourly_features(sensors)
        .join(stations, _ADDRESS_HOUR_KEYS, "left")
        .withColumn("target", target),
        usual=F.percentile_approx("target", 0.5),
    )

    day_ratio = F.median("target").over(Window.partitionBy("location_name", "date"))
    examples = hourly.dropna(subset="target").withColumns(
        {"day_ratio": day_ratio, "weight": F.lit(1.0)}
    )
    model = fit_linear(
        examples.filter(
            F.abs(F.col("day_ratio") - F.lit(metrics["usual"]))
            <= _HEALTHY_SENSOR_TOLERANCE
        ),
        _FEATURES,
    )
    model.write().overwrite().save(f"{output}/model")
    calibrated = apply_calibration(model, hourly).select(
        *_ADDRESS_HOUR_KEYS, "date", "mean_dust", "reference_pm25", "calibrated_pm25"
    )
    test_df = (
        materialize(calibrated, f"{output}/calibrated")
        .filter(is_test)
        .dropna(subset="reference_pm25")
    )
    report_errors(
        test_df, "reference_pm25", ["mean_dust", "calibrated_pm25"], f"{output}/errors"
    )
    return test_df.drop("date")


def calibrate_sensor_dust(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `calibrate` and return the raw, calibrated and reference values for the test hours."""
    output = output or scratch_folder(spark, "calibration")
    return calibrate(
        SENSOR.read(spark, data_dir), POLLUTION.read(spark, data_dir), output
    )
