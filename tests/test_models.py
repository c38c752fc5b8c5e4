"""Model tests on held-out data, synthetic readings with known ground truth, and empty input."""

import json
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from airledger.catalog import REPORTS
from airledger.models.calibration import (
    apply_calibration,
    calibrate,
    calibrate_sensor_dust,
    build_hourly_features,
)
from airledger.models.city_days import (
    forecast_city_pm25,
    forecast_dust,
    estimate_visitor_effect,
)
from airledger.models.drift import detect_sensor_drift
from airledger.models.imputation import impute_visitor_estimates
from airledger.models.profiles import cluster_station_profiles, daily_profiles
from airledger.tables import POLLUTION, SENSOR, WEATHER, read_table
from tests.awkward_tables import write_tables
from tests.support import make_reading, collect_sorted_rows


def mean_absolute_error(pdf, prediction_col: str, label_col: str) -> float:
    return (pdf[prediction_col] - pdf[label_col]).abs().mean()


def test_visitor_effect_recovers_coefficients_unless_features_are_collinear(
    spark, tmp_path
):
    rng = random.Random(1)
    tables = {
        "pollution_readings": [],
        "weather_readings": [],
        "estimate_responses": [],
    }
    for day in range(8):
        visitors = {city: rng.randrange(100, 900) for city in "ABC"}
        body = json.dumps(
            {
                "info": [
                    {"name": city, "estimated_no_people": n}
                    for city, n in visitors.items()
                ]
            }
        )
        tables["estimate_responses"].append(
            {"request_date": f"2024-03-0{day + 1}", "status": 200, "body": body}
        )
        for city_index, city in enumerate(visitors):
            wind = rng.uniform(0, 9)
            temperature = rng.uniform(0, 20)
            pm25 = (
                50 * city_index
                + 20
                + 3 * math.log(visitors[city])
                - 2 * wind
                + 0.5 * temperature
            )
            reading_args = (city, f"s, {city}", 24 * day)
            tables["pollution_readings"].append(make_reading(*reading_args, pm25=pm25))
            tables["weather_readings"].append(
                make_reading(
                    *reading_args,
                    weather_windspeed=wind,
                    weather_temperature=temperature,
                )
            )
    data_dir = write_tables(tmp_path, tables)
    pollution_df = POLLUTION.read(spark, data_dir)
    weather_df = WEATHER.read(spark, data_dir)
    responses_df = read_table(spark, data_dir, "estimate_responses")

    coefficients = {
        row.term: row.coefficient
        for row in estimate_visitor_effect(
            pollution_df, weather_df, responses_df
        ).collect()
    }
    assert coefficients == pytest.approx(
        {"log_visitors": 3, "wind": -2, "temperature": 0.5}
    )
    for temperature in (F.lit(0.1), F.col("weather_windspeed") * 2 + 1):
        effect_df = estimate_visitor_effect(
            pollution_df,
            weather_df.withColumn("weather_temperature", temperature),
            responses_df,
        )
        assert (
            collect_sorted_rows(effect_df, "coefficient", "observations")
            == [(None, 24)] * 3
        )


def test_forecast_beats_previous_day_baseline_without_target_leakage(
    spark, tmp_path, ordinary_tables
):
    test_pdf = forecast_city_pm25(
        spark, ordinary_tables, str(tmp_path / "1")
    ).toPandas()
    assert len(test_pdf) >= 50 and test_pdf.date.nunique() == 7
    assert mean_absolute_error(
        test_pdf, "predicted_pm25", "actual_pm25"
    ) < 0.9 * mean_absolute_error(test_pdf, "previous_pm25", "actual_pm25")
    assert (
        PipelineModel.load(str(tmp_path / "1/model")).stages[-1].coefficients.norm(2)
        > 0
    )
    assert spark.read.parquet(str(tmp_path / "1/errors")).first().test_rows == len(
        test_pdf
    )

    is_last_day = F.col("time_date").startswith(str(test_pdf.date.max()))
    perturbed_pm25 = F.when(
        is_last_day & F.col("pm25").between(0, 1000), F.col("pm25") / 2
    ).otherwise(F.col("pm25"))
    perturbed_df = POLLUTION.read(spark, ordinary_tables).withColumn(
        "pm25", perturbed_pm25
    )
    covariate_dfs = WEATHER.read(spark, ordinary_tables), read_table(
        spark, ordinary_tables, "estimate_responses"
    )
    rerun_pdf = forecast_dust(
        perturbed_df, *covariate_dfs, str(tmp_path / "2")
    ).toPandas()
    merged_pdf = test_pdf.merge(rerun_pdf, on=["city", "date"])
    assert len(merged_pdf) == len(test_pdf) and np.allclose(
        merged_pdf.predicted_pm25_x, merged_pdf.predicted_pm25_y
    )


def test_calibration_halves_error_without_target_leakage(
    spark, tmp_path, ordinary_tables
):
    test_pdf = (
        calibrate_sensor_dust(spark, ordinary_tables, str(tmp_path / "1"))
        .toArrow()
        .to_pandas()
    )
    assert len(test_pdf) >= 100 and (test_pdf.hour_start.dt.day % 5 == 0).all()
    assert (
        mean_absolute_error(test_pdf, "calibrated_pm25", "reference_pm25")
        < mean_absolute_error(test_pdf, "mean_dust", "reference_pm25") / 2
    )
    calibrated_df = spark.read.parquet(str(tmp_path / "1/calibrated"))
    assert (
        calibrated_df.where("reference_pm25 IS NULL AND calibrated_pm25 >= 0").count()
        > 0
    )

    saved_model = PipelineModel.load(str(tmp_path / "1/model"))
    scored_df = apply_calibration(
        saved_model, build_hourly_features(SENSOR.read(spark, ordinary_tables))
    )
    merged_pdf = test_pdf.merge(
        scored_df.toArrow().to_pandas(), on=["location_name", "hour_start"]
    )
    assert len(merged_pdf) == len(test_pdf) and np.allclose(
        merged_pdf.calibrated_pm25_x, merged_pdf.calibrated_pm25_y
    )

    is_test_day = F.substring("time_date", 9, 2).try_cast("int") % 5 == 0
    perturbed_pm25 = F.when(
        is_test_day & F.col("pm25").between(0, 1000), F.col("pm25") / 2
    ).otherwise(F.col("pm25"))
    perturbed_df = POLLUTION.read(spark, ordinary_tables).withColumn(
        "pm25", perturbed_pm25
    )
    rerun_pdf = (
        calibrate(
            SENSOR.read(spark, ordinary_tables), perturbed_df, str(tmp_path / "2")
        )
        .toArrow()
        .to_pandas()
    )
    merged_pdf = test_pdf.merge(rerun_pdf, on=["location_name", "hour_start"])
    assert len(merged_pdf) == len(test_pdf) and np.allclose(
        merged_pdf.calibrated_pm25_x, merged_pdf.calibrated_pm25_y
    )


def test_imputation_beats_city_median_baseline_on_held_out_days(
    spark, tmp_path, ordinary_tables
):
    predictions_pdf = impute_visitor_estimates(
        spark, ordinary_tables, str(tmp_path)
    ).toPandas()
    lookup_pdf = spark.read.parquet(str(tmp_path / "lookup")).toPandas()
    is_held_out = lookup_pdf.date.map(lambda day: day.day % 10 == 0)
    assert (
        len(predictions_pdf) == (is_held_out | lookup_pdf.is_predicted).sum()
        and lookup_pdf.estimated_no_people.notna().all()
    )
    assert lookup_pdf.is_predicted.sum() == predictions_pdf.known_people.isna().sum()

    medians = (
        lookup_pdf[~is_held_out & ~lookup_pdf.is_predicted]
        .groupby("city")
        .estimated_no_people.median()
    )
    test_pdf = predictions_pdf[predictions_pdf.known_people > 0]
    errors = [
        (prediction / test_pdf.known_people - 1).abs().median()
        for prediction in (test_pdf.predicted_people, test_pdf.city.map(medians))
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_stations_are_assigned_to_nearest_centroid(spark, tmp_path, ordinary_tables):
    clusters_pdf = cluster_station_profiles(
        spark, ordinary_tables, str(tmp_path)
    ).toPandas()
    stations_pdf = clusters_pdf.merge(
        daily_profiles(POLLUTION.read(spark, ordinary_tables)).toPandas()
    )
    profiles = np.stack(stations_pdf.profile)
    centroids = np.stack(
        [
            profiles[stations_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert (
        np.allclose(profiles.mean(axis=1), 1)
        and (profiles.argmax(axis=1) == stations_pdf.peak_hour).all()
    )
    assert (distances.argmin(axis=1) == stations_pdf.cluster).all() and np.allclose(
        distances.min(axis=1), stations_pdf.distance
    )
    assert (stations_pdf.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2
    assert np.allclose(
        [row[1] for row in collect_sorted_rows(spark.read.parquet(str(tmp_path)))],
        centroids,
    )


@pytest.mark.parametrize("peaks", [[3, 3, 3, 3, 8, 8, 13, 20], [5, 5, 17]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, peaks):
    readings = [
        make_reading(
            f"station {station_id}", "s, A", hour, pm25=9.0 if hour == peak else 1.0
        )
        for station_id, peak in enumerate(peaks)
        for hour in range(24)
    ]
    data_dir = write_tables(tmp_path, {"pollution_readings": readings})
    clusters_pdf = cluster_station_profiles(spark, data_dir).toPandas()
    assert sorted(
        clusters_pdf.peak_hour
    ) == peaks and clusters_pdf.cluster.nunique() == len(set(peaks))
    assert np.allclose(clusters_pdf.distance, 0)


def test_detects_injected_drift_with_start_date_and_rate(spark, tmp_path):
    rng = random.Random(2)
    # Sensor name -> (address, drift start day, daily drift rate).
    sensors = {
        "rising": ("1, A", 10, 0.06),
        "fading": ("2, A", 6, -0.03),
        "sound": ("1, A", 0, 0),
        "among sensors": ("1, B", 12, 0.08),
        **{f"peer {n}": (f"{n}, B", 0, 0) for n in range(4)},
        "alone": ("1, C", 5, 0.1),
    }
    pollution_readings, sensor_readings = [], []
    for day in range(24):
        true_pm25 = rng.uniform(15, 60)
        humidity = rng.uniform(40, 95)
        for hour_offset in range(24 * day, 24 * day + 8):
            pollution_readings.append(
                make_reading(
                    "station",
                    "1, A",
                    hour_offset,
                    pm25=true_pm25 * rng.uniform(0.95, 1.05),
                )
            )
            for name, (address, start_day, rate) in sensors.items():
                gain = (
                    (1 + humidity / 100)
                    * (1 + rate * max(0, day - start_day))
                    * rng.uniform(0.95, 1.05)
                )
                sensor_readings.append(
                    make_reading(
                        name,
                        address,
                        hour_offset,
                        dust=true_pm25 * gain,
                        humidity=humidity,
                    )
                )
    sensor_readings += [
        make_reading("sound", "1, A", 5, dust=value)
        for value in (math.nan, -999.0, None)
    ]
    data_dir = write_tables(
        tmp_path,
        {"pollution_readings": pollution_readings, "sensor_readings": sensor_readings},
    )

    drift_by_sensor = {
        row.name: row for row in detect_sensor_drift(spark, data_dir).collect()
    }
    drifting_sensors = ["rising", "fading", "among sensors"]
    expected_verdicts = (
        dict.fromkeys(sensors, "steady")
        | dict.fromkeys(drifting_sensors, "drifting")
        | {"alone": "unknown"}
    )
    assert {
        name: row.verdict for name, row in drift_by_sensor.items()
    } == expected_verdicts
    for name in drifting_sensors:
        _, start_day, rate = sensors[name]
        assert (
            abs((drift_by_sensor[name].drift_start - date(2024, 3, 1)).days - start_day)
            <= 2
        )
        assert drift_by_sensor[name].daily_change == pytest.approx(rate, rel=0.25)


@pytest.mark.parametrize(
    "name, prediction",
    [
        ("forecast_city_pm25", "predicted_pm25"),
        ("calibrate_sensor_dust", "calibrated_pm25"),
        ("impute_visitor_estimates", "predicted_people"),
        ("cluster_station_profiles", "distance"),
    ],
)
def test_edge_case_or_empty_input_yields_no_invalid_predictions(
    spark, awkward_tables, empty_tables, name, prediction
):
    values = [
        value
        for (value,) in collect_sorted_rows(
            REPORTS[name](spark, awkward_tables), prediction
        )
    ]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)
    assert REPORTS[name](spark, empty_tables).count() == 0
