"""Tests for sensors colocated with a station: measuring injected errors, detecting and correcting drift."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from airledger.models.drift import remove_drift, sensor_drift
from airledger.models.trials import (
    correct_trial_drift,
    detect_trial_drift,
    read_trial,
    sensor_accuracy,
    trial_sensor_accuracy,
    trial_sensor_precision,
)
from airledger.statements import load_statements
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql
from tests.support import make_reading, collect_sorted_rows


@pytest.fixture(scope="module")
def planted_trial(tmp_path_factory) -> str:
    """Write a synthetic four-day trial in which one reference station reads 10, 20, 30 and 40."""
    station_rows, sensor_rows = [], []
    for hours in range(4 * 24):
        reference_pm25 = 10.0 * (1 + hours // 24)
        station_rows.append(make_reading("station", "1, A", hours, pm25=reference_pm25))
        sensor_rows += [
            make_reading(
                "true" if hours % 2 else " TRUE", "1, A", hours, dust=reference_pm25 + 1
            ),
            make_reading(
                "high",
                "1, A" if hours % 3 else "1, misspelt",
                hours,
                dust=2 * reference_pm25 + 1,
            ),
            make_reading(
                "patchy", "1, A", hours, dust=reference_pm25 if hours % 2 else math.nan
            ),
            make_reading("alone", "2, A", hours, dust=reference_pm25),
            make_reading(None, "1, A", hours, dust=900.0),
        ]
    tables = {
        "trial_pollution_readings": station_rows,
        "trial_sensor_readings": sensor_rows * 2,
    }
    return write_tables(tmp_path_factory.mktemp("trial"), tables)


def test_accuracy_report_recovers_injected_gain_and_offset(spark, planted_trial):
    report_df = trial_sensor_accuracy(spark, planted_trial)
    actual = {row.name: row[2:] for row in report_df.collect()}
    rmse = math.sqrt((11**2 + 21**2 + 31**2 + 41**2) / 4)
    assert actual == {
        "true": pytest.approx((4, 1, 1, 1, 1, 1 / 25, True)),
        "high": pytest.approx((4, 2, 1, 1, rmse, rmse / 25, False)),
        "patchy": (0, *[None] * 6),
        "alone": (0, *[None] * 6),
    }
    statement = load_statements()["trial_sensor_accuracy"]
    assert_matches_sql(report_df.toArrow(), statement, planted_trial)


def test_sensors_that_disagree_fail_the_precision_target(spark, planted_trial):
    report_df = trial_sensor_precision(spark, planted_trial)
    actual = {row.location_name: row[1:] for row in report_df.collect()}
    stddev = math.sqrt((10**2 + 20**2 + 30**2 + 40**2) / 2 / 4)
    assert actual == {
        "1, A": pytest.approx((4, 2, stddev, stddev / 38.5, False)),
        "2, A": (0, *[None] * 4),
    }
    statement = load_statements()["trial_sensor_precision"]
    assert_matches_sql(report_df.toArrow(), statement, planted_trial)


def test_only_readings_after_drift_start_are_corrected(spark):
    drift_df = spark.createDataFrame(
        [
            ("rising", "drifting", date(2024, 3, 2), 0.5),
            ("fading", "drifting", date(2024, 3, 2), -0.5),
            ("sound", "steady", None, 0.01),
        ],
        "name string, verdict string, drift_start date, daily_change double",
    )
    cases = [
        ("rising", "2024-03-01 12:00:00", 8.0, 8.0),
        ("rising", "2024-03-04 12:00:00", 8.0, 4.0),
        ("rising", "2024-03-04 12:00:00", -999.0, None),
        ("rising", "junk", 8.0, None),
        ("fading", "2024-03-03 12:00:00", 8.0, 16.0),
        ("fading", "2024-03-04 12:00:00", 8.0, None),
        ("sound", None, 8.0, 8.0),
        (None, "2024-03-04 12:00:00", 8.0, 8.0),
    ]
    sensors_df = spark.createDataFrame(
        cases, "name string, time_date string, dust double, due double"
    )
    rows = collect_sorted_rows(remove_drift(sensors_df, drift_df), "steady_dust", "due")
    assert len(rows) == len(cases) and all(
        actual == expected for actual, expected in rows
    )


def test_correction_removes_drift_and_improves_r_squared(spark, ordinary_tables):
    sensors_df = read_trial(spark, ordinary_tables, "sensor")
    stations_df = read_trial(spark, ordinary_tables, "pollution")
    drift_df = sensor_drift(sensors_df, stations_df).cache()
    drifting_names = [
        name
        for (name,) in collect_sorted_rows(
            drift_df.filter("verdict = 'drifting'"), "name"
        )
    ]
    assert 0 < len(drifting_names) < drift_df.count()

    corrected_df = remove_drift(sensors_df, drift_df).withColumn(
        "dust", F.col("steady_dust")
    )
    assert set(
        collect_sorted_rows(sensor_drift(corrected_df, stations_df), "verdict")
    ) == {("steady",)}
    r_squared_before, r_squared_after = (
        dict(
            collect_sorted_rows(
                sensor_accuracy(readings_df, stations_df), "name", "r_squared"
            )
        )
        for readings_df in (sensors_df, corrected_df)
    )
    assert all(
        r_squared_after[name] > r_squared_before[name] for name in drifting_names
    )


def test_correction_preserves_edge_case_rows_and_empty_input_gives_empty_reports(
    spark, awkward_tables, empty_tables
):
    input_df = read_trial(spark, awkward_tables, "sensor")
    assert correct_trial_drift(spark, awkward_tables).count() == input_df.count()
    for report_fn in (
        trial_sensor_accuracy,
        trial_sensor_precision,
        detect_trial_drift,
    ):
        assert report_fn(spark, empty_tables).count() == 0
