"""Tests for the daily index, PM2.5 map and gap imputation, using synthetic ground truth."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.models.gaps import (
    impute_hourly_series,
    is_holdout_day,
    fill_station_gaps,
)
from airledger.reports.air_quality import (
    air_quality_index,
    daily_air_quality_index,
    map_daily_pm25,
)
from airledger.statements import with_common_ctes
from airledger.tables import POLLUTION
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.support import make_reading, collect_sorted_rows

HOURS_TO_FILL_SQL = """
WITH known AS (
    SELECT name, hour_start, (day(date) + unicode(right(name, 1))) % 10 = 0 AS held_out,
        avg(pm25) AS known_pm25
    FROM station_dust WHERE delay_hours BETWEEN 0 AND 720 GROUP BY ALL
),
spans AS (
    SELECT name, median(known_pm25) FILTER (NOT held_out) AS median_pm25,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM known GROUP BY name HAVING count(*) FILTER (NOT held_out) >= 48
)
SELECT name, hour_start, known_pm25, median_pm25
FROM spans LEFT JOIN known USING (name, hour_start) WHERE held_out IS NOT FALSE
"""


def test_index_uses_worst_band_and_weights_hours_equally(spark):
    def make_hourly_readings(name: str, hours: int, **values) -> list[dict]:
        return [make_reading(name, "", hour, **values) for hour in range(hours)]

    rows = make_hourly_readings(
        "edge", 18, pm25=10.0000005, pm10=20.0
    ) + make_hourly_readings("short", 17, pm25=5.0)
    rows += make_hourly_readings(
        "coarse", 24, pm25=-999.0, pm10=151.0
    ) + make_hourly_readings("codes", 24, pm25=math.nan)
    rows += (
        make_hourly_readings("flood", 20, pm25=19.0, pm10=1.0)
        + make_hourly_readings("flood", 1, pm25=119.0) * 4
    )
    assert collect_sorted_rows(
        air_quality_index(spark.createDataFrame(rows, POLLUTION.schema)).drop("date")
    ) == [
        ("coarse", None, 151.0, 6, "pm10"),
        ("edge", pytest.approx(10), 20.0, 1, "both"),
        ("flood", 23.0, 1.0, 3, "pm25"),
        ("short", None, None, None, None),
    ]


def test_map_matches_brute_force_search_across_antimeridian_and_poles(spark, tmp_path):
    sites = [(48.0, 11.0), (48.01, 11.03), (-17.0, 179.99), (-17.01, -180.0)]
    sites += [(89.97, 5.0), (-90.0, 0.0)]
    rows = [
        make_reading(
            None,
            "",
            hour,
            location_latitude=lat,
            location_longitude=lon,
            pm25=10.0 * n + hour,
        )
        for n, (lat, lon) in enumerate([*sites, (0.0, 0.0), (91.0, 0.0)])
        for hour in (0, 2)
    ]

    def to_unit_vector(lat, lon) -> np.ndarray:
        lat, lon = np.radians(np.broadcast_arrays(lat, lon))
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )

    sums, lon_indices = {}, np.arange(-9000, 9000)
    for n, (lat, lon) in enumerate(sites):
        for lat_index in range(
            max(round(lat * 50) - 5, -4499), min(round(lat * 50) + 6, 4500)
        ):
            chords = np.linalg.norm(
                to_unit_vector(lat_index / 50, lon_indices / 50)
                - to_unit_vector(lat, lon),
                axis=1,
            )
            km = 2 * 6371 * np.arcsin(chords.clip(max=2) / 2)
            for lon_index, weight in zip(
                lon_indices[km <= 5], km[km <= 5].clip(min=0.1) ** -2
            ):
                contribution = np.array([1, weight, weight * (10 * n + 1)])
                sums[lat_index, lon_index] = (
                    sums.get((lat_index, lon_index), 0) + contribution
                )

    tables = write_tables(tmp_path, {"pollution_readings": rows})
    actual = collect_sorted_rows(map_daily_pm25(spark, tables, str(tmp_path / "map")))
    expected = [
        (*point, n, total / weight)
        for point, (n, weight, total) in sorted(sums.items())
    ]
    assert (
        np.allclose([row[1:] for row in actual], expected, rtol=1e-9)
        and len(actual) > 50_000
    )
    assert (
        actual[0][0] == date(2024, 3, 1) and (tmp_path / "map/date=2024-03-01").is_dir()
    )


def test_imputation_fills_expected_hours_and_beats_median_baseline(
    spark, ordinary_tables, tmp_path
):
    actual = fill_station_gaps(spark, ordinary_tables, str(tmp_path)).toArrow()
    expected = run_sql(with_common_ctes(HOURS_TO_FILL_SQL), ordinary_tables)
    assert_same_rows(
        actual.drop_columns("filled_pm25"), expected.drop_columns("median_pm25")
    )

    actual = actual.to_pandas()
    expected = expected.to_pandas()
    mae = (actual.filled_pm25 - actual.known_pm25).abs().mean()
    baseline_mae = (expected.median_pm25 - expected.known_pm25).abs().mean()
    assert actual.filled_pm25.between(0, 1000).all() and mae < 0.62 * baseline_mae
    reported_errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert reported_errors[1:] == pytest.approx((mae, baseline_mae))


def test_long_outage_is_imputed_from_city_trend_without_holdout_leakage(spark):
    def true_pm25(hour: int) -> float:
        return 20 * math.exp(0.6 * math.sin(hour / 17))

    def is_held_out(name: str, hour: int) -> bool:
        return (hour // 24 + 1 + ord(name)) % 10 == 0

    rows = [
        make_reading(
            name,
            "s, A",
            hour,
            pm25=999.0 if is_held_out(name, hour) else scale * true_pm25(hour),
        )
        for name, scale in {"a": 1, "b": 3, "c": 1, "😀": 2}.items()
        for hour in range(24 * 20)
        if name != "😀" or not 250 <= hour < 400
    ]
    series_df = impute_hourly_series(
        spark.createDataFrame(rows, POLLUTION.schema), is_holdout_day()
    )
    hourly_rows = series_df.where("name = '😀'").orderBy("hour_start").collect()
    assert [row.is_filled for row in hourly_rows] == [
        250 <= hour < 400 for hour in range(24 * 20)
    ]
    for hour, row in enumerate(hourly_rows):
        assert row.pm25 == (row.filled_pm25 if row.is_filled else row.known_pm25)
        is_estimated = row.is_filled or is_held_out("😀", hour)
        expected = pytest.approx(2 * true_pm25(hour), rel=0.2)
        assert row.filled_pm25 == (expected if is_estimated else None)


def test_imputation_scales_partition_count_not_partition_size(spark, monkeypatch):
    monkeypatch.setattr("airledger.models.gaps.HOURS_PER_TASK", 1000, raising=False)
    rows = [
        make_reading(f"s{station}", "s, A", hour, pm25=5.0)
        for station in range(120)
        for hour in [*range(48), 99]
    ]
    series_df = impute_hourly_series(spark.createDataFrame(rows, POLLUTION.schema))
    partitions = (
        series_df.groupBy(F.spark_partition_id())
        .agg(F.count("pm25").alias("hours"))
        .collect()
    )
    assert sum(partition.hours for partition in partitions) == 120 * 100
    assert (
        len(partitions) == 12
        and max(partition.hours for partition in partitions) <= 2000
    )


@pytest.mark.parametrize(
    "report", [daily_air_quality_index, map_daily_pm25, fill_station_gaps]
)
def test_empty_input_returns_no_rows(spark, empty_tables, report):
    assert report(spark, empty_tables).isEmpty()
