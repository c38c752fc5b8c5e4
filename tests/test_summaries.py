import bisect
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airledger.reports.summaries import (
    approx_daily_distinct_counts,
    approx_pm25_percentiles,
    build_daily_sketches,
    estimate_distinct_counts,
    pm25_percentiles,
    sample_per_city,
    sample_readings_per_city,
)
from airledger.statements import with_common_ctes
from tests.comparison import run_sql
from tests.support import collect_sorted_rows


def assert_quantiles_close(row, values: list[float]) -> None:
    values = sorted(values)
    assert row.reading_count == len(values) and row.p50 <= row.p90 <= row.p98
    for quantile, value in zip((0.5, 0.9, 0.98), row[2:]):
        ranks = range(
            bisect.bisect_left(values, value) + 1,
            bisect.bisect_right(values, value) + 1,
        )
        assert any(
            abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
            for rank in ranks
        )


def test_percentiles_for_large_and_single_reading_cities(spark):
    rng = random.Random(1)
    values_by_city = {
        "Large": [rng.uniform(0, 1000) for _ in range(60_000)],
        "Tiny": [7.0],
    }
    rows = [
        ("2024-03-01 00:00:00", f"s, {city}", value)
        for city in values_by_city
        for value in [*values_by_city[city], -1.0, None]
    ]
    percentiles_df = pm25_percentiles(
        spark.createDataFrame(
            rows, "time_date string, location_name string, pm25 double"
        )
    )
    for row in percentiles_df.collect():
        assert_quantiles_close(row, values_by_city.pop(row.city))
    assert not values_by_city


def test_percentiles_of_edge_case_readings(spark, awkward_tables):
    reference = run_sql(
        with_common_ctes(
            "SELECT city, list(pm25) AS pm25 FROM city_dust GROUP BY city"
        ),
        awkward_tables,
    )
    values_by_city = {row["city"]: row["pm25"] for row in reference.to_pylist()}
    for row in approx_pm25_percentiles(spark, awkward_tables).collect():
        assert_quantiles_close(row, values_by_city.pop(row.city))
    assert not values_by_city


def test_high_cardinality_distinct_counts_over_a_rolling_week(spark):
    day_offset = F.col("id") % 10 * 2
    readings_df = spark.range(200_000).select(
        F.concat(
            F.date_add(F.lit("2024-03-01"), day_offset.cast("int")), F.lit(" 00:00:00")
        ).alias("time_date"),
        F.when(day_offset > 0, F.col("id").cast("string")).otherwise("").alias("name"),
        (F.col("id") % 30).cast("string").alias("location_name"),
    )
    actual = collect_sorted_rows(
        estimate_distinct_counts(build_daily_sketches(readings_df))
    )
    assert len(actual) == 10
    for index, (
        _,
        row_count,
        station_count,
        location_count,
        weekly_station_count,
    ) in enumerate(actual):
        assert (row_count, location_count) == (20_000, 3)
        assert station_count == pytest.approx(20_000 * min(index, 1), rel=0.05)
        assert weekly_station_count == pytest.approx(20_000 * min(index, 4), rel=0.05)


def test_distinct_counts_of_edge_case_readings(spark, awkward_tables):
    statement = with_common_ctes(
        "SELECT date, name, location_name FROM pollution WHERE date IS NOT NULL"
    )
    readings = run_sql(statement, awkward_tables).to_pylist()

    def count_distinct(column: str, end_date, window_days: int) -> int:
        return len(
            {
                row[column]
                for row in readings
                if end_date - timedelta(window_days) < row["date"] <= end_date
            }
            - {"", None}
        )

    assert collect_sorted_rows(approx_daily_distinct_counts(spark, awkward_tables)) == [
        (
            day,
            count,
            count_distinct("name", day, 1),
            count_distinct("location_name", day, 1),
            count_distinct("name", day, 7),
        )
        for day, count in sorted(Counter(row["date"] for row in readings).items())
    ]


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    readings_df = spark.range(40_000).select(
        F.concat(F.lit("s, city "), F.col("id") % 100).alias("location_name"),
        F.concat(F.lit("file "), F.floor(F.col("id") / 10_000)).alias("file_key"),
        (F.col("id") % 10_000).alias("line_no"),
    )
    sample = collect_sorted_rows(
        sample_per_city(readings_df, 40, seed=1),
        "file_key",
        "line_no",
        "city",
        "sample_no",
    )
    for bucket_counts in (
        Counter(row[0] for row in sample),
        Counter(row[1] // 2500 for row in sample),
    ):
        assert list(bucket_counts.values()) == pytest.approx([1000] * 4, rel=0.1)

    columns = ["file_key", "line_no", "city", "sample_no"]
    assert (
        collect_sorted_rows(
            sample_per_city(readings_df.repartition(7), 40, seed=1), *columns
        )
        == sample
    )
    assert (
        collect_sorted_rows(sample_per_city(readings_df, 40, seed=2), *columns)
        != sample
    )


def test_sample_size_is_capped_at_each_city_row_count(spark, awkward_tables):
    statement = with_common_ctes(
        "SELECT city, count(*) AS rows FROM pollution WHERE city <> '' GROUP BY city"
    )
    row_counts = {
        row["city"]: row["rows"]
        for row in run_sql(statement, awkward_tables).to_pylist()
    }
    sample_df = sample_readings_per_city(spark, awkward_tables)
    assert collect_sorted_rows(sample_df, "city", "sample_no", "city_rows") == [
        (city, sample_no, row_count)
        for city, row_count in sorted(row_counts.items())
        for sample_no in range(1, min(row_count, 100) + 1)
    ]
    assert (
        sample_df.select("file_key", "line_no").distinct().count() == sample_df.count()
    )
