"""Streaming job tests that restart after each input delivery and replay batches to simulate crashes."""

import gzip
import logging
import os
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airledger.streaming import ingest, timelines, windows
from airledger.streaming.arrivals import Arrivals, await_queries
from airledger.tables import POLLUTION, SENSOR, WEATHER, Feed
from tests.awkward_tables import write_table
from tests.support import (
    make_estimate_service,
    read_csv_records,
    collect_sorted_rows,
    parse_utc,
    list_data_files,
    write_files,
)

START = parse_utc("2024-03-01")


def at(hours: float):
    return START + timedelta(hours=hours)


def make_reading(
    hours: float, upload_hours: float, name: str | None = "a", **overrides
) -> dict:
    row = {
        "name": name,
        "time_date": f"{at(hours):%Y-%m-%d %H:%M:%S}",
        "uploaded_at": at(upload_hours),
    }
    return (
        {"file_key": "x/f.csv", "location_name": "s, A", "pm25": 1.0} | row | overrides
    )


class StreamHarness:
    def __init__(self, spark, folder: Path, start, *feeds: Feed, **options):
        self.folder = folder
        self.output = str(folder / "output")
        self.feeds = feeds
        self.lines = 0
        for feed in feeds:
            (folder / feed.name).mkdir()
        sources = [Arrivals(feed, str(folder / feed.name)) for feed in feeds]
        self.start = lambda: start(spark, *sources, self.output, **options)

    def deliver(self, *rows_per_feed: list[dict]):
        """Write one file for each feed that has rows, run the job and return its main query."""
        for feed, rows in zip(self.feeds, rows_per_feed):
            numbered_rows = [
                {"line_no": self.lines + n} | row for n, row in enumerate(rows, 1)
            ]
            self.lines += len(rows)
            if rows:
                write_table(
                    self.folder / feed.name / f"{self.lines}.parquet",
                    feed.schema,
                    numbered_rows,
                )
        queries = self.start()
        await_queries(queries)
        return queries[0]

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
        for commits_dir in self.folder.glob("output/progress/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def is_stateless(query) -> bool:
    return not query.lastProgress.stateOperators


def test_raw_uploads_are_appended_to_date_partitions(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "airledger")
    schema = "time_date string, dust double"
    output = str(tmp_path / "output")
    source = Arrivals(SENSOR, str(tmp_path / "raw"), "csv", cell_schema=schema)
    for key, lines in {
        "x/a +%[1].csv": "2024-03-01 00:00:00,NaN\njunk,2\n",
        "y/b.csv": "2024-03-01 01:00:00,\n",
    }.items():
        write_files(tmp_path / "raw", {key: "time_date,dust\n" + lines})
        await_queries(ingest.start_partitioning(spark, source, output))

    assert collect_sorted_rows(
        ingest.read_partitioned_rows(spark, output, schema), "_input_file", "date"
    ) == [
        ("x/a +%[1].csv", None),
        ("x/a +%[1].csv", date(2024, 3, 1)),
        ("y/b.csv", date(2024, 3, 1)),
    ]
    assert (
        "{'rows': 2, 'null_dates': 1}" in caplog.text
        and "{'rows': 1, 'null_dates': 0}" in caplog.text
    )


def test_raw_uploads_preserve_quoted_newlines_and_require_matching_header(
    spark, tmp_path
):
    schema = "time_date string, name string"
    output = str(tmp_path / "output")
    source = Arrivals(SENSOR, str(tmp_path / "raw"), "csv", cell_schema=schema)
    write_files(tmp_path / "raw", {"x/a.csv": 'time_date,Name\r\n,"x\r\ny"\r\n'})
    await_queries(ingest.start_partitioning(spark, source, output))
    assert collect_sorted_rows(
        ingest.read_partitioned_rows(spark, output, schema), "name"
    ) == [("x\r\ny",)]

    write_files(tmp_path / "raw", {"x/b.csv": "name,time_date\n1,2\n"})
    with pytest.raises(StreamingQueryException, match="x/b.csv has another header"):
        await_queries(ingest.start_partitioning(spark, source, output))


def test_large_raw_uploads_are_split_across_tasks_without_changing_values(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\r", "\r\n", "é", "x"]
    names = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(600)]
    lines = [
        "n,name",
        *(f'{n},"' + name.replace('"', '""') + '"' for n, name in enumerate(names)),
    ]
    files = {
        "x/lf.csv": "\n".join(lines),
        "x/crlf.csv": "\ufeff" + "\r\n".join(lines) + "\r\n",
        "x/cr.csv": "\r" * 300 + "\r".join(lines),
        "x/packed.csv.gz": gzip.compress("\n".join(lines).encode()),
    }
    raw_dir = write_files(
        tmp_path / "raw", files | {"x/small.csv": "n,name\n7,y", "x/empty.csv": ""}
    )
    source = Arrivals(
        SENSOR, raw_dir, "csv", cell_schema="n int, name string", split_bytes=1000
    )
    stream_df = source.read(spark).withColumn("task", F.spark_partition_id())
    writer = stream_df.writeStream.format("parquet").option(
        "path", str(tmp_path / "rows")
    )
    await_queries([source.start(writer, str(tmp_path / "progress"))])

    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    expected = [(key, n, name) for key in files for n, name in enumerate(names)]
    actual = collect_sorted_rows(stored_df, "file_key", "n", "name")
    assert sorted(actual) == sorted([*expected, ("x/small.csv", 7, "y")])
    task_counts = collect_sorted_rows(
        stored_df.groupBy("file_key").agg(F.count_distinct("task"))
    )
    assert {key for key, count in task_counts if count > 1} == {
        "x/lf.csv",
        "x/crlf.csv",
        "x/cr.csv",
    }
    upload_times = collect_sorted_rows(
        stored_df.select("file_key", F.unix_seconds("uploaded_at")).distinct()
    )
    assert all(
        seconds == int(Path(raw_dir, key).stat().st_mtime)
        for key, seconds in upload_times
    )


def test_cleaned_weather_is_appended_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, ingest.start_cleaning, WEATHER)
    stream.deliver([make_reading(0, 900, "a;b", weather_windspeed=10.0)])
    stream.forget_last_batch()
    stream.deliver([make_reading(1, 1)])
    header = ["name", "datetime_iso", "temperature", "wind_speed_kmh"]
    files = list_data_files(tmp_path / "output/export").values()
    assert sorted(read_csv_records(path, ";") for path in files) == [
        [header, ["a", "2024-03-01T01:00:00", "", ""]],
        [header, ["a;b", "2024-03-01T00:00:00", "", "36.0"]],
    ]


def test_a_file_modified_a_year_ago_is_read_after_a_restart(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, ingest.start_cleaning, WEATHER)
    stream.deliver([make_reading(0, 1)])
    backfill_path = tmp_path / WEATHER.name / "backfill.parquet"
    write_table(backfill_path, WEATHER.schema, [make_reading(1, 2)])
    os.utime(backfill_path, (backfill_path.stat().st_mtime - 365 * 86400,) * 2)
    stream.deliver([])
    assert len(list_data_files(tmp_path / "output/export")) == 2


def test_strict_enrichment_fails_before_appending(spark, tmp_path):
    service, _ = make_estimate_service(
        tmp_path / "calls", {"2024-03-01": (401, "expired")}
    )
    options = {"service": service, "strict": True}
    stream = StreamHarness(
        spark, tmp_path, ingest.start_enriching, POLLUTION, **options
    )
    with pytest.raises(StreamingQueryException, match="status=401"):
        stream.deliver([make_reading(0, 1)])
    assert ingest.read_enriched_rows(spark, stream.output).count() == 0


def test_enrichment_requests_each_date_once(spark, tmp_path):
    service, server = make_estimate_service(
        tmp_path / "calls", {"2024-03-01": {"A": 1}, "2024-03-02": {"A": 2}}
    )
    stream = StreamHarness(
        spark, tmp_path, ingest.start_enriching, POLLUTION, service=service
    )
    stream.deliver([make_reading(0, 1), make_reading(0, 1, time_date="")])
    stream.forget_last_batch()
    stream.deliver(
        [make_reading(1, 2), make_reading(1, 2, file_key="date=2024-03-02/f.csv")]
    )
    enriched = collect_sorted_rows(
        ingest.read_enriched_rows(spark, stream.output),
        "line_no",
        "estimated_no_people",
    )
    assert enriched == [(1, 1), (2, None), (3, 1), (4, 2)]
    assert server.asked("date") == ["2024-03-01", "2024-03-02"]


def test_an_older_reading_never_replaces_the_latest(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, ingest.start_latest_weather, WEATHER)
    stream.deliver(
        [
            make_reading(5, 6, weather_temperature=1.0),
            make_reading(5, 6, "b", weather_temperature=1.0),
        ]
    )
    stream.deliver(
        [
            make_reading(4, 7, weather_temperature=2.0),
            make_reading(99, 7),
            make_reading(5, 7, "b"),
        ]
    )
    latest_df = ingest.get_latest_weather_table(spark, stream.output).read()
    assert collect_sorted_rows(latest_df, "name", "reading_time", "temperature") == [
        ("a", at(5), 1.0),
        ("b", at(5), None),
    ]


def test_a_file_spanning_multiple_batches_is_counted_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, ingest.start_auditing, WEATHER)
    stream.deliver([make_reading(0, 48), make_reading(0, 49), make_reading(50, 49)])
    stream.forget_last_batch()
    stream.deliver(
        [
            make_reading(0, 50, time_date=None),
            make_reading(0, 50, file_key="other"),
            make_reading(0, 1),
        ]
    )
    columns = [
        "upload_date",
        "row_count",
        "file_count",
        "null_date_count",
        "late_count",
        "ahead_count",
    ]
    assert collect_sorted_rows(
        ingest.get_upload_counts_table(spark, stream.output).read(), *columns
    ) == [
        (date(2024, 3, 1), 1, 1, 0, 0, 0),
        (date(2024, 3, 3), 5, 2, 1, 2, 1),
    ]


def test_hourly_aggregation_handles_out_of_order_rows_and_clock_skew(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, windows.start_city_hours, POLLUTION)
    stream.deliver(
        [
            make_reading(0, 0),
            make_reading(48, 48),
            make_reading(9999, 48),
            make_reading(0, 48, time_date="junk"),
        ]
    )
    stream.forget_last_batch()
    stream.deliver(
        [make_reading(0, 48, pm25=3.0), make_reading(0, 49), make_reading(200, 200)]
    )
    query = stream.deliver([make_reading(201, 201), make_reading(0, 1, pm25=5.0)])

    hourly_df = windows.city_hours(spark, stream.output).read()
    assert collect_sorted_rows(
        hourly_df, "hour_start", "reading_count", "mean_pm25"
    ) == [
        (at(0), 3, 3.0),
        *[(at(hours), 1, 1.0) for hours in (48, 200, 201)],
    ]
    assert is_stateless(query)
    rejected_df = spark.read.parquet(f"{stream.output}/untimely")
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (3, "early"),
        (4, "undated"),
        (6, "late"),
    ]


def test_readings_are_deduplicated_regardless_of_arrival_order(spark, tmp_path):
    nan = float("nan")
    stream = StreamHarness(spark, tmp_path, windows.start_deduplicating, POLLUTION)
    stream.deliver(
        [
            make_reading(0, 0, "", pm25=nan),
            make_reading(0, 0, None, pm25=nan),
            make_reading(48, 48, pm25=0.0),
        ]
    )
    stream.forget_last_batch()
    stream.deliver(
        [
            make_reading(0, 48, None, pm25=nan),
            make_reading(48, 49, pm25=-0.0),
            make_reading(48, 49),
            make_reading(200, 200),
        ]
    )
    query = stream.deliver([make_reading(200, 201), make_reading(48, 50)])

    deduplicated_df = windows.read_deduplicated_readings(
        spark, stream.output
    ).selectExpr("name", "reading_time", "string(pm25)")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, at(0), "NaN"),
        ("a", at(48), "0.0"),
        ("a", at(48), "1.0"),
        ("a", at(200), "1.0"),
    ]
    assert is_stateless(query)


def test_deduplication_within_and_across_batches_uses_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_append = windows.DayPartitionedLog.append
    plans = []

    def capture_plan(log, df, batch_id):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_append(log, df, batch_id)

    monkeypatch.setattr(windows.DayPartitionedLog, "append", capture_plan)
    stream = StreamHarness(spark, tmp_path, windows.start_deduplicating, POLLUTION)
    edge_case_rows = [
        make_reading(1, 2, None, pm25=float("nan")),
        make_reading(1, 2, pm25=None),
    ]
    stream.deliver(edge_case_rows * 2)
    stream.deliver([*edge_case_rows, make_reading(1, 3), make_reading(1, 4)])
    assert windows.read_deduplicated_readings(spark, stream.output).count() == 3
    assert plans[1].count("Exchange") == 1 and "Join" not in plans[1]


def test_either_side_of_the_join_can_arrive_first(spark, tmp_path):
    def with_line_numbers(*rows: dict) -> list[dict]:
        return [
            row
            | {
                "line_no": round(
                    (parse_utc(row["time_date"]) - START).total_seconds() / 60
                )
            }
            for row in rows
        ]

    stream = StreamHarness(spark, tmp_path, windows.start_pairing, POLLUTION, WEATHER)
    stream.deliver(
        with_line_numbers(make_reading(1.5, 2), make_reading(48, 48)),
        with_line_numbers(make_reading(0.5, 2), make_reading(47.5, 48)),
    )
    stream.forget_last_batch()
    other_location_row = make_reading(1, 48, location_name="other")
    stream.deliver(
        with_line_numbers(make_reading(0.5, 48)),
        with_line_numbers(
            make_reading(0.75, 48),
            make_reading(1.5, 48),
            make_reading(1.75, 48),
            other_location_row,
        ),
    )
    stream.deliver(
        with_line_numbers(make_reading(200, 200)),
        with_line_numbers(make_reading(202, 202)),
    )
    stream.deliver([], with_line_numbers(make_reading(23.5, 24)))
    query = stream.deliver(
        with_line_numbers(make_reading(201, 202), make_reading(24.25, 25)), []
    )

    pairs = collect_sorted_rows(
        windows.read_weather_pairs(spark, stream.output), "line_no", "weather_line_no"
    )
    assert pairs == [(30, 30), (90, 45), (90, 90), (1455, 1410), (2880, 2850)]
    assert is_stateless(query)


def test_a_skewed_join_key_is_spread_across_tasks(spark):
    readings_df = spark.range(400).selectExpr(
        "'s, A' AS location_name",
        "timestamp_seconds(0) AS reading_time",
        "'f' AS file_key",
        "id AS line_no",
        "id < 10 AS is_weather",
        *(f"0D AS {name}" for name in ("pm25", "temperature", "wind_speed_kmh")),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs_df = windows.new_pairs(
            readings_df, readings_df.limit(0), pairs_per_lane=100
        )
        joined_rows = collect_sorted_rows(
            pairs_df.selectExpr("spark_partition_id()", "line_no", "weather_line_no")
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len({row[1:] for row in joined_rows}) == len(joined_rows) == 390 * 10
    assert len({row[0] for row in joined_rows}) == 4


def test_join_reads_each_batch_from_its_materialized_copy(spark, tmp_path, monkeypatch):
    original_new_pairs = windows.new_pairs
    input_files = []

    def capture_input_files(new_df, buffered_df):
        input_files.extend(new_df.inputFiles())
        return original_new_pairs(new_df, buffered_df)

    monkeypatch.setattr(windows, "new_pairs", capture_input_files)
    stream = StreamHarness(spark, tmp_path, windows.start_pairing, POLLUTION, WEATHER)
    stream.deliver([make_reading(1, 2)], [make_reading(0.5, 2)])
    stream.deliver([make_reading(1, 100)], [])
    assert input_files and all("/output/held/" in path for path in input_files)
    assert windows.read_weather_pairs(spark, stream.output).count() == 1


def test_a_late_reading_merges_two_sessions(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, timelines.start_sessions, SENSOR)
    stream.deliver(
        [make_reading(hours, 30) for hours in (1, 23.25, 23.75, 24.75, 24.75)]
    )
    assert timelines.get_sessions_table(spark, stream.output).read().count() == 3
    stream.forget_last_batch()
    stream.deliver(
        [make_reading(24.25, 31), make_reading(25.26, 31), make_reading(23.5, 31)]
    )
    assert collect_sorted_rows(
        timelines.get_sessions_table(spark, stream.output).read()
    ) == [
        ("a", at(1), at(1), 1),
        ("a", at(23.25), at(24.75), 6),
        ("a", at(25.26), at(25.26), 1),
    ]


@pytest.mark.parametrize("order", ["uploaded_at", "pm25"])
def test_alerts_match_a_replay_in_event_time_order(spark, tmp_path, order):
    rng = random.Random(1)
    levels = {
        "jumpy": [20.0, 35.0, 50.0, 60.0, 90.0],
        "high": [40.0, *map(float, range(51, 99))],
    }
    samples = [
        (name, hours)
        for name in levels
        for hours in rng.choices(range(0, 300, 2), k=120)
    ]
    rows = [
        make_reading(
            hours, hours + rng.choice([0, 5, 48]), name, pm25=rng.choice(levels[name])
        )
        for name, hours in samples
    ]
    rows.sort(key=lambda row: row[order])

    max_pm25_by_key = {}
    for row in rows:
        key = (row["name"], parse_utc(row["time_date"]))
        max_pm25_by_key[key] = max(max_pm25_by_key.get(key, 0), row["pm25"])
    expected, open_alerts = [], {}
    for (name, event_time), pm25 in sorted(max_pm25_by_key.items()):
        if pm25 > 50:
            raised_at, peak = open_alerts.get(name, (event_time, pm25))
            open_alerts[name] = (raised_at, max(peak, pm25))
        elif pm25 < 35 and name in open_alerts:
            raised_at, peak = open_alerts.pop(name)
            expected.append((name, raised_at, event_time, peak))
    expected += [
        (name, raised_at, None, peak) for name, (raised_at, peak) in open_alerts.items()
    ]

    stream = StreamHarness(spark, tmp_path, timelines.start_alerts, POLLUTION)
    for start in range(0, len(rows), 80):
        stream.deliver(rows[start : start + 80])
        stream.forget_last_batch()
    assert collect_sorted_rows(
        timelines.get_alerts_table(spark, stream.output).read()
    ) == sorted(expected)
