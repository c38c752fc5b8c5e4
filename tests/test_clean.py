"""Tests for the weather export.

All files are synthetic test data, including the corrupted ones.
"""

import pytest
from pyspark.sql import functions as F

from airledger.operators.weather import CLEAN_SCHEMA
from airledger.plans import clean
from airledger.plans.clean import export_weather, export_weather_downloads
from airledger.problems import UnusableInput
from airledger.sources import csv_scan
from airledger.sources.csv_objects import read_records as read_cells
from airledger.sources.downloads import download_csv
from airledger.sources.http import Client
from tests.support import (
    FakeServer,
    read_directory_bytes,
    get_query_plan,
    read_csv_records,
    collect_sorted_rows,
    list_data_files,
    write_files,
)

HEADER = "name,time_date,weather_temperature,weather_windSpeed\n"
CLEAN_HEADER = ["name", "datetime_iso", "temperature", "wind_speed_kmh"]
# Dummy value for tests, not a real URL signature.
SIGNATURE = "made-up-signature"


def read_exported_records(folder) -> list[list[str]]:
    (path,) = list_data_files(folder).values()
    header, *records = read_csv_records(path, ";")
    assert header == CLEAN_HEADER
    return sorted(records)


def test_export_overwrites_output_directory_with_single_file(spark, tmp_path):
    files = {
        f"{n}.csv": HEADER + f"s{n},2022-04-01 00:50:43,1.5,10\n" * 4 for n in range(3)
    }
    files["odd.csv"] = HEADER + '" a; ""b"" ",junk,NaN,n/a\n,,,\n'
    write_files(tmp_path / "out", {"old.csv": "old"})
    report = export_weather(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    assert (
        report.input_columns == HEADER.strip().split(",") and len(report.preview) == 10
    )
    records = read_exported_records(tmp_path / "out")
    assert records[:3] == [
        ["", "", "", ""],
        [' a; "b" ', "", "NaN", ""],
        ["s0", "2022-04-01T00:50:43", "1.5", "36.0"],
    ]
    assert len(records) == 14


def test_single_file_is_written_and_read_in_parallel(spark, tmp_path):
    names = [
        'a;\n"b";',
        "x\r\ny",
        "x\ry",
        ',"',
        " é%+ ",
        "\ufeffc\uffff",
        '"\n\n"',
        None,
    ]
    numbers = [1.5, float("inf"), -1e-7, None]
    rows = [(names[n % 8], str(n), numbers[n % 4], float(n)) for n in range(400)]
    output_dir = str(tmp_path / "out")
    input_df = spark.createDataFrame(rows, CLEAN_SCHEMA)

    sc = spark.sparkContext
    sc.setJobGroup("export", "export")
    try:
        clean.export_csv(input_df, output_dir, ";")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("export"))
    assert {len(job.stageIds) for job in jobs} == {1}, "a shuffle gathered the rows"
    assert (
        len(read_exported_records(tmp_path / "out")) == 400
        and (tmp_path / "out/_SUCCESS").exists()
    )

    actual_df = csv_scan.scan_export(
        spark, output_dir, CLEAN_SCHEMA, ";", split_bytes=2000
    )
    assert (
        actual_df.select(F.spark_partition_id()).distinct().count()
        == sc.defaultParallelism
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(input_df)
    assert collect_sorted_rows(
        csv_scan.scan_export(spark, output_dir, CLEAN_SCHEMA, ";")
    ) == collect_sorted_rows(input_df)


def test_empty_export_writes_header_only(spark, tmp_path):
    write_files(tmp_path / "out", {"old.csv": "old"})
    clean.export_csv(
        spark.createDataFrame([], CLEAN_SCHEMA), str(tmp_path / "out"), ";"
    )
    assert read_exported_records(tmp_path / "out") == []


def test_input_is_scanned_once_with_column_pruning(
    spark, tmp_path, monkeypatch, capsys
):
    content = f"note,{HEADER[:-1]},more\n" + "x,s,2022-04-01,1,10,y\n" * 20
    export_csv, plans = clean.export_csv, []

    def export_then_corrupt_input(df, *args):
        plans.append(get_query_plan(df, capsys))
        write_files(tmp_path / "in", {"a.csv": content})
        export_csv(df, *args)
        write_files(tmp_path / "in", {"a.csv": content.replace(",s,", ",?,")})

    monkeypatch.setattr(clean, "export_csv", export_then_corrupt_input)
    source = write_files(tmp_path / "in", {"a.csv": content.replace(",s,", ",?,")})
    report = export_weather(spark, source, str(tmp_path / "out"))
    assert report.preview == [("s", "2022-04-01T00:00:00", 1.0, 36.0)] * 10
    assert (
        "struct<c1:string,c2:string,c3:string,c4:string>" in plans[0]
        and "Arrow" not in plans[0]
    )


@pytest.mark.parametrize("split_bytes", [100, 10**6])
def test_names_round_trip_for_small_and_split_files(spark, tmp_path, split_bytes):
    content = (
        HEADER.replace("\n", "\r\n")
        + '"x\r\ny",,,\r\n"x\ry",,,\r\n"Big" Park,,,\r\n' * 30
    )
    path = write_files(tmp_path / "in", {"a.csv": content}) + "/a.csv"
    export_weather(spark, path, str(tmp_path / "out"), False, split_bytes)
    parts = [
        read_csv_records(part, ";")[1:]
        for part in list_data_files(tmp_path / "out").values()
    ]
    names = sorted(record[0] for part in parts for record in part)
    assert names == sorted(["x\r\ny", "x\ry", '"Big" Park'] * 30)
    assert (sum(map(bool, parts)) > 1) == (split_bytes == 100)


def test_large_download_is_streamed_to_storage_and_read_in_parallel(spark, tmp_path):
    server = FakeServer(
        tmp_path / "calls", lambda _: (200, HEADER + '"a\nb",,,\n' * 500)
    )
    urls_df = spark.sql(
        "SELECT 1L AS download_id, 'https://files.example.invalid/1' AS url"
    )
    files_df = download_csv(urls_df, ["name"], Client(server), split_bytes=1000)
    partition_counts_df = (
        read_cells(files_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert "body" not in files_df.columns and partition_counts_df.count() > 1
    assert sum(count for _, count in partition_counts_df.collect()) == 501


def test_export_refuses_to_overwrite_its_input(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": HEADER})
    with pytest.raises(ValueError, match="outside"):
        export_weather(spark, str(tmp_path / "in/a.csv"), str(tmp_path / "in"))
    with pytest.raises(ValueError, match="outside"):
        export_weather(spark, f"{tmp_path}/*/*.csv", str(tmp_path / "in"))


@pytest.fixture
def downloads(spark, tmp_path):
    reordered_header = b"weather_windSpeed,weather_temperature,time_date,name"

    def respond(request):
        download_id = int(request.url.split("/")[-1].split("?")[0])
        if download_id == 5:
            raise TimeoutError(f"timed out on {request.url}")
        return {
            1: (200, HEADER + "a,2022-04-01,1, 2 \n"),
            2: (200, b"\xef\xbb\xbf" + reordered_header + b"\r\n\r\nx,NaN,,\xffb"),
            3: (403, f"refused: {request.url}"),
            4: (200, "name,time_date,weather_temperature\na,b,1\n"),
        }[download_id]

    url_rows = [
        (n, f"https://files.example.invalid/{n}?signature={SIGNATURE}")
        for n in (1, 1, 2, 3, 4, 5)
    ]
    return spark.createDataFrame(
        url_rows, "download_id bigint, url string"
    ), FakeServer(tmp_path / "calls", respond)


def test_downloads_are_fetched_once_and_failures_are_reported(
    downloads, tmp_path, caplog
):
    urls_df, server = downloads
    result = export_weather_downloads(urls_df, str(tmp_path / "out"), Client(server))

    assert read_exported_records(tmp_path / "out") == [
        ["a", "2022-04-01T00:00:00", "1.0", "7.2"],
        ["\ufffdb", "", "", ""],
    ]
    assert collect_sorted_rows(result.readings, "download_id") == [(1,), (2,)]
    assert collect_sorted_rows(result.rejected) == [
        (3, "HTTP 403"),
        (4, "header lacks weather_windSpeed"),
        (5, "no answer (TimeoutError)"),
    ]
    assert [request["timeout_seconds"] for request in server.requests()] == [20] * 5
    assert "HTTP 403" in caplog.text and SIGNATURE not in caplog.text
    assert SIGNATURE.encode() not in read_directory_bytes(tmp_path / "out")


def test_strict_export_fails_before_writing(downloads, tmp_path):
    urls_df, server = downloads
    with pytest.raises(UnusableInput, match="download_id=3") as exc_info:
        export_weather_downloads(
            urls_df, str(tmp_path / "out"), Client(server), strict=True
        )
    assert SIGNATURE not in str(exc_info.value) and not (tmp_path / "out").exists()
