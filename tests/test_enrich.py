"""Tests for enriching CSV files and date partitions.

All test files are synthetic, including the corrupted ones.
"""

import gzip
import io
import random
import uuid

import pytest
from pyspark.sql import functions as F

from airledger import storage
from airledger.plans import enrich
from airledger.plans.compact import compact_days
from airledger.plans.enrich import Options, enrich_folder
from airledger.plans.enrich_days import enrich_day_folders, partition_and_enrich
from airledger.plans.partition import LoadAudit
from airledger.problems import CountMismatch, UnusableInput
from airledger.sinks import mirror
from airledger.sources import csv_objects, inspection
from airledger.sources.days import read_partitions
from tests.support import (
    TOKEN,
    make_estimate_service,
    get_file_fingerprints,
    read_csv_records,
    collect_sorted_rows,
    list_data_files,
    write_files,
)

HEADER = "time_date,location_name\n"
DAYS = {
    "2022-04-01": {"A": 10, "B ": 5},
    "2022-04-02": {"A": 2**40},
    "2022-04-03": (503, f"busy for {TOKEN}"),
}
MULTI_DAY_CSV = HEADER + '2022-04-02 23:00:00,"s, A"\n2022-04-01 01:00:00,"s, A"\n'
LONG_CSV = MULTI_DAY_CSV + '2022-04-01 01:00:00,"s, A"\n' * 2000
CSV_WITH_INVALID_UTF8_TAIL = LONG_CSV.encode() + b"\xff"


def read_file_contents(root) -> dict[str, str]:
    return {
        key: path.read_bytes().decode() for key, path in list_data_files(root).items()
    }


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_enrichment_preserves_each_files_path_and_columns(
    spark, tmp_path, monkeypatch, caplog, broadcast_limit
):
    monkeypatch.setattr(
        "airledger.operators.lookup.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    source = write_files(
        tmp_path / "in",
        {
            "date=2022-04-01/a +%[1].csv": (
                'location_name,n\n"s,\tA ",007\n"s, a",\n\n"s, B "\nnone, x ,surplus'
            ),
            "x/y/own days": MULTI_DAY_CSV,
            "update=2022-04-01/has city.csv": 'city,location_name,date\nold,"q""\n, A",old\n',
            "date=2022-04-03/failed.csv": HEADER + ',"s, A"\n',
            "x/no first date.csv": HEADER + ',"s, A"\n2022-04-01,"s, A"\n',
            "x/header only.csv": HEADER,
            "x/no location.csv": "time_date\n1\n",
            "x/no date.csv": "location_name\n1\n",
            "x/latin.csv": HEADER.encode() + b"1,\xe9\n",
            "x/skipped.parquet": "PAR1",
            "_SUCCESS": "",
        },
    )
    service, server = make_estimate_service(tmp_path / "calls", DAYS)
    result = enrich_folder(spark, source, str(tmp_path / "out"), service)

    added_columns = "date,city,estimated_no_people\n"
    assert read_file_contents(tmp_path / "out") == {
        "date=2022-04-01/a +%[1].csv": (
            f"location_name,n,{added_columns}"
            '"s,\tA ",007,2022-04-01,A,10\n'
            '"s, a",,2022-04-01,a,\n'
            '"s, B ",,2022-04-01,B,\n'
            "none, x ,2022-04-01,,\n"
        ),
        "x/y/own days": (
            f"time_date,location_name,{added_columns}"
            f'2022-04-02 23:00:00,"s, A",2022-04-02,A,{2**40}\n'
            f'2022-04-01 01:00:00,"s, A",2022-04-01,A,{2**40}\n'
        ),
        "update=2022-04-01/has city.csv": (
            'city,location_name,date,estimated_no_people\nA,"q""\n, A",2022-04-01,10\n'
        ),
        "date=2022-04-03/failed.csv": f'time_date,location_name,{added_columns},"s, A",2022-04-03,A,\n',
        "x/no first date.csv": (
            f'time_date,location_name,{added_columns},"s, A",,A,\n2022-04-01,"s, A",2022-04-01,A,\n'
        ),
    }
    assert collect_sorted_rows(result.rejected) == [
        ("x/latin.csv", "not_utf8"),
        ("x/no date.csv", "no_date"),
        ("x/no location.csv", "no_location_name"),
    ]
    assert (
        result.is_complete
        and sum(row.row_count for row in result.finished.collect()) == 10
    )
    assert server.asked("date") == sorted(DAYS)
    assert {
        (request["headers"]["Authorization"], request["timeout_seconds"])
        for request in server.requests()
    } == {(f"Bearer {TOKEN}", 10)}
    assert "status=503, body='busy for [token]'" in caplog.text
    assert TOKEN not in caplog.text + str(result.answers.collect())


def test_by_row_lookup_uses_row_date_and_overwrites_existing_output(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv.gz": gzip.compress(MULTI_DAY_CSV.encode())}
    )
    write_files(tmp_path / "out", {"a.csv.gz": "old"})
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    enrich_folder(spark, source, str(tmp_path / "out"), service, Options(by_row=True))
    lines = (
        gzip.decompress((tmp_path / "out/a.csv.gz").read_bytes()).decode().splitlines()
    )
    assert [line.rpartition(",")[2] for line in lines] == [
        "estimated_no_people",
        str(2**40),
        "10",
    ]


@pytest.mark.parametrize(
    "key, content, message",
    [
        ("x/a.csv", "time_date\n1\n", "x/a.csv.*no_location_name"),
        ("date=2022-04-03/a.csv", MULTI_DAY_CSV, "503"),
        ("x/a.csv", CSV_WITH_INVALID_UTF8_TAIL, "x/a.csv.*not_utf8"),
    ],
    ids=["header", "service", "encoding"],
)
def test_strict_mode_fails_before_writing_any_file(
    spark, tmp_path, key, content, message
):
    source = write_files(tmp_path / "in", {"good.csv": MULTI_DAY_CSV, key: content})
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    with pytest.raises(UnusableInput, match=message) as exc_info:
        options = Options(strict=True, files_per_wave=1)
        enrich_folder(spark, source, str(tmp_path / "out"), service, options)
    assert TOKEN not in str(exc_info.value) and not list_data_files(tmp_path / "out")


def test_rejects_output_path_inside_input(spark, tmp_path):
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    with pytest.raises(ValueError, match="outside"):
        enrich_folder(spark, str(tmp_path), str(tmp_path / "out"), service)


def test_resume_processes_only_pending_files(spark, tmp_path, monkeypatch):
    source = write_files(
        tmp_path / "in", {f"x/{n}.csv": MULTI_DAY_CSV for n in range(12)}
    )
    output_dir = tmp_path / "out"
    service, server = make_estimate_service(tmp_path / "calls", DAYS)
    write_calls = []

    def fail_on_second_batch(lines_df, root, *args):
        write_calls.append(root)
        if len(write_calls) == 2:
            lines_df = lines_df.filter(
                F.when(F.col("row_no") == 2, F.raise_error("lost")).isNull()
            )
        return mirror.write_files(lines_df, root, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(enrich, "write_files", fail_on_second_batch)
        enrich_folder(
            spark, source, str(output_dir), service, Options(files_per_wave=6)
        )
    completed_files = get_file_fingerprints(output_dir)
    assert 0 < len(completed_files) < 12

    # An existing output file that was never recorded as complete must be rewritten.
    pending_key = next(
        f"x/{n}.csv" for n in range(12) if f"x/{n}.csv" not in completed_files
    )
    write_files(output_dir, {pending_key: "half"})
    result = enrich_folder(
        spark, source, str(output_dir), service, Options(resume=True)
    )

    assert completed_files.items() <= get_file_fingerprints(output_dir).items()
    assert [
        len(read_csv_records(path)) for path in list_data_files(output_dir).values()
    ] == [3] * 12
    assert result.finished.count() == 12 and server.asked("date") == ["2022-04-02"]


@pytest.mark.parametrize("in_order", [False, True])
def test_write_files_restores_row_order_from_shuffled_input(
    spark, tmp_path, monkeypatch, in_order
):
    monkeypatch.setattr(mirror, "ROWS_PER_PART", 40)
    lines = [("hot.csv", n * 3 // 2, f"é{n}") for n in range(200)] + [
        ("d/cold.csv", 7, "only")
    ]
    random.Random(1).shuffle(lines)
    df = spark.createDataFrame(lines, "object_key string, row_no bigint, line string")

    assert collect_sorted_rows(mirror.write_files(df, str(tmp_path), in_order)) == [
        ("d/cold.csv", 1),
        ("hot.csv", 200),
    ]
    assert read_file_contents(tmp_path) == {
        "hot.csv": "".join(f"é{n}\n" for n in range(200)),
        "d/cold.csv": "only\n",
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["d", "hot.csv"]


def test_file_commit_is_idempotent(tmp_path):
    write_files(tmp_path, {"drafts/1": "whole"})
    staged_file = {"object_key": "a.csv", "drafts": [f"file:{tmp_path}/drafts/1"]}
    for _ in range(2):
        list(
            mirror._commit_files(
                [staged_file], f"file:{tmp_path}/drafts", f"file:{tmp_path}/out"
            )
        )
    assert read_file_contents(tmp_path / "out") == {"a.csv": "whole"}


def test_pipeline_preserves_rows_and_enrichment_runs_standalone(spark, tmp_path):
    raw_csv = (
        "n,time_nano,time_date,location_name\n"
        '1,1648857599999999999,2022-04-02,"s, A"\n'
        '2,,2022-04-02 x,"s, A"\n'
        '3,,,"s,"\n'
    )
    source = write_files(tmp_path / "raw", {"x/a.csv": raw_csv})
    partitioned_dir = str(tmp_path / "days")
    output_dir = str(tmp_path / "out")
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    schema = (
        "n int, time_nano string, time_date string, location_name string, _input_file string, "
        "lookup_date string, city string, estimated_no_people bigint, date date"
    )

    def read_enriched_rows() -> list[tuple]:
        return collect_sorted_rows(
            read_partitions(spark, output_dir, schema),
            "n",
            "lookup_date",
            "city",
            "estimated_no_people",
        )

    load_audit, write_result = partition_and_enrich(
        spark, source, partitioned_dir, output_dir, service
    )
    assert (
        load_audit.rows,
        load_audit.files,
        load_audit.null_dates,
        write_result.rows,
    ) == (3, 1, 2, 3)
    assert read_enriched_rows() == [
        (1, "2022-04-01", "A", 10),
        (2, "2022-04-02", "A", 2**40),
        (3, None, None, None),
    ]

    updated_service, _ = make_estimate_service(
        tmp_path / "more calls", {"2022-04-01": {"A": 11}}
    )
    enrich_day_folders(spark, partitioned_dir, output_dir, updated_service)
    assert [row[3] for row in read_enriched_rows()] == [11, None, None]

    input_schema = schema.partition(", lookup_date")[0]
    assert len(compact_days(spark, partitioned_dir, input_schema)) == 2
    for path in list_data_files(tmp_path / "days").values():
        if path.suffix == ".csv":
            path.unlink()
    assert (
        enrich_day_folders(
            spark, partitioned_dir, output_dir, service, load=load_audit
        ).rows
        == 3
    )
    assert [row[3] for row in read_enriched_rows()] == [10, 2**40, None]

    with pytest.raises(CountMismatch):
        enrich_day_folders(
            spark,
            partitioned_dir,
            output_dir,
            service,
            load=LoadAudit(4, 1, 2, load_audit.days),
        )


def test_reads_each_byte_once_and_rejects_file_with_invalid_utf8_tail(
    spark, tmp_path, monkeypatch
):
    class RecordingFileIO(io.FileIO):
        """A file that logs every read made by Spark tasks to the `reads` directory."""

        def __init__(self, uri):
            super().__init__(uri.removeprefix("file:"))
            self.note = (
                tmp_path / "reads" / f"{uri.rpartition('/')[2]} {uuid.uuid4().hex}"
            )

        def read(self, size):
            with self.note.open("ab") as read_log:
                read_log.write(data := super().read(size))
            return data

    (tmp_path / "reads").mkdir()
    for module in (inspection, csv_objects):
        monkeypatch.setattr(module, "open_content", RecordingFileIO)
        monkeypatch.setattr(module, "open_unbuffered", RecordingFileIO)
    files = {
        "short": MULTI_DAY_CSV.encode(),
        "long": LONG_CSV.encode(),
        "bad": CSV_WITH_INVALID_UTF8_TAIL,
    }
    source = write_files(tmp_path / "in", files)
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    result = enrich_folder(spark, source, str(tmp_path / "out"), service)

    for name, content in files.items():
        bytes_read = [
            path.stat().st_size for path in (tmp_path / "reads").glob(f"{name} *")
        ]
        assert sum(bytes_read) == len(content) and len(bytes_read) == (
            1 if name == "short" else 2
        )
    assert collect_sorted_rows(result.rejected) == [("bad", "not_utf8")]
    assert collect_sorted_rows(result.finished, "object_key", "row_count") == [
        ("long", 2002),
        ("short", 2),
    ]
    assert sorted(list_data_files(tmp_path / "out")) == ["long", "short"]


@pytest.mark.parametrize("can_copy", [True, False])
def test_concat_files_uses_copy_file_range_or_falls_back_to_chunked_copy(
    tmp_path, monkeypatch, can_copy
):
    if can_copy and hasattr(storage.os, "copy_file_range"):
        monkeypatch.delattr(storage, "read_chunks")
    else:
        monkeypatch.setattr(
            storage.os, "copy_file_range", lambda *args: 0, raising=False
        )
    write_files(tmp_path, {"1": "a" * 3_000_000, "2": "", "3": "b"})
    storage.concat_files(
        [f"file:{tmp_path}/{n}" for n in "123"], f"file:{tmp_path}/whole"
    )
    assert (tmp_path / "whole").read_text() == "a" * 3_000_000 + "b"


def test_partition_and_enrich_supports_gzip_output(spark, tmp_path):
    rows = "".join(
        f'{n},1648857599999999999,2022-04-01,"s\n{n % 7}, A"\n' for n in range(500)
    )
    source = write_files(tmp_path / "raw", {"x/a.csv": "n,time_nano," + HEADER + rows})
    service, _ = make_estimate_service(tmp_path / "calls", DAYS)
    for name in ("plain", "packed"):
        stage_dirs = [str(tmp_path / name / stage) for stage in ("days", "out")]
        partition_and_enrich(spark, source, *stage_dirs, service, gzip=name == "packed")

    for stage in ("days", "out"):
        (plain_file,) = list_data_files(tmp_path / "plain" / stage).values()
        (gzip_file,) = list_data_files(tmp_path / "packed" / stage).values()
        assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
        assert gzip_file.stat().st_size < plain_file.stat().st_size / 4

    partitioned_dir = str(tmp_path / "packed/days")
    schema = "n int, time_nano string, time_date string, location_name string, _input_file string"
    original_rows = collect_sorted_rows(
        read_partitions(spark, partitioned_dir, f"{schema}, date date")
    )
    compact_days(spark, partitioned_dir, schema)
    assert (
        collect_sorted_rows(
            read_partitions(spark, partitioned_dir, f"{schema}, date date")
        )
        == original_rows
    )
    assert len(original_rows) == 500
