"""Tests for writing, appending to, reading and compacting date partitions.

All test files are synthetic, including the corrupted ones.
"""

import gzip
from datetime import date

import pytest

from airledger.csv_format import WRITE_OPTIONS
from airledger.plans import partition
from airledger.plans.compact import compact_days
from airledger.plans.partition import (
    load_new_uploads,
    partition_uploads,
    read_loaded,
    reload_affected_days,
)
from airledger.problems import CountMismatch, UnusableInput
from airledger.sinks import folders
from airledger.sinks.folders import write_partitions
from airledger.sources.csv_scan import scan_csv, scan_two_levels
from airledger.sources.days import DayFolder, Days, read_days, read_partitions
from airledger.tables import POLLUTION, SENSOR, WEATHER
from tests.support import (
    get_file_fingerprints,
    read_csv_records,
    collect_sorted_rows,
    parse_utc,
    list_data_files,
    write_files,
)

NULL_DATE_PARTITION = "date=__HIVE_DEFAULT_PARTITION__"
HEADER = "time_date,odd.name\n"
CELL_SCHEMA = "time_date string, `odd.name` string"


def read_records_by_partition(root) -> dict[str, list[list[str]]]:
    """Return the sorted CSV records of each partition, excluding headers."""
    partitions = {}
    for key, path in list_data_files(root).items():
        partitions.setdefault(key.rpartition("/")[0], []).extend(
            read_csv_records(path)[1:]
        )
    return {
        partition_dir: sorted(records) for partition_dir, records in partitions.items()
    }


def test_partitions_uploads_by_date_and_preserves_values(spark, tmp_path):
    source = write_files(
        tmp_path / "raw [1]",
        {
            "x/a +%20[1].csv": HEADER
            + '2022-04-01 00:50:43," q""x,\n\\y "\n2022-04-01,007\n',
            "x/deeper/b.csv": "\ufefftime_date,odd.name\r\n2022-04-02 00:00:00,NaN",
            "x/c.csv.gz": gzip.compress(
                (HEADER + "2022-04-02 00:00:00,zipped\n").encode()
            ),
            "x/header only.csv": HEADER,
            "x/empty.csv": "",
            "x/_SUCCESS": "ignored",
            "x/too/deep/d.csv": "other\n1\n",
            "top.csv": "other\n1\n",
        },
    )
    audit = partition_uploads(spark, WEATHER, source + "/", str(tmp_path / "days"))

    assert (audit.rows, audit.files, audit.null_dates) == (4, 3, 1)
    assert read_records_by_partition(tmp_path / "days") == {
        "date=2022-04-01": [["2022-04-01 00:50:43", ' q"x,\n\\y ', "x/a +%20[1].csv"]],
        "date=2022-04-02": [
            ["2022-04-02 00:00:00", "NaN", "x/deeper/b.csv"],
            ["2022-04-02 00:00:00", "zipped", "x/c.csv.gz"],
        ],
        NULL_DATE_PARTITION: [["2022-04-01", "007", "x/a +%20[1].csv"]],
    }
    headers = {
        tuple(read_csv_records(path)[0])
        for path in list_data_files(tmp_path / "days").values()
    }
    assert headers == {("time_date", "odd.name", "_input_file")}


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    target = tmp_path / "days"
    first_source = write_files(
        tmp_path / "1",
        {"x/a.csv": HEADER + "2022-04-01 00:00:00,a\n2022-04-02 00:00:00,a\n"},
    )
    second_source = write_files(
        tmp_path / "2", {"x/b.csv": HEADER + "2022-04-02 00:00:00,b\n"}
    )
    partition_uploads(spark, SENSOR, first_source, str(target))
    partition_uploads(spark, SENSOR, second_source, str(target))
    assert [
        [record[1] for record in records]
        for _, records in sorted(read_records_by_partition(target).items())
    ] == [["a"], ["b"]]

    partition_uploads(spark, SENSOR, second_source, str(target), append=True)
    assert len(read_records_by_partition(target)["date=2022-04-02"]) == 2


def test_header_mismatch_reports_file_and_writes_nothing(spark, tmp_path):
    files = {
        "x/a.csv": "time_date,b\n1,2\n",
        "x/b.csv": "time_date,b\n",
        "y/swapped.csv": "b,time_date\n2,1\n",
    }
    with pytest.raises(UnusableInput, match="y/swapped.csv"):
        partition_uploads(
            spark, WEATHER, write_files(tmp_path / "raw", files), str(tmp_path / "days")
        )
    assert not (tmp_path / "days").exists()


def test_partitions_pollution_by_raw_timestamp(spark, tmp_path):
    csv_text = (
        "time_nano,n\n1648857599999999999,1\n2022-04-01 23:00:00,2\n,3\nn/a,4\n007,5\n"
    )
    source = write_files(tmp_path / "raw", {"x/a.csv": csv_text})
    target = str(tmp_path / "times")
    audit = partition_uploads(spark, POLLUTION, source, target, by="time_nano")
    assert (audit.null_dates, len(read_records_by_partition(tmp_path / "times"))) == (
        2,
        5,
    )
    df = read_partitions(
        spark, target, "n int, _input_file string, date date, time_nano string"
    )
    assert collect_sorted_rows(df, "n", "time_nano", "date") == [
        (1, "1648857599999999999", date(2022, 4, 1)),
        (2, "2022-04-01 23:00:00", date(2022, 4, 1)),
        (3, None, None),
        (4, "n/a", None),
        (5, "007", date(1970, 1, 1)),
    ]


def test_split_and_unsplit_scans_return_same_rows(spark, tmp_path):
    large_csv = HEADER + "".join(f'{n},"two\nlines"\n' for n in range(100))
    source = write_files(
        tmp_path, {"x/large.csv": large_csv, "x/small.csv": HEADER + "1,\n"}
    )
    split_df, file_count = scan_two_levels(spark, source, [], split_bytes=100)
    unsplit_df, _ = scan_two_levels(spark, source, [])
    assert (
        file_count == 2
        and len(collect_sorted_rows(split_df)) == 101
        and collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
    )


def test_preserves_values_across_split_sizes_and_jobs(spark, tmp_path):
    raw_to_parsed = {
        '"x\r\ny"': "x\r\ny",
        '"x\ry"': "x\ry",
        '"Big" Park': '"Big" Park',
        'a"b': 'a"b',
    }
    lines = "".join(
        f"2022-04-01 00:00:00,{raw_value}\r\n" for raw_value in raw_to_parsed
    )
    source = write_files(
        tmp_path / "raw", {"x/a.csv": "time_date,name\r\n" + lines * 5}
    )
    expected = sorted([(value,) for value in raw_to_parsed.values()] * 5)
    for split_bytes in (40, 10**6):
        assert (
            collect_sorted_rows(
                scan_two_levels(spark, source, [], split_bytes)[0], "name"
            )
            == expected
        )

    partition_uploads(spark, WEATHER, source, str(tmp_path / "days"))
    load_new_uploads(spark, WEATHER, source, str(tmp_path / "loaded"))
    for target in ("days", "loaded"):
        assert (
            collect_sorted_rows(read_days(spark, str(tmp_path / target)), "name")
            == expected
        )


def test_partitioning_by_raw_timestamp_collects_only_counts(spark, tmp_path):
    csv_text = "time_nano\n" + "".join(
        f"{1648857599000000000 + n}\n" for n in range(60)
    )
    source = write_files(tmp_path / "raw", {"x/a.csv": csv_text})
    target = str(tmp_path / "times")
    audit = partition_uploads(spark, POLLUTION, source, target, by="time_nano")
    assert (
        audit.rows,
        audit.days,
        len(read_records_by_partition(tmp_path / "times")),
    ) == (60, [], 60)


@pytest.mark.parametrize("by", ["date", "name"])
def test_preserves_ambiguous_column_names_and_values(spark, tmp_path, by):
    csv_text = "name,time_date,Date,x,X,x,,date\ns,2022-04-01 00:00:00,1,2,3,4,5,6\n"
    source = write_files(tmp_path / "raw", {"x/a.csv": csv_text})
    target = tmp_path / "days"
    partition_uploads(spark, WEATHER, source, str(target), by)
    (path,) = list_data_files(target).values()
    header, row = map(",".join, read_csv_records(path))
    assert (
        "time_date,Date,x,X,x,,date__,_input_file" in header
        and ",1,2,3,4,5,6,x/a.csv" in row
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    if by == "date":
        assert collect_sorted_rows(read_days(spark, str(target)))[0][2:] == (
            *"123456",
            "x/a.csv",
            date(2022, 4, 1),
        )


def test_task_commit_matches_spark_partition_naming_and_overwrite(
    spark, tmp_path, monkeypatch
):
    def make_df(keys: list, label: str):
        rows = [(key, f' {label}"\r\n,', None) for key in keys]
        return spark.createDataFrame(
            rows, "key string, mark string, date date"
        ).coalesce(1)

    def read_labels() -> dict:
        partitions = read_records_by_partition(tmp_path / "tasks")
        return {
            key: "".join(row[0][1] for row in partitions[f"key={key}"]) for key in "abc"
        }

    root = str(tmp_path / "tasks")
    edge_case_keys = ["".join(map(chr, range(1, 128))), "é.gz", "..", "", None]
    make_df([*edge_case_keys, "c"], "0").write.options(**WRITE_OPTIONS).partitionBy(
        "key"
    ).csv(f"{tmp_path}/s")
    with monkeypatch.context() as patched:
        patched.delattr(folders, "_commit_from_driver")
        audit = write_partitions(make_df([*edge_case_keys, "c"], "0"), root, "key")
        assert audit.rows == audit.null_dates == 6
        assert read_records_by_partition(
            tmp_path / "tasks"
        ) == read_records_by_partition(tmp_path / "s")
        write_partitions(make_df(["a", "b", "b"], "1"), root, "key")
        write_partitions(make_df(["b"], "2"), root, "key")
        write_partitions(make_df(["a"], "3"), root, "key", append=True)
    assert read_labels() == {"a": "13", "b": "2", "c": "0"}
    assert write_partitions(make_df(["a", "b"], "4"), root, "key").rows == 2
    assert read_labels() == {"a": "4", "b": "4", "c": "0"}


@pytest.mark.parametrize(
    "types, cells", [("infer", ["7", "1.5"]), ("n double", ["7.0", "1.50"])]
)
def test_applies_inferred_or_explicit_column_types(spark, tmp_path, types, cells):
    source = write_files(tmp_path / "raw", {"x/a.csv": "time_date,n,x\n,007,1.50\n"})
    partition_uploads(spark, WEATHER, source, str(tmp_path / "days"), types=types)
    assert collect_sorted_rows(read_days(spark, str(tmp_path / "days")), "n", "x") == [
        tuple(cells)
    ]


def test_scan_csv_reads_strings_unless_type_inference_is_enabled(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "n,x\n007,1.5\n"})
    assert collect_sorted_rows(scan_csv(spark, path)) == [("007", "1.5")]
    assert collect_sorted_rows(scan_csv(spark, path, infer_types=True)) == [(7, 1.5)]


def test_scan_csv_prefers_literal_path_over_glob(spark, tmp_path):
    write_files(
        tmp_path, {"[ab].csv": "n\nbrackets\n", "a.csv": "n\na\n", "b.csv": "n\nb\n"}
    )
    assert collect_sorted_rows(scan_csv(spark, f"{tmp_path}/[ab].csv")) == [
        ("brackets",)
    ]
    assert collect_sorted_rows(scan_csv(spark, f"{tmp_path}/?.csv")) == [("a",), ("b",)]


def test_loads_new_files_exactly_once_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "raw"
    target = str(tmp_path / "days")
    write_files(source, {"x/a.csv": HEADER + "2022-04-01 00:00:00,a\n"})
    assert load_new_uploads(spark, WEATHER, str(source), target).rows == 1

    # A loaded file is never reopened, so corrupting it must not affect later runs.
    write_files(
        source,
        {"x/a.csv": "spoilt\n1\n", "y/b.csv": HEADER + "2022-04-01 01:00:00,b\n,c\n"},
    )

    def interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(partition, "write_marker", interrupt)
        load_new_uploads(spark, WEATHER, str(source), target)
    assert read_loaded(spark, target, CELL_SCHEMA).count() == 1

    audit = load_new_uploads(spark, WEATHER, str(source), target)
    assert (audit.rows, audit.files, audit.null_dates) == (2, 1, 1)
    fingerprints = get_file_fingerprints(tmp_path / "days")
    assert load_new_uploads(spark, WEATHER, str(source), target).rows == 0
    assert get_file_fingerprints(tmp_path / "days") == fingerprints
    assert collect_sorted_rows(
        read_loaded(spark, target, CELL_SCHEMA), "`odd.name`", "run_no", "date"
    ) == [
        ("a", 1, date(2022, 4, 1)),
        ("b", 2, date(2022, 4, 1)),
        ("c", 2, None),
    ]

    write_files(source, {"z/c.csv": "time_date\n2022-04-01 00:00:00\n"})
    with pytest.raises(UnusableInput, match="header"):
        load_new_uploads(spark, WEATHER, str(source), target)


def test_uncommitted_run_is_ignored_after_later_run_commits(spark, tmp_path):
    source = write_files(
        tmp_path / "raw", {"x/a.csv": HEADER + "2022-04-01 00:00:00,a\n"}
    )
    uncommitted_csv = "time_date,odd.name,_input_file\n2022-04-01 00:00:00,a,x/a.csv\n"
    target = write_files(
        tmp_path / "days", {"date=2022-04-01/run_no=1/part.csv": uncommitted_csv}
    )
    load_new_uploads(spark, WEATHER, source, target, run_no=5)
    assert collect_sorted_rows(read_loaded(spark, target, CELL_SCHEMA), "run_no") == [
        (5,)
    ]
    with pytest.raises(ValueError, match="finished already"):
        load_new_uploads(spark, WEATHER, source, target, run_no=5)


def test_reload_rewrites_only_partitions_with_late_rows(spark, tmp_path):
    early_upload_time = parse_utc("2022-04-03")
    late_upload_time = parse_utc("2022-04-05")
    rows = [
        ("2022-04-01 00:00:00", early_upload_time),
        ("2022-04-02 00:00:00", early_upload_time),
        ("2022-04-02 01:00:00", late_upload_time),
        (None, late_upload_time),
    ]
    readings_df = spark.createDataFrame(rows, "time_date string, uploaded_at timestamp")
    write_partitions(
        readings_df.limit(2).withColumn("date", SENSOR.date()), str(tmp_path), "date"
    )
    unaffected_fingerprints = get_file_fingerprints(tmp_path / "date=2022-04-01")

    for _ in range(2):
        assert set(
            reload_affected_days(readings_df, SENSOR, str(tmp_path), late_upload_time)
        ) == {date(2022, 4, 2), None}
    assert (
        get_file_fingerprints(tmp_path / "date=2022-04-01") == unaffected_fingerprints
    )
    stored_df = read_days(
        spark, str(tmp_path), "time_date string, uploaded_at timestamp"
    )
    assert collect_sorted_rows(stored_df.drop("date")) == collect_sorted_rows(
        readings_df
    )


def test_date_range_prunes_partitions(spark, tmp_path):
    valid_files = {f"date=2022-04-0{day}/a.csv": f"n\n{day}\n" for day in (2, 3)}
    invalid_files = dict.fromkeys(
        [
            "date=2022-04-01/a.csv",
            "date=2022-04-04/a.csv",
            f"{NULL_DATE_PARTITION}/a.csv",
        ],
        "x,y\n1,2",
    )
    root = write_files(tmp_path, valid_files | invalid_files)
    df = read_days(spark, root, "n int", date(2022, 4, 2), date(2022, 4, 3))
    assert collect_sorted_rows(df) == [(2, date(2022, 4, 2)), (3, date(2022, 4, 3))]
    assert len(df.inputFiles()) == 2
    assert read_days(spark, root, "n int", first=date(2023, 1, 1)).count() == 0


@pytest.fixture
def small_files(tmp_path) -> str:
    partition_dirs = ["date=2022-04-01", "date=2022-04-02", NULL_DATE_PARTITION]
    lines = "".join(f"{n},{n}.5\n" for n in range(30))
    return write_files(
        tmp_path,
        {
            f"{partition_dir}/{n}.csv": "n,x\n" + lines
            for partition_dir in partition_dirs
            for n in range(3)
        },
    )


def test_compaction_preserves_rows_and_includes_new_files(spark, tmp_path, small_files):
    schema = "n int, x double"
    original_rows = collect_sorted_rows(read_days(spark, small_files, schema))
    compacted_days = compact_days(spark, small_files, schema)
    assert [
        (day.row_count, len(day.files), day.csv_files) for day in compacted_days
    ] == [(90, 1, 3)] * 3
    assert Days.at(spark, small_files).superseded_files().count() == 9
    assert (
        collect_sorted_rows(read_partitions(spark, small_files, f"{schema}, date date"))
        == original_rows
    )
    compacted_df = read_days(spark, small_files, schema)
    assert collect_sorted_rows(compacted_df) == original_rows and all(
        path.endswith(".parquet") for path in compacted_df.inputFiles()
    )
    assert compact_days(spark, small_files, schema) == []

    write_files(tmp_path, {"date=2022-04-01/later.csv": "n,x\n99,NaN\n"})
    assert read_days(spark, small_files, schema).count() == 271
    (day,) = compact_days(spark, small_files, schema, target_file_bytes=400)
    assert day.row_count == 91 and len(day.files) > 1
    assert read_days(spark, small_files, schema).count() == 271


def test_interrupted_compaction_leaves_partitions_intact(
    spark, small_files, monkeypatch
):
    original_rows = collect_sorted_rows(
        read_days(spark, small_files, "n int, x double")
    )
    original_switch_to = DayFolder.switch_to

    def commit_and_interrupt(day_folder, compaction):
        original_switch_to(day_folder, compaction)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(DayFolder, "switch_to", commit_and_interrupt)
        compact_days(spark, small_files, "n int, x double")
    assert (
        collect_sorted_rows(read_days(spark, small_files, "n int, x double"))
        == original_rows
    )
    assert len(compact_days(spark, small_files, "n int, x double")) == 2
    assert (
        collect_sorted_rows(read_days(spark, small_files, "n int, x double"))
        == original_rows
    )


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, small_files, monkeypatch
):
    monkeypatch.setattr(
        "airledger.plans.compact._one_task_per_file", lambda df, _: df.filter("n > 0")
    )
    with pytest.raises(CountMismatch):
        compact_days(spark, small_files, "n int, x double")
    assert read_days(spark, small_files, "n int, x double").count() == 270


def test_compaction_merges_committed_runs_and_keeps_later_runs_visible(spark, tmp_path):
    source = tmp_path / "raw"
    target = str(tmp_path / "days")
    schema = "time_date string, n int"

    def load_file(file_no: int) -> None:
        write_files(
            source,
            {f"x/{file_no}.csv": f"time_date,n\n2022-04-01 00:00:00,{file_no}\n"},
        )
        load_new_uploads(spark, WEATHER, str(source), target)

    load_file(1)
    load_file(2)
    uncommitted_files = {
        "date=2022-04-01/run_no=3/a.csv": "time_date,n,_input_file\n,99,\n"
    }
    write_files(tmp_path / "days", uncommitted_files)
    (day,) = compact_days(spark, target, f"{schema}, _input_file string")
    assert (day.row_count, len(day.files), day.csv_files) == (2, 1, 2)
    assert collect_sorted_rows(read_loaded(spark, target, schema), "n", "run_no") == [
        (1, 1),
        (2, 2),
    ]
    load_file(3)
    assert collect_sorted_rows(read_loaded(spark, target, schema), "n", "run_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
