"""Tests for typed date partitions. The input files are synthetic, and some are deliberately malformed."""

from datetime import date

import pytest

from airledger.plans.typed_days import profile_typed_days, read_typed_days, type_uploads
from airledger.tables import POLLUTION
from tests.support import collect_sorted_rows, parse_utc, write_files

FILES = {
    "a/1.csv": "time_nano,pm25,heated,at,date,pm25\n0,1,TRUE,2024-03-10 02:30:00,x,y\njunk,-0\n",
    "b/c/2.csv": "\ufeffPM25,pm25,time_nano,a.b`,\n+7,0.0,junk,,z\n",
    "header-only.csv": "time_nano,unused\n",
    "no-time.csv": "pm25\nhigh\n",
    "latin.csv": b"time_nano,pm25\n0,\xe9\n",
}


def test_schema_is_inferred_across_files_and_rerun_is_idempotent(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", FILES)
    output_dir = str(tmp_path / "days")
    type_uploads(spark, POLLUTION, raw_dir, output_dir)
    load_result = type_uploads(spark, POLLUTION, raw_dir, output_dir)
    assert load_result.types == {
        "PM25": "bigint",
        "time_nano": "string",
        "pm25": "double",
        "unused": "string",
        "heated": "boolean",
        "a.b`": "string",
        "at": "timestamp",
    }
    assert (load_result.rows, load_result.files, load_result.null_dates) == (3, 2, 2)
    assert collect_sorted_rows(load_result.left_out) == [
        ("latin.csv", "not_utf8"),
        ("no-time.csv", "no_time_nano"),
    ]
    assert (tmp_path / "days/date=1970-01-01").is_dir()
    typed_df = read_typed_days(spark, output_dir)
    assert collect_sorted_rows(
        typed_df, "date", "_input_file", "PM25", "pm25_", "heated", "at"
    ) == [
        (None, "a/1.csv", None, 0.0, None, None),
        (None, "b/c/2.csv", 7, 0.0, None, None),
        (
            date(1970, 1, 1),
            "a/1.csv",
            None,
            1.0,
            True,
            parse_utc("2024-03-10 02:30:00"),
        ),
    ]
    assert (None, "pm25", "double", 2, 2, 1) in collect_sorted_rows(
        profile_typed_days(spark, output_dir)
    )


def test_explicit_schema_overrides_inference_and_rejects_type_mismatches(
    spark, tmp_path
):
    raw_dir = write_files(tmp_path / "raw", FILES)
    output_dir = str(tmp_path / "days")
    type_uploads(spark, POLLUTION, raw_dir, output_dir, "pm25 float")
    assert read_typed_days(spark, output_dir).dtypes[0] == ("pm25", "float")
    with pytest.raises(Exception, match="has a value of time_nano that is no bigint"):
        type_uploads(spark, POLLUTION, raw_dir, output_dir, "time_nano bigint")
    assert read_typed_days(spark, output_dir).count() == 3


def test_empty_input_produces_an_empty_dataset(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"_SUCCESS": ""})
    output_dir = str(tmp_path / "days")
    assert type_uploads(spark, POLLUTION, raw_dir, output_dir).rows == 0
    assert profile_typed_days(spark, output_dir).isEmpty()
