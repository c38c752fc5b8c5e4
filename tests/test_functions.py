import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from airledger.functions import keys, measures, places, text, times
from tests.support import parse_utc


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"n int, value {input_type}"
        )
        actual = (
            input_df.select("n", column_fn(F.col("value")).alias("result"))
            .toArrow()
            .sort_by("n")
        )
        assert dict(zip(cases, actual["result"].to_pylist())) == cases

    return check_cases


def test_timestamp_parsing_requires_exact_format_and_valid_value(check):
    # In the session time zone, DST skips 02:30 on the first date and repeats 01:30 on the second.
    valid = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
    ]
    invalid = [
        None,
        "",
        "junk",
        "2022-04-01",
        "2022-04-01 00:50:43.123",
        "2022-04-01T00:50:43",
        " 2022-04-01 00:50:43",
        "2022-04-01 00:50:43\n",
        "2022-02-30 00:00:00",
        "2022-04-01 24:00:00",
        "2022-04-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    check(
        times.time_of_text,
        {value: parse_utc(value) for value in valid} | dict.fromkeys(invalid),
    )
    check(
        times.day_of_text,
        {value: parse_utc(value).date() for value in valid} | dict.fromkeys(invalid),
    )


def test_epoch_nanos_convert_to_date_without_precision_loss(check):
    check(
        times.day_of_text_or_nanos,
        {
            "1648857599999999999": date(2022, 4, 1),
            "1648857600000000000": date(2022, 4, 2),
            "2022-04-01 00:50:43": date(2022, 4, 1),
            "0": date(1970, 1, 1),
            "9223372036854775807": date(2262, 4, 11),
            "9223372036854775808": None,
            "-1": None,
            "1.6488576E18": None,
            " 5": None,
        },
    )


def test_iso_text_parses_leniently_and_normalizes_to_utc(check):
    check(
        times.iso_text,
        {
            "2022-04-01 00:50:43": "2022-04-01T00:50:43",
            " 2022-04-01 00:50:43.999999 ": "2022-04-01T00:50:43",
            "2022-04-01": "2022-04-01T00:00:00",
            "2022-04-01T00:50:43+02:00": "2022-03-31T22:50:43",
            "2022-04-01T23:50:43.5-00:30": "2022-04-02T00:20:43",
            "2024-03-10T02:30:00Z": "2024-03-10T02:30:00",
            "2022-02-30 00:00:00": None,
            "01.04.2022 00:50": None,
            "2022": None,
            None: None,
        },
    )


def test_day_and_hour_truncation_uses_utc(check):
    before_epoch = parse_utc("1969-12-31 23:59:59.5")
    after_midnight = parse_utc("2024-03-10 00:10:00")
    check(
        times.utc_day,
        {before_epoch: date(1969, 12, 31), after_midnight: date(2024, 3, 10)},
        "timestamp",
    )
    check(
        times.utc_hour,
        {
            before_epoch: parse_utc("1969-12-31 23:00"),
            after_midnight: parse_utc("2024-03-10"),
        },
        "timestamp",
    )
    check(times.hour_of_day, {before_epoch: 23, after_midnight: 0}, "timestamp")


def test_city_and_country_are_extracted_by_position(check):
    check(
        places.city_of,
        {
            "Main St, Novi Sad, Serbia": "Novi Sad",
            "Main St,\tNiš\xa0": "Niš",
            "12, Main St, Novi Sad, Serbia": "Main St",
            "Main St,": "",
            ",\u3000x\u200b": "x\u200b",
            "Novi Sad": None,
            "": None,
            None: None,
        },
    )
    check(places.country_of, {"a, b, c, d": "c", "a,b,": "", "a, b": None})


def test_key_date_uses_unanchored_match_without_validation(check):
    check(
        keys.key_date,
        {
            "in/date=2022-04-01/a.csv": "2022-04-01",
            "update=2022-99-99/date=2022-04-01/a": "2022-99-99",
            "date=unknown/a.csv": None,
        },
    )


def test_rebase_key_joins_new_prefix_with_single_slash(check):
    cases = {
        "in/x/a +%.csv": "out/x/a +%.csv",
        "in_enriched/a.csv": "out/in_enriched/a.csv",
    }
    check(lambda key: keys.rebase_key(key, "in", "out/"), cases)
    check(lambda key: keys.rebase_key(key, "in/", "out"), cases)


def test_number_parsing_accepts_only_decimal_strings(check):
    valid_cases = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    check(
        text.decimal_number,
        valid_cases | dict.fromkeys(["NaN", "Infinity", "2d", "0x1p3", "1,5", ".", ""]),
    )


def test_compass_sector_lower_bound_is_inclusive(check):
    cases = {
        0.0: "N",
        math.nextafter(22.5, 0): "N",
        22.5: "NE",
        180.0: "S",
        337.5: "N",
        360.0: "N",
    }
    check(measures.compass_sector, cases, "double")


def test_csv_line_uses_minimal_quoting(check):
    cases = {("a", None, " b ", 'q"x, y', "1\r\n2"): 'a,, b ,"q""x, y","1\r\n2"'}
    check(text.csv_line, cases, "array<string>")
