"""Tests for incremental refresh, using synthetic readings and API responses."""

import json
from datetime import date

import pytest

from airledger.plans import refresh as job
from airledger.tables import POLLUTION, SCHEMAS
from tests.support import get_file_fingerprints, collect_sorted_rows, parse_utc

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def make_reading(file_no: int, name: str, day: date, city: str, pm25: float) -> dict:
    return {
        "file_key": f"x/{file_no}.csv",
        "line_no": day.day * 1000 + ord(name),
        "uploaded_at": parse_utc(f"2024-03-1{file_no}"),
        "name": name,
        "time_date": f"{day} 10:00:00",
        "location_name": f"street, {city}",
        "pm25": pm25,
    }


def make_response(day: date, **visitors_by_city) -> dict:
    entries = [
        {"name": city, "estimated_no_people": estimate}
        for city, estimate in visitors_by_city.items()
    ]
    return {
        "request_date": str(day),
        "status": 200,
        "body": json.dumps({"info": entries}),
    }


def test_refresh_updates_only_affected_dates(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    responses = [
        make_response(FIRST, A=1),
        make_response(SECOND, A=2),
        make_response(THIRD, A=3),
    ]

    def run_refresh(uploads: list[dict], polls: list[dict]) -> list[str]:
        return job.refresh(
            spark,
            root,
            spark.createDataFrame(uploads, POLLUTION.schema),
            spark.createDataFrame(responses, SCHEMAS["estimate_responses"]),
            spark.createDataFrame(polls, SCHEMAS["estimate_polls"]),
        )

    def read_daily_rows() -> list[tuple]:
        return collect_sorted_rows(job.daily_table(spark, root).read())

    uploads = [make_reading(1, "a", day, "A", 10.0) for day in (FIRST, SECOND, THIRD)]
    assert len(run_refresh(uploads, [])) == 3
    original_rows = read_daily_rows()
    fingerprints = get_file_fingerprints(tmp_path)
    assert original_rows == [
        ("A", day, 1, 10.0, day.day) for day in (FIRST, SECOND, THIRD)
    ]
    assert (
        run_refresh(uploads, []) == []
        and get_file_fingerprints(tmp_path) == fingerprints
    )

    uploads.append(make_reading(2, "a", FIRST, "A", -999.0))
    polls = [
        make_response(SECOND, A=None)
        | {"poll_id": 1, "fetched_at": parse_utc("2024-03-12")}
    ]
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(job, "_city_days", lambda *tables: 1 / 0)
        run_refresh(uploads, polls)
    assert read_daily_rows() == original_rows

    assert run_refresh(uploads, polls) == [str(FIRST), str(SECOND)]
    assert read_daily_rows() == [("A", SECOND, 1, 10.0, None), ("A", THIRD, 1, 10.0, 3)]
