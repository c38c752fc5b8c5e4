"""Small test tables covering ties, boundary values and malformed data. All values are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.tables import SCHEMAS

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
DAYS = 8

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
_NAMES = ["hot"] * 6 + [
    "a",
    "A",
    "a ",
    "b",
    'c; "roof"',
    "d\r\ne",
    "",
    None,
    "～",
    "\U0001f600",
]
_CITIES = ["Niš", "Novi Sad", "Orlo", "Ab"]
_ADDRESSES = [f"Main St 1, {city}, Land" for city in _CITIES] * 4 + [
    "Dock 2,\tNiš\xa0",
    "Dock 2,　Orlo , ",
    "Dock 2, NIŠ, Land",
    "Dock 2, Niš, Other",
    "Dock 2, Novi Sda, Land",
    "Dock 2, X, Land",
    "Dock 2, Faraway, Land",
    "12, Main St, Niš, Land",
    'Yard \\ "B"\nrear, Niš, Land',
    "Dock 2,",
    "no comma",
    "",
    None,
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "junk",
    "2024-02-30 00:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "0000-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2036-02-07 06:28:16",
    "2024-03-10",
    " 2024-03-10 02:30:00 ",
    "2024-03-10 02:30:00\n",
    "2024-03-10 02:30:00.999999999999",
    "2024-03-10T02:30:00Z",
    "2024-03-10T00:10:00+05:30",
    "2024-03-10 23:50:00.5-00:30",
    "２０２４-03-10 02:30:00",
]
_EDGE_CASE_NANOS = [
    None,
    "",
    "-1",
    "0",
    "007",
    "+5",
    "1.7e18",
    "9223372036854775807",
    "9223372036854775808",
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -999.0, 9999.0, 0.0, -0.0]
_COORDINATES = [
    (45.0, 19.0),
    (45.005, 19.0),
    (45.012, 19.001),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 0.0),
    (89.999, 180.0),
    (0.0, 0.001),
]
_DELAYS = [
    timedelta(hours=hours)
    for hours in (0, 1, 1, 5, 5, 20, 20, 48, 48, 49, 720, 721, -1)
]
_EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "null",
    "[]",
    '[{"info": []}]',
    "<html>down</html>",
    '{"info": null, "for_date": null}',
    '{"info": [{"name": "Orlo", "estimated_no_people": 5}]} trailing',
    '{"info": [{"name": "Orlo", "estimated_no_people": 5}, {"na',
    '{"info": [{"name": "Orlo", "estimated_no_people": 5.5}]}',
    '{"info": [{"name": "Orlo", "estimated_no_people": "5"}]}',
    '{"info": [{"name": "Orlo", "estimated_no_people": 9223372036854775808}]}',
    '{"info": [{"name": 7, "estimated_no_people": 5}]}',
    '{"info": [{"name": "Orlo"}, null]}',
    '{"info": {"name": "Orlo"}}',
    '{"for_date": 20240310, "info": [{"name": "Orlo"}]}',
    "{'info': []}",
]


def _generate_number(rng: random.Random, typical_values: list[float]) -> float | None:
    return rng.choice(_EDGE_CASE_NUMBERS if rng.random() < 0.08 else typical_values)


def _generate_readings(
    rng: random.Random, count: int, folders: list[str], generate_fields
) -> list[dict]:
    rows, line_numbers = [], {}
    for _ in range(count):
        event_time = START + timedelta(
            minutes=30 * rng.randrange(DAYS * 48), seconds=rng.choice([0, 0, 0, 1])
        )
        uploaded_at = event_time + rng.choice(_DELAYS)
        file_name = rng.choice(["a.csv", "b +%20[1].csv", "ć{x}#?.csv"])
        file_key = f"{rng.choice(folders)}/{min(uploaded_at, START + timedelta(DAYS)).day // 3}{file_name}"
        line_numbers[file_key] = line_numbers.get(file_key, 0) + rng.choice(
            [1] * 30 + [3]
        )
        time_str = (
            rng.choice(_EDGE_CASE_TIMES)
            if rng.random() < 0.1
            else f"{event_time:%Y-%m-%d %H:%M:%S}"
        )
        row = {
            "name": rng.choice(_NAMES),
            "time_date": time_str,
            "location_name": rng.choice(_ADDRESSES),
        }
        row |= {
            "file_key": file_key,
            "line_no": line_numbers[file_key],
            "uploaded_at": uploaded_at,
        }
        rows.append(row | generate_fields(row["name"], event_time))
    return rows


def _add_resent_files(rows: list[dict]) -> list[dict]:
    """Append copies of one file: renumbered, reversed, truncated, and with one value changed."""
    original = [row for row in rows if row["file_key"] == rows[0]["file_key"]]
    variants = {
        "copy": original,
        "copy again": original,
        "reversed": original[::-1],
        "short": original[:-1],
        "changed": [
            original[0] | {"name": None if original[0]["name"] == "" else ""},
            *original[1:],
        ],
    }
    return rows + [
        row | {"file_key": f"inbox/{label}.csv", "line_no": line_no}
        for label, variant in variants.items()
        for line_no, row in enumerate(variant, 1)
    ]


def _generate_pollution_readings(rng: random.Random) -> list[dict]:
    def generate_fields(device_name: str | None, event_time: datetime) -> dict:
        coordinates = _COORDINATES[
            (_NAMES.index(device_name) + event_time.day // 4 + (rng.random() < 0.1))
            % len(_COORDINATES)
        ]
        latitude, longitude = (
            coordinates
            if rng.random() < 0.9
            else rng.choice([(0.0, 0.0), (None, 1.0), (91.0, 1.0)])
        )
        end_of_day_nanos = (
            int(event_time.timestamp()) // 86400 + 1
        ) * 86400 * 10**9 - 1
        time_values = (
            [str(end_of_day_nanos), f"{event_time:%Y-%m-%d} 12:00:00"] * 8
            + _EDGE_CASE_NANOS
            + _EDGE_CASE_TIMES[:7]
        )
        return {
            "time_nano": rng.choice(time_values),
            "location_latitude": latitude,
            "location_longitude": longitude,
            "pm25": _generate_number(
                rng,
                [5.0, 10.25, 12.5, 20.0, 25.0, 34.75, 35.0, 50.0, 50.25] * 9 + [1000.0],
            ),
            "pm10": _generate_number(rng, [0.1, 1e-7, 33.3]),
        }

    folders = [
        "date=2024-03-10",
        "update=2024-03-11",
        "date=2024-02-30",
        "date=unknown",
        "inbox",
    ]
    return _add_resent_files(_generate_readings(rng, 2500, folders, generate_fields))


def _generate_weather_readings(rng: random.Random) -> list[dict]:
    def generate_fields(device_name: str | None, event_time: datetime) -> dict:
        return {
            "weather_temperature": _generate_number(
                rng, [-60.0, -3.5, 0.1, 21.0, 60.0, 60.5]
            ),
            "weather_windspeed": _generate_number(rng, [0.3, 2.2, 7.0, 100.0]),
            "weather_winddeg": _generate_number(
                rng, [22.4, 22.5, 67.5, 180.0, 337.4, 337.5, 360.0, 361.0]
            ),
            "weather_humidity": _generate_number(rng, [40.0, 100.0]),
        }

    return _generate_readings(rng, 1500, ["2024-03-10", "2024-03-16"], generate_fields)


def _generate_sensor_readings(rng: random.Random) -> list[dict]:
    def generate_fields(device_name: str | None, event_time: datetime) -> dict:
        stuck_values = [0.0, -0.0] if event_time.day % 4 < 3 else [1.5]
        return {
            "temperature": _generate_number(rng, stuck_values * 20 + [7.25]),
            "humidity": _generate_number(rng, [40.0, 90.0]),
            "dust": _generate_number(rng, [3.0, 17.5, 1000.0]),
        }

    return _generate_readings(rng, 1500, ["2024-03-10", "2024-03-16"], generate_fields)


def _generate_response_body(rng: random.Random, date: str) -> str:
    names = [*_CITIES, *rng.sample([*_CITIES, "Orlo ", "orla", "Orli", None], 3)]
    estimates = [None, 0, 100, 100, 100, 120, 200, 2**40]
    info = [
        {"name": name, "estimated_no_people": rng.choice(estimates), "more": [1]}
        for name in names
    ]
    return json.dumps(
        {"for_date": rng.choice([date, date, "2024-01-01", None]), "info": info}
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    dates = [f"{START + timedelta(days):%Y-%m-%d}" for days in range(-30, DAYS - 1)]
    rows = [
        {
            "request_date": date,
            "status": 503 if date == "2024-03-12" else 200,
            "body": _generate_response_body(rng, date),
        }
        for date in [*dates, "2024-02-30", "junk", "2024-3-1"]
    ]
    return rows + [
        {"request_date": f"2023-01-{day:02}", "status": 200, "body": body}
        for day, body in enumerate(_EDGE_CASE_BODIES, 1)
    ]


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = []
    for poll_id, edge_case_body in enumerate([*_EDGE_CASE_BODIES, *[False] * 30]):
        date = rng.choice(
            ["2024-03-10", "2024-03-11", "2024-03-12", "2024-05-01", "junk"]
        )
        rows.append(
            {
                "poll_id": poll_id,
                "request_date": date,
                "fetched_at": START + timedelta(hours=rng.randrange(4)),
                "status": rng.choice([200] * 8 + [399, 400, None]),
                "body": (
                    _generate_response_body(rng, date)
                    if edge_case_body is False
                    else edge_case_body
                ),
            }
        )
    return rng.sample(rows + rows[-5:], len(rows) + 5)


def _generate_csv_body(rng: random.Random, columns: list[str]) -> bytes:
    header = rng.sample(columns, len(columns) - (rng.random() < 0.3))
    header += rng.choice(
        [[], [], ["firmware", "city"], ["name"], ["date", "Name", "a.b", ""]]
    )
    default_values = rng.choice(
        [
            ["1", "-007", "+3"],
            ["1", "9223372036854775808"],
            ["1.", ".5", "1e-3"],
            ["TRUE", "false"],
            [" 2 ", "NaN", "2d"],
        ]
    )
    timestamps = rng.choice(
        [["2024-03-10 01:00:00", "2024-03-11 02:00:00"], _EDGE_CASE_TIMES]
    )
    values_by_column = {
        "name": _NAMES,
        "location_name": _ADDRESSES,
        "time_date": timestamps,
    }
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, lineterminator="\r\n")
    rows = [header] + [
        [
            rng.choice(values_by_column.get(name, [*default_values, ""]))
            for name in header
        ]
        for _ in range(rng.choice([0, 1, 6, 6]))
    ]
    text = rng.choice(["", "", "﻿", "\n"])
    for row_index, fields in enumerate(rows):
        buffer.seek(0)
        buffer.truncate()
        writer.writerow(
            rng.choice([fields, fields, fields[:2], [*fields, "x"]])
            if row_index
            else fields
        )
        text += buffer.getvalue().removesuffix("\r\n") + line_end * rng.choice(
            [1, 1, 1, 2]
        )
    body = text.removesuffix(rng.choice(["", line_end])).encode()
    return body.replace(b"hot", b"h\xe9t") if rng.random() < 0.15 else body


def _generate_objects(rng: random.Random) -> list[dict]:
    columns = ["name", "time_nano", "time_date", "location_name", "pm25", "pm10"]
    folders = [
        "",
        "date=2024-03-10/",
        "x/update=2024-03-11/",
        "inbox/",
        "a/b/c/",
        "_temporary/0/",
        "x/.y/",
    ]
    name_templates = [
        "{}.csv",
        "{} +%2B[1].csv",
        "{}",
        "{}.parquet",
        "{}.PARQUET",
        "_{}",
    ]
    bodies = {
        f"pollution/{rng.choice(folders)}{rng.choice(name_templates).format(f'u{n}')}": _generate_csv_body(
            rng, columns
        )
        for n in range(120)
    }
    standard_header = ",".join(columns).encode()
    bodies |= {
        "pollution/": b"",
        "pollution/inbox/": b"",
        "pollution/inbox/empty.csv": b"",
        "pollution/inbox/blank.csv": b"\n\r\n",
        "pollution/inbox/usual.csv": b"\xef\xbb\xbf"
        + standard_header
        + b'\r\n\r\n"a\nb",\xff\r\n,\r\n1',
        "pollution/inbox/header.csv": standard_header,
        "pollution/inbox/quoted.csv": b'"name"' + standard_header[4:] + b"\na\n",
        "pollution_enriched/x/u.csv": standard_header + b"\na\n",
        "Pollution/x/u.csv": standard_header + b"\na\n",
        "notes/surrogate.txt": b"\xed\xa0\x80",
    }
    return [
        {"object_key": key, "modified_at": START, "body": body}
        for key, body in bodies.items()
    ]


def _generate_downloads(rng: random.Random) -> list[dict]:
    columns = [
        "name",
        "time_date",
        "location_name",
        "weather_temperature",
        "weather_windSpeed",
    ]
    rows = []
    for download_id in range(40):
        status = rng.choice([200] * 8 + [403, None])
        body = _generate_csv_body(rng, columns) if status and download_id else None
        url = f"https://files.example.invalid/{download_id % 30}.csv?signature=made-up"
        rows.append(
            {"download_id": download_id, "url": url, "status": status, "body": body}
        )
    return rows + rows[:4]


def _generate_todo_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_todo() -> dict:
        return {
            "user_id": rng.choice([1, 1, 1, 2, -3, None]),
            "title": rng.choice([None, "", " x ", '"}],{', "a\nb\\", "\U0001f600"]),
            "completed": rng.choice([True, False, None]),
        }

    lookups = [
        {
            "lookup_id": n,
            "user_id": rng.choice([1, -3, 9, None]),
            "todo_id": rng.choice([None, *range(-2, 40)]),
        }
        for n in range(30)
    ]
    drafts = [{"draft_id": n} | generate_todo() for n in range(-2, 30)]
    return {
        "todos": [{"id": n} | generate_todo() for n in rng.sample(range(-1, 30), 25)],
        "todo_lookups": lookups + lookups[:3],
        "todo_drafts": drafts + drafts[:3],
    }


def write_table(path: Path, schema_ddl: str, rows: list[dict]) -> None:
    fields = [
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in schema_ddl.split(",")
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in `SCHEMAS` to `folder`. Tables missing from `tables` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema_ddl, tables.get(name, []))
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, {})


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    objects = _generate_objects(rng)
    keys = [row["object_key"] for row in objects] + [
        None,
        "pollution/inbox",
        "pollution/inbox/empty.csv ",
    ]
    requests = [
        {"request_id": n, "object_key": key}
        for n, key in enumerate(keys[-40:] + keys[-20:])
    ]
    tables = {
        "pollution_readings": _generate_pollution_readings(rng),
        "weather_readings": _generate_weather_readings(rng),
        "sensor_readings": _generate_sensor_readings(rng),
        "estimate_responses": _generate_responses(rng),
        "estimate_polls": _generate_polls(rng),
        "stored_objects": objects,
        "object_requests": requests + requests[:5],
        "weather_downloads": _generate_downloads(rng),
    }
    trial_tables = {
        f"trial_{name}": tables[name]
        for name in ("pollution_readings", "sensor_readings")
    }
    return write_tables(folder, tables | trial_tables | _generate_todo_tables(rng))
