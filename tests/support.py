"""Small files and fake services for the tests. No socket is ever opened."""

import csv
import json
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame

from airledger.sources.backoff import Backoff
from airledger.sources.estimate_service import EstimateService
from airledger.sources.http import Client, Request, Response

# Made up for the tests; it opens nothing.
TOKEN = "made-up-test-token"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_reading(name: str | None, address: str, hours: int, **values) -> dict:
    """A row of readings, measured and uploaded so many hours into March 2024."""
    time = parse_utc("2024-03-01") + timedelta(hours=hours)
    cells = {
        "name": name,
        "location_name": address,
        "time_date": f"{time:%Y-%m-%d %H:%M:%S}",
    }
    return (
        {"file_key": name or "nameless", "line_no": hours, "uploaded_at": time}
        | cells
        | values
    )


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """The rows in a fixed order, with timestamps that know their zone."""
    found = (table.select(*columns) if columns else table).toArrow()
    rows = zip(*(column.to_pylist() for column in found.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(table: DataFrame, capsys) -> str:
    table.explain("formatted")
    return capsys.readouterr().out


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for key, content in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def list_data_files(root: Path) -> dict[str, Path]:
    """The data files below `root` by key, without markers, checksums and working folders."""
    paths = {
        path.relative_to(root).as_posix(): path
        for path in root.rglob("*")
        if path.is_file()
    }
    return {
        key: path
        for key, path in paths.items()
        if not any(part[0] in "_." for part in key.split("/"))
    }


def get_file_fingerprints(root: Path) -> dict[str, tuple]:
    """Something per data file that changes when the file is written again."""
    return {
        key: (path.stat().st_ino, path.stat().st_mtime_ns)
        for key, path in list_data_files(root).items()
    }


def read_csv_records(path: Path, delimiter: str = ",") -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file, delimiter=delimiter))


def read_directory_bytes(root: Path) -> bytes:
    return b"".join(path.read_bytes() for path in root.rglob("*") if path.is_file())


class FakeServer:
    """A transport that answers by `respond`. It notes requests in files, as tasks send them."""

    def __init__(self, folder: Path, respond: Callable[[Request], tuple]):
        self.folder, self.respond = folder, respond
        folder.mkdir(parents=True, exist_ok=True)

    def __call__(self, request: Request) -> Response:
        note = vars(request) | {"body": request.body and request.body.decode()}
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(note))
        status, body, *retry_after = self.respond(request)
        body = body.encode() if isinstance(body, str) else body
        chunks = (body[start : start + 7] for start in range(0, len(body), 7))
        return Response(status, chunks, *retry_after)

    def requests(self) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]

    def asked(self, parameter: str) -> list[str]:
        return sorted(
            get_query_parameter(request["url"], parameter) or ""
            for request in self.requests()
        )


def get_query_parameter(url: str, name: str) -> str | None:
    return parse_qs(urlsplit(url).query).get(name, [None])[0]


def make_estimate_service(
    folder: Path, days: dict[str, dict | tuple]
) -> tuple[EstimateService, FakeServer]:
    """A service that answers each day with its visitors by city, or with a status and a body."""

    def respond(request: Request) -> tuple[int, str]:
        answer = days.get(
            get_query_parameter(request.url, "date"), (404, "no such day")
        )
        if isinstance(answer, tuple):
            return answer
        info = [
            {"name": city, "estimated_no_people": people}
            for city, people in answer.items()
        ]
        return 200, json.dumps({"info": info})

    server = FakeServer(folder, respond)
    client = Client(
        server, lambda: TOKEN, connections=2, backoff=Backoff(first_seconds=0)
    )
    return EstimateService("https://estimates.example.invalid/v1", client), server
