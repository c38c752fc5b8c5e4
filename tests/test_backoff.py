"""Tests for retry backoff, using a fake clock that advances only on sleep."""

from pathlib import Path

import pytest

from airledger.sources.backoff import Backoff
from airledger.sources.estimate_service import EstimateService
from airledger.sources.http import Client
from tests.support import FakeServer, collect_sorted_rows

OK_RESPONSE = (200, "{}")


class FakeClock:
    """Fake clock starting at the epoch. Logs sleeps to a file because they run in Spark tasks."""

    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def pauses(self) -> list[float]:
        return [float(delay) for delay in self.path.read_text().split()]

    def now(self) -> float:
        return sum(self.pauses())

    def sleep(self, seconds: float) -> None:
        with self.path.open("a") as file:
            print(seconds, file=file)


@pytest.fixture
def clock(tmp_path) -> FakeClock:
    return FakeClock(tmp_path / "pauses")


def make_scripted_service(
    clock: FakeClock, responses: list[tuple], retry_filter=None, **options
):
    """Return a service that replies with `responses` in order, along with its fake server."""
    calls_dir = clock.path.with_name("calls")
    server = FakeServer(
        calls_dir, lambda _: responses[len(list(calls_dir.iterdir())) - 1]
    )
    backoff = Backoff(2, 60, clock.now, clock.sleep)
    client = Client(server, connections=1, backoff=backoff, **options)
    return (
        EstimateService("https://estimates.example.invalid/v1", client, retry_filter),
        server,
    )


def test_backoff_is_exponential_with_jitter_up_to_max_delay():
    for failures, upper_bound in [(1, 2), (2, 4), (3, 8), (9, 60), (10**6, 60)]:
        delays = {Backoff(2, 60).pause(failures) for _ in range(50)}
        assert len(delays) > 1 and all(
            upper_bound / 2 <= delay <= upper_bound for delay in delays
        )


@pytest.mark.parametrize(
    "header, seconds",
    [
        (" 120", 120),
        ("Thu, 01 Jan 1970 00:05:00 GMT", 200),
        ("soon", 0),
        ("-5", 0),
        (None, 0),
    ],
)
def test_retry_after_accepts_seconds_or_http_date(header, seconds):
    assert Backoff(0, now=lambda: 100).pause(1, header) == seconds


def test_task_retries_transient_failures_with_backoff(spark, tmp_path, clock):
    service, _ = make_scripted_service(
        clock, [(503, ""), (500, ""), (429, "", "45"), OK_RESPONSE], attempts=5
    )
    responses_df = service.ask(spark.sql("SELECT 'day'"), str(tmp_path / "answers"))
    first, second, third = clock.pauses()
    assert (
        collect_sorted_rows(responses_df, "status") == [(200,)]
        and 1 <= first <= 2 <= second <= 4
        and third == 45
    )


def test_any_error_status_is_retried_and_backoff_persists_across_runs(
    spark, tmp_path, clock
):
    service, server = make_scripted_service(
        clock, [(410, "gone"), (429, "", "3600"), OK_RESPONSE], attempts=3
    )

    def fetch_with_retries(**options) -> list[tuple]:
        responses_df = service.insist(
            spark.sql("SELECT 'day'"), str(tmp_path / "answers"), 9, **options
        )
        return collect_sorted_rows(responses_df, "answer_no", "status")

    assert fetch_with_retries(wait=False) == [(1, 410)] and not clock.pauses()
    assert fetch_with_retries() == [(2, 429)] and 1 <= clock.now() <= 2
    clock.sleep(3590)
    assert fetch_with_retries() == [(3, 200)] and clock.pauses()[2:] == [
        pytest.approx(10)
    ]
    assert len(server.requests()) == 3


def test_retry_filter_stops_retries_and_preserves_last_failure(spark, tmp_path, clock):
    responses = [(500, "first"), (502, "second"), OK_RESPONSE]
    service, _ = make_scripted_service(
        clock, responses, lambda failed_df: failed_df.filter("answer_no < 2")
    )
    responses_df = service.insist(
        spark.sql("SELECT 'day'"), str(tmp_path / "answers"), attempts=9
    )
    assert collect_sorted_rows(responses_df, "answer_no", "status", "body") == [
        (2, 502, "second")
    ]
