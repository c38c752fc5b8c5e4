"""Tests for streaming recovery, using simulated service failures and a fake token."""

import pytest
from pyspark.errors import StreamingQueryException

from airledger.sinks.stored_table import StoredTable
from airledger.streaming.recovery import (
    read_pending_rows,
    read_recovered_rows,
    retry_pending,
    start_recovering,
)
from airledger.tables import POLLUTION
from tests.support import (
    TOKEN,
    read_directory_bytes,
    make_estimate_service,
    collect_sorted_rows,
)
from tests.test_streaming import StreamHarness, make_reading


def test_pending_readings_are_recovered_exactly_once(spark, tmp_path, monkeypatch):
    responses_by_date = {
        "2024-03-01": {"A": 1},
        "2024-03-02": (401, f"{TOKEN} has expired"),
    }
    service, server = make_estimate_service(tmp_path / "calls", responses_by_date)
    stream = StreamHarness(
        spark, tmp_path, start_recovering, POLLUTION, service=service
    )

    def read_enriched_rows() -> list[tuple]:
        recovered_df = read_recovered_rows(spark, stream.output)
        return collect_sorted_rows(
            recovered_df, "line_no", "answer_no", "estimated_no_people"
        )

    stream.deliver(
        [make_reading(0, 1), make_reading(24, 25), make_reading(0, 1, time_date="")]
    )
    stream.forget_last_batch()
    stream.deliver([])
    pending_rows = collect_sorted_rows(
        read_pending_rows(spark, stream.output), "line_no", "status", "body"
    )
    assert pending_rows == [(2, 401, "[token] has expired")]
    assert TOKEN.encode() not in read_directory_bytes(tmp_path / "output")

    responses_by_date["2024-03-02"] = {"A": 2}
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(StoredTable, "replace", lambda *args, **kwargs: 1 / 0)
        retry_pending(spark, stream.output, service)
    assert read_enriched_rows() == [(1, 1, 1), (3, None, None)]

    stream.deliver([make_reading(25, 26)])
    assert read_enriched_rows() == [(1, 1, 1), (2, 2, 2), (3, None, None), (4, 2, 2)]
    assert read_pending_rows(spark, stream.output).isEmpty()
    assert server.asked("date") == ["2024-03-01", "2024-03-02", "2024-03-02"]


def test_strict_stream_writes_no_rows_for_failed_batch(spark, tmp_path):
    responses_by_date = {"2024-03-01": (200, "<html>")}
    service, _ = make_estimate_service(tmp_path / "calls", responses_by_date)
    stream = StreamHarness(
        spark, tmp_path, start_recovering, POLLUTION, service=service, strict=True
    )
    with pytest.raises(StreamingQueryException, match="malformed"):
        stream.deliver([make_reading(0, 1)])
    assert not {"enriched", "held"} & {
        path.name for path in (tmp_path / "output").iterdir()
    }

    responses_by_date["2024-03-01"] = {"A": 1}
    stream.deliver([])
    assert collect_sorted_rows(
        read_recovered_rows(spark, stream.output), "answer_no", "city"
    ) == [(2, "A")]
