import json

import pytest
import requests
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.operators.estimates import (
    add_estimates,
    city_estimates,
    build_estimate_lookup,
    flatten_responses,
    parse_responses,
)
from airledger.plans.estimates import fetch_estimates, plan_requests
from airledger.problems import UnusableInput
from airledger.sources.http import (
    Client,
    NetworkTransport,
    Request,
    json_array_items,
    token_from_environment,
)
from airledger.sources.todo_service import TodoService, read_created_records
from tests.support import (
    TOKEN,
    FakeServer,
    make_estimate_service,
    get_query_parameter,
    get_query_plan,
    collect_sorted_rows,
)

PAYLOAD = {
    "for_date": "2022-04-02",
    "info": [
        {"name": "A", "estimated_no_people": 10},
        {"name": "A", "estimated_no_people": 20},
        {"name": "B", "estimated_no_people": 5},
        {"name": "B"},
        {"estimated_no_people": 7},
    ],
}
TODOS = [
    {"id": 1, "userId": 1, "title": ' "}],{\n\U0001f600', "completed": True},
    {"id": 2, "userId": 1, "title": "", "completed": None},
    {"id": 3, "userId": None, "title": None, "completed": False},
]
TODOS_URL = "https://todos.example.invalid/todos"


def test_estimates_keep_last_entry_per_request_date_and_city(spark, capsys):
    rows = [("2022-04-01", 200, json.dumps(PAYLOAD)), ("2022-04-02", 200, "{}")]
    responses_df = spark.createDataFrame(
        rows, "request_date string, status int, body string"
    )
    assert collect_sorted_rows(flatten_responses(responses_df), "entry_no", "date") == [
        (n, "2022-04-02") for n in range(1, 6)
    ]
    assert collect_sorted_rows(city_estimates(responses_df)) == [
        ("2022-04-01", "A", 20, 2),
        ("2022-04-01", "B", None, 2),
    ]

    readings_df = spark.createDataFrame(
        [("2022-04-01", city) for city in ("A", "a", None)], "date string, city string"
    )
    enriched_df = add_estimates(readings_df, build_estimate_lookup(responses_df))
    assert collect_sorted_rows(enriched_df, "city", "estimated_no_people") == [
        (None, None),
        ("A", 20),
        ("a", None),
    ]
    plan = get_query_plan(enriched_df, capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rerun_requests_only_dates_with_retryable_failures(spark, tmp_path):
    responses_by_date = {
        "2022-04-01": {"A": 1},
        "2022-04-02": (503, "busy"),
        "2022-04-03": (200, "<html>"),
        "a&b =": {"B": 2},
    }
    service, server = make_estimate_service(tmp_path / "calls", responses_by_date)
    dates_df = spark.createDataFrame(
        [(day,) for day in [*responses_by_date, "2022-04-01", "unknown", None]],
        "day string",
    )

    entries_df = fetch_estimates(dates_df, service, str(tmp_path / "out"))
    assert collect_sorted_rows(entries_df) == [
        ("2022-04-01", 1, None, "A", 1),
        ("a&b =", 1, None, "B", 2),
    ]
    assert server.asked("date") == sorted([*responses_by_date, "unknown"])

    recovered_service, server = make_estimate_service(
        tmp_path / "more calls", {"2022-04-02": {"C": 3}}
    )
    assert (
        len(
            collect_sorted_rows(
                fetch_estimates(dates_df, recovered_service, str(tmp_path / "out"))
            )
        )
        == 3
    )
    assert server.asked("date") == ["2022-04-02", "2022-04-03"]


def test_requests_are_planned_per_lookup_date(spark, tmp_path):
    rows = [
        ("date=2022-04-01/a", 1, "2022-04-09 x"),
        ("inbox/b", 5, "2022-04-02 x"),
        ("inbox/b", 2, "2022-04-01 x"),
        ("inbox/c", 1, "junk"),
        ("inbox/d", 1, None),
        ("inbox/d", 2, "2022-04-01 x"),
    ]
    readings_df = spark.createDataFrame(
        rows, "file_key string, line_no bigint, time_date string"
    )
    service, server = make_estimate_service(tmp_path / "calls", {"2022-04-01": {}})
    assert collect_sorted_rows(
        plan_requests(readings_df, service, str(tmp_path / "answers"))
    ) == [
        ("2022-04-01", 2, 3, 200),
        ("junk", 1, 1, 404),
    ]
    assert server.asked("date") == ["2022-04-01", "junk"]


@given(
    records=st.lists(
        st.dictionaries(st.text(), st.none() | st.text() | st.lists(st.integers()))
    ),
    size=st.integers(1, 20),
    indent=st.sampled_from([None, 2]),
)
def test_json_array_items_parses_objects_across_chunk_boundaries(records, size, indent):
    body = json.dumps(records, ensure_ascii=False, indent=indent).encode()
    chunks = [body[start : start + size] for start in range(0, len(body), size)]
    assert [json.loads(item) for item in json_array_items(chunks)] == records


@pytest.mark.parametrize(
    "body", [b"", b"{}", b'[{"a": 1}', b'[{"a": 1}, {"b"', b"[1]", b"[] x"]
)
def test_json_array_items_requires_well_formed_array_of_objects(body):
    with pytest.raises(ValueError):
        list(json_array_items([body]))


def test_request_partition_count_matches_connection_count(spark, tmp_path):
    connections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    client = Client(
        FakeServer(tmp_path, lambda request: (200, "")), connections=connections
    )
    keys_df = spark.range(40).select((F.col("id") % 30).alias("key")).distinct()
    responses_df = client.send(
        keys_df.withColumn("url", F.lit(TODOS_URL)), timeout_seconds=1
    )
    assert (
        len(set(collect_sorted_rows(responses_df.select(F.spark_partition_id()))))
        == connections
    )


def test_network_transport_forwards_request_and_returns_response(monkeypatch):
    sent_requests = []

    def fake_send(adapter, prepared, timeout, **kwargs):
        sent_requests.append(
            (
                prepared.method,
                prepared.url,
                prepared.headers["X"],
                prepared.body,
                timeout,
            )
        )
        response = requests.Response()
        response.status_code, response._content, response._content_consumed = (
            201,
            b"made",
            True,
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    request = Request("POST", "https://example.invalid/a?b=1", {"X": "y"}, b"{}", 10)
    response = NetworkTransport()(request)
    assert (response.status, b"".join(response.chunks)) == (201, b"made")
    assert sent_requests == [("POST", "https://example.invalid/a?b=1", "y", b"{}", 10)]
    assert "example.invalid" not in repr(request)


def test_token_is_read_lazily_from_environment(monkeypatch):
    token_provider = token_from_environment("TEST_ESTIMATE_TOKEN")
    with pytest.raises(RuntimeError, match="TEST_ESTIMATE_TOKEN"):
        token_provider()
    monkeypatch.setenv("TEST_ESTIMATE_TOKEN", TOKEN)
    assert token_provider() == TOKEN


def serve_todos(request):
    if todo_id := request.url.removeprefix(TODOS_URL).partition("/")[2]:
        matches = [todo for todo in TODOS if todo["id"] == int(todo_id)]
        return (
            (500, "broken")
            if todo_id == "13"
            else (200, json.dumps(matches[0])) if matches else (404, "{}")
        )
    user_id = get_query_parameter(request.url, "user_id")
    if user_id == "13":
        return 500, "broken"
    return 200, json.dumps(
        [todo for todo in TODOS if user_id in (None, str(todo["userId"]))]
    )


def test_todos_are_fetched_once_per_user_and_null_user_fetches_all(spark, tmp_path):
    server = FakeServer(tmp_path, serve_todos)
    service = TodoService(TODOS_URL, Client(server, connections=2))
    users_df = spark.createDataFrame([(1,), (1,), (9,), (None,)], "user_id bigint")

    records = [(position, *todo.values()) for position, todo in enumerate(TODOS, 1)]
    assert collect_sorted_rows(service.fetch_by_user(users_df)) == [
        (None, *r) for r in records
    ] + [(1, *r) for r in records[:2]]
    assert sorted(request["url"] for request in server.requests()) == [
        TODOS_URL,
        f"{TODOS_URL}?user_id=1",
        f"{TODOS_URL}?user_id=9",
    ]
    with pytest.raises(UnusableInput, match="filter_user_id=13, status=500"):
        service.fetch_by_user(spark.createDataFrame([(13,)], "user_id bigint"))


def test_todos_are_fetched_once_per_id_and_only_404_is_tolerated(
    spark, tmp_path, caplog
):
    server = FakeServer(tmp_path, serve_todos)
    service = TodoService(TODOS_URL, Client(server, connections=2))
    todo_ids_df = spark.createDataFrame([(2,), (2,), (8,), (None,)], "todo_id bigint")

    assert collect_sorted_rows(service.fetch_by_id(todo_ids_df)) == [
        (2, True, 1, "", None),
        (8, False, None, None, None),
    ]
    assert [request["timeout_seconds"] for request in server.requests()] == [10, 10]
    assert "todo_id=8" in caplog.text
    with pytest.raises(UnusableInput, match="todo_id=13, status=500"):
        service.fetch_by_id(spark.createDataFrame([(13,)], "todo_id bigint"))


def test_restart_posts_only_drafts_without_saved_response(spark, tmp_path):
    def accept_draft(request):
        return 201, json.dumps(
            json.loads(request.body)
            | {"id": 100 + int(request.headers["Idempotency-Key"])}
        )

    def fail_one_draft(request):
        return (
            (500, "broken")
            if request.headers["Idempotency-Key"] == "5"
            else accept_draft(request)
        )

    def get_idempotency_keys(server: FakeServer) -> list[int]:
        return sorted(
            int(request["headers"]["Idempotency-Key"]) for request in server.requests()
        )

    rows = [(n, None, "same", None) for n in range(10)]
    drafts_df = spark.createDataFrame(
        rows + rows[:2],
        "draft_id bigint, user_id bigint, title string, completed boolean",
    )
    responses_dir = str(tmp_path / "replies")
    failing_server = FakeServer(tmp_path / "1", fail_one_draft)
    healthy_server = FakeServer(tmp_path / "2", accept_draft)

    with pytest.raises(UnusableInput, match="draft_id=5, status=500"):
        TodoService(TODOS_URL, Client(failing_server, connections=2)).create(
            drafts_df, responses_dir, drafts_per_wave=5
        )
    saved_ids = [
        draft_id
        for (draft_id,) in collect_sorted_rows(
            read_created_records(spark, responses_dir), "draft_id"
        )
    ]
    assert saved_ids and sorted([*saved_ids, 5]) == get_idempotency_keys(failing_server)

    responses_df = TodoService(TODOS_URL, Client(healthy_server, connections=2)).create(
        drafts_df, responses_dir
    )
    for _ in range(2):
        assert collect_sorted_rows(responses_df) == [
            (n, 100 + n, None, "same", None) for n in range(10)
        ]
    assert sorted(saved_ids + get_idempotency_keys(healthy_server)) == list(range(10))
    assert json.loads(healthy_server.requests()[0]["body"]) == {
        "user_id": None,
        "title": "same",
        "completed": None,
    }


@pytest.mark.parametrize(
    "body",
    [
        '{}], "closed": true} junk',
        '{"info":[{"name":"A","estimated_no_people":5}]}], "x": [1',
        '{},{}], "bodies": [{}',
        "{}]}",
    ],
)
def test_body_that_escapes_json_wrapper_is_malformed(spark, body):
    responses_df = spark.createDataFrame([(200, body)], "status int, body string")
    assert collect_sorted_rows(parse_responses(responses_df), "problem", "entries") == [
        ("malformed", None)
    ]


def test_token_is_redacted_only_in_error_responses(spark, tmp_path):
    server = FakeServer(
        tmp_path, lambda request: (int(request.url[-3:]), f"about {TOKEN}")
    )
    request_rows = [
        (status, f"https://example.invalid/{status}") for status in (200, 401)
    ]
    responses_df = Client(server, lambda: TOKEN).send(
        spark.createDataFrame(request_rows, ["n", "url"]), 1
    )
    assert collect_sorted_rows(responses_df, "body") == [
        (b"about [token]",),
        (f"about {TOKEN}".encode(),),
    ]
