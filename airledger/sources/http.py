"""Send a DataFrame of HTTP requests from the executors."""

import codecs
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.sources.backoff import Backoff, is_passing_failure
from airledger.tasks import Records, extended, map_records, repartition_exactly

_REQUEST_COLUMNS = ("url", "payload", "idempotency_key", "failures", "retry_at")
_SEPARATORS = re.compile(r"[ \t\r\n,]*")


@dataclass(frozen=True)
class Request:
    method: str
    url: str = field(repr=False)
    headers: dict[str, str] = field(repr=False)
    body: bytes | None
    timeout_seconds: float


@dataclass(frozen=True)
class Response:
    status: int
    chunks: Iterable[bytes]
    retry_after: str | None = None


# Like the `requests` package, a transport raises OSError when it receives no response.
Transport = Callable[[Request], Response]
Splitter = Callable[[Iterable[bytes]], Iterator[bytes]]


class NetworkTransport:
    """Sends requests over the network, reusing connections within a task."""

    def __init__(self):
        self.session = None

    def __call__(self, request: Request) -> Response:
        if self.session is None:
            import requests

            self.session = requests.Session()
        response = self.session.request(
            request.method,
            request.url,
            headers=request.headers,
            data=request.body,
            timeout=request.timeout_seconds,
            stream=True,
        )
        chunks = response.iter_content(1 << 16)
        return Response(
            response.status_code, chunks, response.headers.get("Retry-After")
        )


def token_from_environment(env_var: str) -> Callable[[], str]:
    """Return a token source that reads an environment variable on the calling executor."""

    def read_token() -> str:
        if not os.environ.get(env_var):
            raise RuntimeError(
                f"the environment variable {env_var} is not set on this executor"
            )
        return os.environ[env_var]

    return read_token


def json_array_items(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield each object of a streamed JSON array without buffering the whole array."""
    decoder = json.JSONDecoder()
    buffer = ""
    in_array = False
    for chunk in codecs.iterdecode(chunks, "utf-8"):
        buffer += chunk
        if not in_array and (buffer := buffer.lstrip()):
            if buffer[0] != "[":
                break
            buffer, in_array = buffer[1:], True
        start = _SEPARATORS.match(buffer).end()
        while buffer.startswith("{", start):
            try:
                _, end = decoder.raw_decode(buffer, start)
            except json.JSONDecodeError:
                break
            yield buffer[start:end].encode()
            start = _SEPARATORS.match(buffer, end).end()
        buffer = buffer[start:]
    if not in_array or buffer.strip() != "]":
        raise ValueError("the answer is not a whole JSON array of objects")


def with_parameter(url: str, name: str, value: Column) -> Column:
    """Append a query parameter to `url`, leaving it unchanged where `value` is null."""
    prefix = F.lit(f"{url}{'&' if '?' in url else '?'}{name}=")
    return F.coalesce(F.concat(prefix, F.url_encode(value.cast("string"))), F.lit(url))


def is_failed_response() -> Column:
    """Match `Client.send` rows with an HTTP error or a missing, incomplete or malformed response."""
    return F.col("status").isNull() | (F.col("status") >= 400)


@dataclass(frozen=True)
class Client:
    """HTTP client that runs on the executors. `connections` limits concurrent requests.

    `token_source` is called once per task that sends a request, so the token never appears in a
    query plan or table. Only exception types are recorded, as messages could leak a signed URL.

    A task sends each request up to `attempts` times, waiting according to `backoff`, as long as
    `retries` returns true for the response status.
    """

    transport: Transport = field(default_factory=NetworkTransport)
    token_source: Callable[[], str] | None = None
    connections: int = 8
    attempts: int = 1
    retries: Callable[[int | None], bool] = is_passing_failure
    backoff: Backoff = Backoff()

    def send(
        self,
        requests: DataFrame,
        timeout_seconds: float,
        accept: str = "application/json",
        split: Splitter | None = None,
        stop_on_error: bool = False,
    ) -> DataFrame:
        """Send a request to each row's `url`: a POST if it has a JSON `payload`, otherwise a GET.

        An `idempotency_key` is sent as the Idempotency-Key header. Non-request columns are returned
        with `status`, `body`, `error` and `position`, which numbers the parts that `split` yields
        for a successful response. With `stop_on_error`, a task stops after its first failure.

        Requests retried from earlier runs may include a `failures` count and a `retry_at` time in
        epoch seconds. Such a request is delayed until that time and gets a new `retry_at`.

        Every evaluation of the result resends the requests, so materialize it before use.
        """
        keys = [name for name in requests.columns if name not in _REQUEST_COLUMNS]
        response_fields = "status int, body binary, error string, position bigint"
        response_fields += ", retry_at double" if "retry_at" in requests.columns else ""

        def send_partition(rows: Records) -> Records:
            token = None
            for row in rows:
                if self.token_source and token is None:
                    token = self.token_source()
                request = _build_request(row, accept, token, timeout_seconds)
                self.backoff.wait_until(row.get("retry_at"))
                for result in self._last_answers(
                    request, token, split, row.get("failures") or 0
                ):
                    yield row | result
                    if stop_on_error and (
                        result["status"] is None or result["status"] >= 400
                    ):
                        return

        sort_keys = ["retry_at", *keys] if "retry_at" in requests.columns else keys
        ordered = repartition_exactly(
            requests, *keys, tasks=self.connections
        ).sortWithinPartitions(*sort_keys)
        return map_records(
            ordered,
            send_partition,
            extended(requests.select(*keys).schema, response_fields),
        )

    def _last_answers(
        self,
        request: Request,
        token: str | None,
        split: Splitter | None,
        prior_failures: int,
    ) -> Records:
        """Yield the final attempt's results. A request is never retried once a part is yielded."""
        for attempt in itertools.count(1):
            results = self._answers(request, token, split)
            if (first_result := next(results, None)) is None:
                return
            delay = self.backoff.pause(
                prior_failures + attempt, first_result.get("retry_after")
            )
            can_retry = (
                attempt < self.attempts and delay <= self.backoff.longest_seconds
            )
            if not (can_retry and self.retries(first_result["status"])):
                yield first_result | {"retry_at": self.backoff.now() + delay}
                yield from results
                return
            self.backoff.sleep(delay)

    def _answers(
        self, request: Request, token: str | None, split: Splitter | None
    ) -> Records:
        try:
            response = self.transport(request)
            metadata = {"status": response.status, "retry_after": response.retry_after}
            is_error = response.status >= 400
            should_split = split and not is_error
            bodies = (
                split(response.chunks) if should_split else [b"".join(response.chunks)]
            )
            for position, body in enumerate(bodies, 1):
                # Error bodies are reported and may echo the token, so redact it. Leave data as is.
                body = (
                    body.replace(token.encode(), b"[token]")
                    if token and is_error
                    else body
                )
                yield metadata | {"body": body, "position": position}
        except (OSError, ValueError) as error:
            yield {"status": None, "error": type(error).__name__}


def _build_request(
    row: dict, accept: str, token: str | None, timeout_seconds: float
) -> Request:
    headers = {"Accept": accept}
    payload = row.get("payload")
    if token:
        headers["Authorization"] = f"Bearer {token}"
    if row.get("idempotency_key"):
        headers["Idempotency-Key"] = row["idempotency_key"]
    if payload is None:
        return Request("GET", row["url"], headers, None, timeout_seconds)
    headers["Content-Type"] = "application/json"
    return Request("POST", row["url"], headers, payload.encode(), timeout_seconds)


def body_text() -> Column:
    return F.make_valid_utf8(F.col("body").cast("string"))
