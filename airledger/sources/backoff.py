"""Exponential backoff with jitter for retrying failed requests."""

import email.utils
import random
import time
from collections.abc import Callable
from dataclasses import dataclass

# Retryable 4xx statuses: Request Timeout, Too Early and Too Many Requests.
_RETRYABLE_CLIENT_STATUSES = (408, 425, 429)


def is_passing_failure(status: int | None) -> bool:
    """Return whether `status` indicates a transient failure. None means no response."""
    return status is None or status in _RETRYABLE_CLIENT_STATUSES or status >= 500


@dataclass(frozen=True)
class Backoff:
    """Retry delays that double with each failure, from `first_seconds` up to `longest_seconds`.

    Random jitter reduces each delay by up to half, so tasks that failed together don't all retry
    at once. A longer delay requested through Retry-After is honored in full. If it exceeds
    `longest_seconds`, callers defer the request to a later run instead of sleeping.
    """

    first_seconds: float = 0.5
    longest_seconds: float = 60
    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    def pause(self, failures: int, retry_after: str | None = None) -> float:
        """Return the retry delay in seconds after the given number of consecutive failures."""
        delay = min(
            self.first_seconds * 2 ** min(failures - 1, 64), self.longest_seconds
        )
        return max(
            delay * random.SystemRandom().uniform(0.5, 1),
            self._asked(retry_after or ""),
        )

    def _asked(self, retry_after: str) -> float:
        """Parse a Retry-After header (a number or an HTTP date) into seconds, or 0 if invalid."""
        if retry_after.strip().isdecimal():
            return float(retry_after)
        try:
            return (
                email.utils.mktime_tz(email.utils.parsedate_tz(retry_after))
                - self.now()
            )
        except (TypeError, ValueError, OverflowError):
            return 0

    def wait_until(self, timestamp: float | None) -> None:
        if timestamp is not None and (seconds := timestamp - self.now()) > 0:
            self.sleep(seconds)
