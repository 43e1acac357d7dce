"""Executor-side client for the fare service: rate limiting, retries and API key redaction.

This module is pickled by value with each task, so the library need not be installed on executors.
It therefore must not use any function or class from the rest of the library.
"""

import math
import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark import TaskContext, cloudpickle

from farelake.operators.responses import RATE_LIMITED_STATUS, TRANSIENT_ERRORS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Request = Mapping[str, Any]
Response = dict[str, Any]
SleepFn = Callable[[float], None]
# Sends the nth attempt of a request. Returns None if no more calls are allowed.
Transport = Callable[[Request, int], Response | None]

MAX_CONNECTIONS = 4096

# Maps each error class in the call log to the matching HTTP client exception names.
_ERROR_CLASSES = {
    "timeout": {"Timeout", "TimeoutError"},
    "connection": {"ConnectionError"},
    "broken_body": {"ChunkedEncodingError"},
    "redirect_loop": {"TooManyRedirects"},
    "bad_encoding": {"ContentDecodingError"},
}


@dataclass(frozen=True)
class RetryPolicy:
    """The attempt limit and exponential backoff settings for a single search."""

    max_attempts: int = 3
    min_wait_seconds: float = 2
    max_wait_seconds: float = 10

    def wait_after(self, attempt: int) -> float:
        return min(self.min_wait_seconds * 2 ** (attempt - 1), self.max_wait_seconds)

    def allows_retry(self, response: Response, attempt: int) -> bool:
        is_transient = response.get("error_class") in TRANSIENT_ERRORS or (
            response.get("error_class") is None
            and response.get("status") == RATE_LIMITED_STATUS
        )
        return is_transient and attempt < self.max_attempts

    def answers(
        self, request: Request, transport: Transport, sleep: SleepFn
    ) -> Iterator[Response]:
        """Send a request with retries, yielding the response from each attempt.

        Exceptions are converted to error responses so that they do not abort other requests.
        """
        for attempt in range(1, self.max_attempts + 1):
            try:
                response = transport(request, attempt)
            except Exception as error:
                response = _build_error_response(error)
            if response is None:
                return
            yield response
            if not self.allows_retry(response, attempt):
                return
            sleep(self.wait_after(attempt))


def _build_error_response(error: Exception) -> Response:
    """Record only the error class, since the message may contain the URL with the API key."""
    type_names = {exc_type.__name__ for exc_type in type(error).__mro__}
    matches = (
        label for label, exc_names in _ERROR_CLASSES.items() if type_names & exc_names
    )
    return {"error_class": next(matches, type(error).__name__)}


def recorded_answer(request: Request, attempt: int) -> Response:
    """Replay this attempt's response from the request's `answers`, or a timeout if none remain."""
    responses = request["answers"] or []
    return (
        responses[attempt - 1]
        if attempt <= len(responses)
        else {"error_class": "timeout"}
    )


def key_from_environment(variable: str = "FARE_SERVICE_KEY") -> str:
    """Read the API key from the executor's environment so it is never serialized in a job or plan."""
    if not os.environ.get(variable):
        raise ValueError(f"{variable} is not set on the executors")
    return os.environ[variable]


def _requests_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True)
class Endpoint:
    """Service connection settings, including the rate limit and call budget shared by all tasks."""

    url: str
    calls_per_second: float = 1.0
    lanes: int = 1
    call_budget: int | None = None
    timeout_seconds: float = 30
    access_key: Callable[[], str] = key_from_environment
    open_session: Callable[[], Any] = _requests_session
    sleep: SleepFn = time.sleep

    def __post_init__(self) -> None:
        if not 1 <= self.lanes <= MAX_CONNECTIONS or self.calls_per_second <= 0:
            raise ValueError(f"Need 1 to {MAX_CONNECTIONS} lanes and a rate above zero")

    def connect(
        self, reserved_calls: int, on_quota_forfeited: Callable[[int], None]
    ) -> Transport:
        """Open a connection for the current task, with an equal share of the call budget.

        The connection starts a search only if at least `reserved_calls` calls remain. A retried
        task gets no quota, since an earlier attempt may have used all of it. Its share is reported
        to `on_quota_forfeited` instead.
        """
        task_context, quota = TaskContext.get(), math.inf
        if self.call_budget is not None:
            quota = len(range(task_context.partitionId(), self.call_budget, self.lanes))
            if task_context.attemptNumber():
                on_quota_forfeited(quota)
                quota = 0
        return _RateLimitedConnection(
            self, task_context.partitionId(), quota, reserved_calls
        )


class _RateLimitedConnection:
    """A per-task connection, throttled to an equal share of the rate limit."""

    def __init__(
        self, endpoint: Endpoint, partition_id: int, calls: float, reserved_calls: int
    ) -> None:
        self._endpoint = endpoint
        self._number = partition_id
        self._key = endpoint.access_key()
        self._session = endpoint.open_session()
        self._calls_left = calls
        self._reserve = reserved_calls
        self._next_turn = time.monotonic() + partition_id / endpoint.calls_per_second

    def __call__(self, request: Request, attempt: int) -> Response | None:
        if self._calls_left < (self._reserve if attempt == 1 else 1):
            return None
        self._calls_left -= 1
        self._endpoint.sleep(max(0.0, self._next_turn - time.monotonic()))
        start_time = time.monotonic()
        epoch_micros = time.time_ns() // 1000
        self._next_turn = (
            start_time + self._endpoint.lanes / self._endpoint.calls_per_second
        )
        return {
            **self._get(request["params"]),
            "response_id": epoch_micros * MAX_CONNECTIONS + self._number,
            "elapsed_ms": round((time.monotonic() - start_time) * 1000),
            "fetched_at": datetime.fromtimestamp(epoch_micros / 1e6, timezone.utc),
        }

    def _get(self, params: Mapping[str, str]) -> Response:
        params_with_key = {**params, "api_key": self._key}
        try:
            timeout = self._endpoint.timeout_seconds
            response = self._session.get(
                self._endpoint.url, params=params_with_key, timeout=timeout
            )
            return {
                "status": response.status_code,
                "body": response.text.replace(self._key, "[key]"),
            }
        except Exception as error:
            return _build_error_response(error)
