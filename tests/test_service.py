import functools
import os
import re
import time
from dataclasses import replace
from datetime import date, datetime, timezone
from types import SimpleNamespace

import pytest
import requests
from pyspark import TaskContext

from farelake.functions.times import days_ahead
from farelake.operators.planning import WatchList, build_search_grid
from farelake.plans.ingest import (
    book_calls,
    get_remaining_quota,
    fetch_pending,
    land_calls,
)
from farelake.sources.calling import Endpoint, RetryPolicy, key_from_environment
from farelake.sources.service import HttpService, ReplayService
from tests.support import (
    RUN_DATE,
    get_physical_plan,
    response,
    make_responses_df,
    make_routes_df,
    values,
)

# Dummy value, not a real credential.
ACCESS_KEY = "made-up-access-key"


def grid(spark, *routes, horizons=(30,), run_dates=(RUN_DATE,)):
    return build_search_grid(
        WatchList(make_routes_df(spark, *routes), horizons), run_dates
    )


def make_http_caller(get, **endpoint_options):
    """Build an `HttpService` whose HTTP requests are stubbed by `get`."""
    endpoint = Endpoint(
        "https://fares.invalid/search",
        access_key=lambda: ACCESS_KEY,
        open_session=lambda: SimpleNamespace(get=get),
        **{"sleep": lambda seconds: None, **endpoint_options},
    )
    return HttpService(endpoint)


def test_retry_backoff_is_exponential_and_capped():
    assert [RetryPolicy().wait_after(attempt) for attempt in range(1, 6)] == [
        2,
        4,
        8,
        10,
        10,
    ]


def test_retries_only_transient_errors_at_most_twice(spark):
    timeout = response(9, None, None, "timeout", route="A-X")
    responses_df = make_responses_df(
        spark,
        *[timeout, timeout, response(2, 429, seconds=1, route="A-X")],
        *[response(3, seconds=1, route="A-X"), response(1, seconds=2, route="A-X")],
        *[response(n, 429, route="B-X") for n in (10, 11, 12)],
        response(13, route="B-X"),
        *[response(20, 503, route="C-X"), response(21, route="C-X")],
        response(30, 429, route="D-X"),
    )
    calls_df = ReplayService(responses_df).fetch(
        grid(spark, "A-X", "B-X", "C-X", "D-X", "a-X")
    )
    assert values(
        calls_df.filter("is_last"), "origin", "attempt", "response_id", "error_class"
    ) == [
        ("A", 3, 3, None),
        ("B", 3, 12, None),
        ("C", 1, 20, None),
        ("D", 3, None, "timeout"),
        ("a", 3, None, "timeout"),
    ]


def test_errors_are_recorded_as_rows_and_access_key_is_redacted(spark, warehouse):
    errors = {
        "A": requests.exceptions.ConnectTimeout,
        "B": requests.exceptions.SSLError,
        "C": requests.exceptions.ChunkedEncodingError,
        "D": requests.exceptions.TooManyRedirects,
        "E": KeyError,
    }

    def fake_get(url, params, timeout):
        if params["departure_id"] in errors:
            raise errors[params["departure_id"]](f"{url}?{params}")
        return SimpleNamespace(status_code=200, text=" ".join(params.values()))

    searches_df = grid(spark, *[f"{origin}-X" for origin in "ABCDEF"])
    calls_df = land_calls(warehouse, searches_df, make_http_caller(fake_get, lanes=2))
    assert values(
        calls_df.filter("is_last"), "origin", "attempt", "error_class", "body"
    ) == [
        ("A", 3, "timeout", None),
        ("B", 3, "connection", None),
        ("C", 3, "broken_body", None),
        ("D", 1, "redirect_loop", None),
        ("E", 1, "KeyError", None),
        ("F", 1, None, "google_flights F X 2025-04-01 2 USD en [key]"),
    ]
    assert len(set(values(calls_df, "response_id"))) == 12
    assert ACCESS_KEY not in str(values(spark.read.text(calls_df.inputFiles())))


def test_call_budget_prioritizes_latest_searches_and_counts_against_quota(
    spark, warehouse
):
    rate_limited_response = SimpleNamespace(status_code=429, text="")
    service = make_http_caller(lambda url, **_: rate_limited_response, call_budget=4)
    searches_df = grid(
        spark, "A-X", horizons=(1, 7), run_dates=[RUN_DATE, date(2025, 3, 1)]
    )
    outcomes_df = fetch_pending(warehouse, searches_df, service)
    actual = values(outcomes_df, "run_date", "days_ahead", "attempts", "outcome")
    assert [row[1:] for row in actual] == [
        (1, 0, "deferred"),
        (7, 0, "deferred"),
        (1, 3, "rate_limited"),
        (7, 1, "rate_limited"),
    ]
    call_date = values(warehouse.calls.read(), "fetched_at")[0][0].date()
    assert [
        get_remaining_quota(warehouse, 10, day) for day in (call_date, date(2020, 1, 1))
    ] == [6, 10]


def test_parallel_tasks_share_call_budget_and_rate_limit(spark, warehouse):
    limits = {"calls_per_second": 30, "lanes": 3, "call_budget": 14}
    service = make_http_caller(
        lambda url, **_: SimpleNamespace(), sleep=time.sleep, **limits
    )
    calls_df = land_calls(
        warehouse, grid(spark, "A-X", horizons=tuple(range(30))), service
    )
    timestamps = [
        fetched_at.timestamp() for (fetched_at,) in values(calls_df, "fetched_at")
    ]
    assert len(timestamps) == 14
    per_task_interval = limits["lanes"] / limits["calls_per_second"]
    assert (
        min(b - a for a, b in zip(timestamps, timestamps[limits["lanes"] :]))
        > 0.9 * per_task_interval
    )


def test_task_retry_after_worker_crash_writes_each_search_once(spark, warehouse):
    def fake_get(url, params, timeout):
        if TaskContext.get().attemptNumber() == 0 and params["departure_id"] == "C":
            os._exit(1)
        return SimpleNamespace(
            status_code=200, text=str(TaskContext.get().attemptNumber())
        )

    calls_df = land_calls(
        warehouse, grid(spark, "A-X", "B-X", "C-X"), make_http_caller(fake_get)
    )
    assert values(calls_df, "origin", "body") == [("A", "1"), ("B", "1"), ("C", "1")]


def test_long_fetch_is_written_in_batches_sharing_one_call_budget(spark, warehouse):
    ok_response = SimpleNamespace(status_code=200, text="{}")
    searches_df = grid(spark, "A-X", horizons=range(12))
    service = make_http_caller(lambda url, **_: ok_response, lanes=2, call_budget=8)
    calls_df = land_calls(
        warehouse, searches_df, replace(service, seconds_per_landing=4)
    )
    assert values(calls_df.select(days_ahead())) == [(days,) for days in range(8)]
    assert warehouse.calls.snapshot().version == 2


def test_no_search_is_skipped_while_budget_remains(spark, warehouse):
    def fake_get(url, params, timeout):
        return SimpleNamespace(
            status_code=429 if params["departure_id"] == "A" else 200, text="{}"
        )

    service = make_http_caller(fake_get, lanes=2, call_budget=6)
    outcomes_df = fetch_pending(
        warehouse, grid(spark, "A-X", "B-X", "C-X", "D-X"), service
    )
    assert values(outcomes_df, "origin", "attempts") == [
        ("A", 3),
        ("B", 1),
        ("C", 1),
        ("D", 1),
    ]


def test_calls_from_failed_task_count_against_budget_and_quota(
    spark, warehouse, tmp_path
):
    def fake_get(url, params, timeout):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(params["departure_id"])
        if (tmp_path / "calls").read_text() == "AB":
            os._exit(1)
        return SimpleNamespace(status_code=200, text="{}")

    today = datetime.now(timezone.utc).date()
    reserve_calls = functools.partial(book_calls, warehouse, today)
    service = replace(make_http_caller(fake_get, call_budget=11), book=reserve_calls)
    outcomes_df = fetch_pending(warehouse, grid(spark, "A-X", "B-X", "C-X"), service)
    assert values(outcomes_df, "origin", "outcome") == [
        ("A", "ok"),
        ("B", "ok"),
        ("C", "deferred"),
    ]
    assert (tmp_path / "calls").read_text() == "ABAB"
    assert get_remaining_quota(warehouse, 20, today) == 9


def test_replay_never_uses_response_body_as_shuffle_key(spark):
    service = ReplayService(make_responses_df(spark, response(1)))
    plan = get_physical_plan(
        service.fetch(grid(spark, "AAA-BBB"), land=lambda calls_df: calls_df)
    )
    shuffle_keys = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffle_keys and not any("body" in key for key in shuffle_keys)


def test_missing_access_key_raises(monkeypatch):
    monkeypatch.delenv("FARE_SERVICE_KEY", raising=False)
    with pytest.raises(ValueError, match="FARE_SERVICE_KEY"):
        key_from_environment()
