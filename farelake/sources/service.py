"""Fare service clients that turn searches into call records, over HTTP or by replaying a log."""

import dataclasses
import functools
import math
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.functions.times import on_dates
from farelake.operators.keys import distinct_dates, first_per_key
from farelake.operators.planning import add_request_params
from farelake.schemas import CALL_SCHEMA, RESPONSE_SCHEMA, ROUTE_KEY, SEARCH_KEY
from farelake.sources.calling import (
    Endpoint,
    RetryPolicy,
    SleepFn,
    Transport,
    recorded_answer,
)
from farelake.sources.scratch import Scratch, materialize

# Writes the call records, which triggers the API calls, and reads them back from storage.
LandingFn = Callable[[DataFrame], DataFrame]

_BODY_CHARACTERS_PER_BATCH = 16_000_000


class FareService(Protocol):
    """A fare search client. Results are persisted on fetch, so reading them repeats no calls."""

    def fetch(self, searches_df: DataFrame, land: LandingFn = materialize) -> DataFrame:
        """Return one row per call. `attempt` starts at 1; `is_last` marks a search's final attempt."""


def fetch_searches(
    requests_df: DataFrame,
    transport_factory: Callable[[], Transport],
    retry_policy: RetryPolicy = RetryPolicy(),
    sleep: SleepFn = time.sleep,
) -> DataFrame:
    """Send every request, using one transport per task. Failed calls are also returned as rows.

    Every action on the result repeats the calls, so write it once and read it back.
    """
    arrow_schema = to_arrow_schema(CALL_SCHEMA)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        for batch in batches:
            calls, buffered_chars = [], 0
            for request in batch.to_pylist():
                responses = list(retry_policy.answers(request, transport, sleep))
                for attempt, response in enumerate(responses, 1):
                    is_last = attempt == len(responses)
                    calls.append(
                        {**request, **response, "attempt": attempt, "is_last": is_last}
                    )
                    buffered_chars += len(response.get("body") or "")
                if buffered_chars > _BODY_CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(calls, arrow_schema)
                    calls, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(calls, arrow_schema)

    return requests_df.mapInArrow(fetch_partition, CALL_SCHEMA)


def _priority_order() -> list[Column | str]:
    return [desc("run_date"), "departure_date", *ROUTE_KEY]


def _split_into_batches(
    searches_df: DataFrame, batch_size: float, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield one or more batches of about `batch_size` searches, highest priority first."""
    num_batches = math.ceil(searches_df.count() / batch_size)
    if num_batches <= 1:
        yield searches_df
        return
    partitioned_df = searches_df.repartitionByRange(num_batches, *_priority_order())
    batched_df = scratch.materialize(
        partitioned_df.withColumn("portion", spark_partition_id()), "portion"
    )
    for batch_id in range(num_batches):
        yield batched_df.where(col("portion") == batch_id).drop("portion")


@dataclass(frozen=True)
class HttpService:
    """A client that calls the live service from `endpoint.lanes` parallel tasks.

    The endpoint's budget caps the calls per fetch, including retries and lost tasks. The latest run
    dates and earliest departures take priority. Searches stay pending, with no output row, only
    when the budget is exhausted.

    Calls are persisted about every `seconds_per_landing`, so a lost task or interrupted job repeats
    only the calls since the last write. To account for those too, each batch reserves its maximum
    call count through `book` up front, then releases all but the quota allocated to lost tasks.
    """

    endpoint: Endpoint
    retry: RetryPolicy = RetryPolicy()
    seconds_per_landing: float = 1800
    book: Callable[[int], None] = lambda num_calls: None

    def fetch(self, searches_df: DataFrame, land: LandingFn = materialize) -> DataFrame:
        remaining_budget = self.endpoint.call_budget
        landed_dfs = []
        batch_size = self.endpoint.calls_per_second * self.seconds_per_landing
        with Scratch() as scratch:
            for pending_df in _split_into_batches(
                searches_df.select(*SEARCH_KEY), batch_size, scratch
            ):
                if remaining_budget is None:
                    landed_dfs.append(self._call(pending_df, self.endpoint, land)[0])
                # One task can exhaust its quota before the others, so redistribute pending searches.
                while remaining_budget and (
                    max_calls := pending_df.count() * self.retry.max_attempts
                ):
                    calls_df, used_budget = self._call_within(
                        min(remaining_budget, max_calls), pending_df, land
                    )
                    landed_dfs.append(calls_df)
                    remaining_budget -= used_budget
                    pending_df = scratch.materialize(
                        pending_df.join(calls_df, SEARCH_KEY, "left_anti")
                    )
        empty_df = searches_df.sparkSession.createDataFrame([], CALL_SCHEMA).limit(0)
        return functools.reduce(DataFrame.unionByName, landed_dfs, empty_df)

    def _call_within(
        self, budget: int, searches_df: DataFrame, land: LandingFn
    ) -> tuple[DataFrame, int]:
        """Fetch searches within `budget` and return the persisted calls and the budget used."""
        num_tasks = max(min(self.endpoint.lanes, budget // self.retry.max_attempts), 1)
        endpoint = dataclasses.replace(
            self.endpoint, lanes=num_tasks, call_budget=budget
        )
        self.book(budget)
        calls_df, lost_quota = self._call(searches_df, endpoint, land)
        self.book(lost_quota - budget)
        return calls_df, calls_df.count() + lost_quota

    def _call(
        self, searches_df: DataFrame, endpoint: Endpoint, land: LandingFn
    ) -> tuple[DataFrame, int]:
        """Fetch searches and return the persisted calls and the quota allocated to lost tasks."""
        lost_quota = searches_df.sparkSession.sparkContext.accumulator(0)
        reserved_calls = self.retry.max_attempts if endpoint.lanes > 1 else 1

        def create_transport() -> Transport:
            return endpoint.connect(reserved_calls, lost_quota.add)

        partitioned_df = searches_df.repartition(endpoint.lanes).sortWithinPartitions(
            *_priority_order()
        )
        calls_df = land(
            fetch_searches(
                add_request_params(partitioned_df),
                create_transport,
                self.retry,
                endpoint.sleep,
            )
        )
        return calls_df, lost_quota.value


@dataclass(frozen=True)
class ReplayService:
    """A client that replays a call log, for backfills and dry runs that must not consume quota.

    A search's nth attempt gets its nth distinct logged response, or times out if there is none.
    Responses within the retry limit are selected on a narrow projection first, so only their
    bodies are shuffled.
    """

    responses: DataFrame
    retry: RetryPolicy = RetryPolicy()

    def fetch(self, searches_df: DataFrame, land: LandingFn = materialize) -> DataFrame:
        dates = distinct_dates(searches_df)
        order_cols = ["fetched_at", "response_id"]
        log_df = self.responses.where(on_dates(dates))
        matched_df = (
            log_df.select(*SEARCH_KEY, *order_cols)
            .join(searches_df, SEARCH_KEY, "left_semi")
            .distinct()
        )
        replayable_df = first_per_key(
            matched_df, SEARCH_KEY, order_cols, self.retry.max_attempts
        )
        response = struct(
            *order_cols,
            *[
                name
                for name in RESPONSE_SCHEMA.names
                if name not in SEARCH_KEY + order_cols
            ],
        )
        responses_df = (
            log_df.join(replayable_df.select("response_id"), "response_id", "left_semi")
            .groupBy(*SEARCH_KEY)
            .agg(sort_array(collect_set(response)).alias("answers"))
        )
        requests_df = searches_df.select(*SEARCH_KEY).join(
            responses_df, SEARCH_KEY, "left"
        )
        if len(dates) > 1:
            # The output is partitioned by run date, so each task should write only a few dates.
            requests_df = requests_df.hint("rebalance", "run_date")
        return land(
            fetch_searches(
                requests_df, lambda: recorded_answer, self.retry, lambda _: None
            )
        )
