"""Fare service health metrics, built from a response stream that may have duplicate or late rows."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.money import percent
from farelake.functions.times import date_array, on_dates, utc_date
from farelake.operators.failures import (
    EPISODE_GAP_MINUTES,
    failure_spans,
    merge_spans,
    with_recovery,
)
from farelake.operators.keys import distinct_dates
from farelake.operators.planning import WatchList, pending_searches, build_search_grid
from farelake.operators.responses import classify_responses, is_ok
from farelake.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    ROUTE_KEY,
    SEARCH_KEY,
    SEARCH_KEY_TYPES,
    SERIES_KEY,
    TEXT,
    TIMESTAMP,
    columns,
)
from farelake.sources.folders import Folder
from farelake.sources.keyed_tables import KeyedTable
from farelake.sources.tables import Snapshot, Table
from farelake.streaming.running import foreach_batch, foreach_deduplicated_batch

OUTCOME_WINDOW_SCHEMA = columns(
    window_start=TIMESTAMP,
    calls=LONG,
    failed=LONG,
    rate_limited=LONG,
    failed_pct=MONEY,
    max_elapsed_ms=INT,
)
FAILURE_EPISODE_SCHEMA = columns(
    origin=TEXT,
    destination=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    failures=LONG,
    retryable_failures=LONG,
    last_day=DATE,
)
MATCHED_CALL_SCHEMA = columns(
    response_id=LONG,
    **SEARCH_KEY_TYPES,
    outcome=TEXT,
    fetched_at=TIMESTAMP,
    recovered_by=LONG,
    recovered_at=TIMESTAMP,
)

# A pending search only transitions forward through these states.
SEARCH_STATES = ["waiting", "failing", "answered"]
SEARCH_STATE_SCHEMA = columns(**SEARCH_KEY_TYPES, state=INT)
RUN_PROGRESS_SCHEMA = columns(
    run_date=DATE, planned=LONG, stored=LONG, answered=LONG, failing=LONG, waiting=LONG
)


class OutcomeWindows:
    """Call counts, failure counts and maximum latency per 15-minute tumbling window."""

    def __init__(self, folder: Folder) -> None:
        self._windows = Table(folder, OUTCOME_WINDOW_SCHEMA)

    def follow(self, responses_df: DataFrame) -> DataStreamWriter:
        """Count each response in its window exactly once, even if it is late or redelivered."""
        calls_df = classify_responses(responses_df)
        projected_df = calls_df.select(
            "response_id", "fetched_at", "outcome", "elapsed_ms"
        )
        return foreach_deduplicated_batch(projected_df, self._add)

    def read(self) -> DataFrame:
        return self._windows.read()

    def _add(self, calls_df: DataFrame, batch_id: int) -> None:
        if _is_empty_or_replayed(calls_df, batch_id, self._windows.snapshot()):
            return
        increments_df = calls_df.select(
            window("fetched_at", "15 minutes").start.alias("window_start"),
            lit(1).alias("calls"),
            (~is_ok()).cast("int").alias("failed"),
            (col("outcome") == "rate_limited").cast("int").alias("rate_limited"),
            col("elapsed_ms").alias("max_elapsed_ms"),
        )
        # The table grows by only 96 rows a day regardless of call volume, so overwrite it in full.
        windows_df = (
            self._windows.read()
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("calls", "failed", "rate_limited")
                ],
                F.max("max_elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn("failed_pct", percent(col("failed"), col("calls")))
        )
        self._windows.replace(windows_df, batch_id)


class FailureEpisodes:
    """Failed calls sessionized into episodes per route, so each outage produces a single alert."""

    def __init__(self, folder: Folder, gap_minutes: int = EPISODE_GAP_MINUTES) -> None:
        start_key = [*ROUTE_KEY, "first_at"]
        self._episodes = KeyedTable(
            folder,
            FAILURE_EPISODE_SCHEMA,
            "last_day",
            start_key,
            key=[*start_key, "last_day"],
        )
        self._gap_minutes = gap_minutes

    def follow(self, responses_df: DataFrame) -> DataStreamWriter:
        """Group deduplicated failures into episodes. A late failure can merge two existing episodes."""
        failures_df = classify_responses(responses_df).filter(~is_ok())
        projected_df = failures_df.select(
            "response_id", *ROUTE_KEY, "fetched_at", "retryable"
        )
        return foreach_deduplicated_batch(
            projected_df, self._merge, without=["response_id"]
        )

    def read(self) -> DataFrame:
        return self._episodes.read().drop("last_day")

    def _merge(self, failures_df: DataFrame, batch_id: int) -> None:
        snapshot = self._episodes.snapshot()
        if _is_empty_or_replayed(failures_df, batch_id, snapshot):
            return
        lookback_start = F.min("fetched_at") - lit(timedelta(minutes=self._gap_minutes))
        min_date = failures_df.agg(utc_date(lookback_start)).first()[0]
        partition_dates = [day for day in snapshot.dates if day >= min_date]

        def merge_episodes(existing_df: DataFrame) -> DataFrame:
            spans_df = existing_df.drop("last_day").unionByName(
                failure_spans(failures_df, self._gap_minutes)
            )
            return merge_spans(spans_df, self._gap_minutes).withColumn(
                "last_day", utc_date("last_at")
            )

        self._episodes.revise(
            failures_df.select(*ROUTE_KEY).distinct(),
            merge_episodes,
            batch_id,
            partition_dates,
        )


class FailureRecovery:
    """Each failed call matched to the successful call that followed within an hour, if any."""

    def __init__(self, folder: Folder) -> None:
        key_cols = ["response_id", "run_date"]
        self._calls = KeyedTable(
            folder, MATCHED_CALL_SCHEMA, "run_date", SERIES_KEY, key=key_cols
        )

    def follow(self, responses_df: DataFrame) -> DataStreamWriter:
        """Match failures to recoveries. Successes are also stored because they may arrive first."""
        calls_df = classify_responses(responses_df)
        projected_df = calls_df.select(
            "response_id", *SEARCH_KEY, "outcome", "fetched_at"
        )
        return foreach_batch(projected_df, self._rematch)

    def read(self) -> DataFrame:
        failures_df = (
            self._calls.read()
            .filter(~is_ok())
            .withColumnRenamed("fetched_at", "failed_at")
        )
        return failures_df.drop(*SEARCH_KEY)

    def _rematch(self, batch_df: DataFrame, batch_id: int) -> None:
        def match_recoveries(existing_df: DataFrame) -> DataFrame:
            return with_recovery(
                existing_df.select(*batch_df.columns).unionByName(batch_df).distinct()
            )

        self._calls.revise(batch_df.select(*SEARCH_KEY).distinct(), match_recoveries)


class RunProgress:
    """Counts of planned searches that are stored, answered, failing or waiting, per run date."""

    def __init__(self, folder: Folder) -> None:
        self._states = KeyedTable(
            folder / "searches",
            SEARCH_STATE_SCHEMA,
            "run_date",
            SERIES_KEY,
            key=SEARCH_KEY,
        )
        self._progress = Table(folder / "progress", RUN_PROGRESS_SCHEMA)

    def plan(
        self, watch_list: WatchList, run_dates: Collection[date], raw_df: DataFrame
    ) -> None:
        """Reset progress, marking every planned search missing from `raw_df` as waiting."""
        pending_df = pending_searches(build_search_grid(watch_list, run_dates), raw_df)
        waiting_df = self._states.read(
            self._states.replace(pending_df.withColumn("state", lit(0)))
        )
        planned_df = (
            watch_list.distinct_routes()
            .agg((count("*") * len(set(watch_list.horizons))).alias("planned"))
            .withColumn("run_date", explode(date_array(run_dates)))
        )
        self._progress.replace(_count_states(planned_df, waiting_df))

    def follow(self, responses_df: DataFrame) -> DataStreamWriter:
        """Keep the highest state each search has reached, so duplicate responses have no effect."""
        state = when(is_ok(), SEARCH_STATES.index("answered")).otherwise(
            SEARCH_STATES.index("failing")
        )
        updates_df = classify_responses(responses_df).select(
            *SEARCH_KEY, state.alias("reached")
        )
        return foreach_batch(updates_df, self._advance)

    def read(self) -> DataFrame:
        return self._progress.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = distinct_dates(batch_df)
        max_states_df = batch_df.groupBy(*SEARCH_KEY).agg(
            F.max("reached").alias("reached")
        )

        def advance_states(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(max_states_df, SEARCH_KEY).withColumn(
                "state", greatest("state", "reached")
            )

        self._states.revise(
            max_states_df.select(*SEARCH_KEY), advance_states, dates=dates
        )
        states_df = self._states.read(dates=dates)
        progress_df = self._progress.read()
        is_affected = on_dates(dates)
        recomputed_df = _count_states(
            progress_df.filter(is_affected).select("run_date", "planned"), states_df
        )
        self._progress.replace(
            recomputed_df.unionByName(progress_df.filter(~is_affected))
        )


def _is_empty_or_replayed(
    batch_df: DataFrame, batch_id: int, snapshot: Snapshot
) -> bool:
    """Return whether a batch is empty, or was committed just before a crash and is being replayed.

    The count runs in both cases because Spark commits its state only after all rows are consumed.
    """
    return batch_df.count() == 0 or snapshot.progress == batch_id


def _count_states(planned_df: DataFrame, states_df: DataFrame) -> DataFrame:
    count_exprs = [
        count_if(col("state") == code).alias(name)
        for code, name in enumerate(SEARCH_STATES)
    ]
    joined_df = planned_df.join(
        states_df.groupBy("run_date").agg(*count_exprs), "run_date", "left"
    ).fillna(0)
    return joined_df.withColumn("stored", col("planned") - sum(map(col, SEARCH_STATES)))
