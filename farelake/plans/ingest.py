"""Plan searches for the given run dates, fetch the missing ones and store the responses."""

import functools
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, trunc

from farelake.functions.times import date_array, on_dates, utc_date
from farelake.operators.keys import distinct_dates
from farelake.operators.planning import WatchList, pending_searches, build_search_grid
from farelake.operators.responses import classify_responses, to_raw_records
from farelake.operators.validation import has_long_code
from farelake.plans.loading import insert_new_records
from farelake.schemas import SEARCH_KEY
from farelake.sources.scratch import Scratch, materialize
from farelake.sources.service import FareService
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BatchRejectedError(ValueError):
    """A run date's batch violates the raw table constraints, so none of its records were stored."""


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion run.

    `summary` holds the planned, skipped, fetched, failed and inserted counts per run date.
    """

    inserted: int
    rejected_dates: tuple[date, ...]
    summary: DataFrame

    def raise_if_rejected(self) -> None:
        if self.rejected_dates:
            dates = ", ".join(map(str, self.rejected_dates))
            raise BatchRejectedError(
                f"An airport code is too long in the batch of {dates}"
            )


def land_calls(
    warehouse: Warehouse, searches: DataFrame, service: FareService
) -> DataFrame:
    """Call the service, land the call records in the warehouse as JSON lines and return them."""

    def persist_calls(calls: DataFrame) -> DataFrame:
        snapshot = warehouse.calls.append(calls)
        return warehouse.calls.read(snapshot, after_version=snapshot.version - 1)

    return service.fetch(searches, persist_calls)


def read_landed_records(warehouse: Warehouse, run_dates: Collection[date]) -> DataFrame:
    """Return usable landed responses for `run_dates` as raw records, whether loaded yet or not."""
    return to_raw_records(warehouse.calls.read(dates=run_dates).filter("is_last"))


def book_calls(warehouse: Warehouse, today: date, calls: int) -> None:
    """Reserve quota for calls that have not landed. A negative count releases a reservation."""
    reservation = warehouse.spark.range(0, 1, 1, 1).select(lit(today), lit(calls))
    warehouse.call_counts.append(reservation.toDF("call_date", "calls"))


def get_remaining_quota(warehouse: Warehouse, monthly_quota: int, today: date) -> int:
    """Return the quota remaining in the month of `today` after landed and reserved calls.

    Each landed batch is counted only once; its daily call counts are persisted in a small table.
    """
    calls_snapshot = warehouse.calls.snapshot()
    counts_snapshot = warehouse.call_counts.snapshot()
    if calls_snapshot.version > (counts_snapshot.progress or 0):
        new_calls = warehouse.calls.read(
            calls_snapshot, after_version=counts_snapshot.progress or 0
        )
        call_date = utc_date("fetched_at").alias("call_date")
        daily_counts = new_calls.groupBy(call_date).agg(count("*").alias("calls"))
        warehouse.call_counts.append(
            daily_counts, counts_snapshot, calls_snapshot.version
        )
    is_current_month = trunc("call_date", "month") == today.replace(day=1)
    used_quota = (
        warehouse.call_counts.read()
        .filter(is_current_month)
        .agg(F.sum("calls"))
        .first()[0]
    )
    return max(0, monthly_quota - (used_quota or 0))


def fetch_pending(
    warehouse: Warehouse, pending: DataFrame, service: FareService
) -> DataFrame:
    """Fetch and land searches without loading them, and return each one's attempts and outcome.

    The outcome is `deferred` for searches skipped because the service's call budget ran out.
    """
    results = classify_responses(
        land_calls(warehouse, pending, service).filter("is_last")
    )
    outcomes = results.select(*SEARCH_KEY, col("attempt").alias("attempts"), "outcome")
    return pending.join(outcomes, SEARCH_KEY, "left").fillna(
        {"attempts": 0, "outcome": "deferred"}
    )


def ingest(
    warehouse: Warehouse,
    watch_list: WatchList,
    run_dates: Collection[date],
    service: FareService,
) -> IngestResult:
    """Load the missing searches for all `run_dates` into the raw table in one pass.

    The service is not called for searches that are already stored or whose responses were landed by
    an interrupted run. Failed searches stay pending. Each date is validated as a separate batch.
    """
    planned = build_search_grid(watch_list, run_dates).select(*SEARCH_KEY)
    base_snapshot = warehouse.raw.snapshot()
    pending = materialize(
        pending_searches(planned, warehouse.raw.read(base_snapshot, run_dates))
    )

    inserted_count, rejected_dates = 0, []
    if pending.isEmpty():
        log.info("Every planned search is stored already")
        fetched = pending
    else:
        searches_to_fetch = pending_searches(
            pending, read_landed_records(warehouse, run_dates)
        )
        with Scratch() as scratch:
            if set(run_dates).intersection(warehouse.calls.snapshot().dates):
                # Materialize to avoid reparsing landed calls each time the service reads its input.
                searches_to_fetch = scratch.materialize(searches_to_fetch)
            land_calls(warehouse, searches_to_fetch, service)
        landed_records = read_landed_records(warehouse, run_dates)
        fetched = materialize(landed_records.join(pending, SEARCH_KEY, "left_semi"))
        rejected_dates = distinct_dates(fetched.filter(has_long_code()))
        valid_records = fetched.filter(~on_dates(rejected_dates))
        inserted_count = insert_new_records(warehouse.raw, valid_records, ["source_id"])
        log.info(
            "Inserted %d searches; rejected %d run dates",
            inserted_count,
            len(rejected_dates),
        )

    inserted_records = warehouse.raw.read(
        dates=run_dates, after_version=base_snapshot.version
    )
    step_dfs = {
        "planned": planned,
        "pending": pending,
        "fetched": fetched.select(*SEARCH_KEY).distinct(),
        "inserted": inserted_records,
    }
    return IngestResult(
        inserted_count,
        tuple(rejected_dates),
        _build_ingest_summary(run_dates, step_dfs),
    )


def _build_ingest_summary(
    run_dates: Collection[date], step_dfs: dict[str, DataFrame]
) -> DataFrame:
    spark = step_dfs["planned"].sparkSession
    date_spine = spark.range(1).select(explode(date_array(run_dates)).alias("run_date"))
    labelled_dfs = [
        df.select("run_date", lit(step).alias("step"))
        for step, df in {"listed": date_spine, **step_dfs}.items()
    ]
    return (
        functools.reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("run_date")
        .agg(*[count_if(col("step") == step).alias(step) for step in step_dfs])
        .select(
            "run_date",
            "planned",
            (col("planned") - col("pending")).alias("skipped"),
            "fetched",
            (col("pending") - col("fetched")).alias("failed"),
            "inserted",
        )
    )
