"""Sessionization of failed API calls into episodes, and recovery detection.

An outage can heavily skew calls towards one route or search. Calls are therefore pre-aggregated
into short time buckets, and only the aggregates are sorted per route or search.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    struct,
    unix_seconds,
    when,
)

from farelake.functions.times import time_slot
from farelake.operators.responses import is_ok
from farelake.schemas import ROUTE_KEY, SEARCH_KEY

EPISODE_GAP_MINUTES = 10
RECOVERY_MINUTES = 60


def failure_spans(
    failures: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Aggregate failures by route and time bucket.

    Buckets are `gap_minutes` wide, so all failures in a bucket belong to the same episode.
    """
    return (
        failures.groupBy(*ROUTE_KEY, time_slot("fetched_at", gap_minutes).alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
            count_if("retryable").alias("retryable_failures"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES) -> DataFrame:
    """Merge each route's spans or existing episodes that are at most `gap_minutes` apart."""
    window = Window.partitionBy(*ROUTE_KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_at") <= previous_end + lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        spans.withColumn("starts", when(is_within_gap, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(window))
        .groupBy(*ROUTE_KEY, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            F.sum("retryable_failures").alias("retryable_failures"),
        )
        .drop("episode")
    )


def with_recovery(
    calls: DataFrame, within_minutes: int = RECOVERY_MINUTES
) -> DataFrame:
    """Add `recovered_by` and `recovered_at` to each failed call from its search's next success.

    Both are null unless that success occurs within `within_minutes`. It is either in the same
    one-second bucket as the failure or the earliest success in any later bucket. The latter is
    added to each bucket as a sentinel row, so buckets can be processed independently.
    """
    bucket_key = [*SEARCH_KEY, "second"]
    success = when(is_ok(), struct("fetched_at", "response_id"))
    bucketed = calls.withColumns(
        {"second": unix_seconds("fetched_at"), "success": success}
    )

    def get_next_success(
        partition_cols: list[str], *descending_order: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*descending_order)
        return F.min("success").over(window.rowsBetween(Window.unboundedPreceding, -1))

    sentinels = (
        bucketed.groupBy(*bucket_key)
        .agg(F.min("success").alias("success"))
        .withColumn("success", get_next_success(SEARCH_KEY, desc("second")))
        .filter(col("success").isNotNull())
    )
    # Failures sort before successes on timestamp ties, so they match only strictly later successes.
    next_success = get_next_success(bucket_key, desc_nulls_first("fetched_at"), is_ok())
    deadline = col("fetched_at") + lit(timedelta(minutes=within_minutes))
    recovery = when(
        ~is_ok() & (col("following.fetched_at") <= deadline), col("following")
    )
    return (
        bucketed.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("following", next_success)
        .filter(col("outcome").isNotNull())
        .select(
            *calls.columns,
            recovery.response_id.alias("recovered_by"),
            recovery.fetched_at.alias("recovered_at"),
        )
    )
