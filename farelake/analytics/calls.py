"""API call log reports: failure causes, recovery rates and quota usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    last_day,
    lit,
    unix_seconds,
    when,
)

from farelake.functions.money import percent, rounded_mean
from farelake.functions.times import on_dates, utc_date
from farelake.operators.failures import with_recovery
from farelake.operators.keys import distinct_dates
from farelake.operators.planning import pending_searches
from farelake.operators.responses import deduplicate_responses, is_ok
from farelake.schemas import SEARCH_KEY
from farelake.sources.scratch import materialize

# Monthly call limit on the API's free plan.
DEFAULT_MONTHLY_QUOTA = 250


def failure_digest(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Aggregate failed calls by run date and cause, and count searches that still have no data."""
    group_cols = ["run_date", "outcome", "detail"]
    search_outcomes = materialize(
        deduplicate_responses(responses, "detail", "fetched_at")
        .groupBy(*SEARCH_KEY, "outcome", "detail")
        .agg(
            count("*").alias("calls"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    failures = search_outcomes.filter(~is_ok())
    stored_keys = raw.filter(on_dates(distinct_dates(failures))).select(*SEARCH_KEY)
    resolved_keys = stored_keys.unionByName(
        search_outcomes.filter(is_ok()).select(*SEARCH_KEY)
    )
    unresolved = pending_searches(failures, resolved_keys).select(*group_cols)
    return (
        failures.unionByName(unresolved, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("calls"),
            count("calls").alias("searches"),
            count_if(isnull("calls")).alias("unresolved"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def quota_usage(
    responses: DataFrame, monthly_quota: int = DEFAULT_MONTHLY_QUOTA
) -> DataFrame:
    """Report calls per UTC day against the monthly quota.

    Only the first successful call for each search counts towards `useful_calls`.
    """
    success_date = when(col("successes") > 0, col("call_date"))
    useful_calls = count_if(col("call_date") == col("first_success"))
    month_to_date_window = Window.partitionBy(last_day("call_date")).orderBy(
        "call_date"
    )
    return (
        deduplicate_responses(responses, "fetched_at")
        .groupBy(*SEARCH_KEY, utc_date("fetched_at").alias("call_date"))
        .agg(count("*").alias("calls"), count_if(is_ok()).alias("successes"))
        .withColumn(
            "first_success", F.min(success_date).over(Window.partitionBy(*SEARCH_KEY))
        )
        .groupBy("call_date")
        .agg(
            F.sum("calls").alias("calls"),
            useful_calls.alias("useful_calls"),
            (F.sum("successes") - useful_calls).alias("repeat_calls"),
            (F.sum("calls") - F.sum("successes")).alias("failed_calls"),
        )
        .withColumn("month_to_date", F.sum("calls").over(month_to_date_window))
        .withColumn(
            "over_quota", greatest(col("month_to_date") - monthly_quota, lit(0))
        )
    )


def recovery_rates(responses: DataFrame) -> DataFrame:
    """Compute the recovery rate and mean time to recovery for each failure type.

    A failure counts as recovered if a success follows within an hour. If a type often recovers
    but is not `retryable`, consider changing the retry policy.
    """
    calls = materialize(deduplicate_responses(responses, "retryable", "fetched_at"))
    recovery_seconds = unix_seconds("recovered_at") - unix_seconds("fetched_at")
    return (
        with_recovery(calls)
        .filter(~is_ok())
        .groupBy("outcome", "retryable")
        .agg(
            count("*").alias("failures"),
            count(recovery_seconds).alias("recovered"),
            percent(count(recovery_seconds), count("*")).alias("recovered_pct"),
            rounded_mean(recovery_seconds).alias("avg_wait_seconds"),
        )
    )
