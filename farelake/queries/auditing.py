"""Queries that audit data quality and ingestion health."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    airlines,
    calls,
    collection,
    payload_profile,
    reconciliation,
)
from farelake.operators import quality, ranking, staging
from farelake.operators.trends import price_trends
from farelake.operators.validation import REQUIRED_COLUMNS
from farelake.queries.inputs import InputTables
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the incoming records."""
    null_counts = quality.check_not_null(
        InputTables(spark, data_dir).records, REQUIRED_COLUMNS
    )
    return null_counts.drop("rows_checked")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate search IDs in the incoming records."""
    return quality.check_unique(InputTables(spark, data_dir).records, "search_id")


def explode_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed offer with its staging outcome."""
    return staging.explode_offers(InputTables(spark, data_dir).raw)


def staging_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw values that would fail strict staging and return their locations."""
    errors = staging.staging_faults(InputTables(spark, data_dir).raw)
    quarantine_table = Warehouse.scratch(spark).staging_faults
    return quarantine_table.read(quarantine_table.replace(errors)).drop("value")


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where searches and offers are dropped between raw and the marts, per run date."""
    raw = InputTables(spark, data_dir).raw
    staged = materialize(
        staging.stage_searches_with_outcomes(raw, *ranking.RANKING_FIELDS)
    )
    trends = price_trends(ranking.daily_price_stats(staged))
    return reconciliation.staging_funnel(
        staged, ranking.cheapest_routes(staged), trends
    )


def collapsed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplication by airline and price drops flights and shifts the average fare."""
    staged = staging.stage_searches_with_outcomes(
        InputTables(spark, data_dir).raw, "flight_number"
    )
    return reconciliation.collapsed_offers(staged)


def overlooked_cheaper_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches whose cheapest fare is in the secondary offer list, which the marts ignore."""
    return reconciliation.overlooked_cheaper_offers(InputTables(spark, data_dir).raw)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON path and type in the raw payloads, with its counts and date range."""
    return payload_profile.payload_key_profile(InputTables(spark, data_dir).raw)


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one airline across multiple mart rows."""
    return airlines.airline_name_variants(InputTables(spark, data_dir).searches())


def watch_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched routes that waste API calls, collide or would cause a batch rejection."""
    inputs = InputTables(spark, data_dir)
    return collection.watch_list_audit(inputs.table("routes"), inputs.raw)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days until nearly all of each run date's searches were loaded."""
    return collection.load_freshness(InputTables(spark, data_dir).raw)


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness, freshness and usability of each route's stored searches."""
    inputs = InputTables(spark, data_dir)
    return collection.route_coverage(
        inputs.searches(), inputs.watch_list, inputs.run_dates
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no collected data for each watched route and horizon."""
    inputs = InputTables(spark, data_dir)
    end_date = max(inputs.run_dates, default=None)
    return collection.collection_gaps(inputs.raw, inputs.watch_list, end_date)


def failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed API calls and the resulting missing searches by run date and cause."""
    inputs = InputTables(spark, data_dir)
    return calls.failure_digest(inputs.responses, inputs.raw)


def recovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recovery rate and time to recovery for each type of API failure."""
    return calls.recovery_rates(InputTables(spark, data_dir).responses)


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of useful, duplicate and failed API calls against the monthly quota."""
    return calls.quota_usage(InputTables(spark, data_dir).responses)
