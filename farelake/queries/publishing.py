"""Queries that build, update, validate and export the staging view and the marts."""

import dataclasses
import functools
import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.operators import quality, ranking, staging, trends
from farelake.plans import loading, marts
from farelake.plans.building import accept_loads
from farelake.plans.daily import DailyRunResult, StepFailedError, run_daily
from farelake.plans.dashboard import exported_reports, refresh_dashboard
from farelake.plans.drill import Stopped, run_with_stops, fail_before_publish
from farelake.plans.ingest import BatchRejectedError
from farelake.queries.inputs import InputTables
from farelake.sources.database import embedded_database
from farelake.sources.scratch import Scratch, materialize
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _run_latest_day(
    inputs: InputTables, warehouse: Warehouse, job: Callable
) -> DailyRunResult | None:
    """Run `job` for the latest run date. Return None if no date exists or the batch is rejected."""
    if not inputs.run_dates:
        return None
    try:
        return job(
            warehouse,
            inputs.watch_list,
            inputs.run_dates[-1],
            inputs.recorded_service(),
        )
    except StepFailedError as exc:
        if isinstance(exc.error, BatchRejectedError):
            return None
        raise


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for the latest run date and return its data quality report."""
    inputs = InputTables(spark, data_dir)
    result = _run_latest_day(inputs, inputs.warehouse_with_history(), run_daily)
    return (
        result.report.rows
        if result
        else spark.createDataFrame([], quality.QUALITY_REPORT_SCHEMA)
    )


def daily_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from history, accept those loads, then run the daily job incrementally."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    marts.refresh_marts(warehouse)
    accept_loads(warehouse)
    result = _run_latest_day(
        inputs, warehouse, functools.partial(run_daily, incremental=True)
    )
    return (
        result.report.rows
        if result
        else spark.createDataFrame([], quality.QUALITY_REPORT_SCHEMA)
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the daily job during two of its writes, then return the trend mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    _run_latest_day(inputs, warehouse, run_with_stops)
    return warehouse.price_trends.read()


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view of typed, deduplicated offers with valid prices."""
    return InputTables(spark, data_dir).warehouse_with_history().publish_staging()


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart that ranks each offer within its search, and read it back."""
    mart = Warehouse.scratch(spark).cheapest_routes
    return mart.read(
        mart.replace(marts.build_ranked_offers(InputTables(spark, data_dir).raw))
    )


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price, minimum price and offer count for each search."""
    return InputTables(spark, data_dir).observations()


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart that tracks each departure's price and flags new lows, and return it sorted."""
    mart = Warehouse.scratch(spark).price_trends
    return trends.sort_trends(
        mart.read(mart.replace(InputTables(spark, data_dir).trends()))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard data quality checks on the stored searches and all downstream tables."""
    inputs = InputTables(spark, data_dir)
    # Skip parsing the times and the long booking tokens, since no standard check uses them.
    searches = materialize(inputs.searches(*ranking.RANKING_FIELDS))
    report = quality.quality_report(
        {
            "flight_searches": inputs.raw,
            "stg_flights": staging.flatten_offers(searches),
            "cheapest_routes": ranking.cheapest_routes(searches),
            "price_trends": trends.price_trends(ranking.daily_price_stats(searches)),
        }
    )
    if report.failed:
        log.error("%s", report.error())
    return report.rows.drop("rows_checked")


def incremental_cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the offers from newly loaded responses to the ranking mart and return the mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    mart = warehouse.cheapest_routes
    marts.update_cheapest_routes(warehouse)
    initial_snapshot = mart.snapshot()
    loading.load_responses(warehouse, inputs.responses)
    marts.update_cheapest_routes(warehouse)
    inserted_rows = mart.read(after_version=initial_snapshot.version).withColumn(
        "is_new", lit(True)
    )
    return (
        mart.read(initial_snapshot)
        .withColumn("is_new", lit(False))
        .unionByName(inserted_rows)
    )


def incremental_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly loaded responses into the trend mart and return each row with its merge action."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    marts.update_price_trends(warehouse)
    previous_trends = warehouse.price_trends.read()
    loading.load_responses(warehouse, inputs.responses)
    marts.update_price_trends(warehouse)
    return trends.add_merge_action(previous_trends, warehouse.price_trends.read())


def trends_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend mart as of one week before the latest run date, showing later revisions."""
    inputs = InputTables(spark, data_dir)
    cutoff = datetime.combine(inputs.days_ago(7), time(), timezone.utc)
    return trends.trends_as_of(inputs.observations("pulled_at"), cutoff)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts, write the four chart datasets from them and return control totals."""
    warehouse = Warehouse.scratch(spark)
    marts.publish_marts(warehouse, InputTables(spark, data_dir).raw)
    return refresh_dashboard(warehouse)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both marts to an embedded SQL database and read the ranking mart back from it."""
    warehouse = Warehouse.scratch(spark)
    marts.publish_marts(warehouse, InputTables(spark, data_dir).raw)
    with embedded_database(spark) as database:
        marts.export_marts(warehouse, database)
        return materialize(database.read("cheapest_routes"))


def _split_history_and_latest_day(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    is_latest = col("run_date") == inputs.days_ago(0)
    return inputs.raw.filter(~is_latest), inputs.raw.filter(is_latest)


def export_mart_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two daily mart exports to an embedded database, then run two report queries in it."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history, _ = _split_history_and_latest_day(inputs)
    with embedded_database(spark) as database:
        for raw_searches in (history, inputs.raw):
            marts.publish_marts(warehouse, raw_searches)
            marts.export_marts(warehouse, database, "mart")
        return materialize(exported_reports(database, "mart"))


def expire_old_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published and stored rows after two builds, an aborted build and snapshot expiration."""
    warehouse = Warehouse.scratch(spark)
    with Scratch() as scratch:
        staging_cache = marts.StagingCache(scratch)
        for searches in _split_history_and_latest_day(InputTables(spark, data_dir)):
            warehouse.raw.append(loading.to_imported_records(searches))
            marts.refresh_marts(warehouse, staged=staging_cache)
    for mart in (warehouse.cheapest_routes, warehouse.price_trends):
        with suppress(Stopped):
            dataclasses.replace(mart, audit=fail_before_publish(mart.name)).replace(
                mart.read()
            )
    warehouse.expire(grace=timedelta(0))
    return warehouse.storage_report()
