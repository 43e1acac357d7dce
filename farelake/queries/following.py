"""Queries that replay a full input table through a streaming job, restarting it mid-stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, md5, unix_seconds

from farelake.queries.inputs import InputTables
from farelake.schemas import SEARCH_KEY
from farelake.sources.landing import to_json_line
from farelake.sources.scratch import new_scratch_folder
from farelake.streaming import fares, ingest, monitoring
from farelake.streaming.running import StreamingTable, replay, stream_parquet


def _replay_rows(
    table: StreamingTable, df: DataFrame, arrival_order: Column
) -> DataFrame:
    replay(
        df,
        arrival_order,
        lambda landing_dir: table.follow(stream_parquet(landing_dir, df.schema)),
    )
    return table.read()


def _replay_searches(table: StreamingTable, inputs: InputTables) -> DataFrame:
    return _replay_rows(table, inputs.raw, unix_seconds("pulled_at"))


def _replay_responses(table: StreamingTable, inputs: InputTables) -> DataFrame:
    return _replay_rows(table, inputs.responses, col("response_id"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the call log as JSON Lines, ingest it as a stream and return the raw table."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    replay(
        inputs.responses,
        col("response_id"),
        lambda landing_dir: ingest.stream_ingest(landing_dir, warehouse),
        to_json_line(),
    )
    return warehouse.scan_raw().select(
        "search_id",
        *SEARCH_KEY,
        md5("raw_payload").alias("payload_md5"),
        col("source_id").isNotNull().alias("is_new"),
    )


def stream_cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking mart from the search stream."""
    table = fares.RankedOffers(new_scratch_folder(spark, "ranking"))
    return _replay_searches(table, InputTables(spark, data_dir))


def stream_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend mart from the search stream, correcting it for late-arriving data."""
    table = fares.PriceTrends(new_scratch_folder(spark, "trends"))
    return _replay_searches(table, InputTables(spark, data_dir))


def stream_new_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new-low alerts still valid after processing all searches, including late arrivals."""
    table = fares.NewLowAlerts(new_scratch_folder(spark, "alerts"))
    return _replay_searches(table, InputTables(spark, data_dir))


def stream_latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fare calendar: the latest known minimum price per route and departure date."""
    table = fares.FareCalendar(new_scratch_folder(spark, "calendar"))
    return _replay_searches(table, InputTables(spark, data_dir))


def stream_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's failure rate and maximum latency per 15-minute window."""
    table = monitoring.OutcomeWindows(new_scratch_folder(spark, "windows"))
    return _replay_responses(table, InputTables(spark, data_dir))


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each route's stream of failed calls into failure episodes."""
    table = monitoring.FailureEpisodes(new_scratch_folder(spark, "episodes"))
    return _replay_responses(table, InputTables(spark, data_dir))


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed call to a success for the same search within the next hour, if any."""
    table = monitoring.FailureRecovery(new_scratch_folder(spark, "recovery"))
    return _replay_responses(table, InputTables(spark, data_dir))


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress against each run date's search plan after processing its responses."""
    inputs = InputTables(spark, data_dir)
    table = monitoring.RunProgress(new_scratch_folder(spark, "progress"))
    table.plan(inputs.watch_list, inputs.run_dates, inputs.raw)
    return _replay_responses(table, inputs)
