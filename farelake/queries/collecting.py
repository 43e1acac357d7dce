"""Queries that plan, fetch and load searches. All loads write to a temporary warehouse."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    md5,
    octet_length,
    when,
)

from farelake.functions.identifiers import search_id
from farelake.operators import planning, responses, validation
from farelake.operators.keys import most_frequent_key
from farelake.plans import ingest, loading
from farelake.queries.inputs import InputTables
from farelake.schemas import ROUTE_KEY, SEARCH_KEY, STORED_SEARCH_SCHEMA
from farelake.sources import landing
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import Warehouse


def _stored_search_columns() -> list[Column | str]:
    return ["search_id", *SEARCH_KEY, md5("raw_payload").alias("payload_md5")]


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search required by the watch list, with its search ID."""
    inputs = InputTables(spark, data_dir)
    return planning.build_search_grid(inputs.watch_list, inputs.run_dates)


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned searches that are not yet in the raw table."""
    return planning.pending_searches(
        search_grid(spark, data_dir), InputTables(spark, data_dir).raw
    )


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request parameters for each pending search, excluding the API key."""
    requests = planning.add_request_params(pending_searches(spark, data_dir))
    return requests.select("search_id", "run_date", "params.*")


def fetch_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all searches for the latest run date from the call log, with retries, and land them."""
    inputs = InputTables(spark, data_dir)
    grid = planning.build_search_grid(inputs.watch_list, inputs.run_dates[-1:])
    calls = ingest.land_calls(Warehouse.scratch(spark), grid, inputs.recorded_service())
    return responses.classify_responses(calls.filter("is_last")).select(
        *SEARCH_KEY,
        search_id().alias("search_id"),
        col("attempt").alias("attempts"),
        "outcome",
        "response_id",
        when(responses.is_ok(), md5("body")).alias("payload_md5"),
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write collector output to landing files, parse the responses and quarantine invalid lines."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = warehouse.root / "landing/lines"
    InputTables(spark, data_dir).table("landing_lines").write.text(landing_dir.path)
    parsed_lines = materialize(landing.read_responses(landing_dir))
    loading.quarantine_bad_lines(warehouse, parsed_lines)
    return parsed_lines


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged responses and classify each as a success or by failure type."""
    return responses.deduplicate_responses(
        InputTables(spark, data_dir).responses, "retryable", "detail"
    )


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending searches for the latest run date and return the raw table."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    ingest.ingest(
        warehouse, inputs.watch_list, inputs.run_dates[-1:], inputs.recorded_service()
    )
    is_new = col("source_id").isNotNull().alias("is_new")
    return warehouse.scan_raw().select(*_stored_search_columns(), "pulled_at", is_new)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every run date and count the planned, skipped, fetched and inserted searches."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    service = inputs.recorded_service()
    return ingest.ingest(
        warehouse, inputs.watch_list, inputs.run_dates, service
    ).summary


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all successful logged responses, including late arrivals, and return the new raw rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    initial_snapshot = warehouse.raw.snapshot()
    loading.load_responses(warehouse, inputs.responses)
    inserted_rows = warehouse.raw.read(after_version=initial_snapshot.version)
    return inserted_rows.select(
        *STORED_SEARCH_SCHEMA.names, col("source_id").alias("response_id")
    )


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submitted batches and return the raw table."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    loading.load_batches(warehouse, inputs.records)
    record_id = col("source_id").alias("record_id")
    return warehouse.scan_raw().select(
        *_stored_search_columns(), record_id, "pulled_at"
    )


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent loaders in opposite batch order and count the rows per search ID."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse_with_history()
    records = inputs.records
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(loading.load_batches, warehouse, records, newest_first)
            for newest_first in (False, True)
        ]
        for future in futures:
            future.result()
    return (
        warehouse.scan_raw()
        .groupBy("search_id")
        .agg(
            count("*").alias("copies"),
            bool_or(isnull("source_id")).alias("was_stored"),
            F.min("source_id").alias("record_id"),
        )
    )


def raw_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the raw table's data contract in the submitted records."""
    return validation.find_raw_contract_violations(InputTables(spark, data_dir).records)


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load would insert, skip or reject in each submitted batch."""
    inputs = InputTables(spark, data_dir)
    return validation.build_batch_load_report(inputs.records, inputs.raw)


def search_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted records whose search ID is incorrect or collides with a different search."""
    inputs = InputTables(spark, data_dir)
    return validation.audit_search_ids(inputs.records, inputs.raw)


def init_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the layers, import history, reinitialize and summarize the raw table by run date."""
    warehouse = Warehouse.scratch(spark)
    warehouse.init_layers()
    loading.import_history(warehouse, InputTables(spark, data_dir).raw)
    warehouse.init_layers()
    return (
        spark.table(warehouse.raw.catalog_name)
        .groupBy("run_date")
        .agg(
            count("*").alias("searches"),
            count_distinct(*ROUTE_KEY).alias("route_count"),
            F.sum(octet_length("raw_payload")).alias("payload_bytes"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )


def scan_raw_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two raw table scans: the three latest run dates and the route with the most rows."""
    warehouse = Warehouse.scratch(spark)
    loading.import_history(warehouse, InputTables(spark, data_dir).raw)
    by_date = warehouse.scan_raw(run_dates=warehouse.raw.snapshot().dates[-3:])
    by_route = warehouse.scan_raw(
        route=most_frequent_key(warehouse.scan_raw(), ROUTE_KEY)
    )

    def add_lookup_label(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            lit(label).alias("lookup"), *_stored_search_columns(), "pulled_at"
        )

    return add_lookup_label(by_date, "run_dates").unionByName(
        add_lookup_label(by_route, "route")
    )
