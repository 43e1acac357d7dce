"""The command line: `python -m farelake <command> --help`. A failed run exits with status 1."""

import argparse
import functools
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farelake.operators.planning import (
    DEFAULT_HORIZONS,
    WatchList,
    pending_searches,
    build_search_grid,
)
from farelake.operators.quality import DataQualityError
from farelake.plans import loading, marts
from farelake.plans.building import MartBuild, accept_loads
from farelake.plans.daily import StepFailedError, run_daily, read_run_history
from farelake.plans.dashboard import refresh_dashboard
from farelake.plans.ingest import (
    BatchRejectedError,
    book_calls,
    get_remaining_quota,
    fetch_pending,
    ingest,
    read_landed_records,
)
from farelake.plans.reports import REPORT_NAMES, report
from farelake.queries import get_all_queries
from farelake.schemas import RESPONSE_SCHEMA, STORED_SEARCH_SCHEMA
from farelake.session import build_session
from farelake.sources.calling import Endpoint
from farelake.sources.database import Database
from farelake.sources.folders import Folder
from farelake.sources.scratch import Scratch
from farelake.sources.service import FareService, HttpService, ReplayService
from farelake.sources.warehouse import DEFAULT_GRACE_PERIOD, Layers, Warehouse
from farelake.sources.webhook import send_failure_alert
from farelake.streaming import fares, monitoring
from farelake.streaming.ingest import stream_ingest
from farelake.streaming.running import (
    run_available_now,
    start_periodic_stream,
    stream_parquet,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace

# Environment variables that hold the credentials for the dashboard database.
DATABASE_LOGIN = {"user": "FARE_DATABASE_USER", "password": "FARE_DATABASE_PASSWORD"}
# Environment variable that holds the optional webhook URL for daily job failure alerts.
ALERT_WEBHOOK = "FARE_ALERT_WEBHOOK"

# Tables that the `follow` command can keep up to date, each with its input schema.
LIVE_TABLES = {
    "cheapest_routes": (fares.RankedOffers, STORED_SEARCH_SCHEMA),
    "price_trends": (fares.PriceTrends, STORED_SEARCH_SCHEMA),
    "new_low_alerts": (fares.NewLowAlerts, STORED_SEARCH_SCHEMA),
    "latest_fares": (fares.FareCalendar, STORED_SEARCH_SCHEMA),
    "outcome_windows": (monitoring.OutcomeWindows, RESPONSE_SCHEMA),
    "failure_episodes": (monitoring.FailureEpisodes, RESPONSE_SCHEMA),
    "failure_recovery": (monitoring.FailureRecovery, RESPONSE_SCHEMA),
}


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, Layers(*options.layers))


def _load_watch_list(spark: SparkSession, options: Options) -> WatchList:
    if options.routes.endswith(".csv"):
        return WatchList(
            spark.read.csv(options.routes, header=True), tuple(options.horizons)
        )
    return WatchList(spark.read.parquet(options.routes), tuple(options.horizons))


def _build_fare_service(warehouse: Warehouse, options: Options) -> FareService:
    if options.call_log:
        return ReplayService(
            warehouse.spark.read.schema(RESPONSE_SCHEMA).parquet(options.call_log)
        )
    quota = options.monthly_quota
    remaining_quota = (
        None if quota is None else get_remaining_quota(warehouse, quota, _today())
    )
    endpoint = Endpoint(
        options.service_url, options.calls_per_second, options.lanes, remaining_quota
    )
    return HttpService(
        endpoint, book=functools.partial(book_calls, warehouse, _today())
    )


def _build_database(spark: SparkSession, options: Options) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_LOGIN.items()
        if env_var in os.environ
    }
    return Database(spark, options.jdbc_url, credentials, options.connections)


def _run_stream(
    spark: SparkSession, options: Options, writer: DataStreamWriter
) -> None:
    checkpoint = Folder(spark, options.checkpoint)
    if options.every:
        start_periodic_stream(writer, checkpoint, options.every).awaitTermination()
    else:
        run_available_now(writer, checkpoint)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _init(spark: SparkSession, options: Options) -> None:
    """Create the warehouse layers, optionally with historical searches."""
    warehouse = _warehouse(spark, options)
    if options.archive:
        loading.register_history_archive(warehouse, Folder(spark, options.archive))
    elif options.history:
        loading.import_history(
            warehouse, spark.read.schema(STORED_SEARCH_SCHEMA).parquet(options.history)
        )
    elif options.jdbc_url:
        loading.import_history(
            warehouse, _build_database(spark, options).read(options.jdbc_table)
        )
    warehouse.init_layers()


def _migrate(spark: SparkSession, options: Options) -> None:
    """Import searches that are not stored yet from a SQL database. Rerun to pick up new ones."""
    database = _build_database(spark, options)
    loading.import_from_database(
        _warehouse(spark, options), database, options.jdbc_table
    )


def _daily(spark: SparkSession, options: Options) -> None:
    """Ingest one run date, publish staging and the marts, and run the data quality checks."""
    warehouse = _warehouse(spark, options)
    watch_list = _load_watch_list(spark, options)
    service = _build_fare_service(warehouse, options)
    run = run_daily(
        warehouse,
        watch_list,
        options.run_date,
        service,
        incremental=options.incremental,
        strict=options.strict,
        on_failure=lambda failure: send_failure_alert(
            failure, os.environ.get(ALERT_WEBHOOK)
        ),
    )
    run.report.raise_if_failed()


def _runs(spark: SparkSession, options: Options) -> None:
    """List the runs of the daily job, most recent first."""
    _write_or_show(
        read_run_history(_warehouse(spark, options)).sort(
            "finished_at", ascending=False
        ),
        options,
    )


def _fetch(spark: SparkSession, options: Options) -> None:
    """Fetch one run date's missing searches into the landing zone, for a later run to load."""
    warehouse = _warehouse(spark, options)
    run_dates = [options.run_date]
    planned = build_search_grid(_load_watch_list(spark, options), run_dates)
    pending = pending_searches(planned, warehouse.scan_raw(run_dates))
    unfetched = pending_searches(pending, read_landed_records(warehouse, run_dates))
    results = fetch_pending(
        warehouse, unfetched, _build_fare_service(warehouse, options)
    )
    results.groupBy("outcome").count().show()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Fetch and store the missing searches of several run dates."""
    warehouse = _warehouse(spark, options)
    watch_list = _load_watch_list(spark, options)
    service = _build_fare_service(warehouse, options)
    result = ingest(warehouse, watch_list, options.run_dates, service)
    result.summary.orderBy("run_date").show(len(options.run_dates))
    result.raise_if_rejected()


def _load(spark: SparkSession, options: Options) -> None:
    """Validate submitted batches of records and insert the new ones."""
    result = loading.load_batches(
        _warehouse(spark, options), spark.read.parquet(options.records)
    )
    result.rejected.orderBy("batch_id").show()


def _load_landed(spark: SparkSession, options: Options) -> None:
    """Load the JSON Lines files that have landed since the last run."""
    writer = stream_ingest(Folder(spark, options.landing), _warehouse(spark, options))
    _run_stream(spark, options, writer)


def _follow(spark: SparkSession, options: Options) -> None:
    """Update a live table from new Parquet files of stored searches or responses."""
    table_cls, schema = LIVE_TABLES[options.table]
    source = stream_parquet(Folder(spark, options.source), schema)
    _run_stream(spark, options, table_cls(Folder(spark, options.output)).follow(source))


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish staging and the marts from the current raw table, and run the data quality checks."""
    warehouse = _warehouse(spark, options)
    warehouse.init_layers()
    warehouse.publish_staging(options.strict)
    with Scratch() as scratch:
        build = MartBuild(
            warehouse, scratch, incremental=options.incremental, strict=options.strict
        )
        build.publish_marts()
        build.check().raise_if_failed()


def _accept(spark: SparkSession, options: Options) -> None:
    """Exempt all existing loads from incremental checks, once their failures have been reviewed."""
    accept_loads(_warehouse(spark, options))


def _expire(spark: SparkSession, options: Options) -> None:
    """Print the paths of replaced marts and abandoned writes, which are safe to remove."""
    for path in _warehouse(spark, options).expire(options.grace).listed:
        print(path)


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the datasets used by the dashboard's charts."""
    refresh_dashboard(_warehouse(spark, options), options.route).show(truncate=False)


def _export(spark: SparkSession, options: Options) -> None:
    """Copy both marts to a SQL database."""
    marts.export_marts(
        _warehouse(spark, options), _build_database(spark, options), options.schema
    )


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report on the marts."""
    _write_or_show(report(_warehouse(spark, options), options.name), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the raw table, the staging view and the marts."""
    warehouse = _warehouse(spark, options)
    warehouse.init_layers()
    if not spark.catalog.tableExists(warehouse.staging_view):
        warehouse.publish_staging()
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(get_all_queries()[options.name](spark, options.data), options)


def _parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of all tables"
    )
    warehouse_args.add_argument(
        "--layers",
        nargs=3,
        default=[],
        metavar=("RAW", "STAGING", "MART"),
        help="database names",
    )

    fetch_args = argparse.ArgumentParser(add_help=False)
    fetch_args.add_argument(
        "--routes", required=True, help="CSV or Parquet: origin, destination"
    )
    fetch_args.add_argument("--horizons", nargs="+", type=int, default=DEFAULT_HORIZONS)
    source_group = fetch_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help="executors read its key from FARE_SERVICE_KEY"
    )
    source_group.add_argument(
        "--call-log", help="Parquet responses that stand in for the service"
    )
    fetch_args.add_argument("--calls-per-second", type=float, default=1.0)
    fetch_args.add_argument(
        "--lanes", type=int, default=1, help="tasks that call at the same time"
    )
    fetch_args.add_argument("--monthly-quota", type=int)

    build_args = argparse.ArgumentParser(add_help=False)
    build_args.add_argument(
        "--incremental", action="store_true", help="stage only new searches"
    )
    build_args.add_argument(
        "--strict", action="store_true", help="fail on a malformed offer"
    )

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--checkpoint", required=True, help="folder of this job's progress"
    )
    stream_args.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running"
    )

    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument("--jdbc-url", required=True)
    jdbc_args.add_argument("--connections", type=int, default=8)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )

    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    init = add_command("init", _init, warehouse_args)
    history_group = init.add_mutually_exclusive_group()
    history_group.add_argument(
        "--archive", help="Parquet of stored searches, to read where it lies"
    )
    history_group.add_argument("--history", help="Parquet of stored searches, to copy")
    history_group.add_argument(
        "--jdbc-url", help="database of stored searches, to copy"
    )
    init.add_argument("--jdbc-table", default="raw.flight_searches")
    init.add_argument("--connections", type=int, default=8)
    migrate = add_command("migrate", _migrate, warehouse_args, jdbc_args)
    migrate.add_argument("--jdbc-table", default="raw.flight_searches")
    daily = add_command("daily", _daily, warehouse_args, fetch_args, build_args)
    daily.add_argument("--run-date", type=date.fromisoformat, default=_today())
    add_command("runs", _runs, warehouse_args, output_args)
    fetch = add_command("fetch", _fetch, warehouse_args, fetch_args)
    fetch.add_argument("--run-date", type=date.fromisoformat, default=_today())
    backfill = add_command("backfill", _backfill, warehouse_args, fetch_args)
    backfill.add_argument(
        "--run-dates", nargs="+", type=date.fromisoformat, required=True
    )
    add_command("load", _load, warehouse_args).add_argument("--records", required=True)
    add_command("load-landed", _load_landed, warehouse_args, stream_args).add_argument(
        "--landing", required=True
    )
    follow = add_command("follow", _follow, stream_args)
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument("--source", required=True)
    follow.add_argument("--output", required=True)
    add_command("publish", _publish, warehouse_args, build_args)
    add_command("accept", _accept, warehouse_args)
    expire = add_command("expire", _expire, warehouse_args)
    expire.add_argument(
        "--grace", type=_hours, default=DEFAULT_GRACE_PERIOD, metavar="HOURS"
    )
    dashboard = add_command("dashboard", _dashboard, warehouse_args)
    dashboard.add_argument("--route", nargs=2, metavar=("ORIGIN", "DESTINATION"))
    export = add_command("export", _export, warehouse_args, jdbc_args)
    export.add_argument(
        "--schema", help="created if absent; without it, the login's default"
    )
    add_command("report", _report, warehouse_args, output_args).add_argument(
        "name", choices=REPORT_NAMES
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    query = add_command("query", _query, output_args)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except (StepFailedError, BatchRejectedError, DataQualityError) as error:
        log.error("%s", error)
        return 1
    return 0
