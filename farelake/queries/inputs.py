"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from farelake.operators.keys import distinct_dates, latest_date
from farelake.operators.planning import WatchList
from farelake.operators.ranking import daily_price_stats
from farelake.operators.staging import flatten_offers, stage_searches
from farelake.operators.trends import price_trends
from farelake.plans.loading import register_history_archive
from farelake.schemas import (
    DATE,
    INT,
    LONG,
    RESPONSE_SCHEMA,
    SEARCH_KEY_TYPES,
    STORED_SEARCH_SCHEMA,
    TEXT,
    columns,
)
from farelake.session import apply_default_conf
from farelake.sources.folders import Folder
from farelake.sources.service import ReplayService
from farelake.sources.warehouse import Warehouse

# The read schema for each input table, limited to the columns that the queries use.
INPUT_SCHEMAS = {
    "routes": columns(origin=TEXT, destination=TEXT),
    "horizons": columns(days_ahead=INT),
    "daily_runs": columns(run_date=DATE),
    "flight_searches": STORED_SEARCH_SCHEMA,
    "search_responses": RESPONSE_SCHEMA,
    "load_records": columns(
        record_id=LONG,
        batch_id=LONG,
        search_id=TEXT,
        **SEARCH_KEY_TYPES,
        raw_payload=TEXT,
    ),
    "landing_lines": columns(line_text=TEXT),
}


class InputTables:
    """The input tables and the common transformations that queries apply to them."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_default_conf(spark)
        self._data_dir = data_dir

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("flight_searches")

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("search_responses")

    @cached_property
    def records(self) -> DataFrame:
        return self.table("load_records")

    @cached_property
    def horizons(self) -> tuple[int, ...]:
        return tuple(
            sorted(self.table("horizons").agg(collect_set("days_ahead")).first()[0])
        )

    @cached_property
    def watch_list(self) -> WatchList:
        return WatchList(self.table("routes"), self.horizons)

    @cached_property
    def run_dates(self) -> list[date]:
        """The distinct run dates of the daily job, in ascending order."""
        return distinct_dates(self.table("daily_runs"))

    @cached_property
    def today(self) -> date | None:
        """The latest run date that has a stored search."""
        return latest_date(self.raw)

    def days_ago(self, days: int) -> date:
        """Subtract `days` from `today`, or from the system date if no searches are stored."""
        return (self.today or date.today()) - timedelta(days=days)

    def searches(self, *fields: str) -> DataFrame:
        return stage_searches(self.raw, *fields)

    def offers(self, *fields: str) -> DataFrame:
        return flatten_offers(self.searches(*fields))

    def observations(self, *passthrough_cols: str) -> DataFrame:
        return daily_price_stats(self.searches(), *passthrough_cols)

    def trends(self) -> DataFrame:
        return price_trends(self.observations())

    def recorded_service(self) -> ReplayService:
        return ReplayService(self.responses)

    def warehouse_with_history(self) -> Warehouse:
        """Create a temporary warehouse and register the stored searches in place as raw history."""
        warehouse = Warehouse.scratch(self.spark)
        register_history_archive(
            warehouse, Folder(self.spark, self._path("flight_searches"))
        )
        return warehouse
