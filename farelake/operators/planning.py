"""Search planning and API request parameters."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, explode, lit, struct

from farelake.functions.identifiers import search_id
from farelake.functions.times import date_array
from farelake.schemas import ROUTE_KEY, SEARCH_KEY

# How many days before departure each route is searched.
DEFAULT_HORIZONS = (1, 7, 14, 30)

# API parameters for a one-way search with prices in US dollars and results in English.
ENGINE = "google_flights"
TRIP_TYPE_ONE_WAY = "2"
DEFAULT_CURRENCY = "USD"
DEFAULT_LANGUAGE = "en"


def build_horizon_array(horizons: Iterable[int]) -> Column:
    """Build an array literal of the distinct horizons in ascending order."""
    return array(*[lit(days) for days in sorted(set(horizons))]).cast("array<int>")


@dataclass(frozen=True)
class WatchList:
    """The routes to track (a table of any size) and a small set of horizons to search for each."""

    routes: DataFrame
    horizons: tuple[int, ...] = DEFAULT_HORIZONS

    def distinct_routes(self) -> DataFrame:
        return self.routes.select(*ROUTE_KEY).distinct()


def build_search_grid(watch_list: WatchList, run_dates: Iterable[date]) -> DataFrame:
    """Build one search per route, run date and horizon. Airport codes are not normalized."""
    return (
        watch_list.distinct_routes()
        .withColumn("run_date", explode(date_array(run_dates)))
        .withColumn("days_ahead", explode(build_horizon_array(watch_list.horizons)))
        .withColumn("departure_date", date_add("run_date", "days_ahead"))
        .select(*SEARCH_KEY, "days_ahead", search_id().alias("search_id"))
    )


def pending_searches(searches: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the searches not yet stored in `raw`, reading only its key columns."""
    return searches.join(raw, SEARCH_KEY, "left_anti")


def add_request_params(searches: DataFrame) -> DataFrame:
    """Add a `params` struct with all request parameters except the API key."""
    params = struct(
        lit(ENGINE).alias("engine"),
        col("origin").alias("departure_id"),
        col("destination").alias("arrival_id"),
        col("departure_date").cast("string").alias("outbound_date"),
        lit(TRIP_TYPE_ONE_WAY).alias("type"),
        lit(DEFAULT_CURRENCY).alias("currency"),
        lit(DEFAULT_LANGUAGE).alias("hl"),
    )
    return searches.withColumn("params", params)
