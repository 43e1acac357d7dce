"""Queries for dashboard charts and daily analyst reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, rank, row_number

from farelake.schemas import ROUTE_KEY, SEARCH_KEY


def airline_min_price(offers: DataFrame) -> DataFrame:
    """Return the all-time lowest price per airline. Null airlines are grouped into one row."""
    return offers.groupBy("airline").agg(F.min("price_usd").alias("min_price_usd"))


def new_low_count(trends: DataFrame) -> DataFrame:
    """Return one row with `n`, the number of observations that set or matched a price low."""
    return trends.agg(count_if("is_new_low").alias("n"))


def cheapest_offers(ranked: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return each search's cheapest offers, including ties, sorted by ascending price.

    If `run_date` is given, only searches from that run date are included.
    """
    cheapest = ranked.filter(col("price_rank") == 1)
    if run_date is not None:
        cheapest = cheapest.filter(col("run_date") == run_date)
    # Include the route in the sort key to avoid partition skew on very common prices.
    return cheapest.select(*ROUTE_KEY, "airline", "price_usd", "stops").orderBy(
        "price_usd", *ROUTE_KEY
    )


def cheapest_per_route(offers: DataFrame, run_date: date | None) -> DataFrame:
    """Return each route's cheapest offers on `run_date` across departure dates, including ties."""
    price_rank = rank().over(Window.partitionBy(*ROUTE_KEY).orderBy("price_usd"))
    return (
        offers.filter(col("run_date") == lit(run_date))
        .withColumn("place", price_rank)
        .filter(col("place") == 1)
        .select(*SEARCH_KEY, "airline", "flight_number", "price_usd", "stops")
    )


def price_movements(trends: DataFrame) -> DataFrame:
    """Return price changes between observations, including zero changes, newest first."""
    metric_cols = [
        "avg_price_usd",
        "price_change_usd",
        "price_change_pct",
        "is_new_low",
    ]
    changes = trends.filter(col("price_change_usd").isNotNull())
    return changes.select(*ROUTE_KEY, "run_date", *metric_cols).orderBy(
        desc("run_date"), *ROUTE_KEY
    )


def route_price_series(
    trends: DataFrame, origin: str | None, destination: str | None
) -> DataFrame:
    """Return a route's average price by run date, with one time series per departure date."""
    route_filter = (col("origin") == lit(origin)) & (
        col("destination") == lit(destination)
    )
    route_prices = trends.filter(route_filter).select(*SEARCH_KEY, "avg_price_usd")
    return route_prices.orderBy("run_date", "departure_date")


def top_price_drops(trends: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` largest percentage price drops per origin and run date.

    Each task keeps only its local top rows before the shuffle, so hub airports do not cause skew.
    """
    rank_window = Window.partitionBy("origin", "run_date").orderBy(
        "price_change_pct", "price_change_usd", "destination", "departure_date"
    )
    price_cols = [
        "avg_price_usd",
        "prev_day_avg_price",
        "price_change_usd",
        "price_change_pct",
    ]
    key_cols = ["origin", "run_date", "drop_rank", "destination", "departure_date"]
    return (
        trends.filter(col("price_change_usd") < 0)
        .withColumn("drop_rank", row_number().over(rank_window))
        .filter(col("drop_rank") <= count)
        .select(*key_cols, *price_cols, "is_new_low")
    )
