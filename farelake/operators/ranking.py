"""Offer rankings and price statistics within each search. Like staging, this needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    try_element_at,
)

from farelake.functions.arrays import competition_ranks
from farelake.functions.money import percent, rounded_ratio, sum_amounts
from farelake.schemas import RANKED_OFFER_SCHEMA, SEARCH_KEY

# Offer fields that `cheapest_routes` requires in addition to those staged by default.
RANKING_FIELDS = ("flight_number", "travel_class")
PRICE_STATS_COLUMNS = ["avg_price_usd", "min_price_usd", "offer_count"]


def add_search_price_stats(searches: DataFrame) -> DataFrame:
    """Add price statistics to staged searches, dropping those without offers."""
    return (
        searches.filter(size("offers") > 0)
        .withColumns(
            {
                "offer_count": size("offers").cast("long"),
                "total_price_usd": sum_amounts(col("offers.price_usd")),
                "min_price_usd": get("offers", 0).price_usd,
                "max_price_usd": try_element_at("offers", lit(-1)).price_usd,
            }
        )
        .withColumn(
            "avg_price_usd", rounded_ratio(col("total_price_usd"), col("offer_count"))
        )
    )


def daily_price_stats(searches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the average price, minimum price and offer count for each search with offers."""
    return add_search_price_stats(searches).select(
        *SEARCH_KEY, *PRICE_STATS_COLUMNS, *extra_cols
    )


def price_rank(searches: DataFrame) -> DataFrame:
    """Return one row per offer with `price_rank`: 1 + the number of cheaper offers in its search."""
    ranks = expr(competition_ranks("offers.price_usd"))
    ranked_offers = arrays_zip(col("offers").alias("offer"), ranks.alias("price_rank"))
    return (
        searches.select("*", inline(ranked_offers))
        .select("*", "offer.*")
        .drop("offers", "offer")
    )


def _scaled_diff_from_avg() -> Column:
    """Return the price minus the search average, scaled by the offer count to avoid rounding."""
    return col("price_usd") * col("offer_count") - col("total_price_usd")


def diff_from_avg() -> Column:
    """Return the price minus the search's unrounded average. Negative means cheaper."""
    return rounded_ratio(_scaled_diff_from_avg(), col("offer_count"))


def pct_diff_from_avg() -> Column:
    """Return the unrounded difference as a percentage of the unrounded average."""
    return percent(_scaled_diff_from_avg(), col("total_price_usd"))


def cheapest_routes(searches: DataFrame) -> DataFrame:
    """Build the ranking mart from searches staged with `RANKING_FIELDS`."""
    return (
        price_rank(add_search_price_stats(searches))
        .withColumns(
            {"diff_from_avg": diff_from_avg(), "pct_diff_from_avg": pct_diff_from_avg()}
        )
        .select(*RANKED_OFFER_SCHEMA.names)
    )
