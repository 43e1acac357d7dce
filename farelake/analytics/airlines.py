"""Airline competition reports built from staged searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    posexplode,
    size,
    trim,
)

from farelake.functions.arrays import flag_first, struct_of
from farelake.functions.money import percent, rounded_ratio
from farelake.operators.staging import lowest_price_by
from farelake.schemas import ROUTE_KEY


def offers_by_airline(searches: DataFrame) -> DataFrame:
    """Return one row per offer, with flags for counting searches without a distinct count.

    `first_of_search` is true for one offer per search, and `first_of_airline` for one offer per
    search and airline. `is_cheapest` is true for all offers at the search's lowest price.
    """
    offer = struct_of(
        airline="o.airline",
        price_usd="o.price_usd",
        is_cheapest="o.price_usd = offers[0].price_usd",
        first_of_search="place = 0",
    )
    flagged_offers = expr(
        flag_first(f"transform(offers, (o, place) -> {offer})", ["airline"])
    )
    offers = searches.select(*ROUTE_KEY, inline(flagged_offers))
    return offers.select(
        *ROUTE_KEY, "item.*", col("is_first").alias("first_of_airline")
    )


def airline_route_share(searches: DataFrame) -> DataFrame:
    """Compute how often each airline appears on a route and has the lowest fare, including ties."""
    route_offer_count = F.sum("offers").over(Window.partitionBy(*ROUTE_KEY))
    return (
        offers_by_airline(searches)
        .groupBy(*ROUTE_KEY, "airline")
        .agg(
            count("*").alias("offers"),
            count_if("first_of_airline").alias("searches"),
            count_if("is_cheapest").alias("wins"),
        )
        .withColumn("offer_share_pct", percent(col("offers"), route_offer_count))
        .withColumn("win_pct", percent(col("wins"), col("searches")))
    )


def airline_head_to_head(searches: DataFrame) -> DataFrame:
    """Compare the lowest fares of each airline pair across searches in which both appear.

    Each search is first reduced to one fare per airline. Pairs are then generated and partially
    aggregated within the same task, so individual pairs are never joined, stored or shuffled.
    """
    remaining_fares = F.slice("fares", col("place") + 2, size("fares"))
    airline_cols = col("a.airline").alias("airline_a"), col("b.airline").alias(
        "airline_b"
    )
    price_diff = col("a.price_usd") - col("b.price_usd")
    route_stats = (
        searches.select(
            *ROUTE_KEY, explode(array(lowest_price_by("airline"))).alias("fares")
        )
        .select("*", posexplode("fares").alias("place", "a"))
        .select(*ROUTE_KEY, "a", explode(remaining_fares).alias("b"))
        .groupBy(*airline_cols, *ROUTE_KEY)
        .agg(
            count("*").alias("searches"),
            count_if(price_diff < 0).alias("a_cheaper"),
            count_if(price_diff > 0).alias("b_cheaper"),
            count_if(price_diff == 0).alias("tied"),
            F.sum(price_diff).alias("gap"),
        )
    )
    return route_stats.groupBy("airline_a", "airline_b").agg(
        F.sum("searches").alias("shared_searches"),
        count("*").alias("shared_routes"),
        *[F.sum(name).alias(name) for name in ("a_cheaper", "b_cheaper", "tied")],
        rounded_ratio(F.sum("gap"), F.sum("searches")).alias("avg_gap_usd"),
    )


def airline_name_variants(searches: DataFrame) -> DataFrame:
    """Find names that differ from a more common one only in case, padding or Unicode form.

    The marts match names exactly, so each variant appears there as a separate airline.
    """
    name_window = Window.partitionBy(collate(trim("airline"), "UNICODE_CI"))
    canonical_name = first("airline").over(
        name_window.orderBy(desc("offers"), "airline")
    )
    return (
        searches.select(explode("offers.airline").alias("airline"))
        .groupBy("airline")
        .agg(count("*").alias("offers"))
        .select("airline", canonical_name.alias("usual_name"), "offers")
        .filter(col("airline") != col("usual_name"))
    )
