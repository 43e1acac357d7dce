"""Reports on full itineraries.

By default, staging keeps only an offer's first leg, which misrepresents connecting flights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from farelake.functions.json_text import with_parsed_column
from farelake.functions.payload import LEG_PATHS, itineraries
from farelake.functions.times import clock_minutes
from farelake.operators.staging import flatten_offers, stage_searches
from farelake.schemas import MONEY, SEARCH_KEY
from farelake.sources.scratch import materialize

_TIMING = ["departure_time", "arrival_time", "duration_minutes"]


def _explode_itineraries(raw: DataFrame, leg_fields: list[str]) -> DataFrame:
    parsed = with_parsed_column(
        raw, "itineraries", itineraries("raw_payload", leg_fields)
    )
    return parsed.select("search_id", inline("itineraries"))


def flight_legs(raw: DataFrame) -> DataFrame:
    """Return one row per leg from both itinerary lists of each response, regardless of price."""
    legs = _explode_itineraries(raw, list(LEG_PATHS)).select(
        "*", posexplode("legs").alias("leg_pos", "leg")
    )
    return legs.select("search_id", "list_name", "offer_pos", "leg_pos", "leg.*")


def _sum_or_null(minutes: Column) -> Column:
    return aggregate(minutes, lit(0).cast("long"), lambda acc, x: acc + x)


def _flying_minutes(legs: Column) -> Column:
    return _sum_or_null(legs.duration_minutes)


def _layover_minutes(legs: Column) -> Column:
    def get_layover_before(leg: Column, index: Column) -> Column:
        prev_arrival = get(legs, index - 1).arrival_time
        layover = clock_minutes(leg.departure_time) - clock_minutes(prev_arrival)
        return when(index == 0, 0).otherwise(layover)

    layovers = transform(legs, get_layover_before)
    return _sum_or_null(
        transform(layovers, lambda layover: when(layover >= 0, layover))
    )


def _final_arrival(legs: Column) -> Column:
    return try_element_at(legs, lit(-1)).arrival_time


def journey_totals(raw: DataFrame) -> DataFrame:
    """Compute leg count, flying and layover time, final arrival and carrier count per staged offer.

    A total is null if any component cannot be parsed or a leg departs before the previous one arrives.
    """
    legs = col("legs")
    return (
        flatten_offers(stage_searches(raw, leg_fields=[*_TIMING, "airline"]))
        .filter(size(legs) > 0)
        .withColumns(
            {
                "flying_minutes": _flying_minutes(legs),
                "layover_minutes": _layover_minutes(legs),
            }
        )
        .select(
            "search_id",
            "airline",
            "price_usd",
            size(legs).alias("leg_count"),
            "flying_minutes",
            "layover_minutes",
            (col("flying_minutes") + col("layover_minutes")).alias("journey_minutes"),
            _final_arrival(legs).alias("final_arrival_time"),
            size(array_distinct(array_compact(legs.airline))).alias("carriers"),
        )
    )


def best_value_offers(raw: DataFrame) -> DataFrame:
    """Return each search's Pareto-optimal offers by price and journey time.

    A single pass in ascending price order keeps each offer that is faster than all preceding ones
    or tied with the last one kept. This avoids all-pairs comparisons and requires no shuffle.
    """

    def to_journey(offer: Column) -> Column:
        minutes = _flying_minutes(offer.legs) + _layover_minutes(offer.legs)
        journey_minutes = when(size(offer.legs) > 0, minutes).alias("journey_minutes")
        return struct(offer.price_usd, journey_minutes, offer.airline)

    def update_frontier(acc: Column, offer: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        time_diff = offer.journey_minutes - last.journey_minutes
        is_dominated = (time_diff > 0) | (
            (time_diff == 0) & (offer.price_usd > last.price_usd)
        )
        return when(is_dominated, acc).otherwise(array_append(acc, offer))

    valid_offers = F.filter(
        transform("offers", to_journey), lambda o: o.journey_minutes.isNotNull()
    )
    empty_frontier = transform(F.slice("offers", 1, 0), to_journey)
    pareto_frontier = aggregate(
        sort_array(valid_offers), empty_frontier, update_frontier
    )
    extra_cost = col("price_usd") - col("lowest")
    return (
        stage_searches(raw, leg_fields=_TIMING)
        .select("search_id", explode(array(pareto_frontier)).alias("unbeaten"))
        .select(
            "search_id",
            get("unbeaten", 0).price_usd.alias("lowest"),
            inline("unbeaten"),
        )
        .withColumn("extra_usd", extra_cost.cast(MONEY))
        .select("search_id", "airline", "price_usd", "journey_minutes", "extra_usd")
    )


def offers_with_times(raw: DataFrame) -> DataFrame:
    """Return staged offers with `leaves` and `arrives` in clock minutes, or null if unparseable."""
    searches = stage_searches(raw, "departure_time", leg_fields=["arrival_time"])
    return flatten_offers(searches).select(
        *SEARCH_KEY,
        "price_usd",
        clock_minutes(col("departure_time")).alias("leaves"),
        clock_minutes(_final_arrival(col("legs"))).alias("arrives"),
    )


def frequent_transfer_airports(
    raw: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Return airports that account for at least `1 / threshold_divisor` of all transfers.

    Counts are exact: tasks pre-aggregate to one row per airport, so a sketch would save nothing.
    """
    non_final_legs = F.filter("legs", lambda leg, index: index < size("legs") - 1)
    counts = materialize(
        _explode_itineraries(raw, ["to_airport"])
        .select(explode(non_final_legs.to_airport).alias("airport"))
        .dropna()
        .groupBy("airport")
        .agg(count("*").alias("transfers"))
    )
    total = counts.agg(F.sum("transfers")).first()[0] or 0
    frequent_airports = counts.filter(col("transfers") * threshold_divisor >= total)
    return frequent_airports.withColumn("total_transfers", lit(total).cast("long"))
