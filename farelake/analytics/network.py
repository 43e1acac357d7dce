"""Combine separate tickets into round trips, self-transfers and multi-hop itineraries.

Only fares observed on the same run date can be combined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from farelake.functions.times import clock_text
from farelake.operators.graph import connected_components, propagate_min_labels
from farelake.schemas import MONEY, ROUTE_KEY, SEARCH_KEY
from farelake.sources.scratch import Scratch, materialize

MIN_TRANSFER_MINUTES = 90
MAX_TRANSFER_MINUTES = 720

_DATE_KEYS = ["run_date", "departure_date"]
_TOTAL_FARE_TYPE = "decimal(28,2)"


def round_trip_fares(observations: DataFrame) -> DataFrame:
    """Pair each lowest outbound fare with the lowest return fare on each later departure date.

    A route has one search per horizon and run date, which bounds the join fan-out.
    """
    fares = materialize(
        observations.filter(col("origin") != col("destination")).select(
            *SEARCH_KEY, "min_price_usd"
        )
    )
    return_fares = fares.select(
        col("destination").alias("origin"),
        col("origin").alias("destination"),
        "run_date",
        col("departure_date").alias("return_date"),
        col("min_price_usd").alias("return_usd"),
    )
    return (
        fares.join(return_fares, [*ROUTE_KEY, "run_date"])
        .filter(col("return_date") > col("departure_date"))
        .select(
            *SEARCH_KEY,
            "return_date",
            datediff("return_date", "departure_date").alias("nights"),
            col("min_price_usd").alias("outbound_usd"),
            "return_usd",
            (col("min_price_usd") + col("return_usd"))
            .try_cast(MONEY)
            .alias("total_usd"),
        )
    )


def _rename_destination_to_via(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("destination", "via_airport")


def _rename_origin_to_via(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("origin", "via_airport")


def _find_candidate_transfers(edges: DataFrame) -> DataFrame:
    """Find each search's transfer airports where two tickets cost less than the through fare.

    Joining inbound to outbound edges would produce a Cartesian product of each hub's routes.
    Instead, expand each search from its lower-degree endpoint and look up the other ticket.
    """
    out_degrees = edges.groupBy(*_DATE_KEYS, "origin").agg(count("*").alias("ways_out"))
    in_degrees = edges.groupBy(*_DATE_KEYS, "destination").agg(
        count("*").alias("ways_in")
    )
    through_fares = (
        edges.withColumnRenamed("lowest", "through_usd")
        .join(materialize(out_degrees), [*_DATE_KEYS, "origin"])
        .join(materialize(in_degrees), [*_DATE_KEYS, "destination"])
    )
    first_tickets = _rename_destination_to_via(edges).withColumnRenamed(
        "lowest", "first_usd"
    )
    second_tickets = _rename_origin_to_via(edges).withColumnRenamed(
        "lowest", "second_usd"
    )
    forward_paths = (
        through_fares.filter("ways_out <= ways_in")
        .join(first_tickets, [*_DATE_KEYS, "origin"])
        .filter("first_usd < through_usd")
        .join(second_tickets, [*_DATE_KEYS, "via_airport", "destination"])
    )
    backward_paths = (
        through_fares.filter("ways_out > ways_in")
        .join(second_tickets, [*_DATE_KEYS, "destination"])
        .filter("second_usd < through_usd")
        .join(first_tickets, [*_DATE_KEYS, "origin", "via_airport"])
    )
    candidates = forward_paths.unionByName(backward_paths).filter(
        "first_usd + second_usd < through_usd"
    )
    return candidates.select(*SEARCH_KEY, "through_usd", "via_airport")


def self_transfer_deals(
    offers: DataFrame,
    min_minutes: int = MIN_TRANSFER_MINUTES,
    max_minutes: int = MAX_TRANSFER_MINUTES,
) -> DataFrame:
    """Return each search's cheapest two-ticket connection, if it costs less than the through fare.

    `offers` is the output of `offers_with_times`. Arrivals and departures at the transfer airport
    are unioned into one timeline, where a sliding window finds each arrival's cheapest onward
    ticket without a pairwise join.
    """
    offers = materialize(offers.filter(col("origin") != col("destination")))
    edges = materialize(
        offers.groupBy(*SEARCH_KEY).agg(F.min("price_usd").alias("lowest"))
    )
    candidates = materialize(_find_candidate_transfers(edges))

    def get_min_price_by_minute(time_col: str, price_alias: str) -> DataFrame:
        by_minute = offers.dropna(subset=time_col).groupBy(
            *SEARCH_KEY, col(time_col).alias("minute")
        )
        return by_minute.agg(F.min("price_usd").alias(price_alias))

    inbound = _rename_destination_to_via(
        get_min_price_by_minute("arrives", "first_usd")
    )
    outbound = _rename_origin_to_via(get_min_price_by_minute("leaves", "second_usd"))
    timeline = candidates.join(
        inbound, [*_DATE_KEYS, "origin", "via_airport"]
    ).unionByName(
        candidates.join(outbound, [*_DATE_KEYS, "via_airport", "destination"]),
        allowMissingColumns=True,
    )
    transfer_window = (
        Window.partitionBy(*SEARCH_KEY, "via_airport")
        .orderBy("minute")
        .rangeBetween(min_minutes, max_minutes)
    )
    departure = when(col("second_usd").isNotNull(), struct("second_usd", "minute"))
    total_fare = col("first_usd") + col("onward.second_usd")
    deal = struct(
        total_fare.alias("total_usd"),
        (col("onward.minute") - col("minute")).cast("int").alias("transfer_minutes"),
        "via_airport",
    )
    return (
        timeline.withColumn("onward", F.min(departure).over(transfer_window))
        .filter(total_fare < col("through_usd"))
        .groupBy(*SEARCH_KEY, "through_usd")
        .agg(F.min(deal).alias("deal"))
        .select(
            *SEARCH_KEY,
            "deal.via_airport",
            "deal.transfer_minutes",
            col("deal.total_usd").cast(MONEY).alias("total_usd"),
            "through_usd",
            (col("through_usd") - col("deal.total_usd"))
            .cast(MONEY)
            .alias("saving_usd"),
        )
    )


def _build_edges_and_seeds(
    df: DataFrame, origin: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the graph edges, excluding those into `origin`, and the seed nodes one hop from it."""
    renamed = df.withColumnsRenamed({"origin": "node", "destination": "target"})
    edges = materialize(renamed.filter(col("target") != lit(origin)))
    first_hops = edges.filter(col("node") == lit(origin)).drop("node")
    return edges, first_hops.withColumnRenamed("target", "node")


def cheapest_connections(observations: DataFrame, origin: str | None) -> DataFrame:
    """Find the lowest total fare from `origin` to each reachable airport.

    Ties go to the path with the fewest tickets.
    """
    edges, first_hops = _build_edges_and_seeds(
        observations.select(*SEARCH_KEY, "min_price_usd"), origin
    )

    def build_label(total_fare: Column, tickets: Column) -> Column:
        return struct(
            total_fare.cast(_TOTAL_FARE_TYPE).alias("total"), tickets.alias("tickets")
        )

    fare = col("min_price_usd")
    seeds = first_hops.withColumn("label", build_label(fare, lit(1)))
    next_label = build_label(col("label.total") + fare, col("label.tickets") + 1)
    return (
        propagate_min_labels(seeds, edges, _DATE_KEYS, next_label)
        .join(first_hops, [*_DATE_KEYS, "node"], "left")
        .select(
            *_DATE_KEYS,
            col("node").alias("airport"),
            col("label.total").try_cast(MONEY).alias("total_usd"),
            "label.tickets",
            fare.alias("through_usd"),
        )
    )


def _pareto_optimal_times(offers: DataFrame) -> DataFrame:
    """Return each search's Pareto-optimal (departure, arrival) time pairs.

    A pair is dominated if another departs no earlier and arrives no later.
    """
    min_arrivals = (
        offers.groupBy(*SEARCH_KEY, "leaves")
        .agg(F.min("arrives").alias("arrives"))
        .dropna()
    )
    window = Window.partitionBy(*SEARCH_KEY).orderBy(desc("leaves"))
    running_min_arrival = F.min("arrives").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_optimal = coalesce(col("arrives") < running_min_arrival, lit(True))
    return (
        min_arrivals.withColumn("is_useful", is_optimal)
        .filter("is_useful")
        .drop("is_useful")
    )


def earliest_arrivals(
    offers: DataFrame, origin: str | None, min_minutes: int = MIN_TRANSFER_MINUTES
) -> DataFrame:
    """Find the earliest arrival at each airport reachable from `origin` via connecting offers.

    `offers` is the output of `offers_with_times`.
    """
    edges, first_hops = _build_edges_and_seeds(_pareto_optimal_times(offers), origin)
    seeds = first_hops.withColumnRenamed("arrives", "label")
    next_label = when(col("leaves") >= col("label") + min_minutes, col("arrives"))
    return propagate_min_labels(seeds, edges, _DATE_KEYS, next_label).select(
        *_DATE_KEYS,
        col("node").alias("airport"),
        clock_text(col("label")).alias("arrival_time"),
    )


def route_network_components(routes: DataFrame) -> DataFrame:
    """Return each airport's connected component (labelled by its smallest code) and its size."""
    edges = materialize(routes.select(*ROUTE_KEY).distinct())
    out_degrees = edges.groupBy(col("origin").alias("node")).agg(
        count("*").alias("leaving")
    )
    with Scratch() as scratch:
        components = connected_components(edges, *ROUTE_KEY, scratch)
        airports = materialize(components.join(out_degrees, "node", "left"))
    component_sizes = airports.groupBy("component").agg(
        count("*").alias("group_airports"), F.sum("leaving").alias("group_routes")
    )
    return airports.join(materialize(component_sizes), "component").select(
        col("node").alias("airport"),
        col("component").alias("group_code"),
        "group_airports",
        "group_routes",
    )
