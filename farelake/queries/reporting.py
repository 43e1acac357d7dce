"""Fare analytics queries. Each reads the stored searches and parses only the fields it needs."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    airlines,
    booking,
    charts,
    flights,
    journeys,
    network,
    price_levels,
    sketches,
    time_series,
)
from farelake.operators.keys import most_frequent_key
from farelake.operators.ranking import price_rank
from farelake.queries.inputs import InputTables
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import materialize


def airline_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time minimum price for each airline."""
    return charts.airline_min_price(InputTables(spark, data_dir).offers())


def new_low_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations that set or matched a record low price."""
    return charts.new_low_count(InputTables(spark, data_dir).trends())


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offers for each search, sorted by ascending price."""
    # A sort samples its input first. Shuffle beforehand to avoid parsing the payloads twice.
    return charts.cheapest_offers(
        price_rank(InputTables(spark, data_dir).searches()).hint("rebalance")
    )


def cheapest_per_route_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's cheapest flight on the latest run date, across all departure dates."""
    inputs = InputTables(spark, data_dir)
    return charts.cheapest_per_route(inputs.offers("flight_number"), inputs.today)


def price_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price changes between observations, newest first."""
    return charts.price_movements(InputTables(spark, data_dir).trends())


def route_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price time series for the route with the most observations."""
    observations = materialize(InputTables(spark, data_dir).observations())
    return charts.route_price_series(
        observations, *most_frequent_key(observations, ROUTE_KEY)
    )


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten steepest price drops per origin and run date."""
    return charts.top_price_drops(InputTables(spark, data_dir).trends())


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leg of each stored itinerary."""
    return journeys.flight_legs(InputTables(spark, data_dir).raw)


def journey_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight time, layovers and final arrival for each staged offer."""
    return journeys.journey_totals(InputTables(spark, data_dir).raw)


def best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's Pareto-optimal offers by price and journey time."""
    return journeys.best_value_offers(InputTables(spark, data_dir).raw)


def frequent_transfer_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports that account for at least 0.1% of all transfers."""
    return journeys.frequent_transfer_airports(InputTables(spark, data_dir).raw)


def round_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price round trips from the cheapest outbound and return one-way fares."""
    return network.round_trip_fares(InputTables(spark, data_dir).observations())


def self_transfer_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches where two connecting tickets cost less than the cheapest through fare."""
    return network.self_transfer_deals(
        journeys.offers_with_times(InputTables(spark, data_dir).raw)
    )


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest total fare from the busiest origin to each airport, on any number of tickets."""
    inputs = InputTables(spark, data_dir)
    (busiest_origin,) = most_frequent_key(inputs.raw, ["origin"])
    return network.cheapest_connections(inputs.observations(), busiest_origin)


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival time at each airport from the busiest origin."""
    raw_searches = InputTables(spark, data_dir).raw
    (busiest_origin,) = most_frequent_key(raw_searches, ["origin"])
    return network.earliest_arrivals(
        journeys.offers_with_times(raw_searches), busiest_origin
    )


def route_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the airport graph formed by watch list and stored routes."""
    inputs = InputTables(spark, data_dir)
    routes = inputs.table("routes").unionByName(inputs.raw.select(*ROUTE_KEY))
    return network.route_network_components(routes)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departure's lowest fare at booking horizons of 30, 14, 7 and 1 days."""
    return booking.booking_curve(InputTables(spark, data_dir).observations())


def best_booking_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's historically cheapest booking horizon, in days before departure."""
    return booking.best_booking_horizon(InputTables(spark, data_dir).observations())


def advance_purchase_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each route's lowest fare per additional day of advance purchase."""
    return booking.advance_purchase_slope(InputTables(spark, data_dir).observations())


def flexible_date_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings from shifting an upcoming departure by up to three days."""
    inputs = InputTables(spark, data_dir)
    return booking.flexible_date_savings(inputs.observations(), inputs.today)


def daily_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each departure's last known price to every calendar day."""
    inputs = InputTables(spark, data_dir)
    return time_series.daily_filled_prices(inputs.observations(), inputs.today)


def rolling_horizon_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's fare at a fixed horizon, with its daily change and weekly average."""
    return time_series.rolling_horizon_fares(
        InputTables(spark, data_dir).observations()
    )


def fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide chained fare index for each horizon."""
    return time_series.fare_index(InputTables(spark, data_dir).observations())


def fare_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of each route's price changes between observations."""
    return time_series.fare_volatility(InputTables(spark, data_dir).trends())


def route_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each route's daily price changes with those of other routes from the same origin."""
    return time_series.route_price_correlation(
        InputTables(spark, data_dir).observations()
    )


def flight_fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's price history as validity intervals."""
    return flights.flight_fare_history(
        InputTables(spark, data_dir).searches("flight_number")
    )


def offer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flights that were added, removed or repriced between two observations."""
    return flights.offer_churn(InputTables(spark, data_dir).searches("flight_number"))


def airline_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each airline appears on a route and how often it is the cheapest."""
    return airlines.airline_route_share(InputTables(spark, data_dir).searches())


def airline_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of airlines across the searches in which both have an offer."""
    return airlines.airline_head_to_head(InputTables(spark, data_dir).searches())


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price statistics at the network, origin, route and airline levels."""
    return price_levels.fare_rollup(InputTables(spark, data_dir).searches())


def nonstop_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium of nonstop over connecting flights, by route and travel class."""
    return price_levels.nonstop_premium(
        InputTables(spark, data_dir).searches("travel_class")
    )


def departure_slot_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by origin, departure weekday and time of day."""
    return price_levels.departure_slot_fares(
        InputTables(spark, data_dir).searches("departure_time")
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely mistake fares and price spikes."""
    return price_levels.fare_outliers(
        InputTables(spark, data_dir).offers("travel_class")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quantiles per origin and horizon."""
    return sketches.approx_fare_quantiles(InputTables(spark, data_dir).offers())


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's trailing 30-day distinct flight count from materialized daily sketches."""
    daily_sketches = sketches.daily_flight_sketches(
        InputTables(spark, data_dir).offers("flight_number")
    )
    return sketches.trailing_distinct_flights(materialize(daily_sketches))
