"""Approximate quantiles and distinct counts from sketches that merge across tasks and days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    transform,
    unix_date,
    xxhash64,
)

from farelake.functions.times import days_ahead
from farelake.schemas import MONEY

# About 0.07% rank error and 0.8% distinct count error, at tens of kilobytes per sketch.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 14


def approx_fare_quantiles(offers: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile fares for each origin and horizon.

    The KLL sketch stores integer cents, so each estimate is a price that was actually offered.
    """
    cents = (col("price_usd") * 100).cast("long")
    quantiles_cents = kll_sketch_get_quantile_bigint("sketch", lit([0.1, 0.5, 0.9]))
    quantile_cols = ["p10_usd", "p50_usd", "p90_usd"]
    quantiles_usd = transform(
        quantiles_cents, lambda c: (c.cast("decimal(20,0)") / 100).cast(MONEY)
    )
    return (
        offers.groupBy("origin", days_ahead().alias("days_ahead"))
        .agg(
            count("*").alias("offers"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("usd", quantiles_usd)
        .withColumns(
            {name: col("usd")[index] for index, name in enumerate(quantile_cols)}
        )
        .drop("sketch", "usd")
    )


def daily_flight_sketches(offers: DataFrame) -> DataFrame:
    """Count offers and build a HyperLogLog sketch of dated flights per airline and run date."""
    flight_hash = xxhash64("origin", "flight_number", "departure_date")
    return (
        offers.dropna(subset=["airline", "flight_number"])
        .groupBy("airline", "run_date")
        .agg(
            count("*").alias("offers"),
            hll_sketch_agg(flight_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def trailing_distinct_flights(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Merge sketches to estimate each airline's distinct dated flights over a trailing window."""
    airline_window = Window.partitionBy("airline").orderBy(unix_date("run_date"))
    trailing_window = airline_window.rangeBetween(1 - days, 0)
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return sketches.select(
        "airline", "run_date", "offers", estimate.alias(f"flights_{days}d")
    )
