"""Compare sketch estimates with exact results, on the input tables and on groups large enough to force approximation."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, octet_length

from farelake.analytics import sketches
from farelake.queries import reporting
from farelake.schemas import MONEY
from tests.support import (
    DEPARTURE_DATE,
    RUN_DATE,
    connect_duckdb,
    run_reference_sql,
    values,
)

QUANTILES = (0.1, 0.5, 0.9)


@pytest.fixture(params=["data_dir", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def generate_offers(spark, count):
    """Generate offers for one origin and airline, with unique flight numbers and prices from 1 to `count` cents."""
    return spark.range(1, count + 1, numPartitions=8).select(
        lit("HUB").alias("origin"),
        lit("Ada").alias("airline"),
        lit(DEPARTURE_DATE).alias("departure_date"),
        lit(RUN_DATE).alias("run_date"),
        col("id").cast("string").alias("flight_number"),
        (col("id") / 100).cast(MONEY).alias("price_usd"),
    )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, tables):
    prices_by_group = defaultdict(list)
    for row in run_reference_sql(connect_duckdb(tables), "staged_offers").to_pylist():
        prices_by_group[row["origin"], row["days_ahead"]].append(row["price_usd"])
    actual = values(reporting.approx_fare_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(prices_by_group)
    for origin, days_ahead, count, *estimates in actual:
        prices = sorted(prices_by_group[origin, days_ahead])
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES, estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in prices[max(min_rank, 1) - 1 : max_rank]


def test_quantiles_for_skewed_key_merge_across_partitions(spark):
    offers_df = generate_offers(spark, 500_000)
    [(_, _, count, *estimates)] = values(sketches.approx_fare_quantiles(offers_df))
    assert [float(usd * 100 / count) for usd in estimates] == pytest.approx(
        QUANTILES, abs=0.01
    )


def test_approx_distinct_flights_is_close_to_exact_count(spark, tables):
    flights = defaultdict(list)
    for row in run_reference_sql(connect_duckdb(tables), "staged_offers").to_pylist():
        if row["airline"] is not None and row["flight_number"] is not None:
            flight_key = row["origin"], row["flight_number"], row["departure_date"]
            flights[row["airline"], row["run_date"]].append(flight_key)
    actual = values(reporting.approx_distinct_flights(spark, tables))
    assert [row[:2] for row in actual] == sorted(flights)
    for airline, run_date, offer_count, estimate in actual:
        window_flights = [
            flights.get((airline, run_date - timedelta(days=lag)), [])
            for lag in range(30)
        ]
        assert offer_count == len(flights[airline, run_date])
        assert estimate == pytest.approx(
            len(set().union(*window_flights)), rel=0.05, abs=2
        )


def test_flights_count_once_per_30_day_window_with_bounded_sketch_size(spark):
    def make_daily_offers(count, day_offset):
        return generate_offers(spark, count).withColumn(
            "run_date", date_add("run_date", day_offset)
        )

    daily_sketches_df = sketches.daily_flight_sketches(
        make_daily_offers(400_000, 0)
        .union(make_daily_offers(100_000, 29))
        .union(make_daily_offers(10, 30))
    )
    assert max(values(daily_sketches_df.select(octet_length("sketch")))) < (20_000,)
    counts = values(
        sketches.trailing_distinct_flights(daily_sketches_df), "run_date", "flights_30d"
    )
    assert [count for _, count in counts] == pytest.approx(
        [400_000, 400_000, 100_000], rel=0.05
    )
