"""Reports on how a departure's lowest fare varies with booking lead time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from farelake.functions.money import percent, rounded_ratio
from farelake.functions.times import days_ahead
from farelake.operators.planning import DEFAULT_HORIZONS
from farelake.schemas import MONEY, ROUTE_KEY, SERIES_KEY


def _fare_columns(horizons: Sequence[int]) -> dict[int, str]:
    return {days: f"fare_{days}_usd" for days in sorted(horizons, reverse=True)}


def booking_curve(
    observations: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Pivot each departure's lowest fare by horizon and add the late-booking premium.

    The premium compares the fare at the shortest horizon with the fare at the longest.
    """
    fare_cols = _fare_columns(horizons)
    fare_aggs = [
        F.min(when(days_ahead() == days, col("min_price_usd"))).alias(name)
        for days, name in fare_cols.items()
    ]
    early_fare = col(fare_cols[max(horizons)])
    late_fare = col(fare_cols[min(horizons)])
    curves = observations.groupBy(*SERIES_KEY).agg(*fare_aggs)
    return curves.withColumn(
        "late_premium_pct", percent(late_fare - early_fare, early_fare)
    )


def best_booking_horizon(
    observations: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Compare booking horizons per route, using only departures observed at every horizon.

    The best horizon has the lowest average overpayment; ties go to the later booking.
    """
    fare_cols = _fare_columns(horizons)
    fare_structs = [
        struct(lit(days).alias("days_ahead"), col(name).alias("fare"))
        for days, name in fare_cols.items()
    ]
    overpayment = col("fare") - col("lowest")
    rank_window = Window.partitionBy(*ROUTE_KEY).orderBy("overpaid", "days_ahead")
    return (
        booking_curve(observations, horizons)
        .dropna(subset=list(fare_cols.values()))
        .withColumn("lowest", array_min(array(*fare_cols.values())))
        .select(*ROUTE_KEY, "lowest", inline(array(*fare_structs)))
        .groupBy(*ROUTE_KEY, "days_ahead")
        .agg(
            count("*").alias("departures"),
            count_if(overpayment == 0).alias("times_cheapest"),
            F.sum(overpayment).alias("overpaid"),
        )
        .withColumn(
            "avg_overpay_usd", rounded_ratio(col("overpaid"), col("departures"))
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("overpaid")
    )


def advance_purchase_slope(observations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of lowest fare on days ahead for each route.

    A negative slope means that booking earlier is cheaper.
    """
    fare, days = col("min_price_usd"), days_ahead()
    fare_varies = F.min(fare) < F.max(fare)
    return (
        observations.groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("observations"),
            when(fare_varies, regr_slope(fare, days))
            .otherwise(0.0)
            .alias("slope_usd_per_day"),
            regr_intercept(fare, days).alias("intercept_usd"),
            when(fare_varies, regr_r2(fare, days)).alias("r_squared"),
            (F.min(days) < F.max(days)).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def flexible_date_savings(
    observations: DataFrame, today: date | None, days: int = 3
) -> DataFrame:
    """Return upcoming departures with a cheaper date within `days` days, and the amount saved.

    Uses the most recently observed lowest fare for each departure. Ties go to the earliest date.
    """
    date_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(unix_date("departure_date"))
        .rangeBetween(-days, days)
    )
    return (
        observations.filter(col("departure_date") > lit(today))
        .groupBy(*SERIES_KEY)
        .agg(max_by("min_price_usd", "run_date").alias("fare_usd"))
        .withColumn(
            "best", F.min(struct("fare_usd", "departure_date")).over(date_window)
        )
        .select(
            *SERIES_KEY,
            "fare_usd",
            col("best.departure_date").alias("better_date"),
            col("best.fare_usd").alias("better_fare_usd"),
            (col("fare_usd") - col("best.fare_usd")).cast(MONEY).alias("saving_usd"),
        )
        .filter(col("saving_usd") > 0)
    )
