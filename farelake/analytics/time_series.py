"""Fare time series: daily prices, constant-horizon series, a price index and correlations.

Windows are partitioned by series or by route and horizon, so the number of dates bounds the
partition size. Anything that spans routes is aggregated first.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from farelake.functions.money import rounded_mean, rounded_ratio
from farelake.functions.times import days_ahead
from farelake.operators.trends import series_window
from farelake.schemas import MONEY, ROUTE_KEY, SERIES_KEY
from farelake.sources.scratch import materialize


def _horizon_window() -> WindowSpec:
    return Window.partitionBy(*ROUTE_KEY, "days_ahead").orderBy(unix_date("run_date"))


def daily_filled_prices(observations: DataFrame, through: date | None) -> DataFrame:
    """Forward-fill each series' price daily, up to the earlier of its departure and `through`."""
    next_run_date = lead("run_date").over(series_window())
    last_day = least(
        date_sub(next_run_date, 1), "departure_date", lit(through).cast("date")
    )
    return (
        observations.withColumn("last_day", last_day)
        .filter(col("run_date") <= col("last_day"))
        .withColumn(
            "age_days", explode(sequence(lit(0), datediff("last_day", "run_date")))
        )
        .select(
            *SERIES_KEY,
            date_add("run_date", "age_days").alias("as_of_date"),
            col("run_date").alias("observed_on"),
            "age_days",
            "avg_price_usd",
            "min_price_usd",
        )
    )


def rolling_horizon_fares(observations: DataFrame) -> DataFrame:
    """Compute the day-over-day fare change and rolling 7-day statistics per route and horizon."""
    previous_day_window = _horizon_window().rangeBetween(-1, -1)
    week_window = _horizon_window().rangeBetween(-6, 0)
    avg_price = col("avg_price_usd")
    week_count = count("*").over(week_window)
    return observations.withColumn("days_ahead", days_ahead()).select(
        *ROUTE_KEY,
        "days_ahead",
        "run_date",
        avg_price,
        (avg_price - F.min(avg_price).over(previous_day_window))
        .cast(MONEY)
        .alias("day_change_usd"),
        week_count.alias("week_observations"),
        rounded_ratio(F.sum(avg_price).over(week_window), week_count).alias(
            "week_avg_usd"
        ),
        F.min("min_price_usd").over(week_window).alias("week_low_usd"),
    )


def fare_index(observations: DataFrame) -> DataFrame:
    """Compute a chained price index of all fares for each horizon, with a base value of 100.

    Each link is the geometric mean of the price ratios of routes observed on two consecutive run
    dates, so adding or removing routes does not affect the index.
    """
    price = col("avg_price_usd").cast("double")
    log_changes = (
        observations.withColumn("days_ahead", days_ahead())
        .withColumns(
            {
                "since": lag("run_date").over(_horizon_window()),
                "change": log(price / lag(price).over(_horizon_window())),
            }
        )
        .groupBy("days_ahead", "run_date", "since")
        .agg(count("*").alias("routes"), avg("change").alias("change"))
    )
    date_window = Window.partitionBy("days_ahead").orderBy(unix_date("run_date"))
    previous_date = F.max("run_date").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = col("since") == col("previous_date")
    return (
        log_changes.withColumn("previous_date", previous_date)
        .groupBy("days_ahead", "run_date")
        .agg(
            F.sum(when(is_matched, col("routes")).otherwise(0)).alias("matched_routes"),
            F.sum(when(is_matched, col("change")).otherwise(0.0)).alias("change"),
        )
        .withColumn("link_ratio", exp("change"))
        .withColumn("index_value", 100 * exp(F.sum("change").over(date_window)))
        .drop("change")
    )


def route_price_correlation(observations: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Correlate each route's daily price change with the mean of the other routes from its origin.

    The peer mean is derived from the origin's total minus the route's own change, which avoids a
    pairwise self-join of routes.
    """
    market_key = ["origin", "days_ahead", "run_date"]
    route_change = col("day_change_usd")
    peer_change = col("peer_change_usd")
    rolling_fares = rolling_horizon_fares(observations)
    changes = materialize(
        rolling_fares.filter(route_change.isNotNull()).select(
            *market_key, "destination", route_change
        )
    )
    totals = changes.groupBy(*market_key).agg(
        F.sum(route_change).alias("total"), count("*").alias("routes")
    )
    both_vary = (F.min(route_change) < F.max(route_change)) & (
        F.min(peer_change) < F.max(peer_change)
    )
    pearson = try_divide(
        covar_pop(route_change, peer_change),
        stddev_pop(route_change) * stddev_pop(peer_change),
    )
    clipped = greatest(lit(-1.0), least(lit(1.0), pearson))
    return (
        changes.join(materialize(totals.filter("routes > 1")), market_key)
        .withColumn(
            "peer_change_usd",
            rounded_ratio(col("total") - route_change, col("routes") - 1),
        )
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("pairs"), when(both_vary, clipped).alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def fare_volatility(trends: DataFrame) -> DataFrame:
    """Summarize each route's price changes between observations, to help allocate the API quota."""
    change = col("price_change_usd")
    abs_change_pct = F.abs("price_change_pct")
    return (
        trends.filter(change.isNotNull())
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("changes"),
            count_if(change > 0).alias("rises"),
            count_if(change < 0).alias("drops"),
            rounded_mean(abs_change_pct).alias("avg_move_pct"),
            F.max(abs_change_pct).alias("max_move_pct"),
        )
    )
