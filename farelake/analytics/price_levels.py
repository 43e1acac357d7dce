"""Fare statistics by route, time of day and travel class, and fare outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    transform,
    weekday,
    when,
)

from farelake.analytics.airlines import offers_by_airline
from farelake.functions.arrays import keep_first, struct_of
from farelake.functions.money import rounded_mean, rounded_ratio
from farelake.functions.times import clock_hour, clock_minutes, days_ahead
from farelake.operators.keys import join_null_safe
from farelake.operators.medians import lower_median
from farelake.operators.staging import flatten_offers
from farelake.schemas import MONEY, ROUTE_KEY
from farelake.sources.scratch import materialize

_ROLLUP_COLUMNS = [*ROUTE_KEY, "airline"]
_DAY_PARTS = ["night", "morning", "afternoon", "evening"]


def fare_rollup(searches: DataFrame) -> DataFrame:
    """Compute exact price statistics at the network (depth 0), origin, route and airline levels.

    Offers are pre-aggregated to a count per price before the rollup to avoid skew: no single task
    processes all offers of the network or of a hub.
    """
    group_cols = ["depth", *_ROLLUP_COLUMNS]
    price_counts = (
        offers_by_airline(searches)
        .groupBy(*_ROLLUP_COLUMNS, "price_usd")
        .agg(
            count("*").alias("offers"),
            count_if("first_of_search").alias("searches"),
            count_if("first_of_airline").alias("airline_searches"),
        )
    )
    grouping_sets = [
        [*_ROLLUP_COLUMNS[:depth], "price_usd"]
        for depth in range(len(_ROLLUP_COLUMNS) + 1)
    ]
    airline_searches = when(grouping("airline") == 0, F.sum("airline_searches"))
    histogram = materialize(
        price_counts.groupingSets(grouping_sets, *_ROLLUP_COLUMNS, "price_usd").agg(
            sum(1 - grouping(name) for name in _ROLLUP_COLUMNS).alias("depth"),
            F.sum("offers").alias("offers"),
            airline_searches.otherwise(F.sum("searches")).alias("searches"),
        )
    )
    total_price = F.sum(col("price_usd") * col("offers"))
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("offers").alias("offers"),
        F.sum("searches").alias("searches"),
        F.min("price_usd").alias("min_price_usd"),
        rounded_ratio(total_price, F.sum("offers")).alias("avg_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
    )
    medians = lower_median(histogram, group_cols, "price_usd", "offers")
    return join_null_safe(totals, medians, group_cols).select(
        *totals.drop("max_price_usd").columns,
        col("median").alias("median_price_usd"),
        "max_price_usd",
    )


def nonstop_premium(searches: DataFrame) -> DataFrame:
    """Compute the cheapest nonstop's premium over the cheapest connection, by route and class.

    Expects searches staged with the travel_class field.
    """
    eligible_offers_sql = (
        "filter(offers, o -> o.travel_class IS NOT NULL AND o.stops >= 0)"
    )
    fare_sql = struct_of(
        travel_class="o.travel_class", connects="o.stops > 0", usd="o.price_usd"
    )
    lowest_fares_sql = keep_first(
        f"transform({eligible_offers_sql}, o -> {fare_sql})",
        ["travel_class", "connects"],
    )

    def compute_premium(connecting: Column, index: Column) -> Column:
        nonstop = get("fares", index - 1)
        premium = (nonstop.usd - connecting.usd).cast(MONEY).alias("premium")
        same_class = nonstop.travel_class == connecting.travel_class
        return when(same_class, struct(connecting.travel_class, premium))

    group_cols = [*ROUTE_KEY, "travel_class"]
    frequency = col("count")
    histogram = materialize(
        searches.withColumn("fares", expr(lowest_fares_sql))
        .select(*ROUTE_KEY, inline(array_compact(transform("fares", compute_premium))))
        .groupBy(*group_cols, "premium")
        .count()
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum(frequency).alias("searches"),
        F.sum(when(col("premium") < 0, frequency).otherwise(0)).alias(
            "nonstop_cheaper"
        ),
        rounded_ratio(F.sum(col("premium") * frequency), F.sum(frequency)).alias(
            "avg_premium_usd"
        ),
    )
    medians = lower_median(histogram, group_cols, "premium", "count")
    return totals.join(
        medians.withColumnRenamed("median", "median_premium_usd"), group_cols
    )


def departure_slot_fares(searches: DataFrame) -> DataFrame:
    """Aggregate fares by origin, weekday (Monday is 1) and six-hour departure slot.

    Expects searches staged with the departure_time field.
    """
    slot_index = floor(clock_hour(clock_minutes(col("departure_time"))) / 6).cast("int")
    slot = coalesce(get(lit(_DAY_PARTS), slot_index), lit("unknown"))
    return (
        flatten_offers(searches.withColumn("lowest", get("offers", 0).price_usd))
        .groupBy(
            "origin",
            (weekday("departure_date") + 1).alias("weekday"),
            slot.alias("slot"),
        )
        .agg(
            count("*").alias("offers"),
            count_if(col("price_usd") == col("lowest")).alias("cheapest_count"),
            F.min("price_usd").alias("min_price_usd"),
            rounded_mean("price_usd").alias("avg_price_usd"),
        )
    )


def fare_outliers(
    offers: DataFrame, mad_threshold: int = 5, min_offers: int = 10
) -> DataFrame:
    """Detect likely mistake fares and price spikes within each route, horizon and travel class.

    An outlier differs from its group's median by more than `mad_threshold` median absolute
    deviations and by more than half the median. A group holds the offers of at most one search per
    run date, so its size does not grow with the network. Both exact medians share one shuffle.
    """
    group_window = Window.partitionBy(*ROUTE_KEY, "days_ahead", "travel_class")

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        ordered_window = group_window.orderBy(value_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = df.withColumns(
            {
                "place": row_number().over(ordered_window),
                "peers": count("*").over(full_window),
            }
        )
        median_value = when(col("place") == ceil(col("peers") / 2), col(value_col))
        return ranked.withColumn(output_col, F.max(median_value).over(full_window))

    price = col("price_usd")
    median = col("median_usd")
    deviation = col("distance")
    offers_with_median = with_median(
        offers.withColumn("days_ahead", days_ahead()), "price_usd", "median_usd"
    )
    offers_with_deviation = offers_with_median.withColumn(
        "distance", F.abs(price - median).cast(MONEY)
    )
    return (
        with_median(
            offers_with_deviation.filter(col("peers") >= min_offers),
            "distance",
            "mad_usd",
        )
        .filter((deviation > mad_threshold * col("mad_usd")) & (deviation * 2 > median))
        .select(
            "search_id", "airline", "price_usd", "travel_class", "median_usd", "mad_usd"
        )
        .withColumn("direction", when(price < median, "low").otherwise("high"))
    )
