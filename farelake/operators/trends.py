"""Price trends over time for each route and departure date.

A series has at most one row per run date, so window partition size is bounded by the number of
dates regardless of data volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, when

from farelake.functions.money import percent
from farelake.operators.ranking import PRICE_STATS_COLUMNS
from farelake.schemas import MONEY, PRICE_TREND_SCHEMA, SEARCH_KEY, SERIES_KEY

_TREND_VALUE_COLUMNS = [
    name for name in PRICE_TREND_SCHEMA.names if name not in SEARCH_KEY
]


def series_window() -> WindowSpec:
    """Return a window partitioned by route and departure date, ordered by run date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("run_date")


def previous_price() -> Column:
    """Return the previous observation's average price, which may be more than one day old."""
    return lag("avg_price_usd").over(series_window())


def running_min_price() -> Column:
    """Return the running minimum of the average price, including the current row."""
    return F.min("avg_price_usd").over(
        series_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def price_change() -> Column:
    """Return the rounded average price minus the previous one, or null on a series' first row."""
    return col("avg_price_usd") - col("prev_day_avg_price")


def price_change_pct() -> Column:
    """Return the price change as a percentage of the previous average."""
    return percent(price_change(), col("prev_day_avg_price"))


def new_low_flag() -> Column:
    """Return whether the average price equals the running minimum. False on a series' first row."""
    is_at_min = col("avg_price_usd") == col("all_time_min_price")
    return col("prev_day_avg_price").isNotNull() & is_at_min


def _add_trend_columns(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {
            "prev_day_avg_price": previous_price(),
            "all_time_min_price": running_min_price(),
        }
    ).withColumns(
        {
            "price_change_usd": price_change().cast(MONEY),
            "price_change_pct": price_change_pct(),
            "is_new_low": new_low_flag(),
        }
    )


def price_trends(observations: DataFrame) -> DataFrame:
    """Build the trend mart from the output of `daily_price_stats`."""
    return _add_trend_columns(observations).select(*PRICE_TREND_SCHEMA.names)


def sort_trends(trends: DataFrame) -> DataFrame:
    """Sort trend rows by series, then by run date."""
    return trends.orderBy(*SEARCH_KEY)


def merge_trends(trends: DataFrame, observations: DataFrame) -> DataFrame:
    """Recompute trends with new or late-arriving observations. Existing searches keep their prices."""
    existing = trends.select(*SEARCH_KEY, *PRICE_STATS_COLUMNS)
    return price_trends(
        existing.unionByName(observations.join(existing, SEARCH_KEY, "left_anti"))
    )


def add_merge_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add `merge_action` to `after`: inserted, updated or unchanged relative to `before`."""
    values = struct(*_TREND_VALUE_COLUMNS)
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == values, "unchanged")
        .otherwise("updated")
    )
    previous_values = before.select(*SEARCH_KEY, values.alias("earlier"))
    labelled = after.join(previous_values, SEARCH_KEY, "left").withColumn(
        "merge_action", action
    )
    return labelled.drop("earlier")


def trends_as_of(observations: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the trend mart as of `cutoff`, flagging rows since revised by late-arriving data.

    `observations` must include `pulled_at`; rows where it is null count as not yet loaded. The
    current and point-in-time states are computed with a single shuffle.
    """
    values = struct(*_TREND_VALUE_COLUMNS)
    current = _add_trend_columns(observations).withColumn("values_now", values)
    snapshot = _add_trend_columns(current.filter(col("pulled_at") < lit(cutoff)))
    return snapshot.select(
        *PRICE_TREND_SCHEMA.names, (values != col("values_now")).alias("revised_since")
    )


def get_new_low_alerts(trends: DataFrame) -> DataFrame:
    """Return observations that set or matched an all-time low, along with the previous low."""
    previous_low = lag("all_time_min_price").over(series_window())
    price_drop = col("previous_low_usd") - col("avg_price_usd")
    return (
        trends.withColumn("previous_low_usd", previous_low)
        .filter("is_new_low")
        .select(*SEARCH_KEY, "avg_price_usd", "previous_low_usd")
        .withColumn("below_low_usd", price_drop.cast(MONEY))
    )
