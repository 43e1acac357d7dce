"""Track changes to individual flights between observations.

Both reports take searches staged with the `flight_number` field and use each flight's lowest
price within a search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.operators.staging import lowest_price_by
from farelake.operators.trends import series_window
from farelake.schemas import SEARCH_KEY, SERIES_KEY


def _observed_flights(searches: DataFrame) -> DataFrame:
    non_empty_searches = searches.filter(size("offers") > 0)
    return non_empty_searches.select(
        *SEARCH_KEY, lowest_price_by("flight_number").alias("flights")
    )


def flight_fare_history(searches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per flight, with [valid_from, valid_to) intervals.

    An interval ends when the price changes or the flight is absent from an observation of its series.
    """
    fare_key = [*SERIES_KEY, "flight_number", "price_usd"]
    # Gaps and islands: the two row numbers rise together in an island, so their difference is its ID.
    fare_row_number = row_number().over(
        Window.partitionBy(*fare_key).orderBy("run_date")
    )
    return (
        _observed_flights(searches)
        .withColumns(
            {
                "times_observed": row_number().over(series_window()),
                "next_observed": lead("run_date").over(series_window()),
            }
        )
        .select(*SEARCH_KEY, "times_observed", "next_observed", inline("flights"))
        .withColumn("stretch", col("times_observed") - fare_row_number)
        .groupBy(*fare_key, "stretch")
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_observed", "run_date").alias("valid_to"),
            count("*").alias("observations"),
        )
        .select(
            *SERIES_KEY,
            "flight_number",
            "valid_from",
            "valid_to",
            "price_usd",
            "observations"
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def offer_churn(searches: DataFrame) -> DataFrame:
    """Count flights added, removed or repriced since the previous observation of each series."""

    def tag_flights(col_name: str, is_current: bool) -> Column:
        tag = lit(is_current).alias("is_now")
        return transform(col_name, lambda f: struct(f.flight_number, tag, f.price_usd))

    def get_price_change(flight: Column, index: Column) -> Column:
        previous = get("merged", index - 1)
        is_same_flight = previous.flight_number == flight.flight_number
        return when(is_same_flight, flight.price_usd - previous.price_usd)

    # Sorting the combined arrays puts each flight's previous price directly before its current one.
    merged = sort_array(
        concat(tag_flights("earlier", False), tag_flights("flights", True))
    )
    counts = {
        "added": size("flights") - size("changes"),
        "removed": size("earlier") - size("changes"),
        "cheaper": size(F.filter("changes", lambda delta: delta < 0)),
        "dearer": size(F.filter("changes", lambda delta: delta > 0)),
        "same_price": size(F.filter("changes", lambda delta: delta == 0)),
    }
    return (
        _observed_flights(searches)
        .withColumns(
            {
                "prev_run_date": lag("run_date").over(series_window()),
                "earlier": lag("flights").over(series_window()),
            }
        )
        .filter(col("prev_run_date").isNotNull())
        .withColumn("merged", merged)
        .withColumn("changes", array_compact(transform("merged", get_price_change)))
        .select(
            *SEARCH_KEY,
            "prev_run_date",
            *[n.cast("long").alias(c) for c, n in counts.items()]
        )
    )
