"""Reconciliation reports on the data dropped between the raw responses and the marts."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_min,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
)

from farelake.functions.arrays import let, struct_of
from farelake.functions.json_text import with_parsed_column
from farelake.functions.money import rounded_ratio, sum_amounts
from farelake.functions.payload import BEST, OTHER, offer_lists
from farelake.operators.staging import STAGING_OUTCOMES, staged_offers
from farelake.schemas import MONEY, SEARCH_KEY


def _filter_offers_by_outcome(*outcomes: str) -> Column:
    return F.filter("traced", lambda element: element.fate.isin(*outcomes)).offer


def staging_funnel(
    searches: DataFrame, ranked: DataFrame, trends: DataFrame
) -> DataFrame:
    """Count each run date's searches and offers at every step from raw to the two marts.

    `searches` comes from `stage_searches_with_outcomes`. When the marts are consistent,
    ranked_rows equals staged, and searches equals trend_rows plus empty_searches.
    """
    outcomes = col("traced.fate")
    per_search_counts = {
        "searches": lit(1),
        "listed": size(outcomes),
        **{
            outcome: size(outcomes) - size(array_remove(outcomes, outcome))
            for outcome in STAGING_OUTCOMES
        },
        "empty_searches": (~array_contains(outcomes, "staged")).cast("int"),
    }
    layer_counts = [
        searches.select(
            "run_date",
            *[count.alias(name) for name, count in per_search_counts.items()],
        ),
        ranked.select("run_date", lit(1).alias("ranked_rows")),
        trends.select("run_date", lit(1).alias("trend_rows")),
    ]
    unioned = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_counts
    )
    count_cols = [
        "searches",
        "listed",
        *STAGING_OUTCOMES,
        "ranked_rows",
        "trend_rows",
        "empty_searches",
    ]
    return (
        unioned.fillna(0)
        .groupBy("run_date")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
    )


def collapsed_offers(searches: DataFrame) -> DataFrame:
    """Report the offers and flights lost to deduplication, and the average price before and after.

    Returns one row per search that had duplicates. `searches` comes from
    `stage_searches_with_outcomes` and must include the flight_number field.
    """

    def mean_price(offers: Column) -> Column:
        return rounded_ratio(sum_amounts(offers.price_usd), size(offers))

    duplicates = _filter_offers_by_outcome("duplicate")
    staged = col("offers")
    dropped_flights = array_except(
        array_compact(duplicates.flight_number), staged.flight_number
    )
    return searches.filter(array_contains("traced.fate", "duplicate")).select(
        "search_id",
        size(duplicates).cast("long").alias("dropped"),
        size(dropped_flights).cast("long").alias("hidden_flights"),
        mean_price(_filter_offers_by_outcome("staged", "duplicate")).alias(
            "avg_before_usd"
        ),
        mean_price(staged).alias("avg_after_usd"),
    )


def overlooked_cheaper_offers(raw: DataFrame) -> DataFrame:
    """Find searches whose cheapest fare is in the other_flights list, which the marts ignore."""
    lists_sql = offer_lists("raw_payload", [BEST, OTHER], ["flight_number"])
    best_sql = staged_offers(f"lists.{BEST}")
    other_sql = staged_offers(f"lists.{OTHER}")
    staged_lists_sql = let(
        "lists", lists_sql, struct_of(best=f"{best_sql}.price_usd", others=other_sql)
    )
    cheapest_other_offer = array_min(
        transform(
            "lists.others",
            lambda o: struct(o.price_usd, o.offer_pos, o.airline, o.flight_number),
        )
    )
    best_price = col("best_price_usd")
    other_price = col("other_price_usd")
    return (
        with_parsed_column(raw, "lists", staged_lists_sql)
        .withColumn("other", cheapest_other_offer)
        .select(
            "search_id",
            *SEARCH_KEY,
            "other.airline",
            "other.flight_number",
            col("other.price_usd").alias("other_price_usd"),
            get("lists.best", 0).alias("best_price_usd"),
        )
        .filter(coalesce(other_price < best_price, other_price.isNotNull()))
        .withColumn("saving_usd", (best_price - other_price).cast(MONEY))
    )
