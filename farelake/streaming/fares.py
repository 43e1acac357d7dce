"""Fare tables maintained from a stream of stored searches that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, desc, get, size
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farelake.operators.keys import first_per_key
from farelake.operators.ranking import daily_price_stats
from farelake.operators.staging import stage_searches
from farelake.operators.trends import get_new_low_alerts
from farelake.plans.marts import upsert_observations, build_ranked_offers
from farelake.schemas import (
    LONG,
    MONEY,
    PRICE_TREND_SCHEMA,
    RANKED_OFFER_SCHEMA,
    ROUTE_KEY,
    SEARCH_KEY,
    SEARCH_KEY_TYPES,
    SERIES_KEY,
    TEXT,
    columns,
)
from farelake.sources.folders import Folder
from farelake.sources.keyed_tables import KeyedTable
from farelake.streaming.running import foreach_batch

ALERT_SCHEMA = columns(
    **SEARCH_KEY_TYPES, avg_price_usd=MONEY, previous_low_usd=MONEY, below_low_usd=MONEY
)
LATEST_FARE_SCHEMA = columns(
    **SEARCH_KEY_TYPES, offer_count=LONG, min_price_usd=MONEY, airline=TEXT
)


def _departure_partitioned_table(
    folder: Folder, schema: StructType, key_cols: list[str]
) -> KeyedTable:
    return KeyedTable(folder, schema, "departure_date", ROUTE_KEY, key=key_cols)


class RankedOffers:
    """The ranking mart, appended to as searches arrive."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Rank each search independently. The job is stateless and the file sink is exactly-once."""
        return (
            build_ranked_offers(raw_df)
            .writeStream.format("parquet")
            .option("path", self._folder.path)
        )

    def read(self) -> DataFrame:
        paths = [self._folder.path] if self._folder.exists() else []
        return self._folder.spark.read.schema(RANKED_OFFER_SCHEMA).parquet(*paths)


class PriceTrends:
    """The price trend mart, upserted as searches arrive."""

    def __init__(self, folder: Folder) -> None:
        self._trends = _departure_partitioned_table(
            folder / "trends", PRICE_TREND_SCHEMA, SEARCH_KEY
        )

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Merge new searches and skip those already in the table, so batch replays are idempotent."""
        return foreach_batch(daily_price_stats(stage_searches(raw_df)), self._merge)

    def read(self) -> DataFrame:
        return self._trends.read()

    def _merge(self, observations_df: DataFrame, batch_id: int) -> None:
        upsert_observations(self._trends, observations_df)


class NewLowAlerts:
    """An active alert for each observation that sets or matches the lowest price in its series."""

    def __init__(self, folder: Folder) -> None:
        self._trends = _departure_partitioned_table(
            folder / "trends", PRICE_TREND_SCHEMA, SEARCH_KEY
        )
        self._alerts = _departure_partitioned_table(
            folder / "alerts", ALERT_SCHEMA, SEARCH_KEY
        )

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Recompute alerts. A late-arriving search can add, update or delete alerts for later searches.

        Alerts are derived from the merged trends, so batch replays are idempotent for both tables.
        """
        return foreach_batch(daily_price_stats(stage_searches(raw_df)), self._revise)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _revise(self, observations_df: DataFrame, batch_id: int) -> None:
        upsert_observations(self._trends, observations_df)
        series_keys_df = observations_df.select(*SERIES_KEY)
        self._alerts.revise(
            series_keys_df,
            lambda _: get_new_low_alerts(self._trends.matching(series_keys_df)),
        )


class FareCalendar:
    """The lowest price from each departure's latest search, or null if that search had no offers."""

    def __init__(self, folder: Folder) -> None:
        self._fares = _departure_partitioned_table(
            folder, LATEST_FARE_SCHEMA, SERIES_KEY
        )

    def follow(self, raw_df: DataFrame) -> DataStreamWriter:
        """Upsert fares by latest run date, so late searches and replays never overwrite a newer fare."""
        min_price = get("offers", 0).price_usd
        cheapest_offers = F.filter("offers", lambda offer: offer.price_usd == min_price)
        fares_df = stage_searches(raw_df).select(
            *SEARCH_KEY,
            size("offers").cast("long").alias("offer_count"),
            min_price.alias("min_price_usd"),
            array_min(cheapest_offers.airline).alias("airline"),
        )
        return foreach_batch(fares_df, self._upsert)

    def read(self) -> DataFrame:
        return self._fares.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_fares(existing_df: DataFrame) -> DataFrame:
            return first_per_key(
                existing_df.unionByName(batch_df), SERIES_KEY, [desc("run_date")]
            )

        self._fares.revise(batch_df.select(*SERIES_KEY), get_latest_fares)
