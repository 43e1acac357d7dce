"""Full and incremental builds of the two marts from the raw table.

Each mart stores the last raw version it processed as a watermark, which makes updates incremental
and idempotent. A mart without a watermark is fully rebuilt.
"""

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from farelake.operators.ranking import (
    RANKING_FIELDS,
    cheapest_routes,
    daily_price_stats,
)
from farelake.operators.staging import stage_searches
from farelake.operators.trends import merge_trends, price_trends
from farelake.schemas import SERIES_KEY
from farelake.sources.database import Database
from farelake.sources.keyed_tables import KeyedTable
from farelake.sources.scratch import Scratch, cached
from farelake.sources.tables import Snapshot, Table
from farelake.sources.warehouse import Warehouse

# Maps raw rows to staged searches, either by parsing them or by reusing already parsed results.
StagingFn = Callable[[DataFrame], DataFrame]


def stage_for_marts(raw: DataFrame) -> DataFrame:
    """Stage searches with the fields that the marts need."""
    return stage_searches(raw, *RANKING_FIELDS)


def build_ranked_offers(raw: DataFrame) -> DataFrame:
    """Build the ranking mart's rows from raw searches."""
    return cheapest_routes(stage_for_marts(raw))


class StagingCache:
    """Caches one raw table's staged searches up to `raw_version` for the lifetime of `scratch`.

    Raw rows are immutable and staged independently, so later builds can reuse the cached results.
    """

    def __init__(self, scratch: Scratch) -> None:
        self.raw_version = 0
        self._scratch = scratch
        self._loads: list[DataFrame] = []

    def add(self, raw: DataFrame, raw_version: int) -> DataFrame:
        """Stage and cache the new rows up to `raw_version`, and return all cached searches."""
        self._loads.append(self._scratch.materialize(stage_for_marts(raw)))
        self.raw_version = raw_version
        return functools.reduce(DataFrame.unionByName, self._loads)


def replace_marts(
    warehouse: Warehouse, searches: DataFrame, raw_version: int | None
) -> None:
    """Rebuild both marts from staged searches, running the two writes concurrently."""
    ranked = cheapest_routes(searches)
    trends = price_trends(daily_price_stats(searches))
    with ThreadPoolExecutor(max_workers=1) as pool:
        ranking_future = pool.submit(
            warehouse.cheapest_routes.replace, ranked, raw_version
        )
        warehouse.price_trends.replace(trends, raw_version)
        ranking_future.result()


def publish_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    raw_version: int | None = None,
    staged: StagingCache | None = None,
) -> None:
    """Rebuild both marts from raw searches, parsing each payload once.

    If `staged` is given, the searches are added to it and the marts are built from the whole cache.
    """
    with Scratch() as scratch:
        staging_cache = staged or StagingCache(scratch)
        replace_marts(warehouse, staging_cache.add(raw, raw_version or 0), raw_version)


def refresh_marts(
    warehouse: Warehouse, incremental: bool = False, staged: StagingCache | None = None
) -> None:
    """Refresh both marts from one raw snapshot. Full and incremental builds produce the same rows.

    Full builds that share the `staged` cache parse each load only once in total.
    """
    raw_snapshot = warehouse.raw.snapshot()
    if incremental:
        update_cheapest_routes(warehouse, raw_snapshot)
        update_price_trends(warehouse, raw_snapshot)
    else:
        unparsed_rows = warehouse.raw.read(
            raw_snapshot, after_version=staged.raw_version if staged else 0
        )
        publish_marts(warehouse, unparsed_rows, raw_snapshot.version, staged)


def get_last_processed_version(warehouse: Warehouse) -> int:
    """Return the latest raw version processed by both marts."""
    marts = (warehouse.cheapest_routes, warehouse.price_trends)
    return min(mart.snapshot().progress or 0 for mart in marts)


def find_pending_mart(warehouse: Warehouse, raw_version: int) -> Table | None:
    """Return the mart left stale by a partial rebuild from `raw_version`, if any."""
    ranking = warehouse.cheapest_routes
    trends = warehouse.price_trends
    for mart, other_mart in ((ranking, trends), (trends, ranking)):
        snapshot = other_mart.snapshot()
        other_is_rebuilt = (
            snapshot.progress == raw_version
            and snapshot.last_replacement == snapshot.version
        )
        if other_is_rebuilt and mart.snapshot().progress != raw_version:
            return mart
    return None


def update_cheapest_routes(
    warehouse: Warehouse,
    target_snapshot: Snapshot | None = None,
    staging_fn: StagingFn = stage_for_marts,
) -> None:
    """Append offers from new searches. Ranking is per search, so existing rows do not change."""
    raw_snapshot = target_snapshot or warehouse.raw.snapshot()
    mart = warehouse.cheapest_routes
    mart_snapshot = mart.snapshot()
    if mart_snapshot.progress is None:
        mart.replace(
            cheapest_routes(staging_fn(warehouse.raw.read(raw_snapshot))),
            raw_snapshot.version,
        )
    elif raw_snapshot.version > mart_snapshot.progress:
        new_rows = warehouse.raw.read(
            raw_snapshot, after_version=mart_snapshot.progress
        )
        mart.append(
            cheapest_routes(staging_fn(new_rows)), mart_snapshot, raw_snapshot.version
        )


def update_price_trends(
    warehouse: Warehouse,
    target_snapshot: Snapshot | None = None,
    staging_fn: StagingFn = stage_searches,
) -> None:
    """Merge new searches into the trends mart, recomputing later rows in the affected series."""
    raw_snapshot = target_snapshot or warehouse.raw.snapshot()
    mart = warehouse.price_trends
    mart_snapshot = mart.snapshot()
    if mart_snapshot.progress is None:
        mart.replace(
            price_trends(
                daily_price_stats(staging_fn(warehouse.raw.read(raw_snapshot)))
            ),
            raw_snapshot.version,
        )
    elif raw_snapshot.version > mart_snapshot.progress:
        new_rows = warehouse.raw.read(
            raw_snapshot, after_version=mart_snapshot.progress
        )
        with cached(daily_price_stats(staging_fn(new_rows))) as observations:
            upsert_observations(mart, observations, raw_snapshot.version)


def upsert_observations(
    trends_table: KeyedTable, observations: DataFrame, progress: int | None = None
) -> None:
    """Recompute the series that have new observations and upsert only new or changed rows."""
    series_keys = observations.select(*SERIES_KEY)
    trends_table.revise(
        series_keys, lambda existing: merge_trends(existing, observations), progress
    )


def read_marts(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the ranking and trends marts, raising if they reflect different raw versions."""
    ranking_snapshot = warehouse.cheapest_routes.snapshot()
    trends_snapshot = warehouse.price_trends.snapshot()
    if ranking_snapshot.progress != trends_snapshot.progress:
        raise RuntimeError(
            "The marts reflect different loads; finish building them first"
        )
    return warehouse.cheapest_routes.read(
        ranking_snapshot
    ), warehouse.price_trends.read(trends_snapshot)


def export_marts(
    warehouse: Warehouse, database: Database, schema: str | None = None
) -> None:
    """Export both marts to a schema in the dashboard database, replacing the existing copies."""
    ranked, trends = read_marts(warehouse)
    database.publish({"cheapest_routes": ranked, "price_trends": trends}, schema)
