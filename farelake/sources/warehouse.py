"""The raw, staging and mart layers under one root folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from farelake.functions.json_text import allow_duplicate_keys
from farelake.operators.staging import staging_view_sql
from farelake.schemas import (
    CALL_SCHEMA,
    CALL_COUNT_SCHEMA,
    PRICE_TREND_SCHEMA,
    RANKED_OFFER_SCHEMA,
    RAW_SCHEMA,
    RAW_RECORD_SCHEMA,
    ROUTE_KEY,
    SEARCH_KEY,
    SERIES_KEY,
    STAGING_ERROR_SCHEMA,
    TEXT,
    columns,
)
from farelake.sources import catalog
from farelake.sources.folders import Folder
from farelake.sources.keyed_tables import KeyedTable
from farelake.sources.landing import JSON_LINES_OPTIONS
from farelake.sources.scratch import new_scratch_folder
from farelake.sources.tables import AuditHook, ExpirationResult, Table

DEFAULT_LAYER = "staging"
DEFAULT_GRACE_PERIOD = timedelta(hours=12)


def resolve_layer_name(name: str | None) -> str:
    """Return the trimmed name with no prefix added, defaulting to staging if it is None or blank."""
    return (name or "").strip() or DEFAULT_LAYER


@dataclass(frozen=True)
class Layers:
    """Catalog database names for the three layers."""

    raw: str | None = "raw"
    staging: str | None = "staging"
    mart: str | None = "mart"

    @classmethod
    def private(cls) -> Layers:
        """Generate unique database names to avoid collisions with other warehouses in the catalog."""
        suffix = uuid.uuid4().hex[:12]
        return cls(f"raw_{suffix}", f"staging_{suffix}", f"mart_{suffix}")


class Warehouse:
    """The tables of one deployment. All state is stored in files under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layers: Layers = Layers(),
        audit: AuditHook | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.layers = layers
        self._databases = {
            layer: resolve_layer_name(name) for layer, name in vars(layers).items()
        }
        self._audit = audit

        self.raw = Table(
            **self._in_layer("raw", "flight_searches"),
            schema=RAW_SCHEMA,
            partition_by="run_date",
            sort_by=SERIES_KEY,
            private=["source_id"],
        )
        self.staging_view = catalog.quote_identifier(
            self._databases["staging"], "stg_flights"
        )
        self.cheapest_routes = Table(
            **self._in_layer("mart", "cheapest_routes"),
            schema=RANKED_OFFER_SCHEMA,
            partition_by="run_date",
            sort_by=[*SERIES_KEY, "price_usd"],
        )
        # Each series has a single departure date, so a merge reads only the affected partitions.
        self.price_trends = KeyedTable(
            **self._in_layer("mart", "price_trends"),
            schema=PRICE_TREND_SCHEMA,
            partition_by="departure_date",
            sort_by=[*ROUTE_KEY, "run_date"],
            key=SEARCH_KEY,
        )
        self.layer_tables = (self.raw, self.cheapest_routes, self.price_trends)
        self.accepted_loads = self.root / "accepted_loads"
        # Tasks write their API calls directly, since recomputing lost shuffle output would repeat them.
        self.calls = Table(
            self.root / "landing/calls",
            CALL_SCHEMA,
            partition_by="run_date",
            file_format="json",
            options=JSON_LINES_OPTIONS,
        )
        self.call_counts = Table(self.root / "landing/call_counts", CALL_COUNT_SCHEMA)

        # Quarantine tables hold rejected records until they can be repaired.
        self.bad_lines = Table(
            self.root / "quarantine/bad_lines", columns(bad_line=TEXT)
        )
        self.long_codes = Table(self.root / "quarantine/long_codes", RAW_RECORD_SCHEMA)
        self.staging_faults = Table(
            self.root / "quarantine/staging_faults", STAGING_ERROR_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path, Layers.private())

    def init_layers(self) -> None:
        """Create any databases and tables missing from the catalog, preserving existing data."""
        for layer, name in self._databases.items():
            catalog.create_database(name, self.root / layer)
        for table in self.layer_tables:
            table.register()

    def expire(self, grace: timedelta = DEFAULT_GRACE_PERIOD) -> ExpirationResult:
        """Run `Table.expire` on the raw and mart tables. Raw is append-only, so it keeps its history."""
        deleted, listed = zip(*(table.expire(grace) for table in self.layer_tables))
        return ExpirationResult(sum(deleted, []), sum(listed, []))

    def storage_report(self) -> DataFrame:
        """Return published and stored row counts per run date for the raw and mart tables.

        Scans every stored file. If a snapshot's published and stored rows are identical, its files
        are read once for both counts.
        """

        def read_by_tag(table: Table) -> dict[str, DataFrame]:
            latest = table.snapshot()
            if table.reads_as_stored(latest):
                return {
                    "both": table.read(latest),
                    "stored": table.stored(besides=latest),
                }
            return {"published": table.read(latest), "stored": table.stored()}

        tagged_dfs = [
            df.select(
                lit(table.name).alias("table_name"), "run_date", lit(tag).alias("tag")
            )
            for table in self.layer_tables
            for tag, df in read_by_tag(table).items()
        ]
        count_exprs = [
            count_if(col("tag").isin(tag, "both")).alias(f"{tag}_rows")
            for tag in ("published", "stored")
        ]
        combined_df = functools.reduce(DataFrame.unionByName, tagged_dfs)
        return combined_df.groupBy("table_name", "run_date").agg(*count_exprs)

    def publish_staging(self, strict: bool = False) -> DataFrame:
        """Create or update the staging view over the raw table and return it."""
        allow_duplicate_keys(self.spark)
        catalog.create_database(self._databases["staging"], self.root / "staging")
        view_sql = staging_view_sql(self.raw.catalog_name, strict)
        catalog.publish_view(self.spark, self.staging_view, view_sql)
        return self.spark.table(self.staging_view)

    def scan_raw(
        self,
        run_dates: Collection[date] | None = None,
        route: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Read raw searches, optionally filtered by run date and route.

        The date filter prunes partitions, and the route filter skips Parquet pages.
        """
        df = self.raw.read(dates=run_dates)
        if route is None:
            return df
        origin, destination = route
        return df.filter(
            (col("origin") == origin) & (col("destination") == destination)
        )

    def chart(self, name: str, schema: StructType) -> Table:
        """Return the table that backs a dashboard chart."""
        return Table(self.root / f"charts/{name}", schema, audit=self._audit)

    def _in_layer(self, layer: str, name: str) -> dict:
        folder = self.root / f"{layer}/{name}"
        return {
            "folder": folder,
            "database": self._databases[layer],
            "audit": self._audit,
        }
