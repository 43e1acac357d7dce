"""Build the marts and run data quality checks with a single shared pass over the payloads."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from farelake.functions.times import on_dates
from farelake.operators.keys import distinct_dates
from farelake.operators.quality import (
    STANDARD_CHECKS,
    QualityCheck,
    QualityReport,
    quality_report,
)
from farelake.operators.ranking import (
    RANKING_FIELDS,
    cheapest_routes,
    daily_price_stats,
)
from farelake.operators.staging import flatten_offers, stage_searches, add_loaded_at
from farelake.operators.trends import price_trends
from farelake.plans import marts
from farelake.schemas import SEARCH_KEY
from farelake.sources.scratch import Scratch
from farelake.sources.warehouse import Warehouse

_STAGING_VIEW = "stg_flights"


def get_accepted_version(warehouse: Warehouse) -> int:
    """Return the latest raw version that passed its checks or was accepted despite failures."""
    return max(map(int, warehouse.accepted_loads.names()), default=0)


def accept_loads(warehouse: Warehouse, raw_version: int | None = None) -> None:
    """Exempt loads up to `raw_version` (default: all loads) from later incremental checks."""
    version = warehouse.raw.snapshot().version if raw_version is None else raw_version
    (warehouse.accepted_loads / str(version)).create()


class MartBuild:
    """Stages a raw table snapshot in `scratch` for publishing the marts and running quality checks.

    A full build replaces both marts. If an earlier build from the same snapshot was interrupted
    after replacing one, only the other is replaced. All rows are checked in either case.

    An `incremental` build covers only `run_dates` and the run dates of loads that are not yet in
    the marts or not yet accepted. A load that fails a check is therefore rechecked by every later
    build until it is accepted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        scratch: Scratch,
        checks: Sequence[QualityCheck] = STANDARD_CHECKS,
        incremental: bool = False,
        strict: bool = False,
        run_dates: Collection[date] = (),
    ) -> None:
        self._warehouse, self._checks = warehouse, checks
        self._snapshot = warehouse.raw.snapshot()
        self._dates = None
        if incremental:
            watermark = min(
                get_accepted_version(warehouse),
                marts.get_last_processed_version(warehouse),
            )
            pending_loads = warehouse.raw.read(self._snapshot, after_version=watermark)
            self._dates = {*run_dates, *distinct_dates(pending_loads)}
        self._missed = (
            None
            if incremental
            else marts.find_pending_mart(warehouse, self._snapshot.version)
        )
        fields = {check.column for check in checks if check.table == _STAGING_VIEW}
        if self._missed is not warehouse.price_trends:
            fields.update(RANKING_FIELDS)
        raw = warehouse.raw.read(self._snapshot, self._dates)
        self._searches = scratch.materialize(
            stage_searches(raw, *sorted(fields), strict=strict)
        )

    def publish_marts(self) -> None:
        warehouse = self._warehouse
        searches = self._searches
        version = self._snapshot.version
        if self._dates is not None:
            marts.update_cheapest_routes(warehouse, self._snapshot, self._staged)
            marts.update_price_trends(warehouse, self._snapshot, self._staged)
        elif self._missed is warehouse.cheapest_routes:
            self._missed.replace(cheapest_routes(searches), version)
        elif self._missed is warehouse.price_trends:
            self._missed.replace(price_trends(daily_price_stats(searches)), version)
        else:
            marts.replace_marts(warehouse, searches, version)

    def check(self) -> QualityReport:
        """Check this build's rows in every layer. Uniqueness is checked against the full tables."""
        warehouse = self._warehouse
        full_tables = {
            warehouse.raw.name: warehouse.raw.read(self._snapshot),
            _STAGING_VIEW: add_loaded_at(flatten_offers(self._searches)),
            **{
                mart.name: mart.read()
                for mart in (warehouse.cheapest_routes, warehouse.price_trends)
            },
        }
        if self._dates is None:
            report = quality_report(full_tables, self._checks)
        else:
            filtered_tables = {
                name: df.filter(on_dates(self._dates))
                for name, df in full_tables.items()
            }
            full_tables[_STAGING_VIEW] = warehouse.spark.table(warehouse.staging_view)
            report = quality_report(filtered_tables, self._checks, full_tables)
        if not report.failed:
            accept_loads(warehouse, self._snapshot.version)
        return report

    def _staged(self, raw: DataFrame) -> DataFrame:
        return self._searches.join(raw, ["search_id", *SEARCH_KEY], "left_semi")
