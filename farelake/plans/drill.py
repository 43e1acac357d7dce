"""Recovery drill: inject failures on real data to verify that the daily job can resume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from farelake.operators.planning import WatchList
from farelake.plans.daily import DailyRunResult, StepFailedError, run_daily
from farelake.sources.service import FareService
from farelake.sources.tables import AuditHook
from farelake.sources.warehouse import Warehouse


class Stopped(RuntimeError):
    """A failure injected by the recovery drill to interrupt the job."""


def fail_before_publish(table: str) -> AuditHook:
    """Return an audit hook that fails the job between writing and publishing the table's files."""

    def inject_failure(table_name: str, df: DataFrame) -> None:
        if table_name == table:
            raise Stopped(f"Stopped by the drill before publishing {table}")

    return inject_failure


def run_with_stops(
    warehouse: Warehouse,
    watch_list: WatchList,
    run_date: date,
    service: FareService,
    stops: Sequence[str] = ("flight_searches", "price_trends"),
) -> DailyRunResult:
    """Interrupt the daily job once while writing each table in `stops`, then run it to completion.

    Each attempt reopens the warehouse, so it sees only the state persisted by earlier attempts.
    """

    def run_attempt(audit_hook: AuditHook | None) -> DailyRunResult:
        reopened_warehouse = Warehouse(
            warehouse.spark, warehouse.root.path, warehouse.layers, audit_hook
        )
        return run_daily(reopened_warehouse, watch_list, run_date, service)

    for table in stops:
        try:
            run_attempt(fail_before_publish(table))
        except StepFailedError as failure:
            if not isinstance(failure.error, Stopped):
                raise
    return run_attempt(None)
