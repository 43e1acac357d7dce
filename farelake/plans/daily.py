"""The daily job: set up, ingest, publish staging and the marts, and run data quality checks."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from farelake.operators.planning import WatchList
from farelake.operators.quality import STANDARD_CHECKS, QualityCheck, QualityReport
from farelake.plans.building import MartBuild
from farelake.plans.ingest import ingest
from farelake.schemas import DATE, TEXT, TIMESTAMP, columns
from farelake.sources.scratch import Scratch
from farelake.sources.service import FareService
from farelake.sources.warehouse import DEFAULT_GRACE_PERIOD, Warehouse

log = logging.getLogger(__name__)

RUN_HISTORY_SCHEMA = columns(
    run_date=DATE, status=TEXT, failed_step=TEXT, error=TEXT, finished_at=TIMESTAMP
)


class StepFailedError(RuntimeError):
    """A step of the daily job failed, so downstream steps were skipped."""

    def __init__(self, step: str, run_date: date, error: Exception) -> None:
        super().__init__(f"Step {step} of the run for {run_date} failed: {error}")
        self.step = step
        self.run_date = run_date
        self.error = error


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a run that completed its quality checks.

    A failed check fails the run but does not roll back the published marts.
    """

    inserted: int
    report: QualityReport

    @property
    def succeeded(self) -> bool:
        return not self.report.failed


def run_daily(
    warehouse: Warehouse,
    watch_list: WatchList,
    run_date: date,
    service: FareService,
    *,
    checks: Sequence[QualityCheck] = STANDARD_CHECKS,
    incremental: bool = False,
    strict: bool = False,
    grace: timedelta = DEFAULT_GRACE_PERIOD,
    on_failure: Callable[[StepFailedError], None] = log.error,
) -> DailyRunResult:
    """Run the pipeline for `run_date`. If interrupted at any point, call it again to resume.

    By default, the marts are fully rebuilt and all rows are checked. With `incremental`, the same
    marts are produced by processing only new searches, and checks cover only the run dates of loads
    that have not passed yet. Both modes parse each payload once. With `strict`, a malformed offer
    fails the mart build instead of being dropped. Data replaced at least `grace` ago is cleaned up
    by `Warehouse.expire`.

    Every failure is recorded in the run history and passed to `on_failure`. Failed checks are
    returned in the result; any other failure raises `StepFailedError`.
    """

    def handle_failure(step_name: str, error: Exception) -> StepFailedError:
        failure = StepFailedError(step_name, run_date, error)
        on_failure(failure)
        _record_run(warehouse, run_date, failure)
        return failure

    @contextmanager
    def step(step_name: str) -> Iterator[None]:
        log.info("Run for %s: %s", run_date, step_name)
        try:
            yield
        except Exception as error:
            raise handle_failure(step_name, error) from error

    with step("set_up"):
        warehouse.init_layers()
    with step("ingest"):
        ingest_result = ingest(warehouse, watch_list, [run_date], service)
        ingest_result.raise_if_rejected()
    with step("staging"):
        warehouse.publish_staging(strict)
    with Scratch() as scratch:
        with step("marts"):
            build = MartBuild(
                warehouse, scratch, checks, incremental, strict, [run_date]
            )
            build.publish_marts()
        with step("clean_up"):
            deleted_count, removable_count = map(len, warehouse.expire(grace))
            log.info(
                "Deleted %d expired paths; %d of earlier runs can be removed",
                deleted_count,
                removable_count,
            )
        with step("checks"):
            report = build.check()
    if report.failed:
        handle_failure("checks", report.error())
    else:
        _record_run(warehouse, run_date, None)
    return DailyRunResult(ingest_result.inserted, report)


def _record_run(
    warehouse: Warehouse, run_date: date, failure: StepFailedError | None
) -> None:
    entry = {
        "run_date": run_date.isoformat(),
        "status": "failed" if failure else "succeeded",
        "failed_step": failure and failure.step,
        "error": failure and str(failure.error),
        "finished_at": datetime.now(timezone.utc).isoformat(),
    }
    warehouse.root.write_text(
        f"runs/{run_date}-{uuid.uuid4().hex}.json", json.dumps(entry)
    )


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per successful or failed run."""
    runs_dir = warehouse.root / "runs"
    return warehouse.spark.read.schema(RUN_HISTORY_SCHEMA).json(
        [runs_dir.path] if runs_dir.exists() else []
    )
