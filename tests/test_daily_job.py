from dataclasses import dataclass, field
from datetime import date

import pytest

from farelake.operators.planning import WatchList
from farelake.operators.quality import (
    UNIQUE,
    QualityCheck,
    DataQualityError,
    quality_report,
)
from farelake.plans import building, marts
from farelake.plans.building import accept_loads
from farelake.plans.daily import StepFailedError, run_daily, read_run_history
from farelake.plans.drill import fail_before_publish
from farelake.plans.ingest import BatchRejectedError, ingest, land_calls
from farelake.plans.loading import to_imported_records, import_history, load_responses
from farelake.plans.marts import read_marts, refresh_marts
from farelake.sources.service import ReplayService
from farelake.sources.warehouse import Layers, Warehouse
from tests.support import (
    RUN_DATE,
    offer,
    make_raw_df,
    response,
    make_responses_df,
    make_routes_df,
    stored,
    values,
)

RESPONSE_BODY = stored([offer("AA1", 100)])["raw_payload"]


@dataclass
class SpyService:
    """A `ReplayService` wrapper that records the origins requested in each fetch."""

    service: ReplayService
    asked: list[list[str]] = field(default_factory=list)

    def fetch(self, searches_df, land):
        self.asked.append([origin for (origin,) in values(searches_df, "origin")])
        return self.service.fetch(searches_df, land)


def make_spy_service(spark, *responses):
    return SpyService(ReplayService(make_responses_df(spark, *responses)))


def make_watch_list(spark, *routes):
    return WatchList(make_routes_df(spark, *routes), horizons=(30,))


def test_rerun_retries_only_failed_searches(spark, warehouse):
    import_history(warehouse, make_raw_df(spark, stored([], "OLD-X")))
    service = make_spy_service(
        spark, response(1, route="A-X"), response(2, 503, route="B-X")
    )
    watch_list = make_watch_list(spark, "OLD-X", "A-X", "A-X", "B-X")
    first_run, second_run = (
        ingest(warehouse, watch_list, [RUN_DATE], service) for _ in range(2)
    )
    assert service.asked == [["A", "B"], ["B"]]
    assert values(first_run.summary) == [(RUN_DATE, 3, 1, 1, 1, 1)]
    assert values(second_run.summary) == [(RUN_DATE, 3, 2, 0, 1, 0)]


def test_rejected_run_date_does_not_block_other_dates(spark, warehouse):
    next_day = {"run": date(2025, 3, 3), "departure": date(2025, 4, 2)}
    service = make_spy_service(
        spark,
        *[response(1, route="AB-C"), response(2, route="ELEVEN LONG-X")],
        *[response(4, route="AB-C", **next_day), response(3, route="A-BC", **next_day)],
    )
    watch_list = make_watch_list(spark, "AB-C", "A-BC", "ELEVEN LONG-X")
    result = ingest(warehouse, watch_list, [RUN_DATE, next_day["run"]], service)
    assert (result.inserted, result.rejected_dates) == (1, (RUN_DATE,))
    assert values(result.summary) == [
        (RUN_DATE, 3, 0, 2, 1, 0),
        (next_day["run"], 3, 0, 2, 1, 1),
    ]
    assert values(warehouse.scan_raw(), "origin") == [("A",)]


def test_builds_marts_when_no_searches_are_pending(spark, warehouse):
    import_history(warehouse, make_raw_df(spark, stored(RESPONSE_BODY)))
    service = make_spy_service(spark)
    run = run_daily(warehouse, make_watch_list(spark, "AAA-BBB"), RUN_DATE, service)
    assert run.succeeded and run.inserted == 0 and service.asked == []
    assert set(values(run.report.rows, "passed", "rows_checked")) == {(True, 1)}
    assert values(read_run_history(warehouse), "run_date", "status") == [
        (RUN_DATE, "succeeded")
    ]


def test_failed_checks_fail_run_without_rolling_back_marts(spark, warehouse):
    service = make_spy_service(
        spark, response(1, body='{"best_flights": [{"price": 5}]}')
    )
    alerts = []
    run = run_daily(
        warehouse,
        make_watch_list(spark, "AAA-BBB"),
        RUN_DATE,
        service,
        on_failure=alerts.append,
    )
    assert not run.succeeded and run.report.failed == (
        QualityCheck("stg_flights", "airline"),
    )
    assert [alert.step for alert in alerts] == ["checks"]
    assert values(read_run_history(warehouse), "status", "failed_step") == [
        ("failed", "checks")
    ]
    assert [mart_df.count() for mart_df in read_marts(warehouse)] == [1, 1]


def test_rejected_batch_aborts_run_before_publishing(spark, warehouse):
    service = make_spy_service(
        spark, response(1, body=RESPONSE_BODY), response(2, route="X-ELEVEN LONG")
    )
    with pytest.raises(
        StepFailedError, match=f"ingest of the run for {RUN_DATE}"
    ) as exc_info:
        run_daily(
            warehouse,
            make_watch_list(spark, "AAA-BBB", "X-ELEVEN LONG"),
            RUN_DATE,
            service,
        )
    assert isinstance(exc_info.value.error, BatchRejectedError)
    assert not spark.catalog.tableExists(warehouse.staging_view)
    for table in (warehouse.raw, warehouse.cheapest_routes, warehouse.price_trends):
        assert table.snapshot().version == 0


def test_strict_run_stores_malformed_response_but_fails_mart_build(spark, warehouse):
    service = make_spy_service(
        spark, response(1, body='{"best_flights": [{"price": "sold out"}]}')
    )
    with pytest.raises(StepFailedError, match=r"(?s)Step marts .*Malformed offers"):
        run_daily(
            warehouse, make_watch_list(spark, "AAA-BBB"), RUN_DATE, service, strict=True
        )
    assert (
        warehouse.scan_raw().count() == 1
        and warehouse.cheapest_routes.snapshot().version == 0
    )


def test_restarts_complete_run_without_duplicate_requests(spark, warehouse):
    service = make_spy_service(spark, response(1, body=RESPONSE_BODY))

    def run_job(audit=None):
        reopened_warehouse = Warehouse(
            spark, warehouse.root.path, Layers.private(), audit
        )
        return run_daily(
            reopened_warehouse, make_watch_list(spark, "AAA-BBB"), RUN_DATE, service
        )

    with pytest.raises(StepFailedError, match="ingest"):
        run_job(fail_before_publish("flight_searches"))
    assert warehouse.raw.stored().count() == 1 and warehouse.scan_raw().isEmpty()
    with pytest.raises(StepFailedError, match="marts"):
        run_job(fail_before_publish("price_trends"))
    assert (
        warehouse.cheapest_routes.read().count() == 1
        and warehouse.price_trends.read().isEmpty()
    )

    assert run_job().succeeded
    assert sum(service.asked, []) == ["AAA"]
    assert [df.count() for df in (warehouse.scan_raw(), *read_marts(warehouse))] == [
        1,
        1,
        1,
    ]


def run_until_publish(table_name, warehouse):
    """Run the daily job with nothing to fetch, injecting a failure before it publishes the table."""
    spark = warehouse.spark
    audit = fail_before_publish(table_name)
    failing_warehouse = Warehouse(spark, warehouse.root.path, warehouse.layers, audit)
    with pytest.raises(StepFailedError, match="marts"):
        run_daily(
            failing_warehouse, make_watch_list(spark), RUN_DATE, make_spy_service(spark)
        )


def get_mart_versions(warehouse):
    return [
        mart.snapshot().version
        for mart in (warehouse.cheapest_routes, warehouse.price_trends)
    ]


@pytest.mark.parametrize("missed", ["cheapest_routes", "price_trends"])
def test_restart_writes_only_unpublished_mart_and_rerun_writes_both(
    spark, warehouse, missed
):
    # Synthetic edge cases: a duplicate search, null keys, a null payload and a missing airline.
    edge_cases = [
        stored(RESPONSE_BODY),
        stored(RESPONSE_BODY),
        stored([{"price": 5}], origin=None, search_id=None),
    ]
    import_history(
        warehouse, make_raw_df(spark, *edge_cases, stored({}, "C-D", raw_payload=None))
    )

    def run_and_collect():
        run = run_daily(
            warehouse, make_watch_list(spark), RUN_DATE, make_spy_service(spark)
        )
        return [values(df) for df in (run.report.rows, *read_marts(warehouse))]

    run_until_publish(missed, warehouse)
    restart_results = run_and_collect()
    assert get_mart_versions(warehouse) == [1, 1]
    assert run_and_collect() == restart_results
    assert get_mart_versions(warehouse) == [2, 2]


def test_restart_rebuilds_both_marts_when_raw_has_new_rows(spark, warehouse):
    import_history(warehouse, make_raw_df(spark, stored(RESPONSE_BODY)))
    run_until_publish("price_trends", warehouse)
    warehouse.raw.append(
        to_imported_records(make_raw_df(spark, stored(RESPONSE_BODY, "C-D")))
    )
    assert run_daily(
        warehouse, make_watch_list(spark), RUN_DATE, make_spy_service(spark)
    ).succeeded
    assert [mart_df.count() for mart_df in read_marts(warehouse)] == [2, 2]


def test_restarted_fetch_does_not_rescan_landed_calls(spark, warehouse, monkeypatch):
    def land(*responses):
        return land_calls(
            warehouse,
            make_responses_df(spark, *responses),
            make_spy_service(spark, *responses),
        )

    land(response(5, route="A-X"), response(2, body=None, route="B-X"))
    land(response(1, route="A-X"))
    input_files = set()
    original_fetch = SpyService.fetch
    monkeypatch.setattr(
        SpyService,
        "fetch",
        lambda *a: input_files.update(a[1].inputFiles()) or original_fetch(*a),
    )
    service = make_spy_service(
        spark, response(3, route="B-X"), response(3, route="B-X")
    )
    result = ingest(
        warehouse, make_watch_list(spark, "A-X", "B-X", "C-X"), [RUN_DATE], service
    )
    assert service.asked == [["B", "C"]]
    assert values(result.summary) == [(RUN_DATE, 3, 0, 2, 1, 2)]
    assert values(warehouse.scan_raw(), "origin", "source_id") == [("A", 1), ("B", 3)]
    assert input_files and input_files.isdisjoint(warehouse.calls.read().inputFiles())


def test_incremental_run_stages_and_checks_only_changed_dates(spark, warehouse):
    import_history(
        warehouse, make_raw_df(spark, stored([{"price": 500}], run=date(2025, 2, 1)))
    )
    refresh_marts(warehouse)
    accept_loads(warehouse)
    load_responses(
        warehouse,
        make_responses_df(spark, response(7, body=RESPONSE_BODY, run=date(2025, 3, 1))),
    )
    service = make_spy_service(spark, response(1, body=RESPONSE_BODY))
    run = run_daily(
        warehouse,
        make_watch_list(spark, "AAA-BBB"),
        RUN_DATE,
        service,
        incremental=True,
    )
    assert set(values(run.report.rows, "passed", "rows_checked")) == {(True, 2)}
    assert warehouse.cheapest_routes.read(after_version=1).count() == 2
    assert values(warehouse.price_trends.read(), "price_change_usd") == [
        (-400,),
        (0,),
        (None,),
    ]


def test_invalid_late_arriving_load_fails_incremental_runs_until_accepted(
    spark, warehouse
):
    def run_and_get_failed_checks():
        watch_list = make_watch_list(spark)
        service = make_spy_service(spark)
        return run_daily(
            warehouse, watch_list, RUN_DATE, service, incremental=True
        ).report.failed

    import_history(
        warehouse,
        make_raw_df(spark, stored(RESPONSE_BODY, run=date(2025, 1, 1), search_id="a")),
    )
    accept_loads(warehouse)
    late_record = stored([{"price": 5}], run=date(2025, 2, 1), search_id="a")
    warehouse.raw.append(to_imported_records(make_raw_df(spark, late_record)))
    refresh_marts(warehouse)
    expected_failures = QualityCheck(
        "flight_searches", "search_id", UNIQUE
    ), QualityCheck("stg_flights", "airline")
    assert (
        run_and_get_failed_checks() == run_and_get_failed_checks() == expected_failures
    )
    accept_loads(warehouse)
    assert run_and_get_failed_checks() == ()


def test_marts_and_staging_checks_reuse_materialized_staging_data(
    spark, warehouse, monkeypatch
):
    import_history(warehouse, make_raw_df(spark, stored(RESPONSE_BODY)))
    input_dfs = []
    original_replace_marts = marts.replace_marts
    original_report = building.quality_report
    monkeypatch.setattr(
        marts,
        "replace_marts",
        lambda *a: input_dfs.append(a[1]) or original_replace_marts(*a),
    )
    monkeypatch.setattr(
        building,
        "quality_report",
        lambda *a: input_dfs.append(a[0]["stg_flights"]) or original_report(*a),
    )
    assert run_daily(
        warehouse, make_watch_list(spark), RUN_DATE, make_spy_service(spark)
    ).succeeded
    mart_input_files, check_input_files = (set(df.inputFiles()) for df in input_dfs)
    assert mart_input_files == check_input_files and mart_input_files.isdisjoint(
        warehouse.scan_raw().inputFiles()
    )


def test_quality_report_runs_custom_checks_and_names_failures(spark):
    search_ids = ["a", "a", "a", "A", "", None, None]
    tables = {
        "searches": make_raw_df(
            spark, *[stored({}, search_id=value) for value in search_ids]
        )
    }
    not_null_checks = [
        QualityCheck("searches", column) for column in ("search_id", "origin")
    ]
    report = quality_report(
        tables, [QualityCheck("searches", "search_id", UNIQUE), *not_null_checks]
    )
    assert values(report.rows) == [
        ("searches", "origin", "not_null", 0, True, 7),
        ("searches", "search_id", "not_null", 2, False, 7),
        ("searches", "search_id", "unique", 1, False, 7),
    ]
    with pytest.raises(
        DataQualityError, match=r"not_null\(searches.search_id\), unique\("
    ):
        report.raise_if_failed()
    with pytest.raises(ValueError, match="absent"):
        quality_report(tables, [QualityCheck("absent", "origin")])
