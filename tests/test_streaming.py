"""Test streaming tables with late, duplicate and out-of-order input, and recovery from a mid-batch crash."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from farelake.plans.loading import import_history, load_responses
from farelake.queries.inputs import InputTables
from farelake.schemas import RESPONSE_SCHEMA, STORED_SEARCH_SCHEMA
from farelake.sources.folders import Folder
from farelake.sources.landing import to_json_line
from farelake.sources.tables import Table
from farelake.streaming import fares, monitoring, running
from farelake.streaming.ingest import stream_ingest
from farelake.streaming.running import (
    run_available_now,
    start_periodic_stream,
    stream_parquet,
)
from tests.support import (
    RUN_TIMESTAMP,
    RUN_DATE,
    assert_same_rows,
    offer,
    make_raw_df,
    response,
    make_responses_df,
    connect_duckdb,
    run_reference_sql,
    stored,
    values,
)

LIVE_TABLES = {
    "price_trends": (fares.PriceTrends, "flight_searches"),
    "stream_new_low_alerts": (fares.NewLowAlerts, "flight_searches"),
    "stream_latest_fares": (fares.FareCalendar, "flight_searches"),
    "stream_outcome_windows": (monitoring.OutcomeWindows, "search_responses"),
    "stream_failure_episodes": (monitoring.FailureEpisodes, "search_responses"),
    "stream_failure_recovery": (monitoring.FailureRecovery, "search_responses"),
    "stream_run_progress": (monitoring.RunProgress, "search_responses"),
}


def ingest_and_run_stream(table, df, folder):
    """Append `df` to the landing folder, restart the stream from its checkpoint and return the table's rows."""
    df.write.parquet((folder / "landing").path, mode="append")
    run_available_now(
        table.follow(stream_parquet(folder / "landing", df.schema)),
        folder / "checkpoint",
    )
    return table.read()


def make_search_row(day_offset, price):
    return stored([offer("AA1", price)], run=RUN_DATE + timedelta(days=day_offset))


def with_crash_injection(publish):
    """Wrap `publish` to raise once after publishing if a `crash` marker file exists next to the table's folder."""

    def publish_and_crash(table, *args):
        snapshot = publish(table, *args)
        root = Folder(table.folder.spark, table.folder.path.rsplit("/table", 1)[0])
        if (root / "crash").exists() and (root / "crash").rename_if_free(
            root / "crashed"
        ):
            raise ConnectionError("Lost before the batch was committed")
        return snapshot

    return publish_and_crash


@pytest.fixture(scope="module")
def after_a_crash(spark, awkward_tables, tmp_path_factory):
    """Return a future per streaming table with its rows after two random input splits, the second crashing once."""

    def run_with_crash(table_cls, source_name, folder):
        inputs = InputTables(spark, awkward_tables)
        table = table_cls(folder / "table")
        if table_cls is monitoring.RunProgress:
            table.plan(inputs.watch_list, inputs.run_dates, inputs.raw)
        first_df, second_df = inputs.table(source_name).randomSplit([0.5, 0.5], seed=1)
        ingest_and_run_stream(table, first_df, folder)
        folder.write_text("crash", "")
        with pytest.raises(StreamingQueryException, match="Lost before"):
            ingest_and_run_stream(table, second_df, folder)
        return ingest_and_run_stream(
            table_cls(folder / "table"), second_df.limit(0), folder
        ).toArrow()

    root = Folder(spark, str(tmp_path_factory.mktemp("crashes")))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(LIVE_TABLES)
    ) as pool:
        patch.setattr(Table, "_publish", with_crash_injection(Table._publish))
        return {
            name: pool.submit(run_with_crash, *case, root / name)
            for name, case in LIVE_TABLES.items()
        }


@pytest.mark.parametrize("statement", LIVE_TABLES)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    after_a_crash, awkward_tables, statement
):
    assert_same_rows(
        after_a_crash[statement].result(),
        run_reference_sql(connect_duckdb(awkward_tables), statement),
    )


def test_late_searches_insert_update_and_retract_alerts(spark, folder):
    alerts = fares.NewLowAlerts(folder / "table")

    def ingest_and_get_alerts(*searches):
        active_alerts_df = ingest_and_run_stream(
            alerts, make_raw_df(spark, *searches), folder
        )
        return values(
            active_alerts_df, "avg_price_usd", "previous_low_usd", "below_low_usd"
        )

    assert ingest_and_get_alerts(make_search_row(10, 100), make_search_row(20, 90)) == [
        (90, 100, 10)
    ]
    assert ingest_and_get_alerts(make_search_row(0, 100), make_search_row(15, 95)) == [
        (90, 95, 5),
        (95, 100, 5),
        (100, 100, 0),
    ]
    assert ingest_and_get_alerts(make_search_row(5, 50)) == [(50, 100, 50)]


def test_fare_calendar_keeps_latest_search_even_without_offers(spark, folder):
    calendar = fares.FareCalendar(folder / "table")
    ingest_and_run_stream(
        calendar,
        make_raw_df(spark, make_search_row(0, 70), make_search_row(9, "sold out")),
        folder,
    )
    latest_df = ingest_and_run_stream(
        calendar, make_raw_df(spark, make_search_row(5, 10)), folder
    )
    assert values(latest_df, "run_date", "offer_count", "min_price_usd") == [
        (date(2025, 3, 11), 0, None)
    ]


def test_late_failure_merges_two_episodes_across_midnight(spark, folder):
    episodes = monitoring.FailureEpisodes(folder / "table")
    seconds_to_midnight = 16 * 3600
    initial_failures = [
        response(1, 503, seconds=seconds_to_midnight - 600),
        response(2, 429, seconds=seconds_to_midnight + 600),
    ]
    assert (
        ingest_and_run_stream(
            episodes, make_responses_df(spark, *initial_failures), folder
        ).count()
        == 2
    )
    late_failure = response(3, 503, seconds=seconds_to_midnight)
    merged_df = ingest_and_run_stream(
        episodes, make_responses_df(spark, *initial_failures, late_failure), folder
    )
    assert values(merged_df, "first_at", "failures", "retryable_failures") == [
        (RUN_TIMESTAMP + timedelta(seconds=seconds_to_midnight - 600), 3, 1)
    ]


def test_each_failure_updates_state_store_once_per_batch(spark, folder):
    episodes = monitoring.FailureEpisodes(folder / "table")
    landing = folder / "landing"

    def ingest_and_count_state_updates(*responses):
        make_responses_df(spark, *responses).write.parquet(landing.path, mode="append")
        writer = episodes.follow(stream_parquet(landing, RESPONSE_SCHEMA)).trigger(
            availableNow=True
        )
        query = writer.start(checkpointLocation=(folder / "checkpoint").path)
        query.awaitTermination()
        return sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )

    # Synthetic data: duplicate deliveries, a null body and responses with a null origin.
    rate_limited = response(1, 429)
    null_body = response(2, body=None, seconds=600)
    null_origins = [{**response(n, 503, seconds=n), "origin": None} for n in (3, 4)]
    batches = [
        (rate_limited, rate_limited, null_origins[0]),
        (rate_limited, null_body, null_origins[1]),
        (response(5),),
    ]
    update_counts = [ingest_and_count_state_updates(*batch) for batch in batches]
    assert values(episodes.read(), "origin", "failures", "retryable_failures") == [
        ("AAA", 2, 1),
        (None, 1, 0),
        (None, 1, 0),
    ]
    assert update_counts == [2, 3, 0]


def test_ranking_stream_reads_only_committed_raw_loads(spark, folder, warehouse):
    import_history(warehouse, make_raw_df(spark, make_search_row(1, 10)))
    make_raw_df(spark, make_search_row(2, 99)).write.parquet(
        warehouse.raw.folder.fresh("_draft").path
    )
    ranking = fares.RankedOffers(folder / "table")
    writer = ranking.follow(stream_parquet(warehouse.raw.folder, STORED_SEARCH_SCHEMA))
    query = start_periodic_stream(writer, folder / "checkpoint", seconds=1)
    try:
        query.processAllAvailable()
        load_responses(
            warehouse,
            make_responses_df(
                spark, response(1, body=make_search_row(0, 20)["raw_payload"])
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    run_available_now(writer, folder / "checkpoint")
    assert values(ranking.read(), "run_date", "price_usd") == [
        (RUN_DATE, 20),
        (date(2025, 3, 3), 10),
    ]


def test_ingest_is_idempotent_after_checkpoint_loss(spark, folder, warehouse):
    landing = folder / "landing"

    def write_and_ingest(batch_name, checkpoint_name, *responses):
        make_responses_df(spark, *responses).select(to_json_line()).write.text(
            (landing / batch_name).path
        )
        run_available_now(stream_ingest(landing, warehouse), folder / checkpoint_name)
        return values(warehouse.scan_raw(), "source_id")

    # Deliberately truncated JSON line.
    landing.write_text("cut.jsonl", '{"response_id": 9, "ori')
    assert write_and_ingest(
        "a", "first", response(2), response(3, route="ELEVEN LONG-X")
    ) == [(2,)]
    assert write_and_ingest("b", "first", response(4), response(5, route="C-D")) == [
        (2,),
        (5,),
    ]
    assert write_and_ingest("c", "second", response(1)) == [(2,), (5,)]
    assert warehouse.raw.snapshot().version == 2
    assert [
        table.read().count() for table in (warehouse.long_codes, warehouse.bad_lines)
    ] == [1, 1]


def test_deduplication_keeps_lowest_response_id_regardless_of_file_order_and_size(
    spark, folder, warehouse, monkeypatch
):
    monkeypatch.setattr(running, "MAX_BATCH_BYTES", 1)
    for response_id in (3, 2, 1):
        lines_df = make_responses_df(spark, response(response_id)).select(
            to_json_line()
        )
        lines_df.write.text((folder / f"landing/{response_id}").path)
    run_available_now(
        stream_ingest(folder / "landing", warehouse), folder / "checkpoint"
    )
    assert values(warehouse.scan_raw(), "source_id") == [(1,)]
    assert not (folder / "checkpoint/commits/1").exists()


def test_stream_preserves_schema_column_order(spark, folder):
    make_responses_df(spark, response(1)).write.partitionBy("run_date").parquet(
        (folder / "log").path
    )
    assert stream_parquet(folder / "log", RESPONSE_SCHEMA).schema == RESPONSE_SCHEMA
