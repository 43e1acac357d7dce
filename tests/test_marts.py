from datetime import date, timedelta
from decimal import Decimal

import pytest
from farelake.plans import marts
from farelake.plans.loading import (
    register_history_archive,
    to_imported_records,
    import_history,
    load_responses,
)
from farelake.sources.scratch import Scratch
from tests.support import (
    DEPARTURE_DATE,
    offer,
    get_physical_plan,
    make_raw_df,
    response,
    make_responses_df,
    stored,
    values,
)

TWO_LEG_OFFER = {
    "price": "131",
    "flights": [{"airline": "CC", "flight_number": "CC1"}, {}],
}
FIRST_OFFERS = [
    offer("AA1", 100),
    offer("BB1", 100),
    offer("AA2", 100.0),
    TWO_LEG_OFFER,
]
UNPRICED_OFFERS = [offer("DD1", 0), offer("DD2", -5), offer("DD3", None)]
HISTORY = [
    stored(
        {
            "best_flights": FIRST_OFFERS + UNPRICED_OFFERS,
            "other_flights": [offer("EE1", 1)],
        }
    ),
    stored([offer("AA1", 120), offer("BB1", 120.01)], run=date(2025, 3, 18)),
    stored([offer("AA1", 110.33)], run=date(2025, 3, 25)),
    stored([offer("AA1", 90)], run=date(2025, 3, 31)),
    stored(
        [{"price": 50, "flights": []}, {"price": 60}],
        "BBB-CCC",
        departure=date(2025, 4, 2),
    ),
    stored({}, "AAA-CCC"),
    stored([], "AAA-DDD"),
]


def table(text):
    """Parse a whitespace-delimited table of decimals, booleans and nulls, one row per line."""
    literals = {"-": None, "yes": True, "no": False}
    return [
        tuple(
            literals[cell] if cell in literals else Decimal(cell)
            for cell in line.split()
        )
        for line in text.strip().splitlines()
    ]


@pytest.fixture
def built(spark, warehouse):
    import_history(warehouse, make_raw_df(spark, *HISTORY))
    marts.refresh_marts(warehouse)
    return warehouse


def load_late_search(warehouse):
    body = stored([offer("AA1", 80)])["raw_payload"]
    late_response = response(1, body=body, run=date(2025, 3, 10))
    assert (
        load_responses(warehouse, make_responses_df(warehouse.spark, late_response))
        == 1
    )


def test_extreme_prices_do_not_overflow(spark, warehouse):
    max_price = "9999999999999999.99"
    offers = [offer(f"{i:02}", max_price) for i in range(20)] + [offer("AA1", 0.01)]
    raw_df = make_raw_df(
        spark, stored([offer("AA1", 0.01)]), stored(offers, run=date(2025, 3, 18))
    )
    marts.publish_marts(warehouse, raw_df)
    ranked_df, trends_df = (
        mart.filter("run_date = '2025-03-18'") for mart in marts.read_marts(warehouse)
    )
    assert set(
        values(ranked_df, "price_rank", "diff_from_avg", "pct_diff_from_avg")
    ) == {
        (1, Decimal("-9523809523809523.79"), -100),
        (2, Decimal("476190476190476.19"), 5),
    }
    expected_avg = Decimal("9523809523809523.80")
    assert values(trends_df, "avg_price_usd", "price_change_pct") == [
        (expected_avg, None)
    ]


def test_rebuild_overwrites_existing_rows(spark, built):
    marts.publish_marts(
        built, make_raw_df(spark, stored([offer("ZZ1", 7)], run=date(2025, 3, 3)))
    )
    for mart in (built.cheapest_routes, built.price_trends):
        assert values(spark.table(mart.catalog_name), "min_price_usd") == [(7,)]


def test_refreshes_sharing_a_staging_cache_parse_each_batch_once(
    spark, warehouse, monkeypatch
):
    # Synthetic edge cases: a duplicate search, null keys and a null payload.
    edge_cases = [HISTORY[1], stored(FIRST_OFFERS, origin=None, search_id=None)]
    edge_cases.append(stored({}, raw_payload=None))
    parsed_counts, stage = [], marts.stage_for_marts
    monkeypatch.setattr(
        marts,
        "stage_for_marts",
        lambda df: parsed_counts.append(df.count()) or stage(df),
    )
    with Scratch() as scratch:
        staging_cache = marts.StagingCache(scratch)
        for batch in (HISTORY[1:], [HISTORY[0], *edge_cases], []):
            warehouse.raw.append(to_imported_records(make_raw_df(spark, *batch)))
            marts.refresh_marts(warehouse, staged=staging_cache)
    assert parsed_counts == [6, 4, 0]
    rows_with_cache = [values(mart) for mart in marts.read_marts(warehouse)]
    marts.refresh_marts(warehouse)
    assert rows_with_cache == [values(mart) for mart in marts.read_marts(warehouse)]


def get_storage_totals(warehouse):
    by_table = warehouse.storage_report().groupBy("table_name")
    return [row[1:] for row in values(by_table.sum("published_rows", "stored_rows"))]


def test_storage_report_includes_unreferenced_files_and_scans_clean_tables_once(built):
    ranking_table = built.cheapest_routes
    ranking_table.replace(ranking_table.read())
    ranking_table.read().write.partitionBy("run_date").parquet(
        ranking_table.folder.fresh("_draft").path
    )
    assert get_storage_totals(built) == [(9, 27), (7, 7), (5, 5)]
    built.expire(timedelta(0))
    assert get_storage_totals(built) == [(9, 18), (7, 7), (5, 5)]
    # One scan per table, plus one for the uncommitted draft left by another writer.
    assert get_physical_plan(built.storage_report()).count(") Scan parquet") == 4


def test_storage_report_distinguishes_archived_and_updated_rows(
    spark, warehouse, folder
):
    make_raw_df(spark, *HISTORY).write.parquet((folder / "archive").path)
    register_history_archive(warehouse, folder / "archive")
    marts.refresh_marts(warehouse)
    late_search = stored([offer("AA1", 80)], run=date(2025, 3, 10))
    warehouse.raw.append(to_imported_records(make_raw_df(spark, late_search)))
    marts.refresh_marts(warehouse, incremental=True)
    assert get_storage_totals(warehouse) == [(10, 10), (8, 1), (6, 9)]


def test_incremental_refresh_processes_only_new_data_and_matches_full_refresh(built):
    ranking_snapshot = built.cheapest_routes.snapshot()
    trends_snapshot = built.price_trends.snapshot()
    load_late_search(built)
    marts.refresh_marts(built, incremental=True)
    marts.refresh_marts(built, incremental=True)

    assert built.price_trends.snapshot().version == trends_snapshot.version + 1
    assert (
        built.cheapest_routes.read(after_version=ranking_snapshot.version).count() == 1
    )
    rewritten_df = built.price_trends.read(after_version=trends_snapshot.version)
    assert set(values(rewritten_df, "departure_date")) == {(DEPARTURE_DATE,)}
    assert values(rewritten_df.filter("is_new_low"), "avg_price_usd") == [(80,)]

    incremental_rows = [values(mart) for mart in marts.read_marts(built)]
    marts.refresh_marts(built)
    assert incremental_rows == [values(mart) for mart in marts.read_marts(built)]


def test_incremental_refresh_after_unversioned_publish_adds_no_rows(built):
    rows_before = [values(mart) for mart in marts.read_marts(built)]
    marts.publish_marts(built, built.scan_raw())
    marts.refresh_marts(built, incremental=True)
    assert [values(mart) for mart in marts.read_marts(built)] == rows_before


def test_late_arriving_search_upserts_only_changed_rows(spark, warehouse):
    unrelated_searches = [stored([offer("AA1", 50)], f"AAA-R{n}") for n in range(300)]
    import_history(warehouse, make_raw_df(spark, *HISTORY, *unrelated_searches))
    marts.refresh_marts(warehouse)
    load_late_search(warehouse)
    marts.refresh_marts(warehouse, incremental=True)
    trends_table = warehouse.price_trends
    assert values(trends_table.stored().groupBy("version").count()) == [
        (1, 305),
        (2, 4),
    ]
    merged_rows = values(spark.table(trends_table.catalog_name))
    marts.refresh_marts(warehouse)
    assert merged_rows == values(trends_table.read())
