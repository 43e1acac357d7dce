import re
from datetime import date

import pytest

from farelake.functions.identifiers import search_id
from farelake.operators.validation import find_raw_contract_violations
from farelake.plans import loading
from farelake.queries.inputs import INPUT_SCHEMAS
from farelake.sources.warehouse import Warehouse
from tests.support import (
    make_df,
    get_physical_plan,
    make_raw_df,
    response,
    make_responses_df,
    stored,
    values,
)


def record(record_id, batch_id, search_id, payload="{}", **overrides):
    return stored(
        payload,
        search_id=search_id,
        record_id=record_id,
        batch_id=batch_id,
        **overrides
    )


def make_records_df(spark, *rows):
    return make_df(spark, INPUT_SCHEMAS["load_records"], rows)


def get_stored_ids(warehouse):
    return values(warehouse.scan_raw(), "search_id", "source_id")


def test_search_id_matches_hash_used_in_stored_data(spark):
    searches = [
        stored({}, route, date(2025, 3, 1)) for route in ("AB-C", "A-BC", "Ünï-")
    ]
    ids = values(make_raw_df(spark, *searches).select("search_id", search_id()))
    assert (
        all(hashlib_id == spark_id for hashlib_id, spark_id in ids)
        and len(set(ids)) == 2
    )


def test_validation_measures_length_in_characters_and_reports_all_violations(spark):
    valid_record = record(1, 1, "", "null", origin="\U0001f6eb" * 10, destination="")
    invalid_record = record(2, 1, "x" * 33, "{} {}", origin=None, destination=" " * 11)
    assert values(
        find_raw_contract_violations(
            make_records_df(spark, valid_record, invalid_record)
        )
    ) == [
        (2, "destination", 1, "too_long"),
        (2, "origin", 1, "not_null"),
        (2, "raw_payload", 1, "not_json"),
        (2, "search_id", 1, "too_long"),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, loading.MAX_BROADCAST_IDS])
def test_load_keeps_first_record_per_id_ignoring_rejected_batches(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(loading, "MAX_BROADCAST_IDS", broadcast_limit)
    loading.import_history(warehouse, make_raw_df(spark, stored({}, search_id="old")))
    records_df = make_records_df(
        spark,
        record(1, 1, "a"),
        record(2, 1, None),
        record(3, 3, "a"),
        record(4, 2, "a"),
        record(5, 2, "a"),
        record(6, 2, "A"),
        record(7, 2, "old", run=date(2025, 1, 1)),
    )
    first_load, second_load = (
        loading.load_batches(warehouse, records_df) for _ in range(2)
    )
    assert (first_load.inserted, second_load.inserted) == (2, 0)
    assert values(first_load.rejected) == [(1, 2, 1)]
    assert get_stored_ids(warehouse) == [("A", 6), ("a", 4), ("old", None)]
    assert warehouse.raw.snapshot().version == 2
    (load_time,) = set(values(warehouse.raw.read(after_version=1), "pulled_at"))
    assert load_time != (None,)


def test_empty_batch_writes_nothing(spark, warehouse):
    assert loading.load_batches(warehouse, make_records_df(spark)).inserted == 0
    assert not warehouse.raw.folder.exists()


def test_load_skips_ids_committed_by_concurrent_writer(spark, warehouse):
    concurrent_loads = []

    def inject_concurrent_load_once(table, df):
        if not concurrent_loads:
            overlapping_df = make_records_df(
                spark, record(8, 1, "b"), record(9, 1, "c")
            )
            concurrent_loads.append(loading.load_batches(warehouse, overlapping_df))

    slow_warehouse = Warehouse(
        spark, warehouse.root.path, warehouse.layers, inject_concurrent_load_once
    )
    result = loading.load_batches(
        slow_warehouse, make_records_df(spark, record(1, 1, "a"), record(2, 1, "b"))
    )
    assert (concurrent_loads[0].inserted, result.inserted) == (2, 1)
    assert get_stored_ids(warehouse) == [("a", 1), ("b", 8), ("c", 9)]


def test_load_responses_is_idempotent_and_quarantines_long_codes_once(spark, warehouse):
    loading.import_history(
        warehouse, make_raw_df(spark, stored({}, "AB-C", search_id="old"))
    )
    long_code_response = response(5, route="ELEVEN LONG-BBB")
    responses_df = make_responses_df(
        spark,
        response(1, route="AB-C"),
        response(2, 503, route="A-BC"),
        response(3, body=' {"a" : 1}', route="A-BC", seconds=9),
        response(4, route="A-BC"),
        long_code_response,
        long_code_response,
    )
    assert [loading.load_responses(warehouse, responses_df) for _ in range(2)] == [1, 0]
    inserted_df = warehouse.raw.read(after_version=1)
    assert values(inserted_df, "source_id", "raw_payload") == [(3, ' {"a" : 1}')]
    assert values(warehouse.long_codes.read(), "source_id") == [(5,)]


def test_deduplication_shuffles_no_payloads_and_rejoins_the_correct_ones(
    spark, warehouse, monkeypatch
):
    plans, with_payload = [], loading.with_payload

    def with_payload_spy(deduplicated_df, payloads_df):
        plans.append(get_physical_plan(deduplicated_df))
        return with_payload(deduplicated_df, payloads_df)

    monkeypatch.setattr(loading, "with_payload", with_payload_spy)
    responses = [
        response(1, 503, "[0]"),
        response(1, body="[1]"),
        response(1, body="[1]"),
    ]
    assert (
        loading.load_responses(
            warehouse, make_responses_df(spark, *responses, response(2))
        )
        == 1
    )
    assert values(warehouse.scan_raw(), "source_id", "raw_payload") == [(1, "[1]")]
    exchanges = re.findall(r"\) Exchange\nInput .*", plans[0])
    assert exchanges and not any(
        re.search(r"\b(body|raw_payload)#", exchange) for exchange in exchanges
    )


def test_load_handles_extreme_dates(spark, warehouse):
    responses_df = make_responses_df(
        spark, response(1, run=date(1, 1, 2), departure=date.max)
    )
    assert [loading.load_responses(warehouse, responses_df) for _ in range(2)] == [1, 0]
    assert warehouse.raw.snapshot().dates == [date(1, 1, 2)]
