"""Valid JSON text holds exactly one JSON value. The inputs here are deliberately malformed."""

import json

import pytest
from pyspark.errors import PySparkException

from farelake.analytics.payload_profile import payload_key_profile
from farelake.functions.json_text import _SENTINEL_KEY
from farelake.operators.responses import classify_responses
from farelake.operators.staging import flatten_offers, stage_searches
from farelake.operators.validation import find_raw_contract_violations
from farelake.schemas import TEXT, columns
from farelake.sources.landing import parse_lines
from tests.support import (
    make_df,
    make_raw_df,
    response,
    make_responses_df,
    stored,
    values,
)

CALL = {
    **response(1),
    "fetched_at": "2025-03-02T08:00:00Z",
    "best_flights": [{"price": 5}],
}
VALID_JSON = json.dumps(CALL, default=str)
MARKER_JSON = json.dumps({_SENTINEL_KEY: 0})
INVALID_JSON = [
    f'1],"items":[{VALID_JSON}',
    f'1],"items":[{MARKER_JSON},{VALID_JSON}',
    f'{VALID_JSON}],"other":[2',
    f"{VALID_JSON},{MARKER_JSON}",
    f"{VALID_JSON},{MARKER_JSON}]}}",
    f"{VALID_JSON},{VALID_JSON}",
]
TEXTS = [
    VALID_JSON,
    json.dumps({**CALL, _SENTINEL_KEY: "its own key"}, default=str),
    *INVALID_JSON,
]


def test_rejects_wrapper_escape_and_sentinel_injection(spark):
    responses_df = make_responses_df(
        spark, *(response(n, body=text) for n, text in enumerate(TEXTS))
    )
    outcomes = values(classify_responses(responses_df), "response_id", "outcome")
    assert [outcome for _, outcome in outcomes] == ["ok", "ok"] + ["bad_json"] * len(
        INVALID_JSON
    )

    raw_df = make_raw_df(
        spark, *(stored(text, search_id=str(n)) for n, text in enumerate(TEXTS))
    )
    assert values(flatten_offers(stage_searches(raw_df)), "search_id") == [
        ("0",),
        ("1",),
    ]
    records_df = raw_df.selectExpr(
        "*", "bigint(search_id) AS record_id", "1L AS batch_id"
    )
    violations = values(find_raw_contract_violations(records_df), "record_id")
    assert violations == [(n,) for n in range(2, len(TEXTS))]

    lines_df = parse_lines(
        make_df(spark, columns(value=TEXT), ({"value": text} for text in TEXTS))
    )
    assert values(lines_df.filter("NOT is_good"), "bad_line") == sorted(
        zip(INVALID_JSON)
    )


def test_value_serialization_is_independent_of_sibling_elements(spark):
    offer = (
        '{"price": 5, "type": 12345678.50, "flights": [{"airline": {"b":1, "a":2.50}}]}'
    )
    raw_df = make_raw_df(
        spark,
        *(stored(f'{{"best_flights": [{offer}{suffix}]}}') for suffix in ("", ", 7")),
    )
    offers_df = flatten_offers(stage_searches(raw_df, "flight_type"))
    assert (
        values(offers_df, "airline", "flight_type")
        == [('{"a":2.5,"b":1}', "12345678.5")] * 2
    )


def test_payload_profile_raises_on_excessive_nesting(spark):
    with pytest.raises(PySparkException, match="nested too deeply"):
        payload_key_profile(
            make_raw_df(spark, stored("[" * 200_000 + "]" * 200_000))
        ).collect()
