import json
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from farelake.operators.staging import (
    OFFER_COLUMNS,
    explode_offers,
    stage_searches,
    staging_faults,
    stg_flights,
)
from tests.support import RUN_TIMESTAMP, offer, make_raw_df, stored, values


def run_staging(spark, *rows, strict=False):
    searches_df = stage_searches(
        make_raw_df(spark, *rows), *OFFER_COLUMNS, strict=strict
    )
    return stg_flights(searches_df, now=RUN_TIMESTAMP)


def parse_json_variants(spark, template, fragments, *column_names):
    """Map each JSON fragment to the column values parsed from the filled template, asserting both parsing paths agree."""
    rows = [
        stored(
            f'{{"best_flights": [{template % fragment}{non_object_suffix}]}}',
            search_id=fragment,
        )
        for fragment in fragments
        for non_object_suffix in ("", ", 7")
    ]
    first_offers_df = explode_offers(make_raw_df(spark, *rows)).filter("offer_pos = 0")
    parsed_rows = set(values(first_offers_df, "search_id", *column_names))
    assert len(parsed_rows) == len(fragments)
    return {fragment: tuple(fields) for fragment, *fields in parsed_rows}


def test_offer_fields_come_from_first_leg(spark):
    first_leg = {
        "airline": "Ada",
        "flight_number": "AD 1",
        "duration": 95,
        "travel_class": "First",
        "departure_airport": {"time": "early"},
        "arrival_airport": {"time": "later"},
    }
    raw_offer = {
        "flights": [first_leg, {"airline": "Bo"}],
        "price": 80,
        "type": "T",
        "booking_token": "K",
    }
    assert values(
        run_staging(spark, stored([raw_offer])), *OFFER_COLUMNS, "_loaded_at"
    ) == [
        ("Ada", "AD 1", "early", "later", 95, "First", 1, 80, "T", "K", RUN_TIMESTAMP)
    ]


def test_deduplication_keeps_first_offer_per_airline_and_price(spark):
    offers = [
        offer("AA9", 100),
        offer("AA1", "100.0"),
        offer("BB1", 100),
        *[{"price": 5}] * 2,
    ]
    assert values(run_staging(spark, stored(offers)), "flight_number") == [
        ("AA9",),
        ("BB1",),
        (None,),
    ]


def test_malformed_offers_are_dropped_before_deduplication(spark):
    offers = [offer("AA1", 100, duration="long"), offer("AA2", 100)]
    assert values(run_staging(spark, stored(offers)), "flight_number") == [("AA2",)]


def test_prices_are_parsed_losslessly_or_rejected(spark):
    valid = {
        "120": "120",
        "120.500": "120.5",
        '" +120.50 "': "120.5",
        '"007"': "7",
        "1.2e2": "120",
        "1E10": "10000000000",
        "1234567890123456.78": "1234567890123456.78",
        "9999999999999999.99": "9999999999999999.99",
    }
    unpriced = {"null": None, "0": 0, "-5": -5}
    malformed = [
        *[
            "1.005",
            "120.000000000000000001",
            "10000000000000000",
            "1e-3",
            "1e400",
            "true",
            "{}",
        ],
        *[
            '"1e2"',
            '"1,120"',
            '"$120"',
            '""',
            '"120\\n"',
            '"\\t120"',
            '"١٢٠"',
            '"NaN"',
            "[120]",
        ],
    ]
    assert parse_json_variants(
        spark, '{"price": %s}', [*valid, *unpriced, *malformed], "price_usd", "fate"
    ) == {
        **{text: (Decimal(amount), "staged") for text, amount in valid.items()},
        **{text: (amount, "unpriced") for text, amount in unpriced.items()},
        **{text: (None, "malformed") for text in malformed},
    }


def test_durations_must_be_written_as_integers(spark):
    valid = {"95": 95, '" 95 "': 95, "-2147483648": -(2**31), "null": None}
    malformed = ["95.0", "1e2", '"95.0"', "2147483648", '"95 min"', '""', "true", "[]"]
    template = '{"price": 1, "flights": [{"duration": %s}, {"duration": "never read"}]}'
    assert parse_json_variants(
        spark, template, [*valid, *malformed], "duration_minutes", "fate"
    ) == {
        **{text: (minutes, "staged") for text, minutes in valid.items()},
        **{text: (None, "malformed") for text in malformed},
    }


def test_stops_distinguish_missing_empty_and_malformed_legs(spark):
    expected = {
        '"other": 1': (0, "staged"),
        '"flights": []': (-1, "staged"),
        '"flights": [null, 3, {}]': (2, "staged"),
        '"flights": null': (None, "malformed"),
        '"flights": {}': (None, "malformed"),
        '"flights": ""': (None, "malformed"),
    }
    assert (
        parse_json_variants(spark, '{"price": 1, %s}', expected, "stops", "fate")
        == expected
    )


def test_duplicate_json_key_uses_last_value(spark):
    expected = {'"price": 1, "price": 2': (2,), '"price": 1, "Price": 2': (1,)}
    assert parse_json_variants(spark, "{%s}", expected, "price_usd") == expected


def test_non_string_values_are_coerced_to_json_text(spark):
    expected = {
        "7": ("7",),
        "true": ("true",),
        "[1, 2]": ("[1,2]",),
        '"\\u00e9 "': ("é ",),
    }
    assert (
        parse_json_variants(
            spark, '{"flights": [{"airline": %s}]}', expected, "airline"
        )
        == expected
    )


def test_payload_that_is_not_a_single_json_object_yields_no_offers(spark):
    valid = '{"best_flights": [{"price": 5}]}'
    # Deliberately corrupted for the test.
    payloads = [
        valid[:-1],
        valid + "}",
        f"{valid} {valid}",
        f"{valid},{valid}",
        f"{valid}]}}",
        "",
    ]
    payloads += [
        f"[{valid}]",
        json.dumps(valid),
        valid.replace('"', "'"),
        valid[:-1] + ',"a":NaN}',
    ]
    assert run_staging(
        spark, *[stored(payload) for payload in payloads], strict=True
    ).isEmpty()


@pytest.mark.parametrize(
    ("payload", "fault"),
    [
        ({"best_flights": None}, (None, "best_flights", "null")),
        ({"best_flights": "none"}, (None, "best_flights", '"none"')),
        ([1, {"price": "N/A"}], (1, "price", '"N/A"')),
        ([offer("AA1", 0, duration=12.5)], (0, "duration", "12.5")),
        ([{"flights": None}], (0, "flights", "null")),
    ],
)
def test_strict_staging_raises_on_reported_validation_errors(spark, payload, fault):
    row = stored(payload)
    assert values(
        staging_faults(make_raw_df(spark, row)), "offer_pos", "fault", "value"
    ) == [fault]
    with pytest.raises(PySparkException, match=row["search_id"]):
        run_staging(spark, row, strict=True).collect()


def test_strict_staging_tolerates_unpriced_or_missing_offers(spark):
    rows = [stored([1, None, {"price": 2}, {"price": -2}]), stored({}), stored("[]")]
    assert staging_faults(make_raw_df(spark, *rows)).isEmpty()
    assert values(run_staging(spark, *rows, strict=True), "price_usd") == [(2,)]


def test_large_offer_array_is_staged_without_truncation(spark):
    offers = [offer(f"A{i % 2}", 1 + i // 4) for i in range(40_000)]
    assert run_staging(spark, stored(offers)).count() == 20_000


def reference_staging(payload):
    """Compute the expected staged (airline, price, duration, stops) tuples in plain Python."""

    def get_field(value, key, default=None):
        return value.get(key, default) if isinstance(value, dict) else default

    unique_offers = {}
    raw_offers = get_field(payload, "best_flights")
    for raw_offer in raw_offers if isinstance(raw_offers, list) else []:
        legs = get_field(raw_offer, "flights", [None])
        price = get_field(raw_offer, "price")
        if not isinstance(legs, list) or not re.fullmatch(
            r" *[+-]?\d+(\.\d+)? *", str(price)
        ):
            continue
        price = Decimal(str(price))
        first_leg = legs[0] if legs else None
        duration = get_field(first_leg, "duration")
        if duration is not None:
            if (
                not re.fullmatch(r" *[+-]?\d+ *", str(duration))
                or abs(int(duration)) >= 2**31
            ):
                continue
            duration = int(duration)
        if 0 < price < 10**16 and price == round(price, 2):
            unique_offers.setdefault(
                (get_field(first_leg, "airline"), price), (duration, len(legs) - 1)
            )
    return {(*key, *fields) for key, fields in unique_offers.items()}


MALFORMED_VALUES = st.sampled_from([None, True, 3, 2.5, "", "x", [], {}, [[]]])
NUMERIC_VALUES = st.sampled_from(
    [1, 2, 2.0, 2.5, 2.505, 0, -1, 2**31, 10**16, "2", " 2.50 ", "+1", "2 2"]
)
LEGS = st.fixed_dictionaries(
    {},
    optional={
        "airline": st.sampled_from(["A", "a", "", None]),
        "duration": NUMERIC_VALUES | MALFORMED_VALUES,
    },
)
OFFERS = st.fixed_dictionaries(
    {"price": NUMERIC_VALUES | MALFORMED_VALUES},
    optional={
        "flights": st.lists(LEGS | MALFORMED_VALUES, max_size=3) | MALFORMED_VALUES
    },
)
PAYLOADS = st.fixed_dictionaries(
    {
        "best_flights": st.lists(OFFERS, min_size=3, max_size=8)
        | st.lists(OFFERS | MALFORMED_VALUES)
        | MALFORMED_VALUES
    }
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(PAYLOADS, min_size=40, max_size=40))
def test_staging_matches_python_reference_implementation(spark, payloads):
    rows = [stored(payload, search_id=str(i)) for i, payload in enumerate(payloads)]
    column_names = ["search_id", "airline", "price_usd", "duration_minutes", "stops"]
    actual = values(run_staging(spark, *rows), *column_names)
    expected = {
        (str(i), *fields)
        for i, payload in enumerate(payloads)
        for fields in reference_staging(payload)
    }
    assert len(actual) == len(expected) and set(actual) == expected
