"""Parsing of raw JSON payloads into typed, deduplicated offers with valid prices.

All offers for a search arrive in one row, so they are validated, sorted and deduplicated within that
row. Staging needs no shuffle, is unaffected by key skew, and runs unchanged on streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, inline, lit

from farelake.functions.arrays import flag_first, keep_first, let, struct_of
from farelake.functions.json_text import (
    get_json_field,
    parse_document,
    with_parsed_column,
)
from farelake.functions.payload import BEST, offer_lists, offer_value
from farelake.schemas import SEARCH_KEY

OFFER_COLUMNS = [
    "airline",
    "flight_number",
    "departure_time",
    "arrival_time",
    "duration_minutes",
    "travel_class",
    "stops",
    "price_usd",
    "flight_type",
    "booking_token",
]
STAGING_OUTCOMES = ["malformed", "unpriced", "duplicate", "staged"]

_OFFER_DEDUP_KEY = ["price_usd", "airline"]
# Per field: the SQL condition that marks an offer `o` as malformed, and the invalid value's JSON path.
_MALFORMED_FIELD_RULES = {
    "price": ("o.price_usd IS NULL AND o.has_price", "price"),
    "duration": (
        "o.duration_minutes IS NULL AND o.has_duration",
        "flights[0].duration",
    ),
    "flights": ("o.stops IS NULL", "flights"),
}
_IS_MALFORMED_SQL = (
    "("
    + " OR ".join(condition for condition, _ in _MALFORMED_FIELD_RULES.values())
    + ")"
)
_IS_VALID_SQL = f"(NOT {_IS_MALFORMED_SQL} AND coalesce(o.price_usd > 0, false))"


def valid_offers_sql(offers_sql: str) -> str:
    """Build SQL that keeps well-formed offers with a positive price."""
    return f"filter({offers_sql}, o -> {_IS_VALID_SQL})"


def dedupe_offers_sql(offers_sql: str) -> str:
    """Build SQL that keeps the first offer per airline and price, sorted by ascending price."""
    return keep_first(offers_sql, _OFFER_DEDUP_KEY)


def staged_offers(offers_sql: str) -> str:
    """Build SQL for the valid, deduplicated offers, yielding an empty array instead of null."""
    return f"coalesce({dedupe_offers_sql(valid_offers_sql(offers_sql))}, array())"


def _best_offers_sql(fields: Sequence[str], leg_fields: Sequence[str] = ()) -> str:
    return f"{offer_lists('raw_payload', [BEST], fields, leg_fields)}.{BEST}"


def _staged(fields: Sequence[str], leg_fields: Sequence[str], strict: bool) -> str:
    offers_sql = _best_offers_sql(fields, leg_fields)
    if strict:
        raw_offers_sql = get_json_field(parse_document("raw_payload"), f"'.{BEST}'")
        has_malformed_sql = f"coalesce(exists(listed, o -> {_IS_MALFORMED_SQL}), {raw_offers_sql} IS NOT NULL)"
        error_sql = "raise_error(concat('Malformed offers in search ', search_id))"
        offers_sql = let(
            "listed", offers_sql, f"if({has_malformed_sql}, {error_sql}, listed)"
        )
    return staged_offers(offers_sql)


def stage_searches(
    raw: DataFrame, *fields: str, leg_fields: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Replace each search's payload with `offers`, an array of staged offers, cheapest first.

    Offers always include price_usd, airline, duration_minutes and stops. Additional `fields`, and
    `leg_fields` for each entry in `legs`, are parsed only on request. Malformed offers are dropped,
    or fail the query if `strict` is set.
    """
    return with_parsed_column(raw, "offers", _staged(fields, leg_fields, strict)).drop(
        "raw_payload"
    )


def flatten_offers(searches: DataFrame) -> DataFrame:
    """Explode `offers` into one row per offer, keeping the search columns."""
    return searches.select("*", inline("offers")).drop("offers")


def lowest_price_by(field: str) -> Column:
    """Return a search's lowest price per non-null value of an offer field, ordered by that value."""
    non_null_sql = f"filter(offers, o -> o.{field} IS NOT NULL)"
    entry_sql = struct_of(**{field: f"o.{field}"}, price_usd="o.price_usd")
    return expr(keep_first(f"transform({non_null_sql}, o -> {entry_sql})", [field]))


def add_loaded_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `_loaded_at`, set to `now` if given and to the query's current timestamp otherwise."""
    return df.withColumn("_loaded_at", current_timestamp() if now is None else lit(now))


def stg_flights(searches: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the staging view's rows from searches staged with all `OFFER_COLUMNS`."""
    offers = flatten_offers(searches).select("search_id", *SEARCH_KEY, *OFFER_COLUMNS)
    return add_loaded_at(offers, now)


def staging_view_sql(raw_table: str, strict: bool = False) -> str:
    """Build the SQL that defines the staging view over a raw catalog table."""
    select_list = ", ".join(["search_id", *SEARCH_KEY, *OFFER_COLUMNS])
    return (
        f"SELECT {select_list}, current_timestamp() AS _loaded_at FROM {raw_table} "
        f"LATERAL VIEW inline({_staged(OFFER_COLUMNS, (), strict)}) offers"
    )


def stage_searches_with_outcomes(raw: DataFrame, *fields: str) -> DataFrame:
    """Stage like `stage_searches` and add `traced`: each input `offer` with its outcome (`fate`)."""
    flagged_sql = flag_first(valid_offers_sql("listed"), _OFFER_DEDUP_KEY)
    valid_entry = struct_of(
        offer="f.item", fate="if(f.is_first, 'staged', 'duplicate')"
    )
    invalid_entry = struct_of(
        offer="o", fate=f"if({_IS_MALFORMED_SQL}, 'malformed', 'unpriced')"
    )
    invalid_sql = f"filter(listed, o -> NOT {_IS_VALID_SQL})"
    entries_sql = f"concat(transform({flagged_sql}, f -> {valid_entry}), transform({invalid_sql}, o -> {invalid_entry}))"
    outcomes_sql = let(
        "listed", _best_offers_sql(fields), f"coalesce({entries_sql}, array())"
    )
    staged_offers = F.filter("traced", lambda entry: entry.fate == "staged").offer
    return (
        with_parsed_column(raw, "traced", outcomes_sql)
        .withColumn("offers", staged_offers)
        .drop("raw_payload")
    )


def explode_offers(raw: DataFrame) -> DataFrame:
    """Return one row per input offer, with its parseable fields and staging outcome."""
    offer_fields = [
        "offer_pos",
        "airline",
        "flight_number",
        "duration_minutes",
        "stops",
        "price_usd",
    ]
    return (
        stage_searches_with_outcomes(raw, "flight_number")
        .select("search_id", inline("traced"))
        .select("search_id", *[f"offer.{name}" for name in offer_fields], "fate")
    )


def staging_faults(raw: DataFrame) -> DataFrame:
    """Return one row per value that would fail strict staging, with its position and JSON text.

    Only the few payloads that may be malformed are parsed again to extract the invalid values.
    """

    def build_error_sql(position: str, name: str, value: str) -> str:
        return struct_of(
            offer_pos=position, fault=f"'{name}'", value=f"to_json({value})"
        )

    def build_field_error_sql(name: str, condition: str, path: str) -> str:
        value = offer_value("document", BEST, "o.offer_pos", path)
        return build_error_sql("o.offer_pos", name, f"if({condition}, {value}, NULL)")

    field_errors_sql = ", ".join(
        build_field_error_sql(name, *rule)
        for name, rule in _MALFORMED_FIELD_RULES.items()
    )
    offer_errors_sql = f"flatten(transform(malformed, o -> array({field_errors_sql})))"
    list_error_sql = build_error_sql(
        "int(NULL)", BEST, get_json_field("document", f"'.{BEST}'")
    )
    errors_sql = f"coalesce({offer_errors_sql}, array({list_error_sql}))"
    errors = expr(let("document", parse_document("raw_payload"), errors_sql))
    return (
        with_parsed_column(
            raw,
            "malformed",
            f"filter({_best_offers_sql(())}, o -> {_IS_MALFORMED_SQL})",
        )
        .filter("malformed IS NULL OR size(malformed) > 0")
        .select("search_id", inline(errors), "run_date")
        .filter(col("value").isNotNull())
    )
