"""SQL expressions that parse the fare service's JSON response into arrays of typed offers and legs.

Any key in a response may be missing or have any type. Callers specify the fields they need, and the
parser skips the rest.
"""

from collections.abc import Iterable, Sequence

from farelake.functions.arrays import let, struct_of
from farelake.functions.json_text import get_json_field, parse_document, parse_object

# Keys of the two offer lists in a response.
BEST = "best_flights"
OTHER = "other_flights"

# JSON path of each field, relative to an offer or to one of its legs.
ITINERARY_PATHS = {"flight_type": "type", "booking_token": "booking_token"}
LEG_PATHS = {
    "from_airport": "departure_airport.id",
    "to_airport": "arrival_airport.id",
    "departure_time": "departure_airport.time",
    "arrival_time": "arrival_airport.time",
    "duration_minutes": "duration",
    "airline": "airline",
    "flight_number": "flight_number",
    "travel_class": "travel_class",
}
_AIRPORT = "struct<id: variant, time: variant>"
_NESTED_LEG_KEYS = {"departure_airport": _AIRPORT, "arrival_airport": _AIRPORT}

_EXACT_PRICE_PATTERN = r"r'^ *[+-]?[0-9]+(\.[0-9]{1,2}0*)? *\z'"
_INTEGER_PATTERN = r"r'^ *[+-]?[0-9]+ *\z'"


def exact_price(value: str) -> str:
    """Cast a JSON number, quoted or not, to money; null if it is non-numeric or needs rounding."""
    amount = f"try_cast({value} AS decimal(18,2))"
    text = f"try_cast({value} AS string)"
    return (
        f"CASE WHEN schema_of_variant({value}) = 'BIGINT' OR {text} RLIKE {_EXACT_PRICE_PATTERN} "
        f"OR schema_of_variant({value}) = 'DOUBLE' AND {amount} = double({text}) THEN {amount} END"
    )


def exact_integer(value: str) -> str:
    """Cast a 32-bit JSON integer, quoted or not, to int; null for anything else, including 95.0."""
    text = f"try_cast({value} AS string)"
    return (
        f"CASE schema_of_variant({value}) WHEN 'BIGINT' THEN try_cast({value} AS int) "
        f"WHEN 'STRING' THEN if({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS int), NULL) END"
    )


def as_text(value: str) -> str:
    """Return a JSON string's content, or any other value as compact JSON with sorted keys.

    Text fields are parsed as variants to keep this consistent. With a string schema, the two
    parsers in `parse_object` would serialize the same object or number differently.
    """
    return f"try_cast({value} AS string)"


def _flights_type(leg_fields: Iterable[str]) -> str:
    keys = dict.fromkeys(LEG_PATHS[name].split(".")[0] for name in leg_fields)
    fields_ddl = ", ".join(
        f"{key}: {_NESTED_LEG_KEYS.get(key, 'variant')}" for key in keys
    )
    return f"flights: array<struct<{fields_ddl}>>"


def _leg_field(leg: str, name: str) -> str:
    value = f"{leg}.{LEG_PATHS[name]}"
    return exact_integer(value) if name == "duration_minutes" else as_text(value)


def itinerary_fields(offer: str, names: Iterable[str]) -> dict[str, str]:
    """Map each itinerary-level field in `names` to the SQL that extracts it from the offer."""
    itinerary_names = [name for name in names if name in ITINERARY_PATHS]
    return {
        name: as_text(f"{offer}.{ITINERARY_PATHS[name]}") for name in itinerary_names
    }


def first_leg_fields(offer: str, names: Iterable[str]) -> dict[str, str]:
    """Map each leg-level field in `names` to the SQL that extracts it from the first leg."""
    first_leg = f"get({offer}.flights, 0)"
    return {name: _leg_field(first_leg, name) for name in names if name in LEG_PATHS}


def all_legs(offer: str, names: Iterable[str]) -> str:
    """Extract the named fields from every leg of an offer."""
    leg = struct_of(**{name: _leg_field("leg", name) for name in names})
    return f"transform({offer}.flights, leg -> {leg})"


def stop_count(offer: str, has_flights_key: str) -> str:
    """Count an offer's stops as its number of legs minus one.

    The result is -1 if `flights` is empty, 0 if the key is missing, and null if it is not an array.
    """
    return f"coalesce(array_size({offer}.flights) - 1, if({has_flights_key}, NULL, 0))"


def offer_value(document: str, list_name: str, position: str, path: str) -> str:
    """Extract the variant at `path` from the offer at `position` in a list; null if missing."""
    return get_json_field(document, f"concat('.{list_name}[', {position}, '].{path}')")


def _is_present(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def _typed_offers(
    list_name: str, fields: Sequence[str], leg_fields: Sequence[str]
) -> str:
    flights = offer_value("document", list_name, "pos", "flights")
    field_exprs = {
        "price_usd": exact_price("offer.price"),
        **first_leg_fields("offer", ["airline"]),
        "offer_pos": "pos",
        **first_leg_fields("offer", ["duration_minutes", *fields]),
        **itinerary_fields("offer", fields),
        "stops": stop_count("offer", f"{flights} IS NOT NULL"),
        "has_price": _is_present("offer.price"),
        "has_duration": _is_present("get(offer.flights, 0).duration"),
    }
    if leg_fields:
        field_exprs["legs"] = all_legs("offer", leg_fields)
    return f"transform(answer.{list_name}, (offer, pos) -> {struct_of(**field_exprs)})"


def offer_lists(
    payload: str,
    list_names: Sequence[str],
    fields: Sequence[str] = (),
    leg_fields: Sequence[str] = (),
) -> str:
    """Parse a payload into a struct with one offer array per list name; null for missing arrays.

    Every offer starts with price_usd, airline and offer_pos, which define its sort order. It also
    has duration_minutes, stops, any extra `fields`, and `legs` if `leg_fields` is given. Malformed
    values become null; has_price and has_duration distinguish them from missing values.
    """
    first_leg_names = [
        name for name in ("airline", "duration_minutes", *fields) if name in LEG_PATHS
    ]
    itinerary_ddl = [
        f"{ITINERARY_PATHS[name]}: variant"
        for name in fields
        if name in ITINERARY_PATHS
    ]
    offer_ddl = ", ".join(
        [
            "price: variant",
            *itinerary_ddl,
            _flights_type([*first_leg_names, *leg_fields]),
        ]
    )
    response = parse_object(
        payload, ", ".join(f"{name}: array<struct<{offer_ddl}>>" for name in list_names)
    )

    # Only the variant document distinguishes missing from malformed legs. Few responses need it.
    has_null_flights = " OR ".join(
        f"exists(answer.{name}, o -> o.flights IS NULL)" for name in list_names
    )
    document = f"if({has_null_flights}, {parse_document(payload)}, NULL)"
    typed_lists = struct_of(
        **{name: _typed_offers(name, fields, leg_fields) for name in list_names}
    )
    return let("answer", response, let("document", document, typed_lists))


def itineraries(payload: str, leg_fields: Sequence[str]) -> str:
    """Extract list_name, offer_pos and legs for every offer in both lists, regardless of price."""
    offer_type = f"array<struct<{_flights_type(leg_fields)}>>"
    legs = all_legs("offer", leg_fields)

    def extract_itineraries(list_name: str) -> str:
        itinerary = struct_of(list_name=f"'{list_name}'", offer_pos="pos", legs=legs)
        return f"coalesce(transform(answer.{list_name}, (offer, pos) -> {itinerary}), array())"

    response = parse_object(payload, f"{BEST}: {offer_type}, {OTHER}: {offer_type}")
    return let(
        "answer",
        response,
        f"concat({extract_itineraries(BEST)}, {extract_itineraries(OTHER)})",
    )
