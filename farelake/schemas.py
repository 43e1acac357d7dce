"""Key columns and table schemas shared across the library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROUTE_KEY = ["origin", "destination"]
SERIES_KEY = [*ROUTE_KEY, "departure_date"]
SEARCH_KEY = [*SERIES_KEY, "run_date"]

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SEARCH_KEY_TYPES = {
    "origin": TEXT,
    "destination": TEXT,
    "departure_date": DATE,
    "run_date": DATE,
}

STORED_SEARCH_SCHEMA = columns(
    search_id=TEXT, **SEARCH_KEY_TYPES, raw_payload=TEXT, pulled_at=TIMESTAMP
)

# source_id identifies a row's source response or submitted record. It is null for imported rows.
RAW_SCHEMA = StructType([*STORED_SEARCH_SCHEMA, *columns(source_id=LONG)])

RAW_RECORD_SCHEMA = StructType(
    [field for field in RAW_SCHEMA if field.name != "pulled_at"]
)

STAGING_ERROR_SCHEMA = columns(
    search_id=TEXT, offer_pos=INT, fault=TEXT, value=TEXT, run_date=DATE
)

RESPONSE_SCHEMA = columns(
    response_id=LONG,
    **SEARCH_KEY_TYPES,
    status=INT,
    body=TEXT,
    error_class=TEXT,
    elapsed_ms=INT,
    fetched_at=TIMESTAMP,
)

CALL_SCHEMA = StructType([*RESPONSE_SCHEMA, *columns(attempt=INT, is_last=BOOLEAN)])

CALL_COUNT_SCHEMA = columns(call_date=DATE, calls=LONG)

RANKED_OFFER_SCHEMA = columns(
    **SEARCH_KEY_TYPES,
    airline=TEXT,
    flight_number=TEXT,
    duration_minutes=INT,
    stops=INT,
    travel_class=TEXT,
    price_usd=MONEY,
    price_rank=LONG,
    avg_price_usd=MONEY,
    min_price_usd=MONEY,
    max_price_usd=MONEY,
    diff_from_avg=MONEY,
    pct_diff_from_avg=MONEY,
)

PRICE_TREND_SCHEMA = columns(
    **SEARCH_KEY_TYPES,
    avg_price_usd=MONEY,
    min_price_usd=MONEY,
    offer_count=LONG,
    prev_day_avg_price=MONEY,
    price_change_usd=MONEY,
    price_change_pct=MONEY,
    all_time_min_price=MONEY,
    is_new_low=BOOLEAN,
)
