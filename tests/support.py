"""Test data builders and result comparison helpers. All flight data is synthetic."""

import contextlib
import hashlib
import io
import json
import math
from datetime import date, datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.queries.definitions import load_query_sql
from farelake.queries.inputs import INPUT_SCHEMAS
from farelake.schemas import RESPONSE_SCHEMA, STORED_SEARCH_SCHEMA

RUN_DATE = date(2025, 3, 2)
DEPARTURE_DATE = date(2025, 4, 1)
RUN_TIMESTAMP = datetime(2025, 3, 2, 8, tzinfo=timezone.utc)


def offer(flight_number, price, **leg_fields):
    """Build a nonstop offer, using the first two letters of the flight number as the airline."""
    return {
        "price": price,
        "flights": [
            {"airline": flight_number[:2], "flight_number": flight_number, **leg_fields}
        ],
    }


def search_key(route="AAA-BBB", run=RUN_DATE, departure=DEPARTURE_DATE):
    origin, destination = route.split("-")
    return dict(
        origin=origin, destination=destination, departure_date=departure, run_date=run
    )


def stored(
    payload, route="AAA-BBB", run=RUN_DATE, departure=DEPARTURE_DATE, **overrides
):
    """Build a stored search record. `payload` is a string, a dict, or a list of best offers."""
    if isinstance(payload, list):
        payload = {"best_flights": payload}
    key = search_key(route, run, departure)
    return {
        "search_id": hashlib.md5("".join(map(str, key.values())).encode()).hexdigest(),
        **key,
        "raw_payload": payload if isinstance(payload, str) else json.dumps(payload),
        "pulled_at": RUN_TIMESTAMP,
        **overrides,
    }


def response(
    response_id, status=200, body="{}", error_class=None, seconds=0, **search_kwargs
):
    """Build a call log record fetched `seconds` after `RUN_TIMESTAMP`."""
    return {
        "response_id": response_id,
        **search_key(**search_kwargs),
        "status": status,
        "body": body,
        "error_class": error_class,
        "fetched_at": RUN_TIMESTAMP + timedelta(seconds=seconds),
    }


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark, *rows):
    return make_df(spark, STORED_SEARCH_SCHEMA, rows)


def make_responses_df(spark, *rows):
    return make_df(spark, RESPONSE_SCHEMA, rows)


def make_routes_df(spark, *routes):
    return make_df(spark, INPUT_SCHEMAS["routes"], map(search_key, routes))


def _sorted_rows(table):
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def values(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sorted_rows(df.select(*columns or ["*"]).toArrow())


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have equal schemas and rows, ignoring row order and float error."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                map(_approx_equal, actual_row, expected_row)
            ), f"{actual_row} is not {expected_row}"


def _approx_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(connection, query_name):
    """Run the named reference SQL query and return the result as an Arrow table."""
    return connection.sql(load_query_sql(query_name)).to_arrow_table()
