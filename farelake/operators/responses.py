"""Classification of fare API responses and conversion of successful ones to raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from farelake.functions.arrays import let, struct_of
from farelake.functions.identifiers import search_id
from farelake.functions.json_text import (
    get_json_field,
    parse_document,
    with_parsed_column,
)
from farelake.schemas import SEARCH_KEY

OK = "ok"

# Retryable failures.
TRANSIENT_ERRORS = ("connection", "timeout", "broken_body")
RATE_LIMITED_STATUS = 429
RETRYABLE_OUTCOMES = ("transient", "rate_limited")


def _body_metadata_sql() -> str:
    """Build SQL for a struct describing the response body.

    It holds whether the body is valid JSON, whether it has a top-level error key, and the error
    value if that is a string.
    """
    message_sql = (
        "if(schema_of_variant(error) = 'STRING', try_cast(error AS string), NULL)"
    )
    metadata_sql = struct_of(
        is_json="document IS NOT NULL", has_error="error IS NOT NULL", error=message_sql
    )
    error_sql = get_json_field("document", "'.error'")
    return let(
        "document", parse_document("body"), let("error", error_sql, metadata_sql)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome`, `retryable` and `detail`. A response with no offers still counts as ok."""
    status = col("status")
    error_class = col("error_class")
    body = col("_body")
    bad_request_detail = when(body.has_error, body.error).otherwise(col("body"))
    failure_rules = [
        ("transient", error_class.isin(*TRANSIENT_ERRORS), error_class),
        ("transport_error", error_class.isNotNull() | status.isNull(), error_class),
        ("rate_limited", status == RATE_LIMITED_STATUS, status.cast("string")),
        ("bad_request", status == 400, bad_request_detail),
        ("http_error", status.between(400, 599), status.cast("string")),
        ("bad_json", ~body.is_json, lit(None)),
        ("api_error", body.has_error, body.error),
    ]
    outcome = coalesce(
        *[when(condition, name) for name, condition, _ in failure_rules], lit(OK)
    )
    detail = coalesce(
        *[when(col("outcome") == name, message) for name, _, message in failure_rules]
    )
    return (
        with_parsed_column(responses, "_body", _body_metadata_sql())
        .withColumn("outcome", outcome)
        .withColumns(
            {"retryable": col("outcome").isin(*RETRYABLE_OUTCOMES), "detail": detail}
        )
        .drop("_body")
    )


def is_ok() -> Column:
    """Return whether a classified response was successful."""
    return col("outcome") == OK


def deduplicate_responses(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one classified row per response_id, with its search key, outcome and `extra_cols`.

    Duplicate deliveries are identical rows, so bodies can be dropped before deduplication to avoid
    shuffling them.
    """
    classified = classify_responses(responses)
    return classified.select(
        "response_id", *SEARCH_KEY, "outcome", *extra_cols
    ).distinct()


def to_raw_records(responses: DataFrame) -> DataFrame:
    """Convert successful responses to raw table records, keeping the full body as the payload."""
    return (
        classify_responses(responses)
        .filter(is_ok())
        .select(
            search_id().alias("search_id"),
            *SEARCH_KEY,
            col("body").alias("raw_payload"),
            col("response_id").alias("source_id"),
        )
    )
