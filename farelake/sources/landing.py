"""Parsing and serialization of the JSON Lines responses that collectors write to the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import DataType

from farelake.functions.json_text import (
    get_json_field,
    parse_document,
    with_parsed_column,
)
from farelake.functions.times import ISO_DATE
from farelake.schemas import (
    DATE,
    INT,
    LONG,
    RESPONSE_SCHEMA,
    SEARCH_KEY,
    TEXT,
    TIMESTAMP,
)
from farelake.sources.folders import Folder

# Spark's default format would truncate timestamps to milliseconds.
JSON_LINES_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
REQUIRED_FIELDS = ["response_id", *SEARCH_KEY, "fetched_at"]

_ISO_TIMESTAMP_PATTERN = (
    rf"^({ISO_DATE}T[0-9]{{2}}:[0-9]{{2}})(:[0-9]{{2}}(?:\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)
_JSON_TYPES = {
    INT: "BIGINT",
    LONG: "BIGINT",
    TEXT: "STRING",
    DATE: "STRING",
    TIMESTAMP: "STRING",
}


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to `data_type`, returning null on a type mismatch.

    Spark's JSON reader would coerce the value instead.
    """
    text = value.try_cast("string")
    if data_type == DATE:
        text = when(text.rlike(rf"^{ISO_DATE}\z"), text)
    elif data_type == TIMESTAMP:
        prefix, seconds, offset = (
            regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
        )
        normalized = concat(
            prefix, when(seconds == "", ":00").otherwise(seconds), offset
        )
        text = when(prefix != "", normalized)
    return when(
        schema_of_variant(value) == _JSON_TYPES[data_type], text.try_cast(data_type)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse batch or streaming text lines and validate them against the response schema.

    Valid lines yield typed values. Invalid lines yield nulls, with the raw text in `bad_line`.
    Blank lines are skipped.
    """
    variant_schema = (
        "struct<"
        + ", ".join(f"{name}: variant" for name in RESPONSE_SCHEMA.names)
        + ">"
    )
    parsed_json = get_json_field(parse_document("value"), data_type=variant_schema)
    typed_df = with_parsed_column(
        lines_df.filter(trim("value") != ""), "given", parsed_json
    ).withColumns(
        {
            c.name: _strict_cast(col("given")[c.name], c.dataType)
            for c in RESPONSE_SCHEMA
        }
    )

    is_valid = lit(True)
    for name in RESPONSE_SCHEMA.names:
        value = col("given")[name]
        is_allowed_null = lit(name not in REQUIRED_FIELDS) & (
            value.isNull() | is_variant_null(value)
        )
        is_valid &= col(name).isNotNull() | is_allowed_null
    return typed_df.withColumn("is_good", is_valid).select(
        *[
            when(col("is_good"), col(name)).alias(name)
            for name in RESPONSE_SCHEMA.names
        ],
        "is_good",
        when(~col("is_good"), col("value")).alias("bad_line"),
    )


def read_responses(landing_folder: Folder) -> DataFrame:
    """Recursively read and parse all files in a landing folder."""
    return parse_lines(
        landing_folder.spark.read.options(**TEXT_OPTIONS).text(landing_folder.path)
    )


def to_json_line() -> Column:
    """Serialize a response as a JSON line in the format that collectors write."""
    return to_json(struct(*RESPONSE_SCHEMA.names), JSON_LINES_OPTIONS)
