"""SQL expressions that parse JSON with strict syntax checks but tolerate schema mismatches.

Spark's parsers stop after the first value, so they accept trailing content such as `{} and more`.
To detect this, the text is parsed as an array element between two sentinels. Both sentinels are at
their expected indexes only if the text is exactly one value. They contain the text's hash, so the
input cannot spoof them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from farelake.functions.arrays import let

_SENTINEL_KEY = "farelake_mark"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)


def _wrap_with_sentinels(text: str) -> str:
    sentinel = f"""'{{"{_SENTINEL_KEY}":', xxhash64({text}), '}}'"""
    return f"""concat('{{"items":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""


def _sentinels_match(text: str, *sentinels: str) -> str:
    return " AND ".join(f"{value} = xxhash64({text})" for value in sentinels)


def parse_document(text: str) -> str:
    """Parse text into a variant for `get_json_field`; null unless it is exactly one JSON value."""
    sentinels = (
        f"try_variant_get(parsed, '$.items[{n}].{_SENTINEL_KEY}', 'long')"
        for n in (0, 2)
    )
    parsed = f"try_parse_json({_wrap_with_sentinels(text)})"
    return let(
        "parsed", parsed, f"if({_sentinels_match(text, *sentinels)}, parsed, NULL)"
    )


def get_json_field(document: str, path: str = "''", data_type: str = "variant") -> str:
    """Extract the value at `path`; null if it is missing or cannot be cast to `data_type`.

    `path` is itself a SQL expression, such as `'.error'`.
    """
    return f"try_variant_get({document}, concat('$.items[1]', {path}), '{data_type}')"


def parse_object(text: str, fields_ddl: str) -> str:
    """Parse text into a struct of `fields_ddl`, with null for values that do not match the schema.

    `from_json` is fast because it skips unrequested fields, but one type mismatch can null out a
    whole array. The few affected records fall back to variant parsing, which nulls only the
    mismatched value.
    """
    struct_type = f"struct<{fields_ddl}, {_SENTINEL_KEY}: long>"
    schema = f"items array<{struct_type}>, misfit string"
    parsed = f"from_json({_wrap_with_sentinels(text)}, '{schema}', {_STRICT_OPTIONS})"
    sentinels = (f"get(typed.items, {n}).{_SENTINEL_KEY}" for n in (0, 2))
    is_valid = f"typed.misfit IS NULL AND {_sentinels_match(text, *sentinels)}"
    fast_path = let("typed", parsed, f"if({is_valid}, typed.items[1], NULL)")
    return f"coalesce({fast_path}, {get_json_field(parse_document(text), data_type=struct_type)})"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_column(df: DataFrame, name: str, parse_sql: str) -> DataFrame:
    """Add the result of `parse_sql` as a column that is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. A generator's
    output is never inlined, and filters on other columns are still pushed down to the scan.
    """
    allow_duplicate_keys(df.sparkSession)
    return df.withColumn(name, explode(array(expr(parse_sql))))
