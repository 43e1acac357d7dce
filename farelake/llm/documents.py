"""Column expressions and joins shared by the document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

ROW_KEY = ["doc", "text_hash"]
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster `lower` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` refers to it for each element of an array."""
    return transform(array(value), func)[0]


def wide_hash(*values: Column) -> list[Column]:
    """Return a 128-bit hash as `high` and `low`. 64-bit hashes collide among billions of values."""
    return [xxhash64(*values).alias("high"), xxhash64(lit("low"), *values).alias("low")]


def row_key() -> list[Column]:
    """Build a composite row key that tolerates duplicate and null ids. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [doc_id.alias("doc"), xxhash64(text_or_empty()).alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_row_key(docs: DataFrame, annotations: DataFrame, name: str) -> DataFrame:
    """Left-join `annotations` on `ROW_KEY` as the struct column `name`, null if unmatched."""
    structs = annotations.select(struct(*annotations.columns).alias(name))
    join_condition = [key == col(name)[field] for key, field in zip(row_key(), ROW_KEY)]
    return docs.join(structs, join_condition, "left")


def revise(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that may drop rows or change text, preserving the columns of `docs`.

    Columns other than `doc_id` and `text` are nested in a struct so they cannot collide with the
    operator's output. `n_chars`, if present, is recomputed for rows whose text changed.
    """
    passthrough = struct("*").withField("text", xxhash64("text")).alias("rest")
    revised = operator(docs.select("doc_id", "text", passthrough))
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        unchanged = xxhash64("text") == col("rest.text")
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(unchanged, col("rest.n_chars")).otherwise(
            text_length
        )
    return revised.select(
        *(updated_columns.get(c, col("rest")[c]).alias(c) for c in docs.columns)
    )
