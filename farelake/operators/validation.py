"""Raw table constraints. Parquet does not enforce them, so they are checked before every write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from farelake.functions.identifiers import search_id
from farelake.functions.json_text import parse_document, with_parsed_column
from farelake.schemas import SEARCH_KEY
from farelake.sources.scratch import materialize

# Non-nullable columns of the raw table, and the maximum character lengths of its key columns.
REQUIRED_COLUMNS = ["search_id", *SEARCH_KEY, "raw_payload"]
MAX_LENGTHS = {"search_id": 32, "origin": 10, "destination": 10}


def _exceeds_max_length(column_name: str) -> Column:
    return length(column_name) > MAX_LENGTHS[column_name]


def has_long_code() -> Column:
    """Check whether the origin or destination code exceeds its maximum length.

    This is the only constraint that a record built from a usable response can violate.
    """
    return _exceeds_max_length("origin") | _exceeds_max_length("destination")


def with_violations(records: DataFrame) -> DataFrame:
    """Add a `violations` array with a (column_name, violation) struct per violated constraint."""

    def check_column(column_name: str) -> Column:
        violation = when(col(column_name).isNull(), "not_null")
        if column_name in MAX_LENGTHS:
            violation = violation.when(_exceeds_max_length(column_name), "too_long")
        if column_name == "raw_payload":
            violation = violation.when(~col("_is_json"), "not_json")
        return struct(
            lit(column_name).alias("column_name"), violation.alias("violation")
        )

    violations = F.filter(
        array(*map(check_column, REQUIRED_COLUMNS)), lambda c: c.violation.isNotNull()
    )
    parsed = with_parsed_column(
        records, "_is_json", f"{parse_document('raw_payload')} IS NOT NULL"
    )
    return parsed.withColumn("violations", violations).drop("_is_json")


def find_raw_contract_violations(records: DataFrame) -> DataFrame:
    """Return one row per submitted record and violated constraint."""
    violations = with_violations(records).select(
        "record_id", "batch_id", inline("violations")
    )
    return violations.select("record_id", "column_name", "batch_id", "violation")


def validate_batches(records: DataFrame) -> DataFrame:
    """Count submitted and invalid records per batch, and set `rejected` if any are invalid."""
    return (
        with_violations(records)
        .groupBy("batch_id")
        .agg(
            count("*").alias("submitted"),
            count_if(size("violations") > 0).alias("bad_records"),
        )
        .withColumn("rejected", col("bad_records") > 0)
    )


def filter_accepted_records(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the records from batches that `validate_batches` did not reject."""
    return records.join(validation_results.filter("rejected"), "batch_id", "left_anti")


def build_batch_load_report(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Return per-batch outcome counts for loading the batches into `raw` in ascending order."""
    validation_results = materialize(validate_batches(records))
    id_counts = (
        filter_accepted_records(records, validation_results)
        .groupBy("search_id", "batch_id")
        .count()
    )
    new_id_counts = materialize(id_counts.join(raw, "search_id", "left_anti"))
    first_batches = new_id_counts.groupBy("search_id").agg(
        F.min("batch_id").alias("batch_id")
    )
    inserted = first_batches.groupBy("batch_id").agg(count("*").alias("inserted"))
    unstored = new_id_counts.groupBy("batch_id").agg(F.sum("count").alias("unstored"))
    counts = validation_results.join(inserted, "batch_id", "left").join(
        unstored, "batch_id", "left"
    )
    already_stored = when(col("rejected"), 0).otherwise(
        col("submitted") - col("unstored")
    )
    return counts.fillna(0, ["inserted", "unstored"]).select(
        *validation_results.columns,
        "inserted",
        already_stored.alias("already_stored"),
        (col("unstored") - col("inserted")).alias("repeated"),
    )


def audit_search_ids(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Return records whose ID does not match their search key or collides with another search's.

    A mismatched ID would store a search twice; a collision makes the loader skip a search.
    """
    candidates = records.select("record_id", "search_id", *SEARCH_KEY).dropna()
    stored = raw.join(
        candidates.select("search_id").distinct(), "search_id", "left_semi"
    )
    id_key_pairs = candidates.drop("record_id").unionByName(
        stored.select("search_id", *SEARCH_KEY)
    )
    keys_per_id = id_key_pairs.distinct().groupBy("search_id").count()
    collisions = keys_per_id.filter("count > 1").select(
        "search_id", lit(True).alias("shared_id")
    )
    return (
        candidates.join(materialize(collisions), "search_id", "left")
        .select(
            "record_id",
            "search_id",
            search_id().alias("expected_id"),
            (col("search_id") != search_id()).alias("wrong_id"),
            col("shared_id").isNotNull().alias("shared_id"),
        )
        .filter("wrong_id OR shared_id")
    )
