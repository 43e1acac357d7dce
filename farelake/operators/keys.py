"""Generic key-based operations that tolerate data skew."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by `order_by`.

    Spark applies the limit in every task before the shuffle, so a hot key sends at most `limit` rows
    from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys` using null-safe equality."""
    join_key = struct(*keys)
    right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(right, "_key").drop("_key")


def distinct_dates(df: DataFrame, column: str = "run_date") -> list[date]:
    """Return the distinct non-null dates, ascending. Low cardinality makes them safe to collect."""
    return sorted(df.agg(collect_set(column)).first()[0])


def latest_date(df: DataFrame, column: str = "run_date") -> date | None:
    """Return the latest date in `column`, or None if there is none."""
    return df.agg(F.max(column)).first()[0]


def most_frequent_key(df: DataFrame, keys: Sequence[str]) -> tuple:
    """Return the most frequent key (the smallest on ties), or a tuple of None if `df` is empty."""
    top_row = df.groupBy(*keys).count().orderBy(desc("count"), *keys).first()
    return tuple(top_row[key] if top_row else None for key in keys)
