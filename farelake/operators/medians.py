"""Exact medians of groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

from farelake.operators.keys import join_null_safe

_BUCKET_WIDTH_USD = 10


def lower_median(
    histogram: DataFrame, keys: Sequence[str], amount_col: str, count_col: str
) -> DataFrame:
    """Compute the lower `median` per key: the amount at position ceil(n / 2), counting duplicates.

    `histogram` has one row per key and monetary amount, with its frequency in `count_col`, and is
    scanned twice. Counts per $10 bucket locate the bucket containing the median, so only that
    bucket's amounts (at most 1,000) need to be sorted.
    """
    bucketed = histogram.withColumn("band", floor(col(amount_col) / _BUCKET_WIDTH_USD))
    window = Window.partitionBy(*keys)
    median_position = ceil(F.sum("in_band").over(window) / 2)
    preceding_count = F.sum("in_band").over(window.orderBy("band")) - col("in_band")
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(count_col).alias("in_band"))
        .withColumn("position", median_position - preceding_count)
        .filter(col("position").between(1, col("in_band")))
    )
    cumulative_count = F.sum(count_col).over(window.orderBy(amount_col))
    return (
        join_null_safe(bucketed, median_buckets, [*keys, "band"])
        .withColumn("beyond", cumulative_count - col("position"))
        .filter((col("beyond") >= 0) & (col("beyond") < col(count_col)))
        .select(*keys, col(amount_col).alias("median"))
    )
