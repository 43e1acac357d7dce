"""Bounded-size sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_OVERSAMPLE_ROWS = 100


def hash_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest hashes of `key_col`, which must be unique.

    A limit alone would send `size` rows from every partition to one task. Pre-filtering by hash
    range cuts that to about twice the sample size, regardless of the number of partitions.
    """
    key_hash = xxhash64(key_col)
    fraction = (2 * size + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(size)
    )
