import pytest
from pyspark.sql.functions import xxhash64

from farelake.llm.sampling import hash_sample
from tests.support import values


@pytest.mark.parametrize("n_rows", [0, 7, 50_000])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, n_rows):
    df = spark.range(0, n_rows, numPartitions=20)
    assert values(hash_sample(df, "id", 30)) == values(
        df.orderBy(xxhash64("id")).limit(30)
    )
