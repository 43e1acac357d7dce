"""Spark sessions tuned for fare data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split join partitions skewed by hub airports or hot search keys, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few months of date partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Response IDs are never evicted from streaming state, so the state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's default Spark configuration without overriding values already set."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from spark-submit or `conf`."""
    builder = (
        SparkSession.builder.appName("farelake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return apply_default_conf(builder.getOrCreate())
