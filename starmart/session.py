"""A Spark session tuned for these jobs. Job results do not depend on this tuning."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Record accurate sizes for skewed shuffle blocks, so skew is detectable with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration and spark-submit can override.
TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A broadcast of this size is cheap compared with shuffling the order lines.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of products and orders, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session in which `conf` takes precedence. `master` defaults to the spark-submit setting."""
    conf = {**STARTUP_CONF, **(conf or {})}
    builder = SparkSession.builder.appName("starmart").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONF.items():
        if key not in conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
