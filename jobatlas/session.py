"""Spark session configuration. Settings from the cluster or the caller take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set at session startup.
_STARTUP_SETTINGS = {
    # Clean up checkpointed intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "jobatlas", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master and resources come from `spark-submit` or `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_missing_defaults(spark: SparkSession) -> dict[str, str | int]:
    """Return the defaults needed for large inputs that are not already set on the session."""
    defaults = {
        # Split join partitions skewed by a hot snapshot or company, even at the cost of an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Many stages scan text or write folders, so even small shuffles benefit from parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
        # A cached micro-batch would otherwise keep every shuffle partition and write a tiny file for each.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # A stream of many small files would otherwise launch one listing task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 32
        ),
        # Streaming state retains every key seen, so it does not fit on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
