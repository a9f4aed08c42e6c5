"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Counts compress to a few bytes per row, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Late rows are never dropped, so streaming state outgrows the heap and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply performance defaults without overriding user settings. These do not affect results."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        _set_default(spark, key, value)
    if spark.sparkContext.master.startswith("local"):
        _set_default(
            spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    # A file stream would otherwise launch one task per snapshot just to get its size.
    _set_default(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_parallelism(spark),
    )


def _set_default(spark: SparkSession, key: str, value: str | int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. Any failure is raised after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
