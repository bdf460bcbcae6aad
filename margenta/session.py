"""SparkSession setup and helpers, with defaults tuned for this package's jobs."""

import pickle
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Driver memory only applies when Python launches the JVM; ``spark-submit`` sets its own heap size.
LAUNCH_SETTINGS = {"spark.ui.enabled": "false", "spark.driver.memory": "4g"}

# Values already set on the session take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write multiple year partitions of a stage or table without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Deliveries are often small. Packing more into each task produces fewer, larger Parquet files.
    "spark.sql.files.openCostInBytes": str(512 * 2**10),
    # Cap listing parallelism; by default, a stream launches one listing task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Misspelt labels add many tiny groups; keep sketches from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    merged_settings = {**LAUNCH_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("margenta").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    Standard pickle would only serialize the value's classes by reference.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently to make use of idle cores.

    Waits for all actions to finish, then returns their results or raises the first error in
    argument order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
