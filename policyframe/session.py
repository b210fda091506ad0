"""Create Spark sessions and run independent actions concurrently."""

import functools
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

# These settings do not affect results; every job also runs on an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let AQE split a skewed join even when a downstream operator reuses its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per type and month are few and small, but exceed the default sort-based fallback threshold of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A full run generates several hundred classes and reuses many of them for counts after previews.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Task overhead is low in local mode, so split small files and shuffles into more partitions to use every core.
LOCAL_MODE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("policyframe").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        for key, value in get_unset_defaults(
            spark, {"spark.sql.shuffle.partitions": cores, **LOCAL_MODE_DEFAULTS}
        ).items():
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, copying the config of ``spark`` and applying ``overrides``."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that the user has not explicitly configured."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Outcome],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Outcome]:
    """Apply ``action`` to each item in a thread pool so the Spark jobs run concurrently.

    Results are returned in input order. Jobs inherit the caller's job group and context variables.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def shared_between_threads(compute: Callable[[], Outcome]) -> Callable[[], Outcome]:
    """Memoize ``compute`` across threads. The first caller runs it; the others block and reuse the result."""
    lock = threading.Lock()
    cached = functools.cache(compute)

    def get_result() -> Outcome:
        with lock:
            return cached()

    return get_result
