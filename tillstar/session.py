"""Session configuration, size estimates, and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoids sorting the fact table when AQE finds that every dimension partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so filters on load time skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing ten years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Lets restarted streams and a job's many small queries reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("tillstar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with this session's config plus ``settings``."""
    clone = spark.newSession()
    # A builder can add core configs, such as the checkpoint directory, to a running session.
    # `set` rejects these by default.
    clone.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if turned off."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    unit_exponent = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if unit_exponent else size) * 1024**unit_exponent


def estimated_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate, which uses file sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs use cores that a large one leaves idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
