"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_PARTITION_BYTES = 16 * 1024 * 1024

# These settings do not affect results; the library runs in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override the defaults."""
    overrides = list((settings or {}).items())
    # spark-submit options are only readable after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def choose_partition_count(spark: SparkSession, size_in_bytes: int) -> int:
    """Choose a partition count for cached data or streaming state, which Spark cannot auto-coalesce.

    Uses the session's shuffle partition count, reduced towards one per core for small inputs.
    """
    target_count = max(
        spark.sparkContext.defaultParallelism, size_in_bytes // _MIN_PARTITION_BYTES
    )
    return min(target_count, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    This lets independent Spark jobs use cores left idle while another job's last tasks finish.
    The jobs inherit the caller's job group and scheduler pool.
    """

    def run_in_session(item: Item) -> Result:
        # Spark ML plans queries in the thread's active session, which a new thread may lack.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent ``jobs`` with :func:`run_concurrently`, using one thread per job."""
    return run_concurrently(spark, lambda job: job(), jobs, len(jobs))
