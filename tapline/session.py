"""Helpers for configuring the Spark session and running independent actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job uses one session and generates far more classes than the default codegen cache of 100.
    # These two options let it compile each class once and skip per-session class loader lookups.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

TASK_ROWS_CONF = "spark.tapline.taskRows"
DEFAULT_TASK_ROWS = 450_000

_options_lock = threading.Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tapline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the options that the user has not set explicitly.

    Options are reference-counted and unset when the last context using them exits.
    """
    with _options_lock:
        acquired_keys = [
            k
            for k in options
            if _option_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, options[key])
            _option_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _options_lock:
            for key in acquired_keys:
                _option_ref_counts[spark, key] -= 1
                if not _option_ref_counts[spark, key]:
                    del _option_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the approximate row limit for tasks that hold all rows in memory, as in deduplication."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items in a thread pool, so small tables do not queue behind large ones.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's
    intermediate table scope and job group, so cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
