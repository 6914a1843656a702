"""Session defaults and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Both groups of settings are for tuning only: job results do not depend on them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. ``settings`` and the cluster's SQL settings take precedence."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for SQL settings that are unset in the session, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group and tags, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
