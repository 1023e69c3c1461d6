"""SparkSession setup for the CLI, and session utilities.

Results do not depend on these settings: dates and hours are computed from epoch seconds, so any
session returns the same rows.
"""

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from delayline.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# These must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, listing and renaming files is cheap, and small inputs should use every core.
_LOCAL_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

_SETTINGS_LOCK = threading.RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def local_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config for one shuffle partition per core in local mode, or ``{}`` on a cluster."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


def build_session(
    name: str = "delayline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session, using library defaults for keys not set by the cluster or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, _DEFAULTS)
    if is_local(spark):
        _apply_missing_settings(
            spark, {**_LOCAL_DEFAULTS, **local_shuffle_settings(spark)}
        )
        files.disable_local_checksums(spark)
    return spark


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A lock is held for the whole block, so a stream never starts with another thread's settings.
    """
    with _SETTINGS_LOCK:
        applied_keys = _apply_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
