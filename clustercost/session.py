"""SparkSession helpers. Results don't depend on session settings such as time zone or ANSI mode."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

JVM_SETTINGS = {
    # Wide rows make Spark generate long Java methods, and HotSpot doesn't JIT-compile methods
    # above 8000 bytes. Such stages run several times faster if they are split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM case mapping is sufficient for names, and ICU's stalls each new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}
# Opening a file per day takes longer than writing it, so keep parallelism high for small loads too.
WRITE_SETTINGS = JVM_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# Number of active contexts that use each setting applied by ``default_settings``.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "clustercost",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. On a cluster, leave ``master`` and sizing to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site for every column expression dominates planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map={**JVM_SETTINGS, **(settings or {})})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, local_settings(spark))
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, as streams keep a state store for each."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap across threads. A setting is unset when the last context using it exits.
    """
    with _setting_ref_counts_lock:
        applied = _apply_missing_settings(spark, settings)
        refs = [
            (spark, name)
            for name in settings
            if name in applied or (spark, name) in _setting_ref_counts
        ]
        _setting_ref_counts.update(refs)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            _setting_ref_counts.subtract(refs)
            for _, name in refs:
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    return missing


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise if any fails.

    ``WRITE_SETTINGS`` are applied up front, so no thread changes them while another is running.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    with default_settings(spark, WRITE_SETTINGS), pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_by_value(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
