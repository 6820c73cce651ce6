"""SparkSession setup and helpers for configuration, caching and concurrent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_CONCURRENT_JOBS = 8

# Per-session reference counts: how many active contexts use each temporary config key.
_conf_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("paycanon")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site for every column operation triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_performance_defaults(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply performance defaults for unset config keys. These do not affect query results."""
    defaults = {
        # Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The JVM does not JIT-compile larger methods. Above this limit, Spark generates several smaller ones.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        # Run partition discovery with one task per core instead of one per directory.
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    elif cores > 50 and _get_unset_keys(spark, ["spark.sql.shuffle.partitions"]):
        # The default 200 shuffle partitions are too few for a large cluster. AQE coalesces any small ones.
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            4 * cores
        )
    set_defaults(spark, defaults)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str | int]) -> None:
    """Apply ``defaults`` to config keys that are not already set."""
    for key in _get_unset_keys(spark, defaults):
        spark.conf.set(key, defaults[key])


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of the context.

    Contexts may overlap across threads: a key stays set until the last context using it exits.
    """
    with _conf_ref_counts_lock:
        ref_counts = _conf_ref_counts.setdefault(spark, Counter())
        unset_keys = _get_unset_keys(spark, defaults)
        acquired_keys = [
            key for key in defaults if ref_counts[key] or key in unset_keys
        ]
        set_defaults(spark, defaults)
        ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def _get_unset_keys(spark: SparkSession, keys: Iterable[str]) -> list[str]:
    return [key for key in keys if spark.conf.get(key, None) is None]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so blocks can be recomputed after executor loss."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
