"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import gc
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache, partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every Column costs more than planning most jobs here.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("sluicebox").config(
        map=_DEFAULT_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, which must be accessible to every executor.

    The setting is optional only in local mode, which falls back to a temporary directory that
    lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    with _setup_lock:
        return _process_temp_dir().name


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="sluicebox-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Prefer this to `checkpoint` in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so the number of
    digits doubles on each iteration until planning takes longer than execution. Reading from
    Parquet resets the estimate to the actual file size.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "step")
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def release_memory(spark: SparkSession) -> None:
    """Free driver JVM memory left over from completed jobs. Use in long-running sessions.

    Spark only cleans up broadcasts after garbage collection, and the JVM tends to grow its heap
    instead of collecting. It also retains the native memory used to compile the jobs' code.
    """
    gateway = spark.sparkContext._gateway
    java, javax = gateway.jvm.java, gateway.jvm.javax
    # DataFrames keep their JVM query plans alive until Python garbage-collects them.
    gc.collect()
    java.lang.System.gc()
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the server's concrete class, so look up the method on its interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    trim_args = gateway.new_array(java.lang.Object, 4)
    trim_args[0] = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    trim_args[1] = "systemTrimNativeHeap"
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, trim_args)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within the block and unpersist it on exit."""
    # Compression would double the cost of populating this short-lived cache.
    cache_conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with default_settings(df.sparkSession, cache_conf):
        df.persist()
        try:
            yield df
        finally:
            df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding any that the user has set.

    Settings are reference-counted, so blocks may overlap across threads. Each setting is unset
    when the last block using it exits.
    """
    with _setup_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _setup_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Wait for all jobs to finish, then raise the first failure in argument order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` on each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
