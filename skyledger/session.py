"""SparkSession configuration and helpers for running jobs."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only improve performance or reduce noise; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = RLock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and `spark.checkpoint.dir` come from the deployment."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("skyledger").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Deal rows by their unique first column over `spark.skyledger.parseTasks` tasks, if set.

    Payloads are normally parsed where they are read. The setting is for a source with fewer splits
    than there are cores, such as a single archive file.
    """
    num_partitions = df.sparkSession.conf.get("spark.skyledger.parseTasks", None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    # By default, AQE does not coalesce a cached plan's shuffle partitions, even for a few rows.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with _temporary_conf(frame.sparkSession, conf_key, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so their stages overlap; return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
