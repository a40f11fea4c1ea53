"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Per-file overhead dominates when writing many small partitions, so spread even small datasets across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A run executes hundreds of queries. These settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A table partitioned by day has thousands of directories. By default, Spark lists each in a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


def build_session(app_name: str = "subtide") -> SparkSession:
    """Start a session with the library's preferred settings. Settings from `spark-submit` take precedence."""
    # SparkConf cannot see spark-submit settings until the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    if is_local(conf.get("spark.master", "local")):
        conf.setIfMissing("spark.sql.shuffle.partitions", str(os.cpu_count()))
    for name, value in PREFERRED_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs do not leave the cluster idle.

    Results preserve the order of `items`. If an action fails, its exception is raised after all the others finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda action: action(), actions)
