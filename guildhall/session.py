"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation takes longer than planning these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch compiles several hundred classes. The default of 100 would force recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Joins between orders and a dimension rely on adaptive query execution to split partitions
    # skewed by hot keys, such as a best-selling product or a bulk buyer.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 shuffle partitions Spark records only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
MAX_CONCURRENT_STEPS = 16


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS` as defaults. Sizing and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName("guildhall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
