"""Create a Spark session and share it between independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Adaptive query execution splits skewed join partitions; see ``shelfworth.joins``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark would otherwise record only average block sizes, hiding skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Chained and iterative jobs reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(job_name: str) -> SparkSession:
    """Get or create the session for a CLI job. ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(f"shelfworth {job_name}")
        .config(map=SPARK_CONFIG)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently so small jobs do not underutilize the cluster.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
