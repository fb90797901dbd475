"""SparkSession setup and helpers for partitioning and running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    # Joins on song or user are skewed by popular songs and shared accounts. AQE splits the skewed
    # partitions; forceOptimizeSkewedJoin allows this even when it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each job runs dozens of query plans. Cache generated code across them, and skip the extra
    # JVM calls that record the Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("segue").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the number of tasks for a compute-heavy stage over a file-backed DataFrame.

    Uses at least one task per core and scales with the number of input files, capped at the
    session's shuffle partition count. ``fan_out`` is the approximate number of rows in ``df`` per
    source row.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_estimate = max(2, fan_out) * len(df.inputFiles())
    return min(
        max_partitions, max(spark.sparkContext.defaultParallelism, size_estimate)
    )


def spread(df: DataFrame, *keys: str, fan_out: int = 1) -> DataFrame:
    """Repartition by ``keys`` ahead of a compute-heavy stage.

    The partition count is explicit because AQE sizes partitions by bytes, not by compute cost.
    """
    return df.repartition(estimate_task_count(df, fan_out), *keys)


def salt_skewed_keys(
    df: DataFrame, reference_df: DataFrame, key: str, hash_col: str, rows_per_salt: int
) -> DataFrame:
    """Add a salt column, ``slice``, hashed from ``hash_col``, for keys too frequent for one task.

    A key gets one salt value per ``rows_per_salt`` of its rows in ``reference_df``. Keys that need
    only one get a null salt, so only the skewed keys are broadcast.
    """
    salt_counts = reference_df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("slice")
    )
    joined = df.join(F.broadcast(salt_counts.filter(F.col("slice") > 1)), key, "left")
    return joined.withColumn("slice", F.pmod(F.xxhash64(hash_col), "slice"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for tables whose size compression or fan-out makes look too small."""
    return df.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    This keeps the cluster busy while one job waits on stragglers. All actions finish before the
    first failure is raised, so no writes are in flight when the caller handles it.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
