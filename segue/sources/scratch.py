"""Intermediate tables in the cluster's shared storage.

Reused results are written to storage rather than cached. This makes them resilient to executor
loss, truncates the lineage of iterative jobs, and gives the optimizer accurate size statistics,
which determine whether it can use a broadcast join.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.session import run_concurrently
from segue.sources.filesystem import resolve_path

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="segue-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope ends."""
    return f"{_scope.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back with ``spark`` or its own session."""
    spark = spark or frame.sparkSession
    path = scratch_path(spark, label)
    # These tables hold mostly IDs and scores, so dictionary encoding only adds overhead.
    frame.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(frame.schema).parquet(path)


def materialize_concurrently(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using the keyword names as labels."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, label) for label, df in dfs.items())
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Streams and other long-running applications wrap each unit of work in a scope. DataFrames that
    depend on those tables must not be used after the scope exits.
    """
    folder = scratch_path(spark, "scope")
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = shared_folder(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = f"{root}/segue-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
        return _application_folders[key]
