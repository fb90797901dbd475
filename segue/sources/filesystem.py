"""Helpers for small metadata files on any Hadoop file system: local, HDFS or object store."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_file_paths(source_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``source_df``, including empty files.

    The result is built from Spark's file index, so the list never passes through Python.
    """
    spark = source_df.sparkSession
    jvm = source_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source_df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def read_json_file(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
