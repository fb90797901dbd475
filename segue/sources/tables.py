"""Batch and streaming readers for the input tables in a data directory."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Limit the files per micro-batch so that a failure during a backlog only reprocesses one batch.
FILES_PER_BATCH = 256

STREAM_SCHEMAS = {
    "play_events": (
        "user_id long, song_id long, play_count long, last_played timestamp_ntz, "
        "data_origin string, received_at timestamp_ntz"
    ),
    "rec_requests": "request_id long, user_id long, k long, requested_at timestamp_ntz",
    "event_files": "file_id long, file_name string, received_at timestamp_ntz, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def file_stream(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files that are more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream with an explicit schema."""
    reader = file_stream(spark, files_per_batch).schema(STREAM_SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or labels that can be scanned without a Python worker."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
