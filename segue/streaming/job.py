"""Base class for streaming jobs, with stateful deduplication and exactly-once batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segue.sources.scratch import materialize, scratch_scope
from segue.sources.versions import ChangeId

# RocksDB keeps state on disk rather than on the heap, and each batch uploads only its changelog.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its output tables and its checkpoint under ``root``.

    After a restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Each
    table commits that ID together with the batch's changes, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Transform the sources into the streaming DataFrame whose batches go to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        """Apply one micro-batch to the output tables. The batch may be a replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, or with ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        with _start_lock, _with_default_conf(self.spark, _STATE_CONF):
            return writer.start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def first_arrivals(self, df: DataFrame) -> DataFrame:
        """Deduplicate a stream without a watermark, emitting each row in its first micro-batch.

        ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
        combines them map-side. A row is new if it first appeared in the current batch.
        """
        return (
            df.withColumn("_batch_time", F.current_timestamp())
            .groupBy(df.columns)
            .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
            .filter("_is_new")
            .select(df.columns)
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful operators only once, and moves the remaining
        # work to the job's own session, where adaptive query execution can split skewed joins.
        with scratch_scope(self.spark):
            self.apply(
                materialize(batch, "batch", self.spark), ChangeId("stream", batch_id)
            )


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
