"""Deletion of listening history in response to user erasure requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import to_interactions
from segue.operators.fingerprints import dataset_sha256
from segue.session import run_concurrently
from segue.sources.exports import write_parquet
from segue.sources.partitioned import PARTITION_COLUMN, PartitionedTables
from segue.sources.scratch import materialize
from segue.sources.versions import ChangeId

TABLES = ("events", "interactions")
NUM_BUCKETS = 16


class ListeningHistoryStore:
    """The ``events`` and ``interactions`` tables, with support for hard-deleting users.

    Both are bucketed by user, and an erasure rewrites only the buckets containing erased users.
    Readers see the deletion atomically across both tables, and no copy of the data is retained.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._tables = PartitionedTables(spark, root)

    def create(self, events: DataFrame, buckets: int = NUM_BUCKETS) -> None:
        """Store all events, including invalid ones, and their interactions.

        Set ``buckets`` well above the number of users per erasure, so most buckets aren't rewritten.
        """
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
        tables = zip(TABLES, (events, to_interactions(events)), strict=True)
        self._tables.create(
            **{name: df.withColumn(PARTITION_COLUMN, bucket) for name, df in tables}
        )

    def read(self, table: str) -> DataFrame:
        return self._tables.read(table).drop(PARTITION_COLUMN)

    def erase(self, requests: DataFrame) -> DataFrame:
        """Erase every ``user_id`` in ``requests``, and report removed and remaining totals per song.

        Rerunning with the same users completes an interrupted erasure and returns the same report.
        """
        user_ids = materialize(
            requests.select("user_id").dropna().distinct(), "erased-users"
        )
        digest = dataset_sha256(user_ids)
        report_path = f"{self.root}/reports/{digest}"
        self._tables.finish()
        if not self._tables.versions.current().includes(ChangeId(digest)):
            erased_df = self.read("interactions").join(user_ids, "user_id", "left_semi")
            write_parquet(_aggregate_by_song(erased_df, "removed"), report_path)
            self._rewrite_without(user_ids, ChangeId(digest))
        run_concurrently(
            self.spark, *(partial(self._verify, table, user_ids) for table in TABLES)
        )
        remaining_totals = _aggregate_by_song(self.read("interactions"), "left")
        return (
            self.spark.read.parquet(report_path)
            .join(remaining_totals, "song_id", "full")
            .fillna(0)
        )

    def _rewrite_without(self, user_ids: DataFrame, change_id: ChangeId) -> None:
        user_events = self._tables.read("events").join(user_ids, "user_id", "left_semi")
        buckets = [
            row[PARTITION_COLUMN]
            for row in user_events.select(PARTITION_COLUMN).distinct().collect()
        ]
        partition_filter = F.col(PARTITION_COLUMN).isin(buckets)
        affected_dfs = {
            name: self._tables.read(name).filter(partition_filter) for name in TABLES
        }
        retained_dfs = {
            name: df.join(user_ids, "user_id", "left_anti")
            for name, df in affected_dfs.items()
        }
        self._tables.rewrite(buckets, retained_dfs, [], change_id)

    def _verify(self, table: str, user_ids: DataFrame) -> None:
        remaining_users = self.read(table).select("user_id").distinct()
        if not remaining_users.join(user_ids, "user_id").isEmpty():
            raise RuntimeError(f"erased users remain in {self.root}/{table}")


def _aggregate_by_song(interactions: DataFrame, suffix: str) -> DataFrame:
    return interactions.groupBy("song_id").agg(
        F.count("*").alias(f"listeners_{suffix}"),
        F.sum("play_count").alias(f"plays_{suffix}"),
    )
