"""Event retention that archives expired events as totals, so model training is unaffected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import clean_events, sum_plays
from segue.schema import USER_SONG_KEY
from segue.sources.partitioned import PARTITION_COLUMN, PartitionedTables


class EventStore:
    """Clean events partitioned by month received, plus an archive of totals for expired events.

    A single manifest commit moves plays from the events to the archive, so readers never see them
    duplicated or missing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._tables = PartitionedTables(spark, root)

    def create(self, events: DataFrame) -> None:
        """Initialize the store with clean, deduplicated events and an empty archive."""
        received_date = F.to_date("received_at")
        month = F.coalesce(
            F.year(received_date) * 100 + F.month(received_date), F.lit(0)
        ).cast("long")
        self._tables.create(
            events=clean_events(events).withColumn(PARTITION_COLUMN, month)
        )

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored events and the archive from the same snapshot."""
        version = self._tables.versions.current()
        events = self._tables.read("events", version).drop(PARTITION_COLUMN)
        archive = (
            self.spark.read.parquet(*version.folders)
            if version.folders
            else events.limit(0)
        )
        return events, sum_plays(archive)

    def expire(self, cutoff: date) -> None:
        """Archive and delete events received before ``cutoff``, a date or datetime.

        Only the monthly partitions that contain expired events are rewritten.
        """
        self._tables.finish()
        events = self._tables.read("events")
        is_expired = F.col("received_at") < F.lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        months = [
            row[PARTITION_COLUMN]
            for row in events.filter(is_expired)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]
        if not months:
            return
        affected = events.filter(F.col(PARTITION_COLUMN).isin(months))
        staging_dir = self._tables.versions.draft()
        sum_plays(affected.filter(is_expired)).write.parquet(staging_dir)
        archive_dirs = [*self._tables.versions.current().folders, staging_dir]
        retained = affected.filter(~F.coalesce(is_expired, F.lit(False)))
        self._tables.rewrite(months, {"events": retained}, archive_dirs)

    def totals(self) -> DataFrame:
        """Aggregate archived plays, retained events and plays, and last play by user and song."""
        events, archive = self.read()
        retained = events.select(
            *USER_SONG_KEY, F.col("play_count").alias("kept"), "last_played"
        )
        combined = retained.unionByName(archive, allowMissingColumns=True)
        return combined.groupBy(USER_SONG_KEY).agg(
            F.zeroifnull(F.sum("play_count")).alias("archived_plays"),
            F.count("kept").alias("kept_events"),
            F.zeroifnull(F.sum("kept")).alias("kept_plays"),
            F.max("last_played").alias("last_played"),
        )
