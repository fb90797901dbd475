"""Streaming jobs for song popularity: exact weekly charts and approximate all-time counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.dates import week_start
from segue.functions.numeric import total
from segue.operators.events import filter_valid_events
from segue.operators.popularity import get_top_songs, popularity_order
from segue.operators.ranking import top_n_per_group
from segue.sources.keyed_table import KeyedTable
from segue.sources.scratch import materialize
from segue.sources.versions import ChangeId, VersionedFolder
from segue.streaming.job import StreamJob

CHART_LENGTH = 5


class WeeklyChart(StreamJob):
    """Maintains each week's most played songs. Late events update the week they were played in."""

    @property
    def totals(self) -> KeyedTable:
        agg_exprs = [F.sum("play_count").alias("play_count")]
        return KeyedTable(
            self.spark, f"{self.root}/totals", ["week_start", "song_id"], agg_exprs
        )

    @property
    def chart(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/chart", ["week_start", "rank"])

    def prepare(self, events: DataFrame) -> DataFrame:
        deduped_events = self.first_arrivals(filter_valid_events(events))
        week = week_start(F.col("last_played")).alias("week_start")
        return deduped_events.select(week, "song_id", "play_count")

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        self.totals.upsert(batch, change_id)
        keys = self.totals.keys
        updated_keys = materialize(batch.select(keys).distinct(), "played")
        candidates = self.totals.read().join(updated_keys, keys, "left_semi")
        # Totals only increase, so a song can only enter a chart in a batch where it is played.
        if self.chart.exists():
            unchanged_entries = (
                self.chart.read().drop("rank").join(updated_keys, keys, "left_anti")
            )
            candidates = candidates.unionByName(unchanged_entries)
        chart = top_n_per_group(
            candidates, ["week_start"], popularity_order(), CHART_LENGTH
        )
        self.chart.upsert(chart, change_id)

    def result(self) -> DataFrame:
        return self.chart.read().select("week_start", "rank", "song_id", "play_count")


class HeavyHitterSongs(StreamJob):
    """Finds the songs with at least ``share`` of all plays, using a fixed number of counters.

    Maintains a mergeable Misra-Gries summary (Agarwal et al., 2012) with 4 / ``share`` counters,
    so it underestimates by at most a quarter of that share and never overestimates. Songs
    estimated at half the share or more are reported. Rows are not deduplicated, because that
    would require unbounded state.
    """

    def __init__(self, spark: SparkSession, root: str, share: float = 0.002) -> None:
        super().__init__(spark, root)
        self.share = share
        self._summaries = VersionedFolder(spark, f"{root}/summary")

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events).select("song_id", "play_count")

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        latest = self._summaries.latest()
        if latest.includes(change_id):
            return
        total_plays = (
            latest.details.get("plays", 0) + batch.agg(total("play_count")).first()[0]
        )
        if latest.folders:
            batch = batch.unionByName(self.spark.read.parquet(*latest.folders))
        merged_counts = batch.groupBy("song_id").agg(
            F.sum("play_count").alias("play_count")
        )
        num_counters = int(4 / self.share)
        top_songs = materialize(get_top_songs(merged_counts, num_counters + 1), "head")
        decrement = (
            top_songs.filter(F.col("position") > num_counters)
            .agg(total("play_count"))
            .scalar()
        )
        summary = top_songs.select(
            "song_id", (F.col("play_count") - decrement).alias("play_count")
        )
        folder = self._summaries.draft()
        summary.filter(F.col("play_count") > 0).write.parquet(folder)
        self._summaries.publish(latest, [folder], change_id, plays=total_plays)

    def result(self) -> DataFrame:
        latest = self._summaries.current()
        total_plays = latest.details["plays"]
        return (
            self.spark.read.parquet(*latest.folders)
            .filter(F.col("play_count") >= total_plays * self.share / 2)
            .withColumnRenamed("play_count", "estimated_plays")
            .withColumn("total_plays", F.lit(total_plays).cast("long"))
        )
