"""Streaming ingestion of uploaded files and play events, with daily data quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import total
from segue.operators.events import (
    COUNT_NOT_POSITIVE,
    MISSING_VALUE,
    invalid_events,
    is_valid,
    rejection_reason,
    filter_valid_events,
)
from segue.plans.file_loading import UploadStore
from segue.schema import USER_SONG_KEY
from segue.sources.exports import write_parquet
from segue.sources.keyed_table import KeyedTable
from segue.sources.versions import ChangeId
from segue.streaming.job import StreamJob

LATE_AFTER_HOURS = 48


class FileIngest(StreamJob):
    """Validates and loads CSV files as they arrive. Each input row holds one file.

    The source is either a table of files or a folder read with ``stream_folder``.
    """

    @property
    def store(self) -> UploadStore:
        return UploadStore(self.spark, f"{self.root}/uploads")

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        self.store.load_table(batch)

    def result(self) -> DataFrame:
        return self.store.daily_report()


class InteractionUpsert(StreamJob):
    """Upserts valid events into the interactions table and quarantines invalid ones per batch."""

    @property
    def table(self) -> KeyedTable:
        agg_funcs = {
            "play_count": F.sum,
            "last_played": F.max,
            "events": F.sum,
            "updated_at": F.max,
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        return KeyedTable(
            self.spark, f"{self.root}/interactions", USER_SONG_KEY, agg_exprs
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        deduped_events = self.first_arrivals(filter_valid_events(events))
        return deduped_events.unionByName(events.filter(~is_valid()))

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        write_parquet(
            invalid_events(batch), f"{self.root}/quarantine/batch={change_id.number}"
        )
        derived_cols = {"events": F.lit(1), "updated_at": F.col("received_at")}
        self.table.upsert(
            filter_valid_events(batch).withColumns(derived_cols), change_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(StreamJob):
    """Counts invalid, duplicate, late and future-dated events by date received."""

    _OF_ALL_ROWS = ("received_rows", "missing_value_rows", "not_positive_rows")
    _OF_CLEAN_ROWS = ("clean_rows", "late_rows", "ahead_rows")

    @property
    def table(self) -> KeyedTable:
        agg_exprs = [
            total(name).alias(name)
            for name in (*self._OF_ALL_ROWS, *self._OF_CLEAN_ROWS)
        ]
        return KeyedTable(self.spark, f"{self.root}/audit", ["received_on"], agg_exprs)

    def prepare(self, events: DataFrame) -> DataFrame:
        reason = rejection_reason()
        delay = F.col("received_at") - F.col("last_played")
        received_flags = _daily_flags(
            events,
            received_rows=F.lit(True),
            missing_value_rows=reason == MISSING_VALUE,
            not_positive_rows=reason == COUNT_NOT_POSITIVE,
        )
        clean_flags = _daily_flags(
            self.first_arrivals(filter_valid_events(events)),
            clean_rows=F.lit(True),
            late_rows=delay > F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS)),
            ahead_rows=F.col("last_played") > F.col("received_at"),
        )
        return received_flags.unionByName(clean_flags, allowMissingColumns=True)

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        self.table.upsert(batch, change_id)

    def result(self) -> DataFrame:
        received, missing, not_positive = map(F.col, self._OF_ALL_ROWS)
        clean, late, future_dated = map(F.col, self._OF_CLEAN_ROWS)
        duplicates = (received - missing - not_positive - clean).alias("duplicate_rows")
        count_cols = [
            received,
            missing,
            not_positive,
            clean,
            duplicates,
            late,
            future_dated,
        ]
        return self.table.read().select("received_on", *count_cols)


def _daily_flags(events: DataFrame, **conditions: Column) -> DataFrame:
    flags = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    return events.select(F.to_date("received_at").alias("received_on"), *flags)
