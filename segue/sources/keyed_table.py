"""A Parquet table with one row per key that supports upserts without rewriting unchanged rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segue.sources.versions import ChangeId, Version, VersionedFolder

DELETED_COLUMN = "_deleted"
_AGE_COLUMN = "_age"
_FOLDERS_PER_MERGE = 8


def append_folder(
    base_version: Version, folder: str, compact: Callable[[Sequence[str]], str]
) -> tuple[list[str], int]:
    """Return the next version's folders and change count, which it must record as ``changes``.

    Uses tiered compaction: every eighth change merges the last eight folders, every 64th merges the
    last eight of those, and so on. Reads touch few folders, and each row is rewritten only a
    logarithmic number of times.
    """
    folders = [*base_version.folders, folder]
    change_count = base_version.details.get("changes", 0) + 1
    compaction_interval = _FOLDERS_PER_MERGE
    while change_count % compaction_interval == 0:
        folders[-_FOLDERS_PER_MERGE:] = [compact(folders[-_FOLDERS_PER_MERGE:])]
        compaction_interval *= _FOLDERS_PER_MERGE
    return folders, change_count


class KeyedTable:
    """A merge-on-read table: each upsert appends a delta folder, and reads merge rows by key.

    By default the latest row for a key wins, and a true ``_deleted`` column is a tombstone that
    removes the key. With ``combine``, a list of associative aggregates such as sums and maxima,
    rows with the same key are aggregated instead, so counters can be incremented without reading
    their stored value.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        combine: Sequence[Column] = (),
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._combine = combine
        self._versions = VersionedFolder(spark, root)

    def exists(self) -> bool:
        return self._versions.latest().number > 0

    def has_applied(self, change_id: ChangeId) -> bool:
        return self._versions.latest().includes(change_id)

    def read(self) -> DataFrame:
        version = self._versions.current()
        schema = StructType.fromJson(version.details["schema"])
        return (
            self._resolve(version.folders, schema)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and reset its record of applied changes."""
        self._add(self._versions.latest().emptied(), rows, None)

    def upsert(self, rows: DataFrame, change_id: ChangeId | None = None) -> None:
        """Atomically upsert ``rows``, unless ``change_id`` has already been applied.

        Keys must be unique within ``rows`` unless the table has ``combine`` aggregates.
        """
        latest = self._versions.latest()
        if change_id is None or not latest.includes(change_id):
            self._add(latest, rows, change_id)

    def _add(
        self, base_version: Version, rows: DataFrame, change_id: ChangeId | None
    ) -> None:
        if self._combine:
            rows = rows.groupBy(self.keys).agg(*self._combine)
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, F.lit(False))
        folders, change_count = append_folder(
            base_version,
            self._write(rows),
            lambda source_folders: self._write(
                self._resolve(source_folders, rows.schema)
            ),
        )
        schema = rows.schema.jsonValue()
        self._versions.publish(
            base_version, folders, change_id, changes=change_count, schema=schema
        )

    def _write(self, rows: DataFrame) -> str:
        folder = self._versions.draft()
        rows.write.parquet(folder)
        return folder

    def _resolve(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if len(folders) == 1:
            return reader.parquet(*folders)
        if self._combine:
            aggregated = (
                reader.parquet(*folders)
                .groupBy(*self.keys, DELETED_COLUMN)
                .agg(*self._combine)
            )
            return aggregated.select(schema.names)
        base_rows, *deltas = (
            reader.parquet(folder).withColumn(_AGE_COLUMN, F.lit(-index))
            for index, folder in enumerate(folders)
        )
        changed_rows = reduce(DataFrame.unionByName, deltas)
        latest_rows = changed_rows.groupBy(self.keys).agg(
            F.min_by(F.struct(schema.names), _AGE_COLUMN).alias("row")
        )
        unchanged_rows = base_rows.join(changed_rows, self.keys, "left_anti").select(
            schema.names
        )
        return unchanged_rows.unionByName(latest_rows.select("row.*"))
