"""Partitioned tables that are overwritten in place, with atomic commits across tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segue.session import run_concurrently
from segue.sources.filesystem import resolve_path
from segue.sources.tables import literal_table
from segue.sources.versions import ChangeId, Version, VersionedFolder

# Integer partition column.
PARTITION_COLUMN = "_part"
# Dynamic overwrite skips partitions with no incoming rows, so each one gets a placeholder row.
_PLACEHOLDER_COLUMN = "_filler"


class PartitionedTables:
    """Tables that support hard deletes: previous versions of a partition are not retained.

    A rewrite stages the new data for the selected partitions and publishes a manifest that points
    readers to the staging directory, atomically for all tables. It then overwrites those partitions
    in place, and a second manifest points readers back. Other partitions are unaffected. A failure
    before the first manifest changes nothing; after it, ``finish`` completes the rewrite.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.versions = VersionedFolder(spark, f"{root}/journal")

    def create(self, **tables: DataFrame) -> None:
        """Create the tables from DataFrames that include ``PARTITION_COLUMN``."""
        self._write_all(tables, self.root, "static")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self.versions.publish(
            self.versions.latest().emptied(), [], schemas=schemas, staged=[]
        )

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table, including ``PARTITION_COLUMN``.

        Pass the current version if you also read its folders, so that both reads are consistent.
        """
        version = version or self.versions.current()
        df = self._rows(version, self.root, name)
        staged_partitions = version.details["staged"]
        if not staged_partitions:
            return df
        return df.filter(~F.col(PARTITION_COLUMN).isin(staged_partitions)).union(
            self._rows(version, self._stage, name)
        )

    def rewrite(
        self,
        partitions: Sequence[int],
        tables: Mapping[str, DataFrame],
        folders: Sequence[str],
        change_id: ChangeId | None = None,
    ) -> None:
        """Overwrite ``partitions`` in every table, and publish ``folders`` in the same commit.

        Call ``finish`` before reading the rows to retain.
        """
        version = self.versions.current()
        if version.details["staged"]:
            raise RuntimeError(f"an earlier rewrite of {self.root} is unfinished")
        self._write_all(tables, self._stage, "static")
        self.versions.publish(
            version,
            folders,
            change_id,
            **version.details | {"staged": list(partitions)},
        )
        self.finish()
        for name in tables:
            fs, hadoop_path = resolve_path(self.spark, f"{self._stage}/{name}")
            fs.delete(hadoop_path, True)

    def finish(self) -> None:
        """Complete a published rewrite.

        If the rewrite was interrupted, its staged data remains until the next rewrite.
        """
        version = self.versions.current()
        if partitions := version.details["staged"]:
            placeholder_rows = [
                {PARTITION_COLUMN: partition, _PLACEHOLDER_COLUMN: True}
                for partition in partitions
            ]
            placeholders = literal_table(
                self.spark,
                placeholder_rows,
                f"{PARTITION_COLUMN} long, {_PLACEHOLDER_COLUMN} boolean",
            )
            staged_tables = {
                name: self._rows(version, self._stage, name).unionByName(
                    placeholders, True
                )
                for name in version.details["schemas"]
            }
            self._write_all(staged_tables, self.root, "dynamic")
            self.versions.publish(
                version, version.folders, **version.details | {"staged": []}
            )

    @property
    def _stage(self) -> str:
        return f"{self.root}/staged"

    def _rows(self, version: Version, folder: str, name: str) -> DataFrame:
        schema = StructType.fromJson(version.details["schemas"][name]).add(
            _PLACEHOLDER_COLUMN, "boolean"
        )
        df = self.spark.read.schema(schema).parquet(f"{folder}/{name}")
        return df.filter(F.col(_PLACEHOLDER_COLUMN).isNull()).drop(_PLACEHOLDER_COLUMN)

    def _write_all(
        self, tables: Mapping[str, DataFrame], folder: str, overwrite_mode: str
    ) -> None:
        def write_table(name: str) -> None:
            writer = (
                tables[name]
                .hint("rebalance", PARTITION_COLUMN)
                .write.partitionBy(PARTITION_COLUMN)
                .mode("overwrite")
            )
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                f"{folder}/{name}"
            )

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
