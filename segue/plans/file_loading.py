"""Validation and idempotent loading of uploaded CSV files into an event table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.file_checks import (
    ACCEPTED,
    select_accepted_events,
    deduplicate_lines,
    add_file_verdicts,
    require_accepted,
)
from segue.sources.exports import write_parquet
from segue.sources.keyed_table import append_folder
from segue.sources.scratch import materialize
from segue.sources.uploads import (
    Uploads,
    list_files,
    uploads_from_folder,
    uploads_from_table,
)
from segue.sources.versions import VersionedFolder


class UploadStore:
    """Versioned store of events from accepted files and the verdict for every processed file.

    Each load commits its events and verdicts atomically, so a file is never partially loaded.
    Files that were already processed are skipped, which makes reruns and retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionedFolder(spark, root)

    def load_folder(self, folder: str) -> None:
        """Load new CSV files from a folder. Files older than the oldest new file are not read."""
        spark = self._versions.spark
        self._load(
            list_files(spark, folder), partial(uploads_from_folder, spark, folder)
        )

    def load_table(self, event_files: DataFrame) -> None:
        """Load new files from a table that holds one whole file per row."""
        self._load(event_files, uploads_from_table)

    def events(self) -> DataFrame:
        return self._read("events")

    def verdicts(self) -> DataFrame:
        return self._read("verdicts")

    def rejected_files(self) -> DataFrame:
        rejected = self.verdicts().filter(F.col("verdict") != ACCEPTED)
        return rejected.select("file_id", "file_name", "received_at", "verdict")

    def daily_report(self) -> DataFrame:
        """Count files, loaded rows and loaded plays by received date and verdict."""
        file_totals = self.events().groupBy("file_id")
        file_totals = file_totals.agg(
            F.count("*").alias("rows"), F.sum("play_count").alias("plays")
        )
        return (
            self.verdicts()
            .join(file_totals, "file_id", "left")
            .groupBy(F.to_date("received_at").alias("received_on"), "verdict")
            .agg(
                F.count("*").alias("files"),
                F.zeroifnull(F.sum("rows")).alias("loaded_rows"),
                F.zeroifnull(F.sum("plays")).alias("loaded_plays"),
            )
        )

    def _load(
        self, files: DataFrame, read_uploads: Callable[[DataFrame], Uploads]
    ) -> None:
        latest = self._versions.latest()
        if latest.folders:
            files = files.join(self.verdicts(), "file_id", "left_anti")
            if files.isEmpty():
                return
        uploads = read_uploads(files)
        staging_dir = self._versions.draft()
        lines = materialize(deduplicate_lines(uploads), "lines")
        verdicts = write_parquet(
            add_file_verdicts(uploads.files, lines), f"{staging_dir}/verdicts"
        )
        write_parquet(select_accepted_events(lines, verdicts), f"{staging_dir}/events")
        folders, changes = append_folder(latest, staging_dir, self._merge)
        self._versions.publish(latest, folders, changes=changes)

    def _merge(self, folders: Sequence[str]) -> str:
        compacted_dir = self._versions.draft()
        for table in ("events", "verdicts"):
            self._read(table, folders).write.parquet(f"{compacted_dir}/{table}")
        return compacted_dir

    def _read(self, table: str, folders: Sequence[str] = ()) -> DataFrame:
        folders = folders or self._versions.current().folders
        return self._versions.spark.read.parquet(
            *(f"{folder}/{table}" for folder in folders)
        )


def validate_uploads(uploads: Uploads, strict: bool = False) -> DataFrame:
    """Return each file's verdict and audit details.

    If ``strict``, raise an error for the first validation rule that any file violates.
    """
    verdicts = add_file_verdicts(uploads.files, deduplicate_lines(uploads))
    if strict:
        verdicts = materialize(verdicts, "verdicts")
        require_accepted(verdicts)
    return verdicts


def validate_folder(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Validate every CSV file in a folder, using each file's own header."""
    return validate_uploads(uploads_from_folder(spark, folder), strict)


def load_folder(spark: SparkSession, folder: str, output_path: str) -> UploadStore:
    """Load unprocessed files from ``folder`` into the store at ``output_path``."""
    store = UploadStore(spark, output_path)
    store.load_folder(folder)
    return store
