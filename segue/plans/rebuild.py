"""Full rebuild of the published model and its recommendations from all event sources."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import sum_plays, to_interactions, exclude_users
from segue.operators.file_checks import (
    ACCEPTED,
    select_accepted_events,
    deduplicate_lines,
    add_file_verdicts,
)
from segue.operators.fingerprints import fingerprint_files
from segue.plans.datasets import quarantine
from segue.plans.model_store import ModelStore
from segue.recommend.model import Model, fit_model
from segue.recommend.variants import available_lists
from segue.schema import REQUIRED_COLUMNS
from segue.session import run_concurrently
from segue.settings import DEFAULTS, Settings
from segue.sources.scratch import materialize
from segue.sources.uploads import uploads_from_table
from segue.sources.versions import VersionedFolder


class PublicationStore:
    """Versioned store of a model, its recommendations of available songs, and rejected input.

    Each rebuild recomputes everything from the sources, so reruns are idempotent. An interrupted
    rebuild leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._versions = VersionedFolder(spark, root)

    def rebuild(
        self,
        event_log: DataFrame,
        backfill: DataFrame,
        event_files: DataFrame,
        erasures: DataFrame,
        catalog: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> DataFrame:
        """Publish a new version that excludes erased users, and return its recommendations.

        Play counts are summed across sources. Files are deduplicated by content, keeping the one
        with the lowest ``file_id``.
        """
        latest = self._versions.latest()
        staging_dir = self._versions.draft()

        def process_table(name: str, events: DataFrame) -> DataFrame:
            quarantine(exclude_users(events, erasures), f"{staging_dir}/{name}")
            return to_interactions(events)

        sources = run_concurrently(
            self.spark,
            partial(process_table, "log", event_log),
            partial(process_table, "backfill", backfill),
            partial(_load_file_events, event_files, f"{staging_dir}/rejected_files"),
        )
        plays = reduce(
            DataFrame.union, (source.select(*REQUIRED_COLUMNS) for source in sources)
        )
        model = fit_model(exclude_users(sum_plays(plays), erasures), settings)
        run_concurrently(
            self.spark,
            lambda: ModelStore(self.spark, f"{staging_dir}/model").save(model),
            lambda: available_lists(model, catalog).write.parquet(
                f"{staging_dir}/lists"
            ),
        )
        self._versions.publish(latest, [staging_dir])
        return self.lists()

    def lists(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder()}/lists")

    def model(self) -> Model:
        return ModelStore(self.spark, f"{self.folder()}/model").load()

    def folder(self) -> str:
        """Return the path of the current version.

        It also contains ``rejected_files`` and the quarantined log and backfill rows.
        """
        return self._versions.current().folders[0]


def _load_file_events(event_files: DataFrame, rejected_folder: str) -> DataFrame:
    fingerprints = fingerprint_files(
        event_files.withColumnRenamed("csv_text", "content")
    )
    dedup_key = F.coalesce("sha256_lf", F.col("file_id").cast("string"))
    first_file_ids = (
        fingerprints.groupBy(dedup_key)
        .agg(F.min("file_id").alias("file_id"))
        .select("file_id")
    )
    first_file_ids = materialize(first_file_ids, "first-files")
    uploads = uploads_from_table(
        event_files.join(first_file_ids, "file_id", "left_semi")
    )
    lines = materialize(deduplicate_lines(uploads), "lines")
    verdicts = materialize(add_file_verdicts(uploads.files, lines), "verdicts")
    rejected = verdicts.filter(F.col("verdict") != ACCEPTED)
    rejected.select("file_id", "file_name", "received_at", "verdict").write.parquet(
        rejected_folder
    )
    return select_accepted_events(lines, verdicts)
