"""Queries that validate, clean, publish and augment play events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import union_sources
from segue.operators.fingerprints import compute_daily_digests
from segue.operators.quality import audit_by_scope
from segue.operators.synthetic import clustered_events
from segue.plans.datasets import publish_datasets, quarantine, store_clean_events
from segue.queries.inputs import interactions, play_events
from segue.schema import REQUIRED_COLUMNS
from segue.sources.scratch import scratch_path
from segue.sources.tables import read_table


def build_event_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the play log and backfill, tag rows by origin and publish two CSV datasets."""
    log_df = play_events(spark, data_dir).select(*REQUIRED_COLUMNS, "data_origin")
    events = union_sources(log_df, read_table(spark, data_dir, "play_backfill"))
    origin_col = F.nullif("data_origin", F.lit("")).alias("data_origin")
    datasets = [
        df.select(F.lit(name).alias("dataset"), *REQUIRED_COLUMNS, origin_col)
        for name, df in publish_datasets(
            events, scratch_path(spark, "datasets")
        ).items()
    ]
    return reduce(DataFrame.unionByName, datasets)


def dataset_content_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest of each day's events, independent of row order and file layout."""
    return compute_daily_digests(play_events(spark, data_dir))


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail validation and return them with the rejection reason."""
    return quarantine(play_events(spark, data_dir), scratch_path(spark, "quarantine"))


def clean_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return deduplicated valid events, counting identical rows in ``copies``."""
    return store_clean_events(
        play_events(spark, data_dir), scratch_path(spark, "clean-events")
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, duplicates, repeated pairs and nulls in all and original events."""
    return audit_by_scope(play_events(spark, data_dir))


def generate_clustered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate supplemental synthetic events for as many users as the play log contains."""
    user_count = (
        play_events(spark, data_dir).agg(F.count_distinct("user_id")).first()[0]
    )
    return clustered_events(spark, user_count)


def aggregate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total play count and latest play timestamp per user and song."""
    return interactions(spark, data_dir)
