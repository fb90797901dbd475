"""Maintenance queries on stored tables and models: backfills, rebuilds, erasure and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segue.operators.events import to_interactions
from segue.plans.deliveries import InteractionStore, refresh_with_delivery
from segue.plans.erasure import ListeningHistoryStore
from segue.plans.publishing import RecommendationStore
from segue.plans.rebuild import PublicationStore
from segue.plans.release import export_pseudonymized_history
from segue.plans.retention import EventStore
from segue.queries.inputs import interactions, play_events, create_model_store
from segue.recommend.model import fit_model
from segue.recommend.refresh import refresh_model
from segue.session import run_concurrently
from segue.sources.scratch import materialize, scratch_path
from segue.sources.tables import read_table

RETENTION_CUTOFFS = (date(2024, 3, 1), date(2024, 4, 1))
# Non-secret key for the demo only. A real release must use a secret key.
DEMO_RELEASE_KEY = "demo-release"


def merge_interaction_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill into the stored interactions and return each row's merge action."""
    store = InteractionStore(spark, scratch_path(spark, "interaction-store"))
    store.create(interactions(spark, data_dir))
    return store.merge(read_table(spark, data_dir, "play_backfill"))


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a saved model with the backfill and return its neighbours with previous ranks."""
    backfill = read_table(spark, data_dir, "play_backfill")
    return refresh_with_delivery(
        create_model_store(spark, data_dir, refreshable=True), backfill
    )


def publish_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published recommendations with the backfill and return the changed rows."""
    model = fit_model(interactions(spark, data_dir), refreshable=True)
    backfill = read_table(spark, data_dir, "play_backfill")
    new_interactions = materialize(to_interactions(backfill), "new-plays")
    store = RecommendationStore(spark, scratch_path(spark, "published"))
    new_recommendations, _ = run_concurrently(
        spark,
        lambda: refresh_model(model, new_interactions).recommend(),
        lambda: store.create(model.recommend()),
    )
    return store.update(new_recommendations)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and return the removed and remaining listeners and plays per song."""
    store = ListeningHistoryStore(spark, scratch_path(spark, "history"))
    store.create(play_events(spark, data_dir))
    return store.erase(read_table(spark, data_dir, "erasure_requests"))


def expire_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived and retained plays per user and song after two monthly retention runs."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.create(play_events(spark, data_dir))
    for cutoff in RETENTION_CUTOFFS:
        store.expire(cutoff)
    return store.totals()


def pseudonymize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export interactions with keyed tokens and months, excluding erased users and rare songs."""
    erasures = read_table(spark, data_dir, "erasure_requests")
    output_path = scratch_path(spark, "out")
    return export_pseudonymized_history(
        interactions(spark, data_dir), erasures, output_path, DEMO_RELEASE_KEY
    )


def publish_lists_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend available songs from the log, backfill and uploads, excluding erased users."""
    table_names = (
        "play_events",
        "play_backfill",
        "event_files",
        "erasure_requests",
        "song_catalog",
    )
    store = PublicationStore(spark, scratch_path(spark, "publication"))
    return store.rebuild(*(read_table(spark, data_dir, name) for name in table_names))
