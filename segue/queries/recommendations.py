"""Queries that fit the nearest-neighbour model and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from segue.operators.adapters import purchase_interactions
from segue.operators.events import to_interactions
from segue.operators.popularity import compute_song_totals
from segue.plans.publishing import serve_requests, write_recommendations
from segue.queries.inputs import (
    fit_model_from_log,
    interactions,
    play_events,
    create_model_store,
    materialize_interactions,
)
from segue.recommend.model import fit_model
from segue.recommend.scoring import (
    score_aggregates,
    history_sizes,
    build_popularity_lists,
    score_candidates,
)
from segue.recommend.serving import daily_serving_report, respond, validate_requests
from segue.recommend.variants import (
    available_lists,
    explained_lists,
    first_audiences,
    lists_after_new_plays,
    multi_hop_lists,
    recent_taste_lists,
)
from segue.settings import DEFAULTS, PLAY_WEIGHTED
from segue.similarity.songs import co_listened_pairs
from segue.sources.scratch import scratch_path
from segue.sources.tables import read_table


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cosine similarity of every pair of songs that share a listener."""
    return co_listened_pairs(materialize_interactions(spark, data_dir))


def fit_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then return each song's four nearest neighbours."""
    return create_model_store(spark, data_dir).load().neighbors


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and weighted scores for each user's unplayed candidates, before top-k."""
    model = fit_model_from_log(spark, data_dir)
    return score_candidates(model.interactions, model.neighbors, *score_aggregates())


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed songs to every known user, with a popularity fallback."""
    return write_recommendations(
        play_events(spark, data_dir), scratch_path(spark, "lists")
    )


def recommend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs, weighting each user's listening history by play count."""
    return fit_model_from_log(spark, data_dir, PLAY_WEIGHTED).recommend()


def popularity_fallback_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popularity baseline for all known users and for unknown users with requests."""
    history = materialize_interactions(spark, data_dir)
    requests = read_table(spark, data_dir, "rec_requests")
    return build_popularity_lists(
        history_sizes(history, requests),
        history,
        compute_song_totals(history),
        DEFAULTS.k,
    )


def sample_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's sample output: the recommendations for the five lowest user IDs."""
    return fit_model_from_log(spark, data_dir).sample_lists()


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each valid request using its requested ``k``, for both known and unknown users."""
    requests = read_table(spark, data_dir, "rec_requests")
    return serve_requests(
        fit_model_from_log(spark, data_dir), requests, scratch_path(spark, "served")
    )


def request_serving_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections, fallbacks, short lists and distinct songs served per request date."""
    requests = validate_requests(read_table(spark, data_dir, "rec_requests").distinct())
    return daily_serving_report(respond(fit_model_from_log(spark, data_dir), requests))


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh recommendations for users in the backfill without updating the saved model."""
    new_plays = to_interactions(read_table(spark, data_dir, "play_backfill"))
    return lists_after_new_plays(create_model_store(spark, data_dir).load(), new_plays)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each personalized recommendation with the played song contributing most to it."""
    return explained_lists(fit_model_from_log(spark, data_dir))


def recommend_available_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend only songs marked available in the catalog, with their title and artist."""
    catalog = read_table(spark, data_dir, "song_catalog")
    return available_lists(fit_model_from_log(spark, data_dir), catalog)


def recommend_recent_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs, applying time decay with a 30-day half-life to the listening history."""
    return recent_taste_lists(fit_model_from_log(spark, data_dir))


def recommend_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs up to three hops away in the neighbour graph."""
    return multi_hop_lists(fit_model_from_log(spark, data_dir))


def new_song_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a seed audience of five users for each available song with no plays."""
    catalog = read_table(spark, data_dir, "song_catalog")
    return first_audiences(interactions(spark, data_dir), catalog)


def recommend_parts_for_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same model on purchases and recommend five unpurchased parts per customer."""
    orders, lineitem = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    recommendations = fit_model(purchase_interactions(orders, lineitem)).recommend()
    return recommendations.withColumnsRenamed(
        {"user_id": "customer_id", "song_id": "part_id"}
    )
