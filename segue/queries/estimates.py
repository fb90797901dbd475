"""Approximate and ML-based queries, whose results are tested against bounds."""

from pyspark.sql import DataFrame, SparkSession

from segue.learning.factors import train_factor_model
from segue.learning.genres import predict_genres
from segue.learning.low_rank import compute_truncated_svd
from segue.learning.reranker import train_reranker
from segue.learning.segments import segment_listeners
from segue.operators.sketches import (
    estimate_listeners,
    build_listener_sketches,
    monthly_play_quantiles,
)
from segue.queries.inputs import interactions, play_events, materialize_interactions
from segue.recommend.peers import recommend_from_peers, find_similar_users
from segue.similarity.song_estimates import (
    approximate_song_neighbors,
    estimate_similar_song_pairs,
)
from segue.sources.exports import write_parquet
from segue.sources.scratch import scratch_path
from segue.sources.tables import read_table


def approx_song_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's four approximate nearest neighbours without self-joining user histories."""
    return approximate_song_neighbors(materialize_interactions(spark, data_dir))


def approx_similar_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song pairs with an estimated cosine similarity of at least 0.5."""
    return estimate_similar_song_pairs(materialize_interactions(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar users per user, with at least 90% of the exact top five's total similarity."""
    return find_similar_users(materialize_interactions(spark, data_dir))


def recommend_from_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's similar users and the top five unplayed songs based on their plays."""
    plays = materialize_interactions(spark, data_dir)
    return recommend_from_peers(plays, find_similar_users(plays))


def approx_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per song, by month and overall, from stored monthly sketches."""
    sketches = build_listener_sketches(play_events(spark, data_dir))
    return estimate_listeners(write_parquet(sketches, scratch_path(spark, "sketches")))


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly plays per user and per song."""
    return monthly_play_quantiles(play_events(spark, data_dir))


def low_rank_song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's loadings on the top ten SVD components of the play matrix."""
    return compute_truncated_svd(interactions(spark, data_dir))


def factor_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five songs per user with a latent factor model, flagging the held-out song."""
    return train_factor_model(
        interactions(spark, data_dir), scratch_path(spark, "factors")
    )


def learned_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five neighbour candidates most likely to be their held-out song."""
    return train_reranker(
        interactions(spark, data_dir), scratch_path(spark, "reranker")
    )


def genre_from_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every played song from its listeners' preferences."""
    catalog = read_table(spark, data_dir, "song_catalog")
    return predict_genres(
        interactions(spark, data_dir), catalog, scratch_path(spark, "genres")
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by listening preferences."""
    catalog = read_table(spark, data_dir, "song_catalog")
    output_path = scratch_path(spark, "segments")
    return segment_listeners(interactions(spark, data_dir), catalog, output_path)
