"""User-based collaborative filtering: find similar users (peers) and recommend what they play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import collect_in_order
from segue.functions.numeric import square
from segue.operators.popularity import popularity_order
from segue.operators.ranking import first_per_group, add_row_numbers, with_positions
from segue.recommend.scoring import (
    select_top_candidates,
    score_contribution,
    exclude_heard,
    history_sizes,
)
from segue.schema import USER_SONG_KEY
from segue.session import disable_broadcast
from segue.similarity.shortlist import QualityMetric, find_approximate_neighbors
from segue.similarity.vectors import CELL_COLUMNS, FREQUENT_FEATURE_THRESHOLD
from segue.sources.scratch import materialize


def find_similar_users(
    interactions: DataFrame, num_peers: int = 5, min_quality: float = 0.9
) -> DataFrame:
    """Find each user's approximate nearest peers in materialized interactions.

    The cosine similarities returned are exact, and sum to at least ``min_quality`` times those of
    the true nearest peers.
    """
    cells = interactions.select(
        *USER_SONG_KEY, F.col("play_count").cast("double")
    ).toDF(*CELL_COLUMNS)
    norms = cells.groupBy("item").agg(F.sum(square(F.col("value"))).alias("sq_norm"))
    peers = find_approximate_neighbors(
        cells, norms, num_peers, QualityMetric.SIMILARITY, min_quality
    )
    peers = peers.select("item", "other", "rank", "similarity")
    return peers.toDF("user_id", "peer_id", "peer_rank", "similarity")


def recommend_from_peers(
    interactions: DataFrame,
    peers: DataFrame,
    k: int = 5,
    skew_threshold: int = FREQUENT_FEATURE_THRESHOLD,
) -> DataFrame:
    """Return each user's peers and top ``k`` unheard songs by similarity-weighted peer plays."""
    peers = materialize(peers, "peers")
    candidates = (
        _get_peer_plays(interactions, peers, k, skew_threshold)
        .groupBy(USER_SONG_KEY)
        .agg(F.sum(score_contribution(weighted=True)).alias("score"))
    )
    recommendations = (
        select_top_candidates(exclude_heard(candidates, interactions), k)
        .groupBy("user_id")
        .agg(
            collect_in_order("song_id", "rank").alias("song_ids"),
            collect_in_order("score", "rank").alias("scores"),
        )
    )
    peer_lists = peers.groupBy("user_id").agg(
        F.sort_array(F.collect_list("peer_id")).alias("peer_ids")
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("peer_ids", "song_ids", "scores")
    }
    return (
        interactions.select("user_id")
        .distinct()
        .join(peer_lists, "user_id", "left")
        .join(recommendations, "user_id", "left")
        .withColumns(non_null_arrays)
    )


def _get_peer_plays(
    interactions: DataFrame, peers: DataFrame, k: int, skew_threshold: int
) -> DataFrame:
    """Return the plays of each user's peers, pruning rows that can't affect the user's top ``k``.

    A heavy user, such as a shared account, may be the peer of many users, so its full history isn't
    replicated to each of them. A song played only by that peer can be recommended only if it is in
    the peer's top ``k + heard``, where ``heard`` is the size of the user's own history.
    """
    columns = [*USER_SONG_KEY, "similarity", "play_count"]
    peer_plays = interactions.withColumnRenamed("user_id", "peer_id")
    sizes = materialize(history_sizes(interactions), "history-sizes")
    heavy_users = sizes.filter(F.col("heard") > skew_threshold).toDF(
        "peer_id", "length"
    )
    by_length = [F.desc("length"), "peer_id"]
    heaviest_peers = first_per_group(
        peers.join(heavy_users, "peer_id"), ["user_id"], by_length
    )
    heaviest_peers = materialize(heaviest_peers.join(sizes, "user_id"), "longest-peers")
    unpruned_plays = peers.join(
        heaviest_peers, ["user_id", "peer_id"], "left_anti"
    ).join(peer_plays, "peer_id")
    max_history_size = heaviest_peers.agg(F.max("heard")).first()[0]
    if max_history_size is None:
        return unpruned_plays.select(columns)

    heavy_histories = peer_plays.join(heavy_users, "peer_id", "left_semi")
    ranked = add_row_numbers(
        heavy_histories, popularity_order(), "position", start=1, within=["peer_id"]
    )
    top_positions = with_positions(
        heaviest_peers, F.col("heard") + k, max_history_size + k
    )
    top_songs = top_positions.join(disable_broadcast(ranked), ["peer_id", "position"])
    candidate_keys = (
        top_songs.select(USER_SONG_KEY)
        .union(unpruned_plays.select(USER_SONG_KEY))
        .distinct()
    )
    heavy_peer_plays = candidate_keys.join(heaviest_peers, "user_id").join(
        heavy_histories, ["peer_id", "song_id"]
    )
    return unpruned_plays.select(columns).union(heavy_peer_plays.select(columns))
