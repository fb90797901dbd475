"""Queries on the song similarity graph."""

from pyspark.sql import DataFrame, SparkSession

from segue.graph.clusters import (
    find_cluster_bridges,
    find_mutual_clusters,
    with_cluster_totals,
)
from segue.graph.communities import find_communities
from segue.graph.influence import compute_listener_influence
from segue.graph.rules import mine_association_rules
from segue.graph.walks import compute_hops_from_top_songs, page_rank
from segue.operators.events import filter_valid_events
from segue.queries.inputs import fit_model_from_log, interactions, play_events
from segue.settings import Settings


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster songs by connected component of the mutual nearest-neighbour graph."""
    model = fit_model_from_log(spark, data_dir)
    return with_cluster_totals(find_mutual_clusters(model.neighbors, model.songs))


def bridge_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs played by users whose most-played taste cluster differs from the song's."""
    model = fit_model_from_log(spark, data_dir)
    return find_cluster_bridges(
        model.interactions, find_mutual_clusters(model.neighbors, model.songs)
    )


def song_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each song to a community in the full weighted similarity graph."""
    return find_communities(interactions(spark, data_dir))


def song_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank, its long-run visit probability on the neighbour graph."""
    model = fit_model_from_log(spark, data_dir)
    return page_rank(model.neighbors, model.songs)


def cold_start_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's hop distance from the top five songs in the 10-neighbour graph."""
    model = fit_model_from_log(spark, data_dir, Settings(n_neighbors=11))
    return compute_hops_from_top_songs(model.neighbors, model.songs)


def co_listening_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine song association rules {A, B} -> C with support >= 20 users and confidence >= 0.5."""
    return mine_association_rules(filter_valid_events(play_events(spark, data_dir)))


def dominant_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's contribution to neighbour edges to find accounts that dominate them."""
    model = fit_model_from_log(spark, data_dir)
    return compute_listener_influence(model.interactions, model.neighbors)
