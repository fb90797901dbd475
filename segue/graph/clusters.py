"""Taste clusters (connected components of mutual neighbours) and the songs that bridge them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.graph.edges import positive_edges
from segue.operators.ranking import first_per_group
from segue.sources.scratch import materialize


def find_mutual_edges(neighbors: DataFrame) -> DataFrame:
    """Return the (``low``, ``high``) pairs of mutual neighbours with positive similarity."""
    endpoints = ("song_id", "neighbor_id")
    pairs = positive_edges(neighbors).groupBy(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return pairs.count().filter(F.col("count") == 2).drop("count")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest id in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Even a long chain
    takes only a logarithmic number of iterations, and the number of edges never grows.
    """
    edges = materialize(edges.select("low", "high"), "links")
    while True:
        min_neighbors = materialize(
            edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root"), F.count("*").alias("downward")
            ),
            "lowest",
        )
        # Large star: reconnect each node's higher neighbours to its lowest neighbour.
        large_star_edges = materialize(
            edges.join(min_neighbors, F.col("low") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "low").alias("low"), "high")
            .agg(F.max(F.col("root").isNotNull()).alias("moved")),
            "lifted",
        )
        if (
            large_star_edges.filter("moved").isEmpty()
            and min_neighbors.filter(F.col("downward") > 1).isEmpty()
        ):
            return min_neighbors.select("node", "root")
        # Small star: connect each node and all its lower neighbours to the lowest among them.
        roots = large_star_edges.groupBy("high").agg(F.min("low").alias("root"))
        small_star_edges = large_star_edges.join(roots, "high").select(
            "root", F.explode(F.array("low", "high"))
        )
        edges = (
            small_star_edges.toDF("low", "high")
            .filter(F.col("low") != F.col("high"))
            .distinct()
        )
        edges = materialize(edges, "links")


def find_mutual_clusters(neighbors: DataFrame, songs: DataFrame) -> DataFrame:
    """Return every song with its ``play_count`` and ``cluster_id``, the lowest id in its component."""
    roots = connected_components(find_mutual_edges(neighbors)).toDF("song_id", "root")
    members = songs.join(roots, "song_id", "left").select(
        "song_id", "play_count", F.coalesce("root", "song_id").alias("cluster_id")
    )
    return materialize(members, "clusters")


def with_cluster_totals(members: DataFrame) -> DataFrame:
    """Return each song with the size and total plays of its cluster."""
    totals = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("play_count").alias("cluster_plays")
    )
    enriched = members.join(materialize(totals, "cluster-totals"), "cluster_id")
    return enriched.select("song_id", "cluster_id", "cluster_size", "cluster_plays")


def find_cluster_bridges(interactions: DataFrame, members: DataFrame) -> DataFrame:
    """Find songs with ``visitors``: listeners whose most played (``home``) cluster isn't the song's."""
    plays = interactions.join(members.select("song_id", "cluster_id"), "song_id")
    user_cluster_plays = plays.groupBy(
        "user_id", F.col("cluster_id").alias("home")
    ).agg(F.sum("play_count").alias("plays"))
    home_clusters = first_per_group(
        user_cluster_plays, ["user_id"], [F.desc("plays"), "home"]
    )
    is_visitor = F.col("home") != F.col("cluster_id")
    top_visitor_cluster = F.min(F.when(is_visitor, F.struct(-F.col("count"), "home")))[
        "home"
    ]
    return (
        plays.join(materialize(home_clusters, "homes"), "user_id")
        .groupBy("song_id", "cluster_id", "home")
        .count()
        .groupBy("song_id", "cluster_id")
        .agg(
            F.sum("count").alias("listeners"),
            F.sum(F.when(is_visitor, F.col("count"))).alias("visitors"),
            F.count_if(is_visitor).alias("visitor_clusters"),
            top_visitor_cluster.alias("top_visitor_cluster"),
        )
        .filter(F.col("visitor_clusters") > 0)
    )
