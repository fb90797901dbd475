"""Neighbour lists as directed edges. Each song has a bounded out-degree."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positive_edges(neighbors: DataFrame) -> DataFrame:
    """Return the edges with positive similarity, i.e. between songs that share a listener."""
    return neighbors.filter(F.col("similarity") > 0).select(
        "song_id", "neighbor_id", "similarity"
    )


def transitions(neighbors: DataFrame) -> DataFrame:
    """Return positive edges with transition probabilities: their ``share`` of outgoing similarity."""
    probability = F.col("similarity") / F.sum("similarity").over(
        Window.partitionBy("song_id")
    )
    return positive_edges(neighbors).select(
        "song_id", "neighbor_id", probability.alias("share")
    )
