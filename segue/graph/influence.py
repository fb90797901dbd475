"""Measure how much individual users influence the neighbour graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import exact_product, ratio, row_count
from segue.graph.edges import positive_edges
from segue.operators.popularity import compute_user_totals
from segue.similarity.vectors import CELL_COLUMNS, join_shared_features
from segue.sources.scratch import materialize

_EDGE_KEYS = ["item", "other"]


def compute_listener_influence(
    interactions: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Count the edges that each user contributes to, dominates or is the sole contributor to.

    A user's share of an edge is their fraction of its dot product; a share above 0.5 dominates.
    ``influence`` is their mean share over all edges. ``interactions`` should be materialized.
    User histories are never expanded into song pairs, regardless of their length.
    """
    edges = positive_edges(neighbors).select("song_id", "neighbor_id").toDF(*_EDGE_KEYS)
    cells = interactions.select("song_id", "user_id", "play_count").toDF(*CELL_COLUMNS)
    product = exact_product("short_value", "long_value").alias("product")
    contributions = join_shared_features(edges, cells).select(
        *_EDGE_KEYS, F.col("feature").alias("user_id"), product
    )
    contributions = materialize(contributions, "link-parts")
    dot_products = materialize(
        contributions.groupBy(_EDGE_KEYS).agg(F.sum("product").alias("dot")),
        "link-dots",
    )
    user_contribution = F.col("product")
    other_contributions = F.col("dot") - F.col("product")
    user_stats = (
        contributions.join(dot_products, _EDGE_KEYS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("links"),
            F.count_if(user_contribution > other_contributions).alias(
                "dominated_links"
            ),
            F.count_if(other_contributions == 0).alias("sole_links"),
            F.sum(ratio(user_contribution, F.col("dot"))).alias("influence"),
        )
    )
    users = (
        compute_user_totals(interactions)
        .select("user_id", "songs")
        .join(user_stats, "user_id", "left")
    )
    return users.fillna(0).withColumn(
        "influence", ratio(F.col("influence"), row_count(dot_products))
    )
