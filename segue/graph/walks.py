"""PageRank on the neighbour graph, and breadth-first search from the cold-start top songs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.graph.edges import positive_edges, transitions
from segue.operators.popularity import popularity_order
from segue.sources.scratch import materialize

# PageRank iterations chained into one Spark job before materializing and checking convergence.
_STEPS_PER_PASS = 6
# Number of BFS levels read as separate tables before they are compacted into one.
_LEVELS_PER_UNION = 8


def page_rank(
    neighbors: DataFrame,
    songs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute each song's in-degree and weighted PageRank, to a relative error below ``tolerance``.

    Teleportation is uniform, including from dangling nodes, so the ranks are proportional to the
    solution of x = 1 + damping * inflow(x). Convergence criterion: if an iteration changes no
    song by more than d, every song is within a factor of 1 +- d of that solution.
    """
    edges = materialize(transitions(neighbors), "transitions")
    teleports = songs.select("song_id", F.lit(1.0).alias("visits"))

    def propagate(ranks: DataFrame) -> DataFrame:
        contribution = F.col("visits") * F.col("share") * damping
        inflow = ranks.join(edges, "song_id").select("neighbor_id", contribution)
        return (
            teleports.union(inflow)
            .groupBy("song_id")
            .agg(F.sum("visits").alias("visits"))
        )

    ranks = teleports.withColumn("visits", F.lit(1 / (1 - damping)))
    not_converged = F.abs(F.col("visits") - F.col("next")) > tolerance / (2 + tolerance)
    while True:
        for _ in range(_STEPS_PER_PASS):
            ranks = propagate(ranks)
        ranks = materialize(ranks, "visits")
        if (
            ranks.join(propagate(ranks).toDF("song_id", "next"), "song_id")
            .filter(not_converged)
            .isEmpty()
        ):
            break
    in_degrees = edges.groupBy(F.col("neighbor_id").alias("song_id")).count()
    return ranks.join(in_degrees, "song_id", "left").select(
        "song_id",
        (F.col("visits") / ranks.agg(F.sum("visits")).scalar()).alias("centrality"),
        F.zeroifnull("count").alias("in_degree"),
    )


def compute_hops_from_top_songs(
    neighbors: DataFrame, songs: DataFrame, starts: int = 5
) -> DataFrame:
    """Return each song's minimum hop count from the top songs, and the nearest start song.

    Runs a multi-source breadth-first search with no depth limit. Ties go to the lowest start song
    id, and unreachable songs get nulls.
    """
    edges = positive_edges(neighbors)
    top_songs = songs.orderBy(*popularity_order()).limit(starts).select("song_id")
    initial_columns = {"hops": F.lit(0).cast("long"), "start_song_id": F.col("song_id")}
    frontier = materialize(top_songs.withColumns(initial_columns), "frontier")
    levels = [frontier]
    while not frontier.isEmpty():
        if len(levels) > _LEVELS_PER_UNION:
            levels = [materialize(reduce(DataFrame.unionByName, levels), "reached")]
        next_frontier = (
            frontier.join(edges, "song_id")
            .groupBy(F.col("neighbor_id").alias("song_id"))
            .agg(
                (F.min("hops") + 1).alias("hops"),
                F.min("start_song_id").alias("start_song_id"),
            )
            .join(reduce(DataFrame.unionByName, levels), "song_id", "left_anti")
        )
        frontier = materialize(next_frontier, "frontier")
        levels.append(frontier)
    return songs.select("song_id").join(
        reduce(DataFrame.unionByName, levels), "song_id", "left"
    )
