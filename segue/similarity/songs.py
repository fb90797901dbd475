"""Song-to-song cosine similarity over per-user play counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import similarity_key
from segue.operators.popularity import compute_song_totals
from segue.operators.ranking import add_row_numbers, top_n_per_group, with_positions
from segue.schema import NEIGHBOR_COLUMNS
from segue.similarity.search import find_nearest_neighbors
from segue.similarity.vectors import (
    CELL_COLUMNS,
    FREQUENT_FEATURE_THRESHOLD,
    SparseVectors,
    cosine,
    prepare,
)

# Neighbor lists up to this length are processed as a single array, and longer ones as rows.
SHORT_LIST = 100


def song_cells(interactions: DataFrame) -> DataFrame:
    """Convert interactions to sparse vector cells, with songs as items and users as features."""
    cells = interactions.select(
        "song_id", "user_id", F.col("play_count").cast("double")
    )
    return cells.toDF(*CELL_COLUMNS)


def song_norms(interactions: DataFrame) -> DataFrame:
    """Return the output of ``compute_song_totals`` as a norms table keyed by ``item``."""
    return compute_song_totals(interactions).withColumnRenamed("song_id", "item")


def song_vectors(
    interactions: DataFrame,
    crowd_size: int = FREQUENT_FEATURE_THRESHOLD,
    reuse: bool = False,
) -> SparseVectors:
    """Build song vectors, with users as features, from materialized interactions."""
    return prepare(
        song_cells(interactions), song_norms(interactions), crowd_size, reuse
    )


def get_song_totals(vectors: SparseVectors) -> DataFrame:
    """Return the materialized song totals that the vectors were built with."""
    return vectors.items.withColumnRenamed("item", "song_id")


def co_listened_pairs(
    interactions: DataFrame, crowd_size: int = FREQUENT_FEATURE_THRESHOLD
) -> DataFrame:
    """Score every pair of songs that share a listener in the materialized interactions."""
    # Keep play counts as integers because the dot product is part of the output.
    cells = interactions.select("song_id", "user_id", "play_count").toDF(*CELL_COLUMNS)
    vectors = prepare(cells, song_norms(interactions), crowd_size)
    return vectors.all_pairs().select(
        F.col("item").alias("song_a"),
        F.col("other").alias("song_b"),
        F.col("shared").alias("co_listeners"),
        F.col("dot").alias("dot_product"),
        cosine().alias("similarity"),
    )


def song_neighbors(vectors: SparseVectors, count: int) -> DataFrame:
    """Return each song's ``count`` most similar other songs, in ``NEIGHBOR_COLUMNS``."""
    return pad_neighbor_lists(
        similar_songs(vectors, count), get_song_totals(vectors), count
    )


def similar_songs(
    vectors: SparseVectors, count: int, leading_pairs: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``song_neighbors`` that have a positive similarity."""
    neighbors = find_nearest_neighbors(vectors, count, leading_pairs).select(
        "item", "rank", "other", "similarity"
    )
    return neighbors.toDF(*NEIGHBOR_COLUMNS)


def pad_neighbor_lists(neighbors: DataFrame, songs: DataFrame, count: int) -> DataFrame:
    """Rank each song's ``neighbors`` and pad short lists with zero-similarity songs.

    Songs without a common listener also count as neighbors. They all tie at 0 and ties go to the
    lower id, so only the lowest ids in the catalog are needed for padding.
    """
    if count > SHORT_LIST:
        return _pad_long_neighbor_lists(neighbors, songs, count)
    lowest_ids = (
        songs.orderBy("song_id")
        .limit(count + 1)
        .agg(F.collect_list("song_id"))
        .scalar()
    )
    neighbor_lists = neighbors.groupBy("song_id").agg(
        F.collect_list(
            neighbor_struct(F.col("neighbor_id"), F.col("similarity"))
        ).alias("found")
    )
    entries = F.coalesce("found", F.array())
    excluded_ids = F.array_append(entries["neighbor_id"], F.col("song_id"))
    padding = F.transform(
        F.array_except("lowest", excluded_ids),
        lambda song_id: neighbor_struct(song_id, F.lit(0.0)),
    )
    padded_entries = F.slice(F.sort_array(F.concat(entries, padding)), 1, count)
    return (
        songs.join(neighbor_lists, "song_id", "left")
        .withColumn("lowest", lowest_ids)
        .select("song_id", F.posexplode(padded_entries).alias("index", "entry"))
        .select(
            "song_id",
            (F.col("index") + 1).cast("long").alias("neighbor_rank"),
            "entry.*",
        )
        .select(NEIGHBOR_COLUMNS)
    )


def neighbor_struct(neighbor_id: Column, similarity: Column) -> Column:
    """Build a neighbor struct that sorts by descending similarity, then ascending id."""
    return F.struct(
        (-similarity_key(similarity)).alias("order"),
        neighbor_id.alias("neighbor_id"),
        similarity.alias("similarity"),
    )


def positions_by_id(songs: DataFrame) -> DataFrame:
    """Return each song's 1-based ``position`` in tie-breaking order (ascending id)."""
    return add_row_numbers(songs.select("song_id"), ["song_id"], "position", start=1)


def _pad_long_neighbor_lists(
    neighbors: DataFrame, songs: DataFrame, count: int
) -> DataFrame:
    padding_size = min(count + 1, songs.count())
    song_positions = positions_by_id(songs).toDF("neighbor_id", "position")
    padding = with_positions(
        songs.select("song_id"), F.lit(padding_size), padding_size
    ).join(song_positions, "position")
    padding = padding.filter(F.col("neighbor_id") != F.col("song_id"))
    entries = neighbors.unionByName(padding, allowMissingColumns=True).groupBy(
        "song_id", "neighbor_id"
    )
    entries = entries.agg(
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("similarity")
    )
    order = [similarity_key(F.col("similarity")).desc(), "neighbor_id"]
    ranked = top_n_per_group(entries, ["song_id"], order, count, "neighbor_rank")
    return ranked.select(NEIGHBOR_COLUMNS)
