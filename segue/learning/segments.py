"""Segment users by the distribution of genres that they play."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segue.functions.lists import collect_in_order
from segue.functions.numeric import square
from segue.learning.genres import normalize_genres
from segue.operators.matrix import dense_index
from segue.sources.exports import write_parquet
from segue.sources.scratch import materialize


def segment_listeners(
    interactions: DataFrame,
    catalog: DataFrame,
    output: str,
    num_segments: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster users by genre share with k-means, and write the centroids to ``centres``.

    Returns one row per user with plays of a known genre: the count of those plays, their top genre,
    their ``segment`` and their ``distance`` from its centroid (the mean profile of its members).
    """
    plays = (
        interactions.join(normalize_genres(catalog), "song_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("play_count").alias("plays"))
    )
    plays = materialize(plays, "genre-plays")
    genres = materialize(dense_index(plays, "genre", "axis"), "genres")
    profiles = materialize(
        _build_genre_profiles(plays.join(genres, "genre")), "profiles"
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        features_df = profiles.withColumn("features", _sparse_vector(genres.count()))
        means = KMeans(
            k=num_segments, seed=seed, predictionCol="segment", tol=1e-3
        ).fit(features_df)
        assignments = materialize(
            means.transform(features_df).drop("features"), "members"
        )

    user_columns = ["user_id", "genre_plays", "top_genre", "segment"]
    genre_shares = assignments.select(
        *user_columns, F.inline(F.arrays_zip("axis", "share"))
    )
    sums = genre_shares.groupBy("segment", "axis").agg(F.sum("share").alias("sum"))
    means = sums.join(assignments.groupBy("segment").count(), "segment").join(
        genres, "axis"
    )
    means = means.select(
        "axis", "segment", (F.col("sum") / F.col("count")).alias("share"), "genre"
    )
    centroids = write_parquet(means, f"{output}/centres").withColumnRenamed(
        "share", "mean"
    )
    sq_norm = F.sum(square(F.col("mean")))
    centroid_stats = centroids.groupBy("segment").agg(
        sq_norm.alias("mass"), F.count("*").alias("axes")
    )
    # For genres that a user doesn't play, the difference equals the centroid's share.
    unplayed_sq_norm = F.when(
        F.count("*") < F.col("axes"), F.greatest(F.col("mass") - sq_norm, F.lit(0.0))
    )
    distance = F.sqrt(
        F.sum(square(F.col("share") - F.col("mean"))) + F.zeroifnull(unplayed_sq_norm)
    )
    return (
        genre_shares.join(centroids, ["segment", "axis"])
        .join(F.broadcast(centroid_stats), "segment")
        .groupBy(*user_columns, "mass", "axes")
        .agg(distance.alias("distance"))
        .select(*user_columns[:-1], F.col("segment").cast("long"), "distance")
    )


def _build_genre_profiles(plays: DataFrame) -> DataFrame:
    """Return each user's total plays, top genre, and per-genre index (``axis``) and ``share``."""
    users = plays.groupBy("user_id").agg(
        F.sum("plays").alias("genre_plays"),
        F.min(F.struct(-F.col("plays"), "genre"))["genre"].alias("top_genre"),
        F.sort_array(F.collect_list("axis")).alias("axis"),
        collect_in_order("plays", "axis").alias("share"),
    )
    return users.withColumn(
        "share", F.transform("share", lambda count: count / F.col("genre_plays"))
    )


def _sparse_vector(size: int) -> Column:
    """Convert a genre profile to a sparse MLlib vector.

    Genres are free text, so a dense vector could be arbitrarily wide.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("axis").alias("indices"),
        F.col("share").alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
