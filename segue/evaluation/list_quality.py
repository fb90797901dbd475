"""Beyond-accuracy metrics for recommendations: exposure, novelty, diversity and churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import collect_in_order
from segue.functions.numeric import ratio
from segue.recommend.model import Model
from segue.recommend.scoring import PERSONALIZED
from segue.settings import DEFAULTS, Settings
from segue.similarity.songs import song_neighbors, song_vectors, get_song_totals
from segue.similarity.vectors import cosine
from segue.sources.scratch import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def compute_song_exposure(recommendations: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each song's share of recommendations and of plays, even if it is never recommended."""
    is_personalized = F.col("origin") == PERSONALIZED
    exposure_counts = materialize(
        recommendations.groupBy("song_id").agg(
            F.count_if(is_personalized).alias("personal_lists"),
            F.count_if(~is_personalized).alias("fallback_lists"),
            F.count_if(F.col("rank") == 1).alias("first_places"),
        ),
        "shown",
    )
    impressions = F.col("personal_lists") + F.col("fallback_lists")
    return (
        songs.join(exposure_counts, "song_id", "left")
        .fillna(0)
        .select(
            "song_id",
            ratio(F.col("play_count"), songs.agg(F.sum("play_count")).scalar()).alias(
                "play_share"
            ),
            "personal_lists",
            "fallback_lists",
            "first_places",
            ratio(impressions, exposure_counts.agg(F.sum(impressions)).scalar()).alias(
                "exposure_share"
            ),
        )
    )


def compute_novelty_and_diversity(
    interactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a model and return the novelty and mean intra-list similarity of each user's list."""
    interactions = materialize(interactions, "interactions")
    vectors = song_vectors(interactions)
    songs = get_song_totals(vectors)
    neighbors = materialize(song_neighbors(vectors, settings.others), "neighbors")
    recommendations = Model(settings, interactions, songs, neighbors).recommend()
    entries = materialize(recommendations.join(songs, "song_id"), "entries")

    # A list has at most k entries, so the self-join yields a bounded number of pairs per user.
    song_norms = entries.select("user_id", "song_id", "sq_norm")
    pairs = (
        song_norms.toDF("user_id", "item", "item_sq")
        .join(song_norms.toDF("user_id", "other", "other_sq"), "user_id")
        .filter(F.col("item") < F.col("other"))
    )
    pairs_by_user = vectors.with_dots(pairs).groupBy("user_id")
    user_count = interactions.agg(F.count_distinct("user_id")).scalar()
    return (
        entries.withColumn("surprise", F.log2(user_count / F.col("listeners")))
        .groupBy("user_id", "origin")
        .agg(F.count("*").alias("list_size"), F.avg("surprise").alias("novelty"))
        .join(
            pairs_by_user.agg(F.avg(cosine()).alias("mean_similarity")),
            "user_id",
            "left",
        )
    )


def compute_recommendation_overlap(
    users: DataFrame, original: DataFrame, expanded: DataFrame
) -> DataFrame:
    """Return each user's recommendations from two models and the number of songs they share."""
    comparison = users.select("user_id").distinct()
    for name, recommendations in {"original": original, "expanded": expanded}.items():
        song_lists = recommendations.groupBy("user_id").agg(
            collect_in_order("song_id", "rank").alias(name)
        )
        comparison = comparison.join(song_lists, "user_id", "left").withColumn(
            name, F.coalesce(name, F.array()).cast("array<string>")
        )
    return comparison.select(
        "user_id",
        F.array_join("original", ",").alias("original_song_ids"),
        F.array_join("expanded", ",").alias("expanded_song_ids"),
        F.size(F.array_intersect("original", "expanded"))
        .cast("long")
        .alias("shared_songs"),
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the song inserts, updates and deletes from ``old`` to ``new``, by user and rank."""
    join_keys = ["user_id", "rank"]
    old_song = F.col("old_song_id")
    new_song = F.col("new_song_id")
    change_type = (
        F.when(old_song.isNull(), INSERT)
        .when(new_song.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    new = new.select(*join_keys, "song_id", "origin").toDF(
        *join_keys, "new_song_id", "new_origin"
    )
    return (
        old.select(*join_keys, F.col("song_id").alias("old_song_id"))
        .join(new, join_keys, "full")
        .filter(~old_song.eqNullSafe(new_song))
        .select(
            *join_keys,
            change_type.alias("change_type"),
            old_song,
            new_song,
            "new_origin"
        )
    )
