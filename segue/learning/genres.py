"""Predict a song's genre from the other songs its listeners play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import ratio
from segue.schema import USER_SONG_KEY
from segue.sources.exports import write_json, write_parquet
from segue.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"
# Labelled songs whose id is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5


def normalize_genres(catalog: DataFrame) -> DataFrame:
    """Trim and lowercase ``genre``, dropping songs where it is null or empty."""
    genre = F.lower(F.trim("genre"))
    return catalog.filter(genre != "").select("song_id", genre.alias("genre"))


def predict_genres(
    interactions: DataFrame, catalog: DataFrame, output: str
) -> DataFrame:
    """Predict a genre for every played song, using only the training labels.

    Each listener votes for their most played genre. A song is assigned the genre with the highest
    weighted vote, and that genre's vote share is the ``confidence``. Songs without votes fall back
    to the majority class with confidence 0. Writes ``predictions`` and ``accuracy``, which
    includes the majority-class baseline.
    """
    user_songs = materialize(
        interactions.select(*USER_SONG_KEY, F.log1p("play_count").alias("weight")),
        "cells",
    )
    split = (
        F.when(F.col("genre").isNull(), UNLABELED)
        .when(F.col("song_id") % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    songs = (
        user_songs.select("song_id")
        .distinct()
        .join(normalize_genres(catalog), "song_id", "left")
    )
    songs = materialize(songs.withColumn("split", split), "songs")
    labels = songs.filter(F.col("split") == TRAIN).select("song_id", "genre")
    majority_row = (
        labels.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()
    )
    majority_genre = F.lit(majority_row and majority_row.genre).cast("string")

    predictions = songs.join(
        _predict_by_weighted_vote(user_songs, labels), "song_id", "left"
    ).select(
        "song_id",
        "split",
        F.col("genre").alias("known_genre"),
        F.coalesce("winner", majority_genre).alias("predicted_genre"),
        F.when(majority_genre.isNotNull(), F.zeroifnull("share")).alias("confidence"),
    )
    predictions = write_parquet(predictions, f"{output}/predictions")
    known_genre = F.col("known_genre")
    test_count = F.count("*")
    accuracy = predictions.filter(F.col("split") == TEST).agg(
        test_count.alias("test_songs"),
        ratio(F.count_if(known_genre == F.col("predicted_genre")), test_count).alias(
            "accuracy"
        ),
        ratio(F.count_if(known_genre == majority_genre), test_count).alias(
            "majority_accuracy"
        ),
    )
    write_json(accuracy, f"{output}/accuracy")
    return predictions


def _predict_by_weighted_vote(user_songs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each song's top genre (``winner``) and its vote ``share``.

    Votes from listeners whose plays span several genres are down-weighted.
    """
    user_top_genres = materialize(
        _top_genre_by_key(user_songs.join(labels, "song_id"), "user_id"), "tastes"
    )
    votes = user_songs.join(user_top_genres, "user_id").select(
        "song_id",
        F.col("winner").alias("genre"),
        (F.col("weight") * F.pow("share", 2)).alias("weight"),
    )
    return _top_genre_by_key(votes, "song_id")


def _top_genre_by_key(votes: DataFrame, key: str) -> DataFrame:
    genre_weights = votes.groupBy(key, "genre").agg(F.sum("weight").alias("weight"))
    top_genre = F.min(F.struct(-F.round("weight", 9), "genre"))["genre"]
    share = F.least(F.max("weight") / F.sum("weight"), F.lit(1.0))
    return genre_weights.groupBy(key).agg(
        top_genre.alias("winner"), share.alias("share")
    )
