"""Train/holdout splits that hold out each user's most played song for evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.popularity import compute_song_totals
from segue.schema import USER_SONG_KEY
from segue.sources.scratch import materialize

HOLDOUT = "holdout"
TRAIN = "train"


def select_holdouts(interactions: DataFrame) -> DataFrame:
    """Return each user's most played song (lowest id breaks ties) and song count (``heard``)."""
    top_song = F.min(F.struct((-F.col("play_count")).alias("negated_plays"), "song_id"))
    return interactions.groupBy("user_id").agg(
        top_song["song_id"].alias("held_out_song_id"),
        (-top_song["negated_plays"]).alias("held_out_plays"),
        F.count("*").alias("heard"),
    )


def label_split(interactions: DataFrame) -> DataFrame:
    """Add ``split`` to materialized interactions: holdout for each user's top song, else train."""
    holdouts = materialize(select_holdouts(interactions), "holdouts")
    split = F.when(F.col("song_id") == F.col("held_out_song_id"), HOLDOUT).otherwise(
        TRAIN
    )
    return interactions.join(holdouts, "user_id").select(
        *USER_SONG_KEY, "play_count", split.alias("split")
    )


def build_fold_table(interactions: DataFrame) -> DataFrame:
    """Return the labelled split with each song's total play count in that user's fold."""
    interactions = materialize(
        interactions.select(*USER_SONG_KEY, "play_count"), "interactions"
    )
    song_totals = compute_song_totals(interactions).select(
        "song_id", F.col("play_count").alias("song_plays")
    )
    held_out_plays = F.when(F.col("split") == HOLDOUT, F.col("play_count")).otherwise(0)
    return (
        label_split(interactions)
        .join(materialize(song_totals, "songs"), "song_id")
        .withColumn("fold_song_plays", F.col("song_plays") - held_out_plays)
        .select(*USER_SONG_KEY, "play_count", "split", "fold_song_plays")
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """A single train/holdout split across all users, for models that can't be adjusted per fold."""

    train: DataFrame
    holdout: DataFrame

    def mark_hits(self, recommendations: DataFrame) -> DataFrame:
        """Add ``is_holdout``, which is true when the row's song is the user's held-out song."""
        holdout_flags = self.holdout.select(*USER_SONG_KEY, F.lit(True).alias("hidden"))
        joined = recommendations.join(holdout_flags, USER_SONG_KEY, "left")
        return joined.select(
            *recommendations.columns, F.col("hidden").isNotNull().alias("is_holdout")
        )


def split_history(interactions: DataFrame) -> HoldoutSplit:
    plays = materialize(
        interactions.select(*USER_SONG_KEY, "play_count"), "interactions"
    )
    labelled = materialize(label_split(plays), "split")
    is_train = F.col("split") == TRAIN
    return HoldoutSplit(
        labelled.filter(is_train).drop("split"),
        labelled.filter(~is_train).drop("split"),
    )
