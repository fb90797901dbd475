"""Synthetic users with known preferences, for checking that a model recovers their clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.hashing import uniform
from segue.operators.events import SYNTHETIC

# Song ids for each of the three taste groups, in descending order of preference.
TASTE_GROUPS = [
    [101, 104, 109, 110, 111, 112],
    [103, 106, 113, 114, 115, 116],
    [102, 105, 107, 108, 117, 118],
]
FIRST_USER_ID = 4
FAVOURITE_PLAYS = 9
# Play dates span ten days, starting on 2023-10-04.
YEAR, MONTH, FIRST_DAY, DAYS = 2023, 10, 4, 10
# The last group also plays the first group's top song, so the two clusters overlap.
BRIDGE_GROUP = 2
BRIDGE_SONG = 101
BRIDGE_PLAYS = 2
BRIDGE_DAY = 14


def clustered_events(spark: SparkSession, num_users: int, seed: int = 42) -> DataFrame:
    """Generate events for ``num_users`` users, assigned round-robin to the taste groups.

    Play counts decrease by one per song in a group, with a jitter of up to one either way. The
    jitter is a hash of seed, user and position, so the output is independent of partitioning.
    """
    user_id = F.col("user_id")
    position = F.col("position")
    users = spark.range(FIRST_USER_ID, FIRST_USER_ID + num_users).toDF("user_id")
    group_index = ((user_id - FIRST_USER_ID) % len(TASTE_GROUPS)).cast("int")
    jitter = F.floor(uniform(seed, user_id, position) * 3) - 1
    group_events = users.select(
        user_id,
        F.posexplode(F.get(F.lit(TASTE_GROUPS), group_index)).alias(
            "position", "song_id"
        ),
    ).select(
        user_id,
        "song_id",
        (FAVOURITE_PLAYS - position + jitter).alias("play_count"),
        (FIRST_DAY + (user_id + position) % DAYS).alias("day"),
    )
    bridge_events = users.filter(group_index == BRIDGE_GROUP).withColumns(
        {
            "song_id": F.lit(BRIDGE_SONG),
            "play_count": F.lit(BRIDGE_PLAYS),
            "day": F.lit(BRIDGE_DAY),
        }
    )
    play_date = F.make_date(F.lit(YEAR), F.lit(MONTH), F.col("day").cast("int"))
    return group_events.unionByName(bridge_events).select(
        user_id,
        F.col("song_id").cast("long"),
        "play_count",
        play_date.cast("timestamp_ntz").alias("last_played"),
        F.lit(SYNTHETIC).alias("data_origin"),
    )
