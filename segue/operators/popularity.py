"""Rankings by total plays and popularity-based fallback recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import square
from segue.operators.ranking import add_row_numbers, top_n_per_group, with_positions
from segue.schema import USER_SONG_KEY
from segue.session import disable_broadcast
from segue.sources.scratch import materialize

# Top-N lists up to this length are ranked in a single task and may be broadcast.
SHORT_HEAD = 10_000


def popularity_order() -> list[Column]:
    return [F.desc("play_count"), F.asc("song_id")]


def compute_song_totals(interactions: DataFrame) -> DataFrame:
    """Compute each song's total ``play_count``, ``listeners`` and play vector's squared L2 norm."""
    return interactions.groupBy("song_id").agg(
        F.sum("play_count").alias("play_count"),
        F.count("*").alias("listeners"),
        F.sum(square(F.col("play_count"))).alias("sq_norm"),
    )


def rank_songs_by_plays(interactions: DataFrame) -> DataFrame:
    """Rank all songs by total plays and include their listener counts."""
    song_totals = materialize(
        compute_song_totals(interactions).drop("sq_norm"), "songs"
    )
    return add_row_numbers(song_totals, popularity_order(), "rank", start=1)


def get_top_songs(songs: DataFrame, length: int) -> DataFrame:
    """Return the most played songs with ``song_id``, ``play_count`` and a 1-based ``position``."""
    songs = songs.select("song_id", "play_count")
    if length > SHORT_HEAD:
        ranked_songs = add_row_numbers(songs, popularity_order(), "position", start=1)
        return ranked_songs.filter(F.col("position") <= length)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("play_count"), *songs.columns))
    )
    return (
        songs.orderBy(*popularity_order())
        .limit(length)
        .agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select(
            "entry.song_id", "entry.play_count", (F.col("index") + 1).alias("position")
        )
    )


def compute_user_totals(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("user_id").agg(
        F.sum("play_count").alias("play_count"), F.count("*").alias("songs")
    )


def rank_users_by_plays(interactions: DataFrame) -> DataFrame:
    """Rank all users by total plays and include their song counts."""
    user_totals = materialize(compute_user_totals(interactions), "users")
    return add_row_numbers(
        user_totals, [F.desc("play_count"), "user_id"], "rank", start=1
    )


def get_top_unheard_songs(
    users: DataFrame, history: DataFrame, songs: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most popular songs that aren't in each user's history.

    ``users`` is a materialized table of ``user_id`` and ``heard`` (the history length). For a user
    who has heard n songs, the top k + n contain at least k unheard ones, so the cost is linear in
    the history size and avoids a cross join of users with the catalog. Adds ``rank``, ``song_id``
    and the song's total ``play_count``.
    """
    max_position = k + (users.agg(F.max("heard")).first()[0] or 0)
    if max_position > SHORT_HEAD:
        max_position = max(min(max_position, songs.count()), 1)
    top_songs = get_top_songs(songs, max_position)
    if max_position <= SHORT_HEAD:
        return _find_first_unheard_positions(
            users, history, F.broadcast(top_songs), min(k, max_position)
        )
    user_max_position = F.least(
        F.col("heard") + min(k, max_position), F.lit(max_position)
    )
    candidate_positions = with_positions(users, user_max_position, max_position)
    user_history = history.join(users, "user_id", "left_semi")
    unheard_songs = candidate_positions.join(
        disable_broadcast(top_songs), "position"
    ).join(disable_broadcast(user_history), USER_SONG_KEY, "left_anti")
    return top_n_per_group(unheard_songs, ["user_id"], ["position"], k).drop("position")


def _find_first_unheard_positions(
    users: DataFrame, history: DataFrame, top_songs: DataFrame, k: int
) -> DataFrame:
    """Find each user's first ``k`` unheard positions in a short top-N list.

    Only the positions a user has heard are shuffled.
    """
    # Use an inner join: Spark would push a semi join below the top-songs join and shuffle full histories.
    heard_songs = (
        history.select(USER_SONG_KEY)
        .join(top_songs, "song_id")
        .join(users.select("user_id"), "user_id")
    )
    heard_songs = heard_songs.groupBy("user_id").agg(
        F.collect_set("position").alias("taken")
    )
    heard_positions = F.coalesce("taken", F.array())
    unheard_positions = F.slice(
        F.array_except(
            F.sequence(F.lit(1), F.size(heard_positions) + k), heard_positions
        ),
        1,
        k,
    )
    passthrough_columns = [name for name in users.columns if name != "user_id"]
    return (
        users.join(heard_songs, "user_id", "left")
        .select(
            *users.columns, F.posexplode(unheard_positions).alias("index", "position")
        )
        .join(top_songs, "position")
        .select(
            *USER_SONG_KEY,
            *passthrough_columns,
            "play_count",
            (F.col("index") + 1).cast("long").alias("rank"),
        )
    )
