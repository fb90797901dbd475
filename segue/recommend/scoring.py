"""Score and rank recommendations from listening histories and neighbour lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import score_key, total
from segue.operators.popularity import get_top_unheard_songs
from segue.operators.ranking import top_n_per_group
from segue.recommend.block_scoring import best_in_blocks
from segue.schema import RECOMMENDATION_COLUMNS, USER_SONG_KEY
from segue.session import disable_broadcast, spread, salt_skewed_keys
from segue.similarity.songs import SHORT_LIST
from segue.sources.scratch import materialize

# Values of the origin column. Downstream consumers depend on these exact strings.
PERSONALIZED = "personalizado"
NO_CANDIDATES = "popularidade_sem_candidatos"
UNKNOWN_USER = "popularidade_usuario_desconhecido"

# Users with longer histories are salted across tasks. Affects performance only, not results.
SONGS_PER_TASK = 5000
# Up to this many history rows are scored in the JVM to avoid Python worker startup.
FEW_HEARD = 100_000
# Approximate number of candidates generated per heard song.
_FAN_OUT = 4


def expand_candidates(
    history: DataFrame, neighbors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each heard song (as ``source_id``) to its neighbours (as ``song_id``).

    Also keeps ``similarity`` and any ``extra_cols`` from ``neighbors``.
    """
    edges = neighbors.select("song_id", "neighbor_id", "similarity", *extra_cols)
    return history.withColumnRenamed("song_id", "source_id").join(
        edges.toDF("source_id", "song_id", "similarity", *extra_cols), "source_id"
    )


def score_contribution(weighted: bool) -> Column:
    """Return one heard song's contribution to a candidate's score."""
    similarity = F.col("similarity")
    return similarity * F.log1p("play_count") if weighted else similarity


def play_weight(weighted: bool) -> Column:
    """Return the weight applied to a heard song's similarities."""
    return F.log1p("play_count") if weighted else F.lit(1.0)


def exclude_heard(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop heard songs. They still count toward the neighbour limit and are not backfilled."""
    return candidates.join(disable_broadcast(history), USER_SONG_KEY, "left_anti")


def score_candidates(
    history: DataFrame, neighbors: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per user and unheard candidate, aggregated over its source songs."""
    return aggregate_unheard(
        expand_candidates(history, neighbors), history, *aggregates
    )


def aggregate_unheard(
    rows: DataFrame, history: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate rows per user and song, excluding songs in the materialized ``history``.

    Both steps share one shuffle. Unless the history is very long, a user's candidates end up in
    one partition, so a subsequent top-k only shuffles the top rows.
    """
    heard = history.select(USER_SONG_KEY).dropna().withColumn("is_heard", F.lit(True))
    rows = rows.unionByName(heard, allowMissingColumns=True)
    rows = salt_skewed_keys(rows, history, "user_id", "song_id", SONGS_PER_TASK)
    return (
        spread(rows, "user_id", "slice", fan_out=_FAN_OUT)
        .groupBy(*USER_SONG_KEY, "slice")
        .agg(*aggregates, F.max("is_heard").alias("is_heard"))
        .filter(F.col("is_heard").isNull())
        .drop("slice", "is_heard")
    )


def score_aggregates() -> list[Column]:
    """Return aggregates for a candidate's source count and its score under each policy."""
    return [
        F.count("*").alias("sources"),
        F.sum(score_contribution(weighted=False)).alias("simple_score"),
        F.sum(score_contribution(weighted=True)).alias("weighted_score"),
    ]


def score_order(score: str = "score") -> list[Column]:
    return [score_key(F.col(score)).desc(), F.asc("song_id")]


def select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` candidates with a ``rank``, breaking ties by lowest song id."""
    return top_n_per_group(candidates, ["user_id"], score_order(), k)


def personal_lists(
    history: DataFrame, neighbors: DataFrame, weight: Column, k: int
) -> DataFrame:
    """Return each user's top ``k`` candidates, scored by the sum of similarity times ``weight``.

    ``history`` should be materialized. Large inputs with short neighbour lists are scored in
    blocks, and candidate rows are shuffled only for histories that are too long for one task or
    contain nulls.
    """

    def score_with_join(history_subset: DataFrame) -> DataFrame:
        score = F.sum(F.col("similarity") * F.col("weight")).alias("score")
        return select_top_candidates(
            score_candidates(history_subset, neighbors, score), k
        )

    history = history.select(*USER_SONG_KEY, weight.alias("weight"))
    neighbors = neighbors.select("song_id", "neighbor_id", "similarity")
    dtypes = [dtype for _, dtype in history.dtypes + neighbors.dtypes]
    if dtypes != ["bigint", "bigint", "double"] * 2 or history.count() <= FEW_HEARD:
        return score_with_join(history)
    has_null_edge = F.max(F.isnull("neighbor_id") | F.isnull("similarity")).alias(
        "gaps"
    )
    neighbor_stats = neighbors.groupBy("song_id").agg(
        F.count("*").alias("length"), has_null_edge
    )
    max_neighbors, any_null_edge = neighbor_stats.agg(
        F.max("length"), F.max("gaps")
    ).first()
    if not max_neighbors or max_neighbors > SHORT_LIST or any_null_edge:
        return score_with_join(history)
    has_null = F.isnull("user_id") | F.isnull("song_id") | F.isnull("weight")
    is_outlier = ((F.count("*") > SONGS_PER_TASK) | F.max(has_null)).alias("is_apart")
    user_stats = history.groupBy("user_id").agg(F.count("*").alias("heard"), is_outlier)
    user_stats = materialize(user_stats, "history-sizes")
    num_rows, has_outliers = user_stats.agg(total("heard"), F.max("is_apart")).first()
    if not has_outliers:
        return best_in_blocks(history, num_rows, neighbors, max_neighbors, k)
    outliers = F.broadcast(
        user_stats.filter("is_apart").select(F.col("user_id").alias("apart_id"))
    )
    same_user = F.col("user_id").eqNullSafe(F.col("apart_id"))
    block_recs = best_in_blocks(
        history.join(outliers, same_user, "left_anti"),
        num_rows,
        neighbors,
        max_neighbors,
        k,
    )
    return block_recs.unionByName(
        score_with_join(history.join(outliers, same_user, "left_semi"))
    )


def history_sizes(history: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Count the songs each user ``heard``, with 0 for any ``users`` who have no history."""
    rows = history.select("user_id", F.lit(1).alias("heard"))
    if users is not None:
        rows = rows.unionByName(
            users.select("user_id", F.lit(0).alias("heard")).dropna()
        )
    return rows.groupBy("user_id").agg(F.sum("heard").alias("heard"))


def build_popularity_lists(
    user_sizes: DataFrame, history: DataFrame, songs: DataFrame, k: int
) -> DataFrame:
    """Build fallback lists, scored by total plays, for the users in a ``history_sizes`` table."""
    return get_top_unheard_songs(
        materialize(user_sizes, "unserved"), history, songs, k
    ).select(
        "user_id",
        "rank",
        "song_id",
        F.col("play_count").cast("double").alias("score"),
        F.when(F.col("heard") > 0, NO_CANDIDATES)
        .otherwise(UNKNOWN_USER)
        .alias("origin"),
    )


def build_lists_with_fallback(
    personalized: DataFrame,
    history: DataFrame,
    songs: DataFrame,
    k: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """Combine the output of ``personal_lists`` with a popularity fallback.

    Returns ``RECOMMENDATION_COLUMNS`` for every user in ``history`` or ``users``. Only users with
    no candidates fall back to the most played unheard ``songs``. A single candidate, even with
    score 0, counts as a personalized list, and short lists are never padded.
    """
    personalized = materialize(personalized, "personal")
    served_users = personalized.filter(F.col("rank") == 1)
    fallback_users = history_sizes(history, users).join(
        served_users, "user_id", "left_anti"
    )
    personalized = personalized.withColumn("origin", F.lit(PERSONALIZED)).select(
        RECOMMENDATION_COLUMNS
    )
    return personalized.unionByName(
        build_popularity_lists(fallback_users, history, songs, k)
    )
