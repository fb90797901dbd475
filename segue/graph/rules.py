"""Association rules of the form "users who play songs A and B also play song C"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.schema import USER_SONG_KEY
from segue.session import spread
from segue.similarity.search import find_pairs_above_threshold
from segue.similarity.vectors import FREQUENT_FEATURE_THRESHOLD, prepare
from segue.sources.scratch import materialize


def mine_association_rules(
    events: DataFrame,
    min_users: int = 20,
    min_confidence: float = 0.5,
    frequent_feature_threshold: int = FREQUENT_FEATURE_THRESHOLD,
) -> DataFrame:
    """Return all rules {a, b} -> c that meet the minimum support and confidence, with their lift.

    Uses level-wise pruning, as in Apriori: only frequent songs can form a frequent pair, and only
    frequent pairs a frequent triple. A long history is therefore matched against frequent itemsets
    rather than expanded into all of its pairs or triples.
    """
    user_songs = materialize(events.select(USER_SONG_KEY).distinct(), "heard")
    songs = user_songs.groupBy("song_id").agg(F.count("*").alias("listeners"))
    songs = materialize(songs.filter(F.col("listeners") >= min_users), "frequent-songs")
    baskets = materialize(
        user_songs.join(songs, "song_id", "left_semi").select(USER_SONG_KEY), "baskets"
    )
    pairs = materialize(
        _frequent_pairs(baskets, songs, min_users, frequent_feature_threshold),
        "frequent-pairs",
    )
    triples = _frequent_triples(baskets, pairs, min_users)

    def build_rule(first: str, second: str, consequent: str) -> Column:
        return F.struct(
            F.least(first, second).alias("song_a"),
            F.greatest(first, second).alias("song_b"),
            F.col(consequent).alias("song_c"),
        )

    rules = F.array(
        build_rule("x", "y", "z"), build_rule("x", "z", "y"), build_rule("y", "z", "x")
    )
    user_count = user_songs.agg(F.count_distinct("user_id")).scalar()
    return (
        triples.select(F.inline(rules), "support_users")
        .join(pairs, ["song_a", "song_b"])
        .withColumn("confidence", F.col("support_users") / F.col("pair_users"))
        .filter(F.col("confidence") >= min_confidence)
        .join(songs.withColumnRenamed("song_id", "song_c"), "song_c")
        .withColumn("lift", F.col("confidence") / (F.col("listeners") / user_count))
        .select("song_a", "song_b", "song_c", "support_users", "confidence", "lift")
    )


def _frequent_pairs(
    baskets: DataFrame,
    songs: DataFrame,
    min_users: int,
    frequent_feature_threshold: int,
) -> DataFrame:
    # With binary vectors and norms fixed at 1, the similarity is the number of shared listeners.
    cells = baskets.toDF("feature", "item").withColumn("value", F.lit(1.0))
    norms = songs.select(F.col("song_id").alias("item"), F.lit(1.0).alias("sq_norm"))
    pairs = find_pairs_above_threshold(
        prepare(cells, norms, frequent_feature_threshold), min_users
    )
    return pairs.toDF("song_a", "song_b", "pair_users")


def _frequent_triples(
    baskets: DataFrame, pairs: DataFrame, min_users: int
) -> DataFrame:
    """Return each frequent triple (``x``, ``y``, ``z``) once, with ``x`` its lowest-degree song."""
    user_pairs = (
        spread(baskets, *USER_SONG_KEY)
        .toDF("user_id", "x")
        .join(materialize(_orient_by_degree(pairs), "edges"), "x")
        .join(baskets.toDF("user_id", "y"), ["user_id", "y"], "left_semi")
    )
    user_pairs = spread(materialize(user_pairs, "held-pairs"), "user_id", "x")
    return (
        user_pairs.join(user_pairs.withColumnRenamed("y", "z"), ["user_id", "x"])
        .filter(F.col("y") < F.col("z"))
        .groupBy("x", "y", "z")
        .agg(F.count("*").alias("support_users"))
        .filter(F.col("support_users") >= min_users)
    )


def _orient_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each frequent pair from its lower-degree song ``x`` to its higher-degree song ``y``.

    With E pairs, this bounds the out-degree by sqrt(2E), and keeps it near 0 for popular songs.
    """
    endpoints = pairs.select(F.explode(F.array("song_a", "song_b")).alias("song"))
    degrees = endpoints.groupBy("song").agg(
        F.struct(F.count("*"), "song").alias("corner")
    )
    degrees = materialize(degrees, "degrees")
    return (
        pairs.join(degrees.toDF("song_a", "a"), "song_a")
        .join(degrees.toDF("song_b", "b"), "song_b")
        .select(
            F.least("a", "b")["song"].alias("x"),
            F.greatest("a", "b")["song"].alias("y"),
        )
    )
