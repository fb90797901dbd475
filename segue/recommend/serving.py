"""Serve a batch of recommendation requests from a single model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import collect_in_order
from segue.recommend.model import Model
from segue.recommend.scoring import NO_CANDIDATES, PERSONALIZED, UNKNOWN_USER
from segue.settings import DEFAULTS
from segue.sources.scratch import materialize

MAX_K = 10
DISPLAY_DECIMALS = 6

# Values of a request's outcome column.
ANSWERED = "answered"
MISSING_USER = "missing_user"
BAD_K = "bad_k"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default ``k`` and add each request's ``outcome``."""
    outcome = (
        F.when(F.col("user_id").isNull(), MISSING_USER)
        .when(~F.col("k").between(1, MAX_K), BAD_K)
        .otherwise(ANSWERED)
    )
    return requests.fillna({"k": DEFAULTS.k}).withColumn("outcome", outcome)


def respond(model: Model, requests: DataFrame) -> DataFrame:
    """Add ``origin``, ``song_ids`` and ``scores`` to deduplicated, validated requests.

    Each user's list is computed once at ``MAX_K`` and truncated per request. The arrays are empty
    if there is nothing to recommend, and null for rejected requests.
    """
    is_accepted = F.col("outcome") == ANSWERED
    user_recs = (
        model.recommend(requests.filter(is_accepted), MAX_K)
        .withColumn("score", F.bround("score", DISPLAY_DECIMALS))
        .groupBy("user_id", "origin")
        .agg(
            collect_in_order("song_id", "rank").alias("song_ids"),
            collect_in_order("score", "rank").alias("scores"),
        )
    )
    truncated_cols = {
        name: F.when(
            is_accepted,
            F.slice(F.coalesce(name, F.array()), 1, F.col("k").try_cast("int")),
        )
        for name in ("song_ids", "scores")
    }
    return requests.join(
        materialize(user_recs, "lists"), "user_id", "left"
    ).withColumns({**truncated_cols, "origin": F.when(is_accepted, F.col("origin"))})


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per request and recommended song."""
    exploded = responses.select("*", F.posexplode("song_ids").alias("index", "song_id"))
    return exploded.select(
        "request_id",
        "user_id",
        (F.col("index") + 1).cast("long").alias("rank"),
        "song_id",
        F.get("scores", "index").alias("score"),
        "origin",
    )


def daily_serving_report(responses: DataFrame) -> DataFrame:
    """Count rejections, fallbacks by type, short lists and distinct songs shown per day."""
    with_date = responses.withColumn("requested_on", F.to_date("requested_at"))
    origin = F.col("origin")
    list_length = F.array_size("song_ids")
    daily_counts = with_date.groupBy("requested_on").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("outcome") != ANSWERED).alias("rejected"),
        F.count_if(origin == PERSONALIZED).alias("personalized"),
        F.count_if(origin == NO_CANDIDATES).alias("no_candidates"),
        F.count_if(origin == UNKNOWN_USER).alias("unknown_user"),
        F.count_if(list_length == 0).alias("empty_lists"),
        F.count_if(list_length < F.col("k")).alias("short_lists"),
    )
    songs_shown = (
        with_date.select("requested_on", F.explode("song_ids").alias("song_id"))
        .groupBy("requested_on")
        .agg(F.count_distinct("song_id").alias("songs_shown"))
    )
    return daily_counts.join(songs_shown, "requested_on", "left").fillna(
        {"songs_shown": 0}
    )
