"""Attribution of follow-up plays to served recommendations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.dates import epoch_micros
from segue.session import disable_broadcast
from segue.sources.scratch import materialize

_MICROS_PER_HOUR = 3_600_000_000


def count_follow_up_plays(served: DataFrame, plays: DataFrame, days: int) -> DataFrame:
    """Count the user's plays within ``days`` after each request, overall and of recommended songs.

    ``served`` has ``request_id``, ``user_id``, ``requested_at`` and ``song_ids``. Joining requests
    to plays would cause a many-to-many row explosion for shared accounts. Instead, the plays in a
    window are the difference between the running totals at its two boundaries, which is linear in
    both inputs.
    """
    # Each user has one running total per song and one across all songs.
    overall_keys = [
        F.lit(True).alias("overall"),
        F.lit(0).cast("long").alias("song_id"),
    ]
    song_keys = [F.lit(False).alias("overall"), F.col("song_id")]
    increments = plays.select(
        "user_id",
        F.inline(F.array(F.struct(overall_keys), F.struct(song_keys))),
        epoch_micros(F.col("last_played")).alias("at"),
        F.col("play_count").alias("amount"),
    )
    request_cols = ["request_id", "user_id", "requested_at"]
    recommended = served.select(
        *request_cols, F.posexplode("song_ids").alias("index", "song_id")
    )
    request_keys = served.select(
        *request_cols, *overall_keys, F.lit(None).cast("long").alias("rank")
    ).unionByName(
        recommended.select(
            *request_cols, *song_keys, (F.col("index") + 1).alias("rank")
        )
    )
    start = epoch_micros(F.col("requested_at"))
    boundaries = F.create_map(
        F.lit(-1), start, F.lit(1), start + days * 24 * _MICROS_PER_HOUR
    )
    lookups = request_keys.select("*", F.explode(boundaries).alias("sign", "at")).drop(
        "requested_at"
    )
    window_plays = F.col("played")
    return (
        add_prior_totals(lookups, increments, ["user_id", "overall", "song_id"])
        .groupBy("request_id", "overall", "rank")
        .agg(F.sum(F.col("sign") * F.col("total")).alias("played"))
        .groupBy("request_id")
        .agg(
            F.sum(F.when(F.col("overall"), window_plays).otherwise(0)).alias(
                "plays_after"
            ),
            F.sum(F.when(F.col("overall"), 0).otherwise(window_plays)).alias(
                "listed_plays"
            ),
            F.min(F.when(window_plays > 0, F.col("rank"))).alias("best_rank"),
        )
    )


def add_prior_totals(
    lookups: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``total`` to each lookup row: the sum of its key's ``amount`` strictly before ``at``.

    ``at`` is in microseconds. Each key's timeline is split into hourly buckets that are summed
    separately, so no single task processes all of a key's rows.
    """
    hour = F.floor(F.col("at") / _MICROS_PER_HOUR)
    timestamp_totals = increments.groupBy(*keys, "at").agg(
        F.sum("amount").alias("amount")
    )
    timeline = lookups.select(
        *keys, "at", F.lit(0).alias("amount"), F.lit(True).alias("is_read")
    )
    timeline = materialize(
        timeline.unionByName(timestamp_totals.withColumn("is_read", F.lit(False)))
        .groupBy(*keys, hour.alias("hour"), "at")
        .agg(F.sum("amount").alias("amount"), F.max("is_read").alias("is_read")),
        "timeline",
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("amount").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("amount")

    hourly_offsets = (
        timeline.groupBy(*keys, "hour")
        .agg(F.sum("amount").alias("amount"))
        .select(*keys, "hour", sum_preceding("hour", *keys).alias("earlier_hours"))
    )
    totals = (
        timeline.withColumn("this_hour", sum_preceding("at", *keys, "hour"))
        .filter("is_read")
        .join(hourly_offsets, [*keys, "hour"])
        .select(
            *keys, "at", (F.col("earlier_hours") + F.col("this_hour")).alias("total")
        )
    )
    return lookups.join(disable_broadcast(totals), [*keys, "at"])
