"""Approximate monthly statistics computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.dates import month_label
from segue.operators.events import clean_events, filter_valid_events
from segue.operators.profile import sum_plays_by_grain
from segue.schema import USER_SONG_KEY
from segue.sources.scratch import materialize

ALL_TIME = "all"
PERCENTILES = (25, 50, 75, 90, 99)
# 2^13 HyperLogLog registers: at most 4 KB per sketch, and a standard error near 1.2%.
SKETCH_BITS = 13
# Bounds the relative rank error of each quantile at 1/2000.
QUANTILE_ACCURACY = 2000


def build_listener_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of listeners per song and month. Duplicates have no effect."""
    return (
        filter_valid_events(events)
        .groupBy("song_id", month_label(F.col("last_played")).alias("period"))
        .agg(
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
            F.max("last_played").alias("last_played"),
        )
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate each song's distinct listeners per month and, by merging sketches, for all time."""
    all_time_sketches = sketches.groupBy("song_id").agg(
        F.lit(ALL_TIME).alias("period"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.max("last_played").alias("last_played"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_listeners")
    return sketches.unionByName(all_time_sketches).select(
        "song_id", "period", estimate, "last_played"
    )


def monthly_play_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of plays per user and per song for each month."""
    period = month_label(F.col("last_played")).alias("period")
    clean_df = materialize(
        clean_events(events).select(*USER_SONG_KEY, "play_count", period), "clean"
    )
    user_plays, song_plays = (
        sum_plays_by_grain(clean_df, grain, ["period", key]).drop(key)
        for grain, key in (("user", "user_id"), ("song", "song_id"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    labels = F.lit(list(percentiles)).cast("array<long>")
    quantiles = F.map_from_arrays(
        labels, F.percentile_approx("plays", probabilities, QUANTILE_ACCURACY)
    )
    return (
        user_plays.unionByName(song_plays)
        .groupBy("period", "grain")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select("*", F.explode("quantiles").alias("percentile", "approx_plays"))
        .select("period", "grain", "percentile", "n", "approx_plays")
    )
