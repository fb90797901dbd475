"""Dataset profiling: size, density and play count distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.numeric import power_of_two_floor, ratio, square, total
from segue.operators.events import clean_events
from segue.operators.quality import SCOPES, fill_missing_labels, explode_scopes
from segue.schema import USER_SONG_KEY
from segue.sources.scratch import materialize

# Grouping keys for each grain at which play counts are aggregated.
GRAIN_KEYS = {"pair": USER_SONG_KEY, "user": ["user_id"], "song": ["song_id"]}
GRAINS = ("event", *GRAIN_KEYS)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PROFILE_COLUMNS = ["users", "songs", "unique_pairs", "matrix_density", "total_plays"]


def profile_aggregates(shape: Sequence[int] | None = None) -> list[Column]:
    """Return aggregate expressions that compute ``PROFILE_COLUMNS`` from interactions.

    Pass ``shape`` (user count, song count), if known, to avoid shuffling ids for distinct counts.
    """
    known_counts = [F.lit(count).cast("long") for count in shape or ()]
    (users, songs), pairs = known_counts or map(
        F.count_distinct, USER_SONG_KEY
    ), F.count("*")
    exprs = (
        users,
        songs,
        pairs,
        ratio(pairs, users.cast("double") * songs),
        total("play_count"),
    )
    return [expr.alias(name) for expr, name in zip(exprs, PROFILE_COLUMNS, strict=True)]


def profile_by_scope(events: DataFrame) -> DataFrame:
    """Compute size, density and time range for all events and for original events only."""
    time_range_aggs = [
        F.min("first_played").alias("first_played"),
        F.max("last_played").alias("last_played"),
    ]
    profiles = (
        explode_scopes(clean_events(events))
        .withColumn("first_played", F.col("last_played"))
        .groupBy("scope", *USER_SONG_KEY)
        .agg(F.sum("play_count").alias("play_count"), *time_range_aggs)
        .groupBy("scope")
        .agg(*profile_aggregates(), *time_range_aggs)
    )
    return fill_missing_labels(profiles, "scope", SCOPES).fillna(0)


def compute_play_frequencies(events: DataFrame) -> DataFrame:
    """Return the frequency ``n`` of each ``plays`` value for each ``grain``.

    At most sqrt(2T) distinct positive integers can sum to T, so this table stays small for any
    event log, and exact quantiles can be computed from it without sorting the data.
    """
    clean_df = materialize(
        clean_events(events).select(*USER_SONG_KEY, "play_count"), "clean"
    )
    plays_df = clean_df.select(
        F.lit("event").alias("grain"), F.col("play_count").alias("plays")
    )
    for grain, keys in GRAIN_KEYS.items():
        plays_df = plays_df.unionByName(
            sum_plays_by_grain(clean_df, grain, keys).drop(*keys)
        )
    return plays_df.groupBy("grain", "plays").agg(F.count("*").alias("n"))


def sum_plays_by_grain(
    clean_df: DataFrame, grain: str, keys: Sequence[str]
) -> DataFrame:
    """Sum play counts by ``keys`` into ``plays`` and label each row with ``grain``."""
    return clean_df.groupBy(*keys).agg(
        F.lit(grain).alias("grain"), F.sum("play_count").alias("plays")
    )


def describe_plays(frequencies: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per grain."""
    plays, n = F.col("plays"), F.col("n")
    grain_window = Window.partitionBy("grain")
    mean = F.sum(plays * n).over(grain_window) / F.sum(n).over(grain_window)
    variance = F.try_divide(F.sum(n * square(plays - F.col("mean"))), F.sum(n) - 1)
    quartiles = F.percentile(plays, list(QUARTILES.values()), n)
    stats = (
        frequencies.withColumn("mean", mean)
        .groupBy("grain")
        .agg(
            F.sum(n).alias("n"),
            F.first("mean").alias("mean_plays"),
            F.sqrt(variance).alias("stddev_plays"),
            F.min(plays).alias("min_plays"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(plays).alias("max_plays"),
        )
    )
    return fill_missing_labels(stats, "grain", GRAINS).fillna({"n": 0})


def build_play_histogram(frequencies: DataFrame) -> DataFrame:
    """Build a play count histogram for each grain, using power-of-two bins."""
    bin_low = F.col("bin_low")
    return (
        frequencies.withColumn("bin_low", power_of_two_floor(F.col("plays")))
        .groupBy("grain", bin_low, (bin_low - 1 + bin_low).alias("bin_high"))
        .agg(F.sum("n").alias("n"), F.sum(F.col("plays") * F.col("n")).alias("plays"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("grain")))
    )
