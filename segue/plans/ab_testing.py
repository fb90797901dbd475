"""Offline replay of an A/B test between two models, using logged requests and plays."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.evaluation.follow_ups import count_follow_up_plays
from segue.functions.lists import collect_in_order
from segue.functions.numeric import square
from segue.operators.events import clean_events, to_interactions
from segue.operators.quality import fill_missing_labels
from segue.recommend.model import fit_model
from segue.recommend.serving import ANSWERED, respond, validate_requests
from segue.session import run_concurrently
from segue.settings import Settings
from segue.sources.exports import write_parquet
from segue.sources.scratch import materialize

CONTROL, TREATMENT = "control", "treatment"
_REQUEST_COLUMNS = ["request_id", "user_id", "requested_at", "arm"]


def run_ab_test(
    events: DataFrame,
    requests: DataFrame,
    output: str,
    test_name: str,
    start_date: date,
    control: Settings,
    treatment: Settings,
    window_days: int = 7,
) -> DataFrame:
    """Serve requests from ``start_date`` onward with each user's arm, and compare hit rates.

    Both models train on events received before that date. Results overwrite ``output/served``.
    A request is a hit if its user plays a recommended song within the next ``window_days``.
    """
    start_ts = F.lit(start_date.isoformat()).cast("timestamp_ntz")
    test_requests = validate_requests(
        requests.filter(F.col("requested_at") >= start_ts).distinct()
    )
    test_requests = test_requests.filter(F.col("outcome") == ANSWERED).withColumn(
        "arm", assign_arm(test_name)
    )
    train_df = to_interactions(events.filter(F.col("received_at") < start_ts))
    served = _serve_by_arm(
        train_df,
        materialize(test_requests, "requests"),
        {CONTROL: control, TREATMENT: treatment},
    )
    served_log = write_parquet(served, f"{output}/served")
    return compare_arms(
        served_log,
        clean_events(events.filter(F.col("last_played") >= start_ts)),
        window_days,
    )


def assign_arm(test_name: str) -> Column:
    """Assign users to arms by hash: stable within a test and independent across test names."""
    digest = F.sha2(
        F.concat(F.lit(f"{test_name}:"), F.col("user_id").cast("string")), 256
    )
    return F.when(digest < "8", CONTROL).otherwise(TREATMENT)


def compare_arms(
    served_log: DataFrame, plays: DataFrame, window_days: int
) -> DataFrame:
    """Compute each arm's hit rate and standard error, and the z-score of treatment minus control.

    Requests from the same user aren't independent, so standard errors are clustered by user.
    """
    song_ids = F.array_compact(collect_in_order("song_id", "rank")).alias("song_ids")
    served_lists = materialize(
        served_log.groupBy(_REQUEST_COLUMNS).agg(song_ids), "served-lists"
    )
    user_stats = (
        served_lists.join(
            count_follow_up_plays(served_lists, plays, window_days), "request_id"
        )
        .groupBy("arm", "user_id")
        .agg(F.count("*").alias("own_requests"), F.count("best_rank").alias("own_hits"))
    )
    user_stats = materialize(user_stats, "user-hits")
    arm_totals = user_stats.groupBy("arm").agg(
        F.count("*").alias("users"),
        F.sum("own_requests").alias("requests"),
        F.sum("own_hits").alias("hits"),
        (F.sum("own_hits") / F.sum("own_requests")).alias("hit_rate"),
    )
    residual_sum_squares = F.sum(
        square(F.col("own_hits") - F.col("hit_rate") * F.col("own_requests"))
    )
    std_error = (F.sqrt(residual_sum_squares) / F.col("requests")).alias("std_error")
    arm_stats = (
        user_stats.join(F.broadcast(arm_totals), "arm")
        .groupBy(arm_totals.columns)
        .agg(std_error)
    )
    arm_stats = materialize(arm_stats, "arms")
    hit_rate_diff = F.sum(
        F.when(F.col("arm") == TREATMENT, 1).otherwise(-1) * F.col("hit_rate")
    )
    diff_std_error = F.sqrt(F.sum(square(F.col("std_error"))))
    z_score = F.when(F.count("*") == 2, F.try_divide(hit_rate_diff, diff_std_error))
    report = fill_missing_labels(arm_stats, "arm", [CONTROL, TREATMENT])
    report = report.fillna(0, ["users", "requests", "hits"])
    return report.withColumn("z_score", arm_stats.agg(z_score).scalar())


def _serve_by_arm(
    interactions: DataFrame, requests: DataFrame, arm_settings: Mapping[str, Settings]
) -> DataFrame:
    """Return one row per request and rank. An empty list yields one row with a null ``song_id``."""
    model = fit_model(
        interactions, max(arm_settings.values(), key=lambda settings: settings.others)
    )
    serving_tasks = [
        partial(respond, model.narrowed(settings), requests.filter(F.col("arm") == arm))
        for arm, settings in arm_settings.items()
    ]
    responses = DataFrame.unionByName(
        *run_concurrently(requests.sparkSession, *serving_tasks)
    )
    exploded = responses.select(
        *_REQUEST_COLUMNS, F.posexplode_outer("song_ids").alias("index", "song_id")
    )
    return exploded.select(
        *_REQUEST_COLUMNS, (F.col("index") + 1).cast("long").alias("rank"), "song_id"
    )
