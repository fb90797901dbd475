"""Backtesting on time-based splits: train on plays before a cutoff, test on plays after it."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import ratio
from segue.operators.events import to_interactions, filter_valid_events
from segue.recommend.model import fit_model
from segue.schema import USER_SONG_KEY
from segue.session import run_concurrently
from segue.settings import DEFAULTS, Settings
from segue.sources.scratch import materialize


def backtest(
    events: DataFrame, cutoffs: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each cutoff's recommendations against users' new songs in the following month.

    Training uses only events both played and received before the cutoff, which prevents leakage
    from late-arriving data.
    """
    tasks = [
        partial(_evaluate_cutoff, filter_valid_events(events), cutoff, settings)
        for cutoff in cutoffs
    ]
    return reduce(DataFrame.unionByName, run_concurrently(events.sparkSession, *tasks))


def _evaluate_cutoff(events: DataFrame, cutoff: date, settings: Settings) -> DataFrame:
    cutoff_date = F.lit(cutoff.isoformat()).cast("date")
    start = cutoff_date.cast("timestamp_ntz")
    end = F.add_months(cutoff_date, 1).cast("timestamp_ntz")
    played_at = F.col("last_played")
    train_events = events.filter((played_at < start) & (F.col("received_at") < start))
    model = fit_model(to_interactions(train_events), settings)
    test_pairs = (
        events.filter((played_at >= start) & (played_at < end))
        .select(USER_SONG_KEY)
        .distinct()
    )
    targets = materialize(
        test_pairs.join(model.interactions, USER_SONG_KEY, "left_anti"), "targets"
    )
    user_stats = (
        targets.join(model.recommend(targets), USER_SONG_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("targets"),
            F.count("rank").alias("listed"),
            F.min("rank").alias("first_rank"),
        )
    )
    num_users = F.count("*")
    num_users_hit = F.count("first_rank")
    return user_stats.agg(
        cutoff_date.alias("cutoff"),
        num_users.alias("users_evaluated"),
        num_users_hit.alias("users_hit"),
        ratio(num_users_hit, num_users).alias("hit_rate"),
        ratio(F.sum("listed"), num_users * settings.k).alias("precision_at_k"),
        ratio(F.sum(F.col("listed") / F.col("targets")), num_users).alias(
            "recall_at_k"
        ),
        ratio(F.sum(1 / F.col("first_rank")), num_users).alias("mrr_at_k"),
    )
