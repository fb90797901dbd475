"""Paired comparison of the neighbour model and the popularity baseline on the same folds."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.evaluation.metrics import Evaluation
from segue.operators.events import SYNTHETIC, filter_valid_events
from segue.settings import DEFAULTS, Settings
from segue.sources.tables import literal_table

INTERVAL_SCHEMA = (
    "metric string, users long, estimate double, ci_low double, ci_high double"
)


def compute_paired_ranks(
    interactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's song count (``heard``), ``model_rank`` and ``baseline_rank``.

    ``interactions`` should already be materialized.
    """
    settings_by_method = {
        "model": settings,
        "baseline": replace(settings, n_neighbors=1),
    }
    evaluation = Evaluation(interactions, list(settings_by_method.values()))
    ranks = evaluation.folds.holdouts.select("user_id", "heard")
    for method, method_settings in settings_by_method.items():
        hits = (
            evaluation.lists(method_settings).filter("is_hit").select("user_id", "rank")
        )
        ranks = ranks.join(hits.toDF("user_id", f"{method}_rank"), "user_id", "left")
    return ranks


def compare_by_history(ranks: DataFrame) -> DataFrame:
    """Compare hit counts and MRR of both methods, overall and by history length."""
    history_size = F.col("heard")
    segment = (
        F.when(history_size == 1, "1")
        .when(history_size < 5, "2-4")
        .when(history_size < 20, "5-19")
        .otherwise("20+")
    )
    return _compare_by_segment(
        ranks.withColumn("segment", F.explode(F.array(segment, F.lit("all"))))
    )


def compare_by_origin(ranks: DataFrame, events: DataFrame) -> DataFrame:
    """Compare hit counts and MRR of both methods separately for real and synthetic users.

    Synthetic users may skew the metrics. A user is synthetic if any of their valid events is
    tagged as synthetic.
    """
    synthetic_events = filter_valid_events(events).filter(
        F.col("data_origin") == SYNTHETIC
    )
    synthetic_users = (
        synthetic_events.select("user_id")
        .distinct()
        .withColumn("segment", F.lit(SYNTHETIC))
    )
    return _compare_by_segment(
        ranks.join(synthetic_users, "user_id", "left").fillna({"segment": "real"})
    )


def bootstrap_intervals(
    ranks: DataFrame, level: float = 0.95, resamples: int = 20_000, seed: int = 42
) -> DataFrame:
    """Compute bootstrap confidence intervals for hit rate, MRR and hit gain over the baseline.

    A user's outcome depends only on the model rank and on whether the baseline hit, so Spark
    aggregates users into at most 2(k + 1) counts. Resampling all users is then exactly equivalent
    to a multinomial draw from those counts.
    """
    model_hit, baseline_hit = (
        F.col(r).isNotNull().cast("int") for r in ("model_rank", "baseline_rank")
    )
    metrics = {
        "hit_rate": model_hit,
        "mrr": _reciprocal_rank(F.col("model_rank")),
        "hit_gain": model_hit - baseline_hit,
    }
    outcomes = sorted(ranks.withColumns(metrics).groupBy(*metrics).count().collect())
    counts = np.array([outcome["count"] for outcome in outcomes])
    num_users = int(counts.sum())
    rows = [{"metric": name, "users": num_users, "estimate": 0.0} for name in metrics]
    if num_users:
        draws = np.random.default_rng(seed).multinomial(
            num_users, counts / num_users, size=resamples
        )
        for row in rows:
            values = np.array(
                [outcome[row["metric"]] for outcome in outcomes], dtype=float
            )
            low, high = np.quantile(
                draws @ values / num_users, [(1 - level) / 2, (1 + level) / 2]
            )
            row.update(estimate=counts @ values / num_users, ci_low=low, ci_high=high)
    return literal_table(ranks.sparkSession, rows, INTERVAL_SCHEMA)


def _compare_by_segment(ranks: DataFrame) -> DataFrame:
    model_rank = F.col("model_rank")
    baseline_rank = F.col("baseline_rank")
    return ranks.groupBy("segment").agg(
        F.count("*").alias("users"),
        F.count(model_rank).alias("model_hits"),
        F.count(baseline_rank).alias("baseline_hits"),
        F.count_if(model_rank.isNotNull() & baseline_rank.isNotNull()).alias(
            "both_hits"
        ),
        F.avg(_reciprocal_rank(model_rank)).alias("model_mrr"),
        F.avg(_reciprocal_rank(baseline_rank)).alias("baseline_mrr"),
    )


def _reciprocal_rank(rank: Column) -> Column:
    return F.coalesce(1 / rank, F.lit(0.0))
