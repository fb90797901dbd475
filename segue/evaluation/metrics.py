"""Hit rate, precision, mean reciprocal rank and coverage under leave-one-out evaluation.

All users are included, even those with a fallback or empty list, and precision always divides by
k regardless of list length. A ratio with a zero denominator is 0.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.evaluation.folds import Scorer, build_folds
from segue.functions.lists import concat_song_ids
from segue.functions.numeric import ratio, row_count
from segue.operators.events import sum_plays, filter_valid_events
from segue.schema import METRIC_COLUMNS, SETTING_COLUMNS, SETTINGS_SCHEMA
from segue.settings import DEFAULTS, NORMS, SIMPLE, WEIGHTED, Settings
from segue.similarity.vectors import FREQUENT_FEATURE_THRESHOLD
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table


class Evaluation:
    """Leave-one-out evaluation of several configurations from one fit on materialized interactions."""

    def __init__(
        self,
        interactions: DataFrame,
        settings: Sequence[Settings],
        crowd_size: int = FREQUENT_FEATURE_THRESHOLD,
    ) -> None:
        self.settings = list(dict.fromkeys(settings))
        self.folds = build_folds(
            interactions, max(config.others for config in settings), crowd_size
        )
        self._scorers = sorted({Scorer.of(config) for config in settings})
        self._lists = self.folds.lists(
            self._scorers, max(config.k for config in settings)
        )

    def lists(self, settings: Settings) -> DataFrame:
        """Return each user's list for their fold: ``user_id``, ``rank``, ``song_id``, ``is_hit``."""
        matches_config = (F.col("scorer") == self._scorer_of(settings)) & (
            F.col("rank") <= settings.k
        )
        return self._lists.filter(matches_config).drop("scorer")

    def details(self, settings: Settings) -> DataFrame:
        """Return each user's held-out song, hit flag, hit rank and full recommendation list."""
        outcomes = (
            self.lists(settings)
            .groupBy("user_id")
            .agg(
                F.min(F.when(F.col("is_hit"), F.col("rank"))).alias("rank"),
                concat_song_ids().alias("song_ids"),
            )
        )
        return self.folds.holdouts.join(outcomes, "user_id", "left").select(
            "user_id",
            "held_out_song_id",
            F.col("rank").isNotNull().cast("long").alias("hit"),
            "rank",
            F.coalesce("song_ids", F.lit("")).alias("recommended_song_ids"),
        )

    def metrics(self, *subset: Settings) -> DataFrame:
        """Return settings and ``METRIC_COLUMNS`` per configuration, limited to ``subset`` if given."""
        rows = [
            asdict(config) | {"scorer": self._scorer_of(config)}
            for config in subset or self.settings
        ]
        configs = literal_table(
            self._lists.sparkSession, rows, f"{SETTINGS_SCHEMA}, scorer int"
        )
        totals = _cumulative_metrics_by_rank(self._lists)
        within_k = (configs["scorer"] == totals["scorer"]) & (
            totals["rank"] <= configs["k"]
        )
        totals_at_k = [
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("hits", "reciprocals", "songs")
        ]
        user_count = F.col("users_evaluated")
        return (
            configs.join(totals, within_k, "left")
            .groupBy(SETTING_COLUMNS)
            .agg(*totals_at_k)
            .withColumn("users_evaluated", row_count(self.folds.holdouts))
            .select(
                *SETTING_COLUMNS,
                user_count,
                "hits",
                ratio(F.col("hits"), user_count).alias("hit_rate_at_k"),
                ratio(F.col("hits"), user_count.cast("double") * F.col("k")).alias(
                    "precision_at_k"
                ),
                ratio(F.col("reciprocals"), user_count).alias("mrr_at_k"),
                ratio(F.col("songs"), row_count(self.folds.songs)).alias(
                    "catalog_coverage"
                ),
            )
        )

    def _scorer_of(self, settings: Settings) -> int:
        return self._scorers.index(Scorer.of(settings))


def leave_one_out(
    events: DataFrame, settings: Settings = DEFAULTS
) -> tuple[dict[str, float], DataFrame]:
    """Return metrics and per-user details for all valid ``events``, without deduplicating them."""
    interactions = materialize(sum_plays(filter_valid_events(events)), "interactions")
    evaluation = Evaluation(interactions, [settings])
    metrics = evaluation.metrics().select(METRIC_COLUMNS).first()
    return metrics.asDict(), evaluation.details(settings)


def evaluate_configs(interactions: DataFrame, configs: DataFrame) -> DataFrame:
    """Evaluate a table of configurations. Invalid ones get an error ``outcome`` and null metrics."""
    outcome = (
        F.when(~F.col("norm").isin(*NORMS), "bad_norm")
        .when(F.col("k") < 1, "bad_k")
        .otherwise("ok")
    )
    policy = F.when(F.col("score_policy") == WEIGHTED, WEIGHTED).otherwise(SIMPLE)
    validated = configs.fillna(asdict(DEFAULTS)).withColumns(
        {"outcome": outcome, "policy": policy}
    )
    model_keys = ["n_neighbors", "k", "policy"]
    distinct_configs = (
        validated.filter(F.col("outcome") == "ok").select(model_keys).distinct()
    )
    # Safe to collect: these rows are job parameters, one per distinct model to evaluate.
    settings = [
        Settings(n, k, score_policy=policy)
        for n, k, policy in distinct_configs.collect()
    ]
    metrics = (
        Evaluation(materialize(interactions, "interactions"), settings or [DEFAULTS])
        .metrics()
        .withColumns({"policy": F.col("score_policy"), "outcome": F.lit("ok")})
        .select(*model_keys, "outcome", *METRIC_COLUMNS)
    )
    results = validated.join(metrics, [*model_keys, "outcome"], "left")
    return results.select("config_id", *SETTING_COLUMNS, "outcome", *METRIC_COLUMNS)


def _cumulative_metrics_by_rank(recommendations: DataFrame) -> DataFrame:
    """Return running totals of hits, reciprocal ranks and distinct songs per scorer and rank."""
    # Each window follows an aggregation, so its partitions hold at most one row per rank.
    is_first_occurrence = F.col("rank") == F.min("rank").over(
        Window.partitionBy("scorer", "song_id")
    )
    cumulative_window = Window.partitionBy("scorer").orderBy("rank")
    return (
        recommendations.groupBy("scorer", "song_id", "rank")
        .agg(F.count_if("is_hit").alias("hits"))
        .withColumn("debut", is_first_occurrence)
        .groupBy("scorer", "rank")
        .agg(F.sum("hits").alias("hits"), F.count_if("debut").alias("debuts"))
        .select(
            "scorer",
            "rank",
            F.sum("hits").over(cumulative_window).alias("hits"),
            F.sum(F.col("hits") / F.col("rank"))
            .over(cumulative_window)
            .alias("reciprocals"),
            F.sum("debuts").over(cumulative_window).alias("songs"),
        )
    )
