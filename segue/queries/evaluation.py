"""Queries that evaluate the nearest-neighbour model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segue.evaluation.backtest import backtest
from segue.evaluation.baseline import (
    bootstrap_intervals,
    compare_by_history,
    compare_by_origin,
    compute_paired_ranks,
)
from segue.evaluation.holdout import build_fold_table
from segue.evaluation.list_quality import (
    compute_song_exposure,
    compute_recommendation_overlap,
    compute_novelty_and_diversity,
)
from segue.evaluation.metrics import Evaluation
from segue.operators.adapters import activity_interactions
from segue.operators.events import is_original, to_interactions, filter_valid_events
from segue.queries.inputs import (
    fit_model_from_log,
    interactions,
    play_events,
    materialize_interactions,
)
from segue.recommend.model import fit_model
from segue.recommend.serving import MAX_K
from segue.schema import METRIC_COLUMNS
from segue.session import run_concurrently
from segue.settings import DEFAULTS, STANDARD_RUNS, Settings
from segue.sources.exports import write_parquet
from segue.sources.scratch import materialize, scratch_path
from segue.sources.tables import read_table

BACKTEST_CUTOFFS = (date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's songs into a held-out favourite and a training set, persisted for reuse."""
    folds = build_fold_table(interactions(spark, data_dir))
    return write_parquet(folds, scratch_path(spark, "folds"), partition_by="split")


def leave_one_out_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user's held-out song is recommended, and at what rank."""
    return Evaluation(materialize_interactions(spark, data_dir), [DEFAULTS]).details(
        DEFAULTS
    )


def metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out metrics for every k from 1 to ``MAX_K``."""
    configs = [Settings(k=k) for k in range(1, MAX_K + 1)]
    return (
        Evaluation(materialize_interactions(spark, data_dir), configs)
        .metrics()
        .select("k", *METRIC_COLUMNS)
    )


def activity_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard configurations on the activity log in ``events``."""
    plays = activity_interactions(read_table(spark, data_dir, "events"))
    return (
        Evaluation(materialize(plays, "interactions"), STANDARD_RUNS)
        .metrics()
        .drop("norm")
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the popularity baseline on the same folds, by history length."""
    return compare_by_history(
        compute_paired_ranks(materialize_interactions(spark, data_dir))
    )


def synthetic_listener_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the popularity baseline separately for real and synthetic users."""
    ranks = compute_paired_ranks(materialize_interactions(spark, data_dir))
    return compare_by_origin(ranks, play_events(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for hit rate, MRR and the gain over the baseline."""
    return bootstrap_intervals(
        compute_paired_ranks(materialize_interactions(spark, data_dir))
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest start-of-month recommendations against that month's plays, April to June 2024."""
    return backtest(play_events(spark, data_dir), BACKTEST_CUTOFFS)


def song_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias: how often each song is recommended versus its share of plays."""
    model = fit_model_from_log(spark, data_dir)
    return compute_song_exposure(model.recommend(), model.songs)


def list_novelty_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the novelty and intra-list diversity of each user's recommendations."""
    return compute_novelty_and_diversity(interactions(spark, data_dir))


def synthetic_data_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare real users' recommendations from models fit with and without synthetic events."""
    original_events = play_events(spark, data_dir).filter(is_original())
    recommendations = run_concurrently(
        spark,
        lambda: fit_model(to_interactions(original_events)).recommend(),
        lambda: fit_model_from_log(spark, data_dir).recommend(),
    )
    return compute_recommendation_overlap(
        filter_valid_events(original_events), *recommendations
    )
