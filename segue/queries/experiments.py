"""Queries that run end-to-end experiments and report on past runs in the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.numeric import row_count
from segue.operators.run_history import (
    flatten_runs,
    check_reproducibility,
    compute_hyperparameter_effects,
    build_standard_tags,
    select_best_runs,
)
from segue.plans.ab_testing import run_ab_test
from segue.plans.batch_run import run_batch
from segue.plans.experiments import flatten_report, run_suite, run_sweep, run_tracked
from segue.plans.ledger import RunLedger
from segue.plans.promotion import ModelService
from segue.queries.inputs import SERVING_START, play_events
from segue.schema import RATE_COLUMNS, SETTING_COLUMNS
from segue.settings import DEFAULTS, PLAY_WEIGHTED
from segue.sources.scratch import scratch_path
from segue.sources.tables import read_table


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job with default settings and return its summary."""
    return run_batch(play_events(spark, data_dir), scratch_path(spark, "run")).summary


def tracked_experiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a play-weighted run in a copy of the ``experiment_runs`` ledger and return its row."""
    root = scratch_path(spark, "experiment")
    ledger = RunLedger(spark, f"{root}/ledger")
    ledger.import_runs(read_table(spark, data_dir, "experiment_runs"))
    run_id = run_tracked(
        play_events(spark, data_dir), f"{root}/runs", ledger, PLAY_WEIGHTED
    )
    runs = ledger.runs()
    return flatten_runs(runs.filter(F.col("run_id") == run_id)).select(
        "run_name",
        "run_id",
        "run_status",
        *SETTING_COLUMNS,
        *RATE_COLUMNS,
        "dataset_sha256",
        "data_type",
        row_count(runs).alias("ledger_runs"),
    )


def experiment_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run: a baseline on original events and three tracked on all events."""
    report = run_suite(play_events(spark, data_dir), scratch_path(spark, "suite"))
    return flatten_report(report).drop(
        "rejected_rows", "dataset_sha256", "matrix_shape"
    )


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out metrics for every configuration in ``run_configs``."""
    configs = read_table(spark, data_dir, "run_configs")
    return run_sweep(
        play_events(spark, data_dir), configs, scratch_path(spark, "sweep")
    )


def select_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best configuration for each ``k`` and report whether it was promoted."""
    service = ModelService(spark, scratch_path(spark, "service"))
    configs = read_table(spark, data_dir, "run_configs")
    best_config_cols = ["k", "config_id", "n_neighbors", "score_policy", "hits"]
    promotion_cols = [
        "baseline_hits",
        "is_promoted",
        "published_rows",
        "published_songs",
    ]
    return service.promote(play_events(spark, data_dir), configs).select(
        *best_config_cols, *promotion_cols
    )


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates of the default and play-weighted models on a 50/50 user split."""
    events = play_events(spark, data_dir)
    requests = read_table(spark, data_dir, "rec_requests")
    output_path = scratch_path(spark, "ab-test")
    return run_ab_test(
        events, requests, output_path, "ab", SERVING_START, DEFAULTS, PLAY_WEIGHTED
    )


def tag_ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set project, candidate and best-run tags in a copy of the ledger and return all its tags."""
    ledger = RunLedger(spark, scratch_path(spark, "ledger"))
    ledger.import_runs(read_table(spark, data_dir, "experiment_runs"))
    for tags in build_standard_tags(flatten_runs(ledger.runs())):
        ledger.set_tags(tags)
    return ledger.tags()


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run in the ledger, with its final metrics for comparison."""
    metadata_cols = ["run_id", "experiment", "run_status", "run_name", "dataset_sha256"]
    return _load_past_runs(spark, data_dir).select(*metadata_cols, *RATE_COLUMNS)


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best finished run for each experiment, dataset and ``k``."""
    return select_best_runs(_load_past_runs(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hyperparameter value's hit rate and lift over past runs on the same dataset."""
    return compute_hyperparameter_effects(_load_past_runs(spark, data_dir))


def run_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reruns with the same dataset and settings produced matching metrics."""
    return check_reproducibility(_load_past_runs(spark, data_dir))


def _load_past_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_runs(read_table(spark, data_dir, "experiment_runs"))
