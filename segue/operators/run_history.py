"""Reports on the run ledger for comparing, selecting and auditing past runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import is_finite
from segue.schema import RATE_COLUMNS, SETTING_COLUMNS
from segue.settings import RUN_NAME_FORMAT
from segue.sources.scratch import materialize

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
HYPERPARAMETERS = ["n_neighbors", "norm", "score_policy"]
# Maximum absolute difference at which metrics from reruns are considered equal.
METRIC_TOLERANCE = 1e-9


def flatten_runs(ledger: DataFrame) -> DataFrame:
    """Add columns for each run's name, dataset tags and final metric values."""
    has_all_settings = F.concat(
        *(F.col(name).cast("string") for name in SETTING_COLUMNS)
    ).isNotNull()
    return ledger.withColumns(
        {
            "run_name": F.when(
                has_all_settings, F.format_string(RUN_NAME_FORMAT, *SETTING_COLUMNS)
            ),
            "dataset_sha256": F.col("run_tags.dataset_sha256"),
            "data_type": F.col("run_tags.data_type"),
            **{name: _final_metric_value(name) for name in RATE_COLUMNS},
        }
    )


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Select the best flattened run for each experiment, dataset and ``k``."""
    sort_keys = [
        F.coalesce(-F.col(name), F.lit(float("inf")))
        for name in ("hit_rate_at_k", "mrr_at_k", "catalog_coverage")
    ]
    output_cols = ["run_id", "run_name", "hit_rate_at_k", "mrr_at_k"]
    best_run = F.min(F.struct(*sort_keys, "started_at", *output_cols))
    return (
        _filter_comparable_runs(runs)
        .groupBy("experiment", "dataset_sha256", "k")
        .agg(
            F.count("*").alias("runs_compared"),
            *(best_run[name].alias(name) for name in output_cols)
        )
    )


def build_standard_tags(runs: DataFrame) -> list[DataFrame]:
    """Build the project, candidate and best tags for flattened runs. Apply them in that order."""

    def build_tags(df: DataFrame, key: Column, value: Column) -> DataFrame:
        return df.select("run_id", key.alias("tag_key"), value.alias("tag_value"))

    stage_key = F.concat(F.lit("stage/"), "experiment")
    return [
        build_tags(runs, F.lit("project"), F.col("experiment")),
        build_tags(_filter_comparable_runs(runs), stage_key, F.lit("candidate")),
        build_tags(select_best_runs(runs), stage_key, F.lit("best")),
    ]


def compute_hyperparameter_effects(runs: DataFrame) -> DataFrame:
    """Compute mean hit rate per hyperparameter value, and lift over runs with the same data and k."""
    peer_keys = ["dataset_sha256", "k"]
    param_cols = [F.col(name).cast("string") for name in HYPERPARAMETERS]
    comparable_runs = materialize(
        _filter_comparable_runs(runs).select(*peer_keys, "hit_rate_at_k", *param_cols),
        "runs",
    )
    peer_stats = (
        comparable_runs.groupBy(peer_keys)
        .agg(F.count("*").alias("peers"), F.avg("hit_rate_at_k").alias("peer_mean"))
        .filter((F.col("peers") >= 2) & (F.col("peer_mean") > 0))
    )
    return (
        comparable_runs.join(materialize(peer_stats, "peers"), peer_keys)
        .unpivot(
            ["hit_rate_at_k", "peer_mean"], HYPERPARAMETERS, "setting", "setting_value"
        )
        .filter(F.col("setting_value").isNotNull())
        .groupBy("setting", "setting_value")
        .agg(
            F.count("*").alias("runs"),
            F.avg("hit_rate_at_k").alias("mean_hit_rate"),
            F.avg(F.col("hit_rate_at_k") / F.col("peer_mean")).alias("mean_lift"),
        )
    )


def check_reproducibility(runs: DataFrame) -> DataFrame:
    """Check whether finished runs with the same data and settings have complete, matching metrics."""
    keys = ["dataset_sha256", "run_name"]
    has_missing_metric = F.exists(F.array(RATE_COLUMNS), F.isnull)
    mismatch_count = sum(
        F.when(F.max(name) - F.min(name) > METRIC_TOLERANCE, 1).otherwise(0)
        for name in RATE_COLUMNS
    )
    return (
        runs.filter(F.col("run_status") == FINISHED)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_missing_metric).alias("incomplete_runs"),
            mismatch_count.cast("long").alias("metrics_disagreeing"),
        )
        .filter(F.col("runs") >= 2)
        .withColumn(
            "is_reproducible",
            F.col("incomplete_runs") + F.col("metrics_disagreeing") == 0,
        )
    )


def _filter_comparable_runs(runs: DataFrame) -> DataFrame:
    finished_runs = runs.filter(F.col("run_status") == FINISHED)
    return finished_runs.dropna(subset=["k", "dataset_sha256", "hit_rate_at_k"])


def _final_metric_value(metric: str) -> Column:
    """Return the latest finite value. Null timestamps sort first; ties take the larger value."""
    finite_entries = F.filter(
        "metric_log",
        lambda e: (e["metric_name"] == metric) & is_finite(e["metric_value"]),
    )
    timestamped_values = F.transform(
        finite_entries,
        lambda entry: F.struct(
            entry["logged_at"], entry["metric_value"].alias("value")
        ),
    )
    return F.array_max(timestamped_values)["value"]
