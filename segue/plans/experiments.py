"""Tracked experiment runs, the standard experiment suite and parameter sweeps."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.evaluation.metrics import evaluate_configs
from segue.operators.events import ORIGINAL, union_sources, to_interactions
from segue.operators.fingerprints import dataset_sha256
from segue.operators.quality import EXPANDED
from segue.operators.run_history import FINISHED
from segue.plans.batch_run import (
    SUMMARY_SCHEMA,
    Dataset,
    prepare_dataset,
    write_run_report,
    run_batch,
)
from segue.plans.datasets import publish_datasets
from segue.plans.ledger import RunLedger
from segue.plans.model_store import ModelStore
from segue.schema import RATE_COLUMNS, SETTING_COLUMNS, SETTINGS_SCHEMA
from segue.session import run_concurrently
from segue.settings import DEFAULTS, STANDARD_RUNS, Settings
from segue.sources.exports import write_json
from segue.sources.keyed_table import KeyedTable
from segue.sources.tables import literal_table

EXPERIMENT_NAME = "song-neighbors"
# Value of the data_type tag for runs on the combined original and synthetic events.
EXPANDED_DATA = "expanded_synthetic"

_RUN_ENTRY_TYPE = (
    f"struct<run_name string, run_id string, {SETTINGS_SCHEMA}, {SUMMARY_SCHEMA}>"
)
REPORT_SCHEMA = f"original {_RUN_ENTRY_TYPE}, expanded_runs array<{_RUN_ENTRY_TYPE}>"


def run_tracked(
    events: DataFrame,
    root: str,
    ledger: RunLedger,
    settings: Settings = DEFAULTS,
    tags: Mapping[str, str] | None = None,
) -> str:
    """Run the batch job, record it in the ledger and return the run ID.

    Output is written to ``root/<run name>``. The run is tagged with ``dataset_sha256``,
    ``data_type`` and any custom ``tags``.
    """
    run_dir = f"{root}/{settings.run_name}"
    get_dataset = partial(prepare_dataset, events, run_dir, [settings])
    return _track_run(get_dataset, run_dir, ledger, settings, tags or {})


def run_suite(
    events: DataFrame, root: str, configurations: Sequence[Settings] = STANDARD_RUNS
) -> DataFrame:
    """Run a baseline on the original events and a tracked run per configuration on all events.

    Writes ``datasets``, one folder per run under ``runs``, the ``ledger`` and the nested
    ``report``, which is also returned. The tracked runs share a single model fit. On restart,
    tracked runs that already finished on the same data are reused and the rest are rerun. If there
    is no ``data_origin`` column, all events are treated as original.
    """
    spark = events.sparkSession
    ledger = RunLedger(spark, f"{root}/ledger")
    datasets = publish_datasets(union_sources(events), f"{root}/datasets")

    def build_entry(
        name: str, run_id: str | None, settings: Settings
    ) -> dict[str, Any]:
        summary = (
            spark.read.schema(SUMMARY_SCHEMA)
            .json(f"{root}/runs/{name}/summary")
            .first()
        )
        return {
            "run_name": name,
            "run_id": run_id,
            **asdict(settings),
            **summary.asDict(),
        }

    def run_baseline() -> dict[str, Any]:
        run_batch(datasets[ORIGINAL], f"{root}/runs/{ORIGINAL}")
        return build_entry(ORIGINAL, None, DEFAULTS)

    def run_config(dataset: Dataset, settings: Settings) -> dict[str, Any]:
        run_dir = f"{root}/runs/{settings.run_name}"
        run_id = _find_finished_run(ledger, run_dir, dataset)
        if run_id is None:
            run_id = _track_run(lambda: dataset, run_dir, ledger, settings, {})
        return build_entry(settings.run_name, run_id, settings)

    def run_expanded() -> list[dict[str, Any]]:
        dataset = prepare_dataset(datasets[EXPANDED], root, configurations)
        runs = [
            partial(run_config, dataset, settings)
            for settings in dict.fromkeys(configurations)
        ]
        return run_concurrently(spark, *runs)

    baseline_run, expanded_runs = run_concurrently(spark, run_baseline, run_expanded)
    report = {"original": baseline_run, "expanded_runs": expanded_runs}
    return write_json(literal_table(spark, [report], REPORT_SCHEMA), f"{root}/report")


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a nested suite report into one row per run."""
    return report.select(F.inline(F.array_prepend("expanded_runs", F.col("original"))))


def run_sweep(events: DataFrame, configs: DataFrame, output_path: str) -> DataFrame:
    """Evaluate each configuration and upsert the results into ``output_path`` by ``config_id``.

    A stored result is reused only if both its settings and its dataset hash match.
    """
    results = KeyedTable(events.sparkSession, output_path, ["config_id"])
    dataset_hash = F.lit(dataset_sha256(events))
    pending = configs.fillna(asdict(DEFAULTS))
    if results.exists():
        reusable = results.read().filter(F.col("dataset_sha256") == dataset_hash)
        pending = pending.join(reusable, ["config_id", *SETTING_COLUMNS], "left_anti")
    if not (results.exists() and pending.isEmpty()):
        evaluated = evaluate_configs(to_interactions(events), pending)
        results.upsert(evaluated.withColumn("dataset_sha256", dataset_hash))
    return results.read().join(configs, "config_id", "left_semi").drop("dataset_sha256")


def _track_run(
    get_dataset: Callable[[], Dataset],
    run_dir: str,
    ledger: RunLedger,
    settings: Settings,
    tags: Mapping[str, str],
) -> str:
    spark = ledger.spark
    with ledger.track(EXPERIMENT_NAME, settings, run_dir) as active_run:
        active_run.tags.update({"data_type": EXPANDED_DATA, **tags})
        dataset = get_dataset()
        active_run.tags.update(dataset_sha256=dataset.figures["dataset_sha256"])
        model = dataset.model(settings)
        run_id_df = literal_table(
            spark, [{"run_id": active_run.run_id}], "run_id string"
        )
        report, *_ = run_concurrently(
            spark,
            lambda: write_run_report(dataset, run_dir, model),
            lambda: ModelStore(spark, f"{run_dir}/model").save(model),
            lambda: write_json(run_id_df, f"{run_dir}/run_id"),
        )
        active_run.metrics.update(report.summary.select(RATE_COLUMNS).first().asDict())
    return active_run.run_id


def _find_finished_run(ledger: RunLedger, run_dir: str, dataset: Dataset) -> str | None:
    """Return the ID of the latest run in ``run_dir`` if it finished on the same data, else None."""
    attempts = ledger.runs().filter(F.col("output_path") == run_dir)
    last_run = attempts.orderBy(F.desc("started_at")).first()
    if last_run is None or last_run.run_status != FINISHED:
        return None
    is_same_dataset = (
        last_run.run_tags.get("dataset_sha256") == dataset.figures["dataset_sha256"]
    )
    return last_run.run_id if is_same_dataset else None
