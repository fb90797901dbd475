"""The batch job: validate, profile, fit, evaluate, and export the run artifacts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.evaluation.metrics import Evaluation
from segue.operators.events import is_valid, require_columns
from segue.operators.fingerprints import dataset_sha256
from segue.operators.matrix import dense_index
from segue.operators.popularity import popularity_order, compute_user_totals
from segue.operators.profile import profile_aggregates
from segue.operators.quality import audit_aggregates, aggregate_interactions_with_audit
from segue.plans.datasets import quarantine
from segue.recommend.model import Model
from segue.schema import METRIC_COLUMNS, USER_SONG_KEY, REQUIRED_COLUMNS
from segue.session import run_concurrently
from segue.settings import DEFAULTS, Settings
from segue.sources.exports import write_csv, write_json
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table

SUMMARY_SCHEMA = (
    "rejected_rows long, raw_rows long, clean_rows long, exact_duplicates_removed long, "
    "rows_in_repeated_pairs long, missing_values long, dataset_sha256 string, "
    "users long, songs long, unique_pairs long, matrix_shape array<long>, "
    "matrix_density double, total_plays long, users_evaluated long, hits long, "
    "hit_rate_at_k double, precision_at_k double, mrr_at_k double, catalog_coverage double"
)


@dataclass(frozen=True)
class Dataset:
    """State shared by runs on the same events: audit, digest, profile and evaluation."""

    figures: dict[str, Any]
    evaluation: Evaluation
    song_index: DataFrame

    def model(self, settings: Settings) -> Model:
        return self.evaluation.folds.model(settings)


@dataclass(frozen=True)
class RunResult:
    """The model and one-row summary (``SUMMARY_SCHEMA``) of a completed run."""

    model: Model
    summary: DataFrame


def run_batch(
    events: DataFrame, output: str, settings: Settings = DEFAULTS, strict: bool = False
) -> RunResult:
    """Run the job end to end, overwriting any existing artifacts in ``output``.

    Invalid rows are written to ``output/quarantine``. If ``strict``, any invalid row fails the job.
    """
    dataset = prepare_dataset(events, output, [settings], strict)
    return write_run_report(dataset, output, dataset.model(settings))


def prepare_dataset(
    events: DataFrame, output: str, settings: Sequence[Settings], strict: bool = False
) -> Dataset:
    """Validate, audit, profile, fit and evaluate once, for runs with any of the given settings.

    Valid and invalid events are each read in one scan. The digest uses a separate scan,
    since row digests don't compress and would otherwise be shuffled with the events.
    """
    require_columns(events.columns)
    spark = events.sparkSession

    def quarantine_invalid_events() -> int:
        invalid_df = materialize(events.filter(~is_valid()), "invalid-events")
        quarantine(invalid_df, output, strict)
        return invalid_df.count()

    rejected_rows, interactions = run_concurrently(
        spark,
        quarantine_invalid_events,
        lambda: materialize(aggregate_interactions_with_audit(events), "interactions"),
    )
    evaluation, audit, digest = run_concurrently(
        spark,
        lambda: Evaluation(interactions.select(*REQUIRED_COLUMNS), settings),
        interactions.agg(*audit_aggregates()).first,
        partial(dataset_sha256, events),
    )
    users = evaluation.folds.holdouts
    songs = evaluation.folds.songs
    song_index, profile = run_concurrently(
        spark,
        lambda: dense_index(songs, "song_id"),
        lambda: interactions.agg(
            *profile_aggregates([users.count(), songs.count()])
        ).first(),
    )
    stats = {
        "rejected_rows": rejected_rows,
        "dataset_sha256": digest,
        "matrix_shape": [profile.users, profile.songs],
    }
    return Dataset(stats | audit.asDict() | profile.asDict(), evaluation, song_index)


def write_run_report(dataset: Dataset, output: str, model: Model) -> RunResult:
    """Write the artifacts for one of the dataset's models. The summary is written last."""
    settings = model.settings
    evaluation = dataset.evaluation
    spark = model.songs.sparkSession
    metrics, *_ = run_concurrently(
        spark,
        evaluation.metrics(settings).select(METRIC_COLUMNS).first,
        lambda: write_csv(
            evaluation.details(settings), f"{output}/leave_one_out_details"
        ),
        lambda: write_csv(model.sample_lists(), f"{output}/sample_recommendations"),
        lambda: _export_tables(dataset, model, output),
    )
    summary = literal_table(spark, [dataset.figures | metrics.asDict()], SUMMARY_SCHEMA)
    return RunResult(model, write_json(summary, f"{output}/summary"))


def _export_tables(dataset: Dataset, model: Model, output: str) -> None:
    interactions = model.interactions
    songs = model.songs
    user_totals = compute_user_totals(interactions).select("user_id", "play_count")
    tables = {
        "aggregated_interactions": interactions,
        "user_item_matrix": interactions.select(*USER_SONG_KEY, "play_count"),
        "song_popularity": songs.select("song_id", "play_count").orderBy(
            *popularity_order()
        ),
        "user_volume": user_totals.orderBy(F.desc("play_count"), "user_id"),
    }
    run_concurrently(
        songs.sparkSession,
        *(
            partial(write_csv, table, f"{output}/{name}")
            for name, table in tables.items()
        ),
        partial(write_json, dataset.song_index, f"{output}/song_to_idx"),
    )
