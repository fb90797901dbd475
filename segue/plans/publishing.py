"""Publishing recommendations and request responses for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.evaluation.list_quality import DELETE, diff_recommendations
from segue.operators.events import to_interactions
from segue.recommend.model import Model, fit_model
from segue.recommend.serving import (
    ANSWERED,
    respond,
    explode_responses,
    validate_requests,
)
from segue.settings import DEFAULTS, Settings
from segue.sources.exports import write_parquet
from segue.sources.keyed_table import DELETED_COLUMN, KeyedTable
from segue.sources.scratch import materialize


def write_recommendations(
    events: DataFrame, output_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on the clean events and overwrite ``output_path/lists`` with each user's top-k songs."""
    model = fit_model(to_interactions(events), settings)
    return write_parquet(model.recommend(), f"{output_path}/lists")


def serve_requests(model: Model, requests: DataFrame, output_path: str) -> DataFrame:
    """Validate and serve a batch of requests.

    Writes one row per request and song to ``answers``, and invalid requests with their rejection
    reason to ``rejected``.
    """
    validated = materialize(validate_requests(requests.distinct()), "requests")
    is_valid = F.col("outcome") == ANSWERED
    rejected = validated.filter(~is_valid).withColumnRenamed("outcome", "reason")
    write_parquet(rejected, f"{output_path}/rejected")
    responses = explode_responses(respond(model, validated.filter(is_valid)))
    return write_parquet(responses, f"{output_path}/answers")


class RecommendationStore:
    """Table of recommended songs keyed by user and rank, updated incrementally."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, ["user_id", "rank"])

    def create(self, recommendations: DataFrame) -> None:
        self._table.replace(recommendations.select("user_id", "rank", "song_id"))

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, recommendations: DataFrame) -> DataFrame:
        """Sync the table to ``recommendations`` and return the applied changes."""
        changes = materialize(
            diff_recommendations(self.read(), recommendations), "changes"
        )
        self.apply(changes)
        return changes

    def apply(self, changes: DataFrame) -> None:
        """Apply changes from ``diff_recommendations``.

        This is idempotent because each change holds the target state of its row.
        """
        is_deleted = (F.col("change_type") == DELETE).alias(DELETED_COLUMN)
        song_id = F.col("new_song_id").alias("song_id")
        self._table.upsert(changes.select("user_id", "rank", song_id, is_deleted))
