"""Exactly-once merging of late-arriving plays into stored interactions or a saved model.

Each delivery (a batch of play events) is identified by its content hash, so retries and duplicate
uploads never double-count plays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import to_interactions
from segue.operators.fingerprints import dataset_sha256
from segue.plans.datasets import quarantine
from segue.plans.model_store import ModelStore
from segue.schema import NEIGHBOR_COLUMNS, USER_SONG_KEY, REQUIRED_COLUMNS
from segue.sources.keyed_table import KeyedTable
from segue.sources.scratch import materialize
from segue.sources.versions import ChangeId

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


class InteractionStore:
    """Interactions table that records the last delivery and merge action applied to each row."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._table = KeyedTable(spark, f"{root}/interactions", USER_SONG_KEY)

    def create(self, interactions: DataFrame) -> None:
        lineage_cols = {
            "delivery": F.lit(None).cast("string"),
            "action": F.lit(INSERTED),
        }
        self._table.replace(
            interactions.select(*REQUIRED_COLUMNS).withColumns(lineage_cols)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*REQUIRED_COLUMNS)

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Upsert a delivery and return the full table with each row's ``merge_action``.

        Only changed rows are written. Invalid rows are quarantined under ``deliveries/<digest>``.
        """
        digest = dataset_sha256(delivery)
        if not self._table.has_applied(ChangeId(digest)):
            quarantine(delivery, f"{self.root}/deliveries/{digest}")
            changes = self._changes(materialize(to_interactions(delivery), "delivery"))
            self._table.upsert(
                changes.withColumn("delivery", F.lit(digest)), ChangeId(digest)
            )
        action = F.when(F.col("delivery") == digest, F.col("action")).otherwise(
            UNCHANGED
        )
        return self._table.read().select(
            *REQUIRED_COLUMNS, action.alias("merge_action")
        )

    def _changes(self, new_interactions: DataFrame) -> DataFrame:
        return (
            self.read()
            .join(new_interactions, USER_SONG_KEY, "left_semi")
            .unionByName(new_interactions)
            .groupBy(USER_SONG_KEY)
            .agg(
                F.sum("play_count").alias("play_count"),
                F.max("last_played").alias("last_played"),
                F.when(F.count("*") > 1, UPDATED).otherwise(INSERTED).alias("action"),
            )
        )


def refresh_with_delivery(store: ModelStore, delivery: DataFrame) -> DataFrame:
    """Refresh a saved model, and return its neighbours with the ``previous_rank`` of each.

    A retry compares the same two model versions, even if later deliveries have been applied.
    """
    join_keys = ["song_id", "neighbor_id"]
    change_id = ChangeId(dataset_sha256(delivery))
    store.refresh(to_interactions(delivery), change_id)
    version = store.version_of(change_id)
    old_neighbors, new_neighbors = (
        store.load(v).neighbors for v in (version - 1, version)
    )
    old_neighbors = old_neighbors.select(
        *join_keys, F.col("neighbor_rank").alias("previous_rank")
    )
    return new_neighbors.join(old_neighbors, join_keys, "left").select(
        *NEIGHBOR_COLUMNS, "previous_rank"
    )
