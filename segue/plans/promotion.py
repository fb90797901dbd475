"""Model promotion: select a model for each k and publish it with its recommendations."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segue.evaluation.metrics import evaluate_configs
from segue.functions.numeric import score_key
from segue.operators.events import to_interactions
from segue.operators.fingerprints import dataset_sha256
from segue.operators.ranking import first_per_group
from segue.plans.model_store import ModelStore
from segue.recommend.model import Model, fit_model
from segue.session import run_concurrently
from segue.settings import SIMPLE, WEIGHTED, Settings
from segue.sources.exports import write_parquet
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table
from segue.sources.versions import VersionedFolder

_LIST_SIZES_SCHEMA = "k long, published_rows long, published_songs long"


class ModelService:
    """Versioned store of the served model, recommendations and promotion decision for each k.

    All are published atomically, so an interrupted run leaves the previous version in service.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._versions = VersionedFolder(spark, root)

    def promote(self, events: DataFrame, configs: DataFrame) -> DataFrame:
        """Promote the best configuration for each k if it beats the popularity baseline on hits.

        Otherwise the baseline is served. Ties between configurations are broken by MRR, catalog
        coverage and then lowest ID. Returns the new ``decisions``.
        """
        latest = self._versions.latest()
        staging_dir = self._versions.draft()
        interactions = materialize(to_interactions(events), "interactions")
        decisions = materialize(_decide_promotions(interactions, configs), "decisions")
        # Collect the settings of the models to publish; there is only one row per k.
        served_settings = [
            _get_served_settings(decision) for decision in decisions.collect()
        ]
        fit_settings = max(
            served_settings, key=lambda settings: settings.others, default=Settings(1)
        )
        model = fit_model(interactions, fit_settings)
        write_tasks = [
            partial(self._write, model.narrowed(settings), staging_dir)
            for settings in served_settings
        ]
        sizes = run_concurrently(self.spark, *write_tasks)
        sizes = literal_table(self.spark, sizes, _LIST_SIZES_SCHEMA)
        dataset_hash = F.lit(dataset_sha256(events))
        decisions = decisions.join(sizes, "k").withColumn(
            "dataset_sha256", dataset_hash
        )
        decisions.write.parquet(f"{staging_dir}/decisions")
        self._versions.publish(latest, [staging_dir])
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return the promotion decision for each k.

        Each row has the best configuration, its metrics, ``baseline_hits``, ``is_promoted`` and
        the published row and song counts.
        """
        return self.spark.read.parquet(f"{self._current()}/decisions")

    def model(self, k: int) -> Model:
        return ModelStore(self.spark, f"{self._current()}/k{k}/model").load()

    def lists(self, k: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._current()}/k{k}/lists")

    def _current(self) -> str:
        return self._versions.current().folders[0]

    def _write(self, model: Model, staging_dir: str) -> dict[str, int]:
        k = model.settings.k
        store = ModelStore(self.spark, f"{staging_dir}/k{k}/model")
        store.save(model)
        recommendations = write_parquet(
            store.load().recommend(), f"{staging_dir}/k{k}/lists"
        )
        row_count, song_count = recommendations.agg(
            F.count("*"), F.count_distinct("song_id")
        ).first()
        return {"k": k, "published_rows": row_count, "published_songs": song_count}


def _decide_promotions(interactions: DataFrame, configs: DataFrame) -> DataFrame:
    # The popularity baseline is a model with no neighbours and a null config_id, on the same folds.
    baselines = configs.select("k", F.lit(1).alias("n_neighbors")).distinct()
    candidates = configs.unionByName(baselines, allowMissingColumns=True)
    results = evaluate_configs(interactions, candidates)
    results = materialize(
        results.filter(F.col("outcome") == "ok").drop("outcome"), "results"
    )
    is_baseline = F.col("config_id").isNull()
    sort_cols = [
        F.desc("hits"),
        score_key(F.col("mrr_at_k")).desc(),
        F.desc("catalog_coverage"),
    ]
    best_configs = first_per_group(
        results.filter(~is_baseline), ["k"], [*sort_cols, "config_id"]
    )
    baseline_hits = (
        results.filter(is_baseline)
        .groupBy("k")
        .agg(F.max("hits").alias("baseline_hits"))
    )
    comparison = best_configs.join(baseline_hits, "k")
    return comparison.withColumn("is_promoted", F.col("hits") > F.col("baseline_hits"))


def _get_served_settings(decision: Row) -> Settings:
    if not decision.is_promoted:
        return Settings(n_neighbors=1, k=decision.k)
    policy = WEIGHTED if decision.score_policy == WEIGHTED else SIMPLE
    return Settings(decision.n_neighbors, decision.k, decision.norm, policy)
