"""Input tables and model helpers shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segue.operators.events import to_interactions
from segue.plans.model_store import ModelStore
from segue.recommend.model import Model, fit_model
from segue.settings import DEFAULTS, Settings
from segue.sources.scratch import materialize, scratch_path
from segue.sources.tables import read_table

# Online evaluation serves requests from this date, using models fit on events received before it.
SERVING_START = date(2024, 4, 1)


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_events")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_interactions(play_events(spark, data_dir))


def materialize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize play counts per user and song for operators that scan them repeatedly."""
    return materialize(
        interactions(spark, data_dir).drop("last_played"), "interactions"
    )


def fit_model_from_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Model:
    return fit_model(interactions(spark, data_dir), settings)


def create_model_store(
    spark: SparkSession, data_dir: str, refreshable: bool = False
) -> ModelStore:
    """Create a scratch model store whose only version is the default model fit on the play log."""
    store = ModelStore(spark, scratch_path(spark, "model"))
    store.save(fit_model(interactions(spark, data_dir), refreshable=refreshable))
    return store
