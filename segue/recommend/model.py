"""Fit the item-to-item model and generate recommendations from it."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.events import rows_of_users, sum_plays, filter_valid_events
from segue.recommend.scoring import (
    build_lists_with_fallback,
    personal_lists,
    play_weight,
)
from segue.schema import RECOMMENDATION_COLUMNS
from segue.settings import DEFAULTS, Settings
from segue.similarity.songs import song_neighbors, song_vectors, get_song_totals
from segue.similarity.vectors import FREQUENT_FEATURE_THRESHOLD
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table

NUM_SAMPLE_USERS = 5


@dataclass(frozen=True)
class Model:
    """A fitted model: three materialized tables and the settings that produced them.

    Attributes:
        interactions: Total plays and latest play per user and song.
        songs: Total plays, listeners and squared vector norm per song.
        neighbors: Each song's ranked neighbours with their similarity.
        dots: Refreshable models only. Tables with ``DOT_COLUMNS`` that sum to the dot products
            of all song pairs, excluding heavy users (see ``FREQUENT_FEATURE_THRESHOLD``).
    """

    settings: Settings
    interactions: DataFrame
    songs: DataFrame
    neighbors: DataFrame
    dots: tuple[DataFrame, ...] = ()

    def narrowed(self, settings: Settings) -> "Model":
        """Derive the model for settings with the same or fewer neighbours, without refitting."""
        if settings.others > self.settings.others:
            raise ValueError(
                f"the model has only {self.settings.others} neighbours per song"
            )
        neighbors = self.neighbors.filter(F.col("neighbor_rank") <= settings.others)
        return replace(self, settings=settings, neighbors=neighbors)

    def recommend(
        self, users: DataFrame | None = None, k: int | None = None
    ) -> DataFrame:
        """Recommend for each ``user_id`` in ``users``, known or not (default: all known users)."""
        history = (
            self.interactions
            if users is None
            else rows_of_users(self.interactions, users)
        )
        return self.recommend_from(history, users, k)

    def recommend_from(
        self, history: DataFrame, users: DataFrame | None = None, k: int | None = None
    ) -> DataFrame:
        """Recommend from the given materialized history, including for ``users`` absent from it."""
        settings = self.settings if k is None else replace(self.settings, k=k)
        weight = play_weight(settings.weighted)
        personalized = personal_lists(history, self.neighbors, weight, settings.k)
        return build_lists_with_fallback(
            personalized, history, self.songs, settings.k, users
        )

    def sample_lists(self) -> DataFrame:
        """Return recommendations for the lowest user ids as a small, deterministic sample."""
        users = self.interactions.select("user_id").distinct().orderBy("user_id")
        sample_ids = [row.user_id for row in users.take(NUM_SAMPLE_USERS)]
        recommendations = self.recommend_from(
            self.interactions.filter(F.col("user_id").isin(sample_ids))
        )
        return recommendations.orderBy("user_id", "rank").select(
            *RECOMMENDATION_COLUMNS[1:], "user_id"
        )


def fit_model(
    interactions: DataFrame, settings: Settings = DEFAULTS, refreshable: bool = False
) -> Model:
    """Fit the model on a table with one row per user and song and a positive ``play_count``.

    A ``refreshable`` model also keeps the dot products for ``refresh_model`` to increment.
    """
    interactions = materialize(interactions, "interactions")
    vectors = song_vectors(interactions, FREQUENT_FEATURE_THRESHOLD)
    neighbors = materialize(song_neighbors(vectors, settings.others), "neighbors")
    dot_products = (vectors.small_dots(),) if refreshable else ()
    return Model(
        settings, interactions, get_song_totals(vectors), neighbors, dot_products
    )


class Recommender:
    """Estimator-style wrapper around ``Model`` with ``fit`` and ``recommend`` methods."""

    def __init__(
        self,
        n_neighbors: int = DEFAULTS.n_neighbors,
        norm: str = DEFAULTS.norm,
        score_policy: str = DEFAULTS.score_policy,
    ) -> None:
        self.settings = Settings(n_neighbors, DEFAULTS.k, norm, score_policy)
        self._model: Model | None = None

    @property
    def model(self) -> Model:
        if self._model is None:
            raise RuntimeError("fit the recommender before using its model")
        return self._model

    def fit(self, events: DataFrame) -> "Recommender":
        """Fit on the valid rows of ``events``. Duplicates are counted, so deduplicate first."""
        self._model = fit_model(sum_plays(filter_valid_events(events)), self.settings)
        return self

    def recommend(
        self, users: DataFrame | int | None = None, k: int = DEFAULTS.k
    ) -> DataFrame:
        """Recommend for a DataFrame of users, a single user id, or all known users by default."""
        if users is None or isinstance(users, DataFrame):
            return self.model.recommend(users, k)
        spark = self.model.songs.sparkSession
        user_df = literal_table(spark, [{"user_id": int(users)}], "user_id long")
        return self.model.recommend(user_df, k).orderBy("rank")
