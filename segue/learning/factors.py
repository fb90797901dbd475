"""A latent factor model, as a challenger to the neighbour model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.evaluation.holdout import HoldoutSplit, split_history
from segue.learning.inner_product import recommend_top_k_unheard
from segue.learning.least_squares import fit_als
from segue.operators.popularity import get_top_unheard_songs, compute_song_totals
from segue.recommend.scoring import history_sizes
from segue.schema import RECOMMENDATION_COLUMNS
from segue.session import run_concurrently
from segue.sources.exports import write_json, write_parquet
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for implicit-feedback ALS (Hu, Koren and Volinsky, 2008).

    A played song counts as a preference with confidence 1 + ``alpha`` * ln(1 + plays). The factors
    treat an unplayed popular song as negative feedback, so each score also gets a bias of
    ``popularity_weight`` times the song's play count relative to the most played song's.
    """

    rank: int = 16
    iterations: int = 5
    regularization: float = 0.1
    alpha: float = 10.0
    popularity_weight: float = 1.0
    seed: int = 42


DEFAULT_FACTORS = FactorSettings()

_SETTINGS_SCHEMA = (
    "rank int, iterations int, regularization double, alpha double, popularity_weight double, "
    "seed long"
)


def train_factor_model(
    interactions: DataFrame,
    output: str,
    k: int = 5,
    settings: FactorSettings = DEFAULT_FACTORS,
) -> DataFrame:
    """Train with each user's favourite song held out, and return recommendations with hits flagged.

    Writes ``user_factors``, ``song_factors`` (both keyed by their original ids), ``settings``,
    ``lists`` and ``hit_rates``, which compares the model with the popularity baseline.
    """
    spark = interactions.sparkSession
    split = split_history(interactions)

    def fit_and_recommend() -> DataFrame:
        user_factors, song_factors = fit_factors(split.train, settings)
        settings_df = literal_table(spark, [asdict(settings)], _SETTINGS_SCHEMA)
        users, songs, _ = run_concurrently(
            spark,
            lambda: write_parquet(user_factors, f"{output}/user_factors"),
            lambda: write_parquet(song_factors, f"{output}/song_factors"),
            lambda: write_json(settings_df, f"{output}/settings"),
        )
        recommendations = recommend_top_k_unheard(users, songs, split.train, k).select(
            RECOMMENDATION_COLUMNS[:-1]
        )
        return write_parquet(split.mark_hits(recommendations), f"{output}/lists")

    recommendations, popularity_hits = run_concurrently(
        spark, fit_and_recommend, lambda: _count_popularity_hits(split, k)
    )
    user_count, factor_hits = recommendations.agg(
        F.count_if(F.col("rank") == 1), F.count_if("is_holdout")
    ).first()
    hit_rates = [
        {
            "method": method,
            "users": user_count,
            "hits": hits,
            "hit_rate": hits / max(user_count, 1),
        }
        for method, hits in {
            "factors": factor_hits,
            "popularity": popularity_hits,
        }.items()
    ]
    hit_rate_schema = "method string, users long, hits long, hit_rate double"
    write_json(literal_table(spark, hit_rates, hit_rate_schema), f"{output}/hit_rates")
    return recommendations


def fit_factors(
    train: DataFrame, settings: FactorSettings = DEFAULT_FACTORS
) -> tuple[DataFrame, DataFrame]:
    """Fit and return user ``factors``, and song ``factors`` with a popularity ``bias``."""
    ratings = train.withColumn("confidence", settings.alpha * F.log1p("play_count"))
    user_factors, song_factors = fit_als(
        ratings,
        settings.rank,
        settings.iterations,
        settings.regularization,
        settings.seed,
    )
    song_totals = compute_song_totals(train)
    popularity = F.col("play_count") / song_totals.agg(F.max("play_count")).scalar()
    bias = song_totals.select(
        "song_id", (settings.popularity_weight * popularity).alias("bias")
    )
    return user_factors, song_factors.join(bias, "song_id")


def _count_popularity_hits(split: HoldoutSplit, k: int) -> int:
    users = materialize(history_sizes(split.train), "users")
    recommendations = get_top_unheard_songs(
        users, split.train, compute_song_totals(split.train), k
    )
    return split.mark_hits(recommendations).filter("is_holdout").count()
