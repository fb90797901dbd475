"""Rerank candidates with a learned model instead of a fixed scoring policy."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.evaluation.holdout import HoldoutSplit, split_history
from segue.operators.ranking import top_n_per_group
from segue.recommend.model import Model, fit_model
from segue.recommend.scoring import (
    aggregate_unheard,
    select_top_candidates,
    score_aggregates,
    expand_candidates,
    history_sizes,
)
from segue.schema import USER_SONG_KEY
from segue.sources.exports import write_json, write_parquet
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table

INTERCEPT = "intercept"


def train_reranker(interactions: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Rank each user's candidates by the predicted probability of being their held-out favourite.

    Trains on users with even ids and evaluates on those with odd ids. Writes ``model`` (the feature
    weights), ``lists`` and ``judged_hits``, which compares hits with the simple-score baseline.
    """
    split = split_history(interactions)
    features = _feature_columns()
    candidates = _build_candidate_features(fit_model(split.train), split)
    examples = materialize(candidates, "examples").withColumns(features)
    is_train_user = F.col("user_id") % 2 == 0

    weights = _fit_weights(examples.filter(is_train_user), list(features))
    weight_rows = [
        {"feature": name, "weight": weight} for name, weight in weights.items()
    ]
    weights_df = literal_table(
        interactions.sparkSession, weight_rows, "feature string, weight double"
    )
    write_json(weights_df, f"{output}/model")

    log_odds = (
        sum(F.col(name) * weights[name] for name in features) + weights[INTERCEPT]
    )
    scored = examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    order = [F.desc("probability"), F.desc("simple_score"), "song_id"]
    recommendations = top_n_per_group(scored, ["user_id"], order, k)
    recommendations = recommendations.select(
        "user_id", "rank", "song_id", "probability", "is_holdout"
    )
    recommendations = write_parquet(recommendations, f"{output}/lists")

    baseline = select_top_candidates(
        examples.filter(~is_train_user).withColumnRenamed("simple_score", "score"), k
    )
    test_hits = _count_hits(recommendations.filter(~is_train_user), "learned").union(
        _count_hits(baseline, "simple")
    )
    write_json(test_hits, f"{output}/judged_hits")
    return recommendations


def _feature_columns() -> dict[str, Column]:
    log_scaled = (
        "sources",
        "simple_score",
        "weighted_score",
        "song_plays",
        "listeners",
        "heard",
    )
    return {
        **{f"log_{name}": F.log1p(name) for name in log_scaled},
        "best_similarity": F.col("best_similarity"),
    }


def _build_candidate_features(model: Model, split: HoldoutSplit) -> DataFrame:
    """Return candidates with their scores, song and user statistics, and the ``is_holdout`` label.

    Statistics are joined to the neighbours and histories before expansion, so the much larger
    candidate table is shuffled only once.
    """
    history = model.interactions
    songs = model.songs.select("song_id", "play_count", "listeners")
    songs = songs.toDF("neighbor_id", "song_plays", "listeners")
    holdout = split.holdout.select(USER_SONG_KEY).toDF("user_id", "hidden_id")
    users = materialize(
        history_sizes(history).join(holdout, "user_id", "left"), "history-sizes"
    )
    neighbors = materialize(model.neighbors.join(songs, "neighbor_id"), "neighbors")
    candidates = expand_candidates(
        history.join(users, "user_id"), neighbors, "song_plays", "listeners"
    )
    is_holdout = F.coalesce(F.col("song_id") == F.col("hidden_id"), F.lit(False))
    passthrough_aggs = [
        F.max(n).alias(n) for n in ("song_plays", "listeners", "heard", "is_holdout")
    ]
    best_similarity = F.max("similarity").alias("best_similarity")
    candidates = candidates.withColumn("is_holdout", is_holdout)
    return aggregate_unheard(
        candidates, history, *score_aggregates(), best_similarity, *passthrough_aggs
    )


def _fit_weights(examples: DataFrame, features: list[str]) -> dict[str, float]:
    """Fit logistic regression weights, or return all zeros if either class is missing."""
    if examples.select("is_holdout").distinct().count() < 2:
        return dict.fromkeys([*features, INTERCEPT], 0.0)
    train_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    train_df = train_df.select(
        "features", F.col("is_holdout").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-5, maxIter=30, tol=1e-5).fit(train_df)
    weights = dict(zip(features, model.coefficients.tolist(), strict=True))
    return weights | {INTERCEPT: model.intercept}


def _count_hits(recommendations: DataFrame, method: str) -> DataFrame:
    return recommendations.agg(
        F.lit(method).alias("method"),
        F.count_if(F.col("rank") == 1).alias("users"),
        F.count_if("is_holdout").alias("hits"),
    )
