"""Tests for the reranker's training examples."""

from segue.evaluation.holdout import split_history
from segue.learning.reranker import _build_candidate_features
from segue.recommend.model import fit_model
from segue.recommend.scoring import score_aggregates, history_sizes, score_candidates
from tests.blocks import assert_shuffles_less
from tests.support import plays_table, random_plays


def test_candidate_features_shuffle_less_than_join_baseline(spark):
    split = split_history(plays_table(spark, random_plays(1, users=1500, songs=120)))
    model = fit_model(split.train)
    baseline = split.mark_hits(
        score_candidates(model.interactions, model.neighbors, *score_aggregates())
        .join(
            model.songs.selectExpr("song_id", "play_count song_plays", "listeners"),
            "song_id",
        )
        .join(history_sizes(model.interactions), "user_id")
    )
    features = _build_candidate_features(model, split).select(baseline.columns)
    assert_shuffles_less(spark, lambda: baseline, lambda: features, 0.6)
