from functools import partial

import pytest

from segue import Recommender, Settings, fit_model
from segue.recommend.scoring import NO_CANDIDATES, PERSONALIZED, UNKNOWN_USER
from segue.session import run_concurrently
from tests import brute_force
from tests.demo import base_events, expanded_events
from tests.support import (
    assert_same_rows,
    plays_table,
    random_plays,
    collect_rows,
    table,
)

DISJOINT_PLAYS = {(1, 10): 5, (2, 20): 3, (3, 30): 1}


def shown(recs, user):
    rows = sorted(row for row in collect_rows(recs) if row[0] == user)
    return [(song, round(score, 6)) for _, _, song, score, _ in rows], {
        row[4] for row in rows
    }


def test_recommendations_for_base_events(spark):
    recs = Recommender().fit(base_events(spark)).recommend().toArrow()
    assert shown(recs, 1) == (
        [(105, 2.045506), (107, 1.700293), (108, 1.700293)],
        {PERSONALIZED},
    )
    assert shown(recs, 2)[0] == [
        (103, 0.847568),
        (107, 0.707107),
        (108, 0.707107),
        (106, 0.598849),
        (102, 0.413803),
    ]
    assert shown(recs, 3)[0] == [(101, 1.550453)]


def test_recommendations_for_expanded_events(spark):
    events = expanded_events(spark)
    small, default, weighted = run_concurrently(
        spark,
        lambda: Recommender(3).fit(events).recommend(1, k=3).toArrow(),
        lambda: Recommender().fit(events).recommend(5).toArrow(),
        lambda: Recommender(7, "l1", "weighted_log1p")
        .fit(events)
        .recommend()
        .toArrow(),
    )
    assert shown(small, 1)[0] == [(105, 0.977727), (118, 0.976862), (114, 0.975169)]
    assert small["rank"].to_pylist() == [1, 2, 3]
    top_songs = [(101, 59.0), (104, 51.0), (102, 32.0), (105, 27.0), (109, 27.0)]
    assert shown(default, 5) == (top_songs, {NO_CANDIDATES})
    assert shown(weighted, 4)[0] == [(102, 0.419966), (106, 0.365810)]
    assert shown(weighted, 5) == ([(104, 0.526045), (101, 0.0)], {PERSONALIZED})


def test_songs_without_common_listeners(spark):
    users = table(spark, "user_id long", [(1,), (999,), (999,), (None,)])

    def recommend(n_neighbors):
        fitted = Recommender(n_neighbors).fit(plays_table(spark, DISJOINT_PLAYS))
        return fitted.recommend(users, k=2).toArrow()

    self_only, one_neighbor, all_neighbors = run_concurrently(
        spark, *(partial(recommend, n) for n in (1, 2, 10**12))
    )
    assert shown(self_only, 1) == ([(20, 3.0), (30, 1.0)], {NO_CANDIDATES})
    assert shown(one_neighbor, 1) == ([(20, 0.0)], {PERSONALIZED})
    assert shown(all_neighbors, 1) == ([(20, 0.0), (30, 0.0)], {PERSONALIZED})
    assert shown(all_neighbors, 999) == ([(10, 5.0), (20, 3.0)], {UNKNOWN_USER})
    assert len(all_neighbors) == 4


def test_n_neighbors_above_catalog_size_returns_all_other_songs(spark):
    plays = random_plays(2, heavy_users=0)
    model = fit_model(plays_table(spark, plays), Settings(n_neighbors=10**12))
    assert_same_rows(model.neighbors, brute_force.expected_neighbors(plays, 10**12))


def test_user_who_played_every_song_gets_no_recommendations(spark):
    fitted = Recommender(2).fit(
        plays_table(spark, {(1, 10): 9, (2, 10): 1, (2, 20): 4})
    )
    assert fitted.recommend(2).isEmpty()
    with pytest.raises(ValueError, match="k must be"):
        fitted.recommend(1, k=0)


def test_invalid_settings_and_unfitted_model_raise_or_warn():
    with pytest.raises(ValueError, match="norm"):
        Recommender(norm="L2")
    with pytest.raises(RuntimeError, match="fit"):
        Recommender().recommend(1)
    with pytest.warns(UserWarning, match="acts as 'simple'"):
        assert not Settings(score_policy="Weighted_Log1p").weighted


def test_recommendations_match_brute_force(spark):
    def check(seed, settings):
        plays, users = random_plays(seed), range(-4, 30)
        model = fit_model(plays_table(spark, plays).repartition(seed + 1), settings)
        recs = model.recommend(
            table(spark, "user_id long", [(user,) for user in users])
        )
        assert_same_rows(
            recs, brute_force.expected_recommendations(plays, users, settings)
        )

    cases = [
        Settings(2, 3),
        Settings(5, 5, "l1"),
        Settings(9, 30, "l2", "weighted_log1p"),
    ]
    run_concurrently(
        spark, *(partial(check, seed, settings) for seed, settings in enumerate(cases))
    )
