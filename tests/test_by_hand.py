"""Small test cases with hand-computed expected values, independent of the reference SQL."""

from datetime import date, datetime
from math import log

import pytest

from segue import Settings, fit_model
from segue.evaluation.backtest import backtest
from segue.evaluation.baseline import compare_by_origin
from segue.graph.clusters import find_cluster_bridges
from segue.graph.influence import compute_listener_influence
from segue.operators.run_history import compute_hyperparameter_effects, select_best_runs
from segue.plans.ab_testing import compare_arms
from tests.support import (
    PLAYS_SCHEMA,
    DEFAULT_DATE,
    assert_same_rows,
    plays_table,
    table,
)

LATER = datetime(2024, 1, 31)
# Over users 1 to 4, song 10 is (3, 4, 0, 0), song 20 is (0, 3, 4, 0) and song 30 is (0, 0, 4, 3).
# All have L2 norm 5, so cosine similarity is 0.48 for (10, 20), 0.64 for (20, 30), 0 for (10, 30).
PLAYS = [(1, 10, 3, LATER), (2, 10, 4, LATER), (2, 20, 3, DEFAULT_DATE)]
PLAYS += [(3, 20, 4, LATER), (3, 30, 4, DEFAULT_DATE), (4, 30, 3, DEFAULT_DATE)]
CATALOG_SCHEMA = "song_id long, title string, artist string, is_available boolean"
CATALOG = [
    (10, "Ten", "A", True),
    (20, "Twenty", "A", False),
    (30, "Thirty", "B", True),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(table(spark, PLAYS_SCHEMA, PLAYS), Settings(n_neighbors=3, k=1))


def test_song_is_bridge_when_played_by_user_from_another_cluster(spark, model):
    # User 2's primary cluster is 10 (4 plays vs. 3), so their plays of song 20 are cross-cluster.
    clusters_df = table(
        spark, "song_id long, cluster_id long", [(10, 10), (20, 20), (30, 20)]
    )
    assert_same_rows(
        find_cluster_bridges(model.interactions, clusters_df), [(20, 20, 2, 1, 1, 10)]
    )


def test_listener_contributing_exactly_half_of_an_edge_is_not_dominant(spark):
    plays = {
        (1, 10): 2,
        (1, 20): 3,
        (2, 10): 6,
        (2, 20): 1,
        (3, 30): 1,
        (3, 40): 9,
        (4, 50): 1,
    }
    model = fit_model(plays_table(spark, plays))
    expected = [(1, 2, 2, 0, 0, 0.25), (2, 2, 2, 0, 0, 0.25), (3, 2, 2, 2, 2, 0.5)]
    influence_df = compute_listener_influence(model.interactions, model.neighbors)
    assert_same_rows(influence_df, [*expected, (4, 1, 0, 0, 0, 0.0)])


def test_backtest_evaluates_only_songs_new_to_each_user(spark):
    february = datetime(2024, 2, 9)
    march = datetime(2024, 3, 1)
    # User 1 is recommended 20 and 30, and user 2 only 30. User 1's January play arrives late.
    holdout_plays = [(1, 30, 1, february), (1, 99, 1, february), (2, 99, 1, february)]
    ignored_plays = [(3, 20, 1, february), (4, 20, 1, march)]
    rows = [(*play, play[3]) for play in PLAYS + holdout_plays + ignored_plays] + [
        (1, 30, 9, DEFAULT_DATE, february)
    ]
    events_df = table(spark, f"{PLAYS_SCHEMA}, received_at timestamp_ntz", rows)
    result_df = backtest(events_df, [date(2024, 2, 1)], Settings(n_neighbors=3, k=5))
    assert_same_rows(result_df, [(date(2024, 2, 1), 2, 1, 1 / 2, 1 / 10, 1 / 4, 1 / 4)])


def test_listener_with_any_valid_synthetic_event_is_classified_as_synthetic(spark):
    tagged_plays = [
        (1, 1, "synthetic"),
        (1, 1, "original"),
        (2, 0, "synthetic"),
        (3, 1, None),
    ]
    rows = [
        (user, 10, count, DEFAULT_DATE, origin) for user, count, origin in tagged_plays
    ]
    events_df = table(spark, f"{PLAYS_SCHEMA}, data_origin string", rows)
    schema = "user_id long, model_rank long, baseline_rank long"
    ranks_df = table(spark, schema, [(1, 1, None), (2, 2, 4), (3, None, 1)])
    expected = [("synthetic", 1, 1, 0, 0, 1.0, 0.0), ("real", 2, 1, 2, 1, 0.25, 0.625)]
    assert_same_rows(compare_by_origin(ranks_df, events_df), expected)


@pytest.fixture(scope="module")
def runs(spark):
    schema = (
        "run_id string, run_status string, k long, n_neighbors long, hit_rate_at_k double, "
        "mrr_at_k double, started_at timestamp_ntz"
    )
    rows = [
        ("a", "FINISHED", 5, 3, 0.2, 0.9, DEFAULT_DATE),
        ("b", "FINISHED", 5, 7, 0.6, None, DEFAULT_DATE),
        ("c", "FINISHED", 5, 7, 0.6, 0.1, LATER),
        ("d", "FINISHED", 5, 3, 0.6, 0.1, DEFAULT_DATE),
        ("e", "FAILED", 5, 3, 1.0, 1.0, DEFAULT_DATE),
        ("f", "FINISHED", 9, 3, 0.1, 0.1, DEFAULT_DATE),
    ]
    constants = "'x' experiment, 'd' dataset_sha256, 'n' run_name, 1d catalog_coverage, 'l2' norm"
    return table(spark, schema, rows).selectExpr(
        "*", *constants.split(", "), "string(NULL) score_policy"
    )


def test_best_run_is_selected_by_hit_rate_then_mrr_then_earliest_start(runs):
    expected = [
        ("x", "d", 5, 4, "d", "n", 0.6, 0.1),
        ("x", "d", 9, 1, "f", "n", 0.1, 0.1),
    ]
    assert_same_rows(select_best_runs(runs), expected)


def test_hyperparameter_lift_is_relative_to_mean_of_comparable_runs(runs):
    expected = [("n_neighbors", "3", 2, 0.4, 0.8), ("n_neighbors", "7", 2, 0.6, 1.2)]
    assert_same_rows(
        compute_hyperparameter_effects(runs), [*expected, ("norm", "l2", 4, 0.5, 1.0)]
    )


def test_arm_standard_error_is_clustered_by_user(spark):
    # Control: user 1 has two hits and user 2 gets no recommendations. Treatment: user 3 misses.
    impressions = [
        (1, 1, "control", 1, 10),
        (2, 1, "control", 1, 10),
        (3, 2, "control", None, None),
    ]
    impressions += [(4, 3, "treatment", 1, 10)]
    schema = "request_id long, user_id long, arm string, rank long, song_id long"
    impressions = [(*row, DEFAULT_DATE) for row in impressions]
    impressions_df = table(spark, f"{schema}, requested_at timestamp_ntz", impressions)
    plays = [(1, 10, 1, DEFAULT_DATE), (2, 10, 1, DEFAULT_DATE), (3, 10, 1, LATER)]
    plays_df = table(spark, PLAYS_SCHEMA, plays)
    std_error = (2 * (2 / 3) ** 2) ** 0.5 / 3
    expected = [
        ("control", 2, 3, 2, 2 / 3, std_error),
        ("treatment", 1, 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        compare_arms(impressions_df, plays_df, 7),
        [(*row, -2 / 3 / std_error) for row in expected],
    )
