from functools import partial

import pytest

from segue import Settings, leave_one_out
from segue.evaluation import folds
from segue.evaluation.baseline import bootstrap_intervals
from segue.evaluation.metrics import Evaluation
from segue.session import run_concurrently
from tests import brute_force
from tests.demo import base_events
from tests.support import assert_same_rows, plays_table, random_plays, table


def test_leave_one_out_matches_known_results(spark):
    disjoint_df = plays_table(spark, {(1, 10): 5, (2, 20): 3, (3, 30): 1})
    exhausted_df = plays_table(spark, {(1, 10): 9, (2, 10): 1, (2, 20): 4})
    base_result, disjoint_result, exhausted_result = run_concurrently(
        spark,
        lambda: leave_one_out(base_events(spark)),
        lambda: leave_one_out(disjoint_df, Settings(2, 2)),
        lambda: leave_one_out(exhausted_df, Settings(2, 2)),
    )
    assert list(base_result[0].values()) == pytest.approx(
        [3, 2, 2 / 3, 2 / 15, 0.15, 1.0]
    )
    assert_same_rows(
        base_result[1],
        [
            (1, 104, 1, 4, "105,107,108,104"),
            (2, 101, 1, 5, "106,107,108,103,101"),
            (3, 106, 0, None, "101,102"),
        ],
    )
    misses = [
        (1, 10, 0, None, "20,30"),
        (2, 20, 0, None, "10,30"),
        (3, 30, 0, None, "10,20"),
    ]
    assert_same_rows(disjoint_result[1], misses)
    assert disjoint_result[0]["catalog_coverage"] == 1.0
    assert_same_rows(
        exhausted_result[1], [(1, 10, 1, 2, "20,10"), (2, 20, 0, None, "")]
    )
    assert list(exhausted_result[0].values()) == pytest.approx(
        [2, 1, 0.5, 0.25, 0.25, 1.0]
    )


def test_single_fit_matches_per_user_refit(spark):
    configs = [Settings(n, 4) for n in (1, 2, 4)] + [
        Settings(7, 4, "l1", "weighted_log1p")
    ]

    def assert_matches_refit(seed, heavy_user_threshold):
        plays = random_plays(seed)
        evaluation = Evaluation(
            plays_table(spark, plays), configs, heavy_user_threshold
        )
        for config in configs:
            assert_same_rows(
                evaluation.details(config),
                brute_force.expected_holdout_rows(plays, config),
            )

    run_concurrently(
        spark,
        *(
            partial(assert_matches_refit, *case)
            for case in [(1, 1000), (2, 1000), (3, 6), (4, 2)]
        )
    )


def test_huge_held_out_play_count_causes_no_precision_loss(spark):
    def assert_matches_refit(play_count):
        plays = {(1, 10): play_count, (1, 20): 1, (2, 10): 1, (2, 20): 2}
        plays |= {(3, 5): 4, (3, 20): 1, (4, 5): 9}
        expected = brute_force.expected_holdout_rows(plays, Settings(2, 1))
        assert (1, 10, 1, 1, "10") in expected
        assert_same_rows(
            leave_one_out(plays_table(spark, plays), Settings(2, 1))[1], expected
        )

    run_concurrently(
        spark,
        partial(assert_matches_refit, 10**9),
        partial(assert_matches_refit, 2**62),
    )


def test_long_neighbor_lists_with_per_user_zero_padding_match_refit(spark, monkeypatch):
    monkeypatch.setattr(folds, "SHORT_LIST", 3)
    plays = random_plays(5, users=25, songs=30, heavy_users=0) | {(3, -9): 8}
    configs = [Settings(n, 6) for n in (3, 4, 7, 10**12)]
    evaluation = Evaluation(plays_table(spark, plays), configs)
    for config in configs:
        assert_same_rows(
            evaluation.details(config), brute_force.expected_holdout_rows(plays, config)
        )


def test_evaluates_more_configs_than_fit_in_one_pass(spark):
    plays = random_plays(8, users=12, songs=20)
    configs = [Settings(n, 1 + n % 3) for n in range(1, 20)]
    expected = [
        (
            config.n_neighbors,
            sum(row[2] for row in brute_force.expected_holdout_rows(plays, config)),
        )
        for config in configs
    ]
    metrics_df = Evaluation(plays_table(spark, plays), configs).metrics()
    assert_same_rows(metrics_df.select("n_neighbors", "hits"), expected)


def test_bootstrap_intervals_match_normal_approximation(spark):
    rows = [(1, 1)] * 100 + [(2, None)] * 200 + [(None, 3)] * 50 + [(None, None)] * 650
    ranks_df = table(spark, "model_rank long, baseline_rank long", rows)
    moments = {"hit_rate": (0.3, 0.3), "mrr": (0.2, 0.15), "hit_gain": (0.15, 0.25)}
    intervals = bootstrap_intervals(ranks_df).collect()
    assert [row.metric for row in intervals] == list(moments)
    for row in intervals:
        mean, mean_square = moments[row.metric]
        std_error = ((mean_square - mean**2) / 1000) ** 0.5
        assert (row.users, row.estimate) == (1000, pytest.approx(mean))
        assert row.ci_low == pytest.approx(mean - 1.96 * std_error, abs=0.2 * std_error)
        assert row.ci_high == pytest.approx(
            mean + 1.96 * std_error, abs=0.2 * std_error
        )
