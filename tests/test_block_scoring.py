"""Lists that are ranked inside tasks equal those of comparing everything."""

from unittest import mock

import pytest

from segue.recommend import scoring
from segue.recommend.model import fit_model
from segue.settings import WEIGHTED, Settings
from tests import brute_force
from tests.blocks import as_if_large, spy
from tests.support import assert_same_rows, plays_table, random_plays

PLAYS = random_plays(5, users=90, songs=40) | {
    (-(2**63), 2**63 - 1): 4,
    (-(2**63), 7): 1,
}
SETTINGS = Settings(7, 5, score_policy=WEIGHTED)


@pytest.fixture(scope="module")
def model(spark):
    played = "last_played - make_dt_interval(int(song_id % 50)) AS last_played"
    plays = plays_table(spark, PLAYS).selectExpr(
        "user_id", "song_id", "play_count", played
    )
    return fit_model(plays, SETTINGS)


def run_with_block_scoring(make_lists, *arguments, songs_per_task=10):
    limits = mock.patch.multiple(scoring, FEW_HEARD=0, SONGS_PER_TASK=songs_per_task)
    with limits, as_if_large(200), spy(scoring, "best_in_blocks") as ranked:
        lists = make_lists(*arguments)
    ranked.assert_called_once()
    return lists


@pytest.mark.parametrize("songs_per_task", [10, 5000])
def test_weighted_lists_are_exact_with_and_without_long_histories(
    model, songs_per_task
):
    expected = brute_force.expected_recommendations(
        PLAYS, {user for user, _ in PLAYS}, SETTINGS
    )
    assert_same_rows(
        run_with_block_scoring(model.recommend, songs_per_task=songs_per_task), expected
    )
