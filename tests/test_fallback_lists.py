"""Tests that the popularity fallback generates rows only for the songs it recommends."""

from collections import Counter

import pytest

from segue.operators import popularity
from segue.recommend.scoring import history_sizes
from segue.sources.scratch import materialize
from tests.blocks import assert_shuffles_less, spy
from tests.support import assert_same_rows, plays_table, random_plays


@pytest.mark.parametrize("k", [3, 10**12])
def test_short_popularity_ranking_is_not_exploded_per_user(spark, k):
    plays, totals = random_plays(1), Counter()
    plays |= {(99, song): 1 for _, song in plays}
    for (_, song), count in plays.items():
        totals[song] += count
    ranked_songs = sorted(totals, key=lambda song: (-totals[song], song))
    expected = [
        (user, rank, song)
        for user in {user for user, _ in plays}
        for rank, song in enumerate(
            [s for s in ranked_songs if (user, s) not in plays][:k], 1
        )
    ]
    history = plays_table(spark, plays)
    songs = popularity.compute_song_totals(history)
    with spy(popularity, "with_positions") as positions_spy:
        recs = popularity.get_top_unheard_songs(
            history_sizes(history), history, songs, k
        )
    assert_same_rows(recs.select("user_id", "rank", "song_id"), expected)
    positions_spy.assert_not_called()


def test_history_rows_outside_top_songs_are_not_shuffled(spark):
    song_expr = "if(id % 20 = 0, 0, xxhash64(id)) AS song_id"
    history = spark.range(40_000).selectExpr(
        "id div 20 AS user_id", song_expr, "1L AS play_count"
    )
    history = materialize(history, "history")
    users = materialize(history_sizes(history), "users")
    songs = materialize(popularity.compute_song_totals(history), "songs")
    assert_shuffles_less(
        spark,
        lambda: popularity.get_top_unheard_songs(
            users, history.repartition(4), songs, 2
        ),
        lambda: popularity.get_top_unheard_songs(users, history, songs, 2),
        0.25,
    )
