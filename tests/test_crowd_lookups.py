"""Test that neighbor search does a heavy-user lookup only if both songs have a heavy user."""

from segue.similarity import vectors
from segue.similarity.songs import song_neighbors, song_vectors
from tests import brute_force
from tests.blocks import spy
from tests.support import assert_same_rows, plays_table, random_plays, collect_rows


def test_songs_without_heavy_users_are_not_looked_up(spark):
    plays = random_plays(1, heavy_users=0) | {(99, song): 2 for song in range(8)}
    with spy(vectors, "add_dots") as lookup_spy:
        neighbors_df = song_neighbors(song_vectors(plays_table(spark, plays), 6), 3)
    assert_same_rows(neighbors_df, brute_force.expected_neighbors(plays, 3))
    lookup_pairs = collect_rows(lookup_spy.call_args.args[0], ["item", "other"])
    assert {song for pair in lookup_pairs for song in pair} == set(range(8))
