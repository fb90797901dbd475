"""Tests that a neighbor list is shuffled once per user block rather than once per listener."""

from segue.recommend import histories
from segue.recommend.block_scoring import best_in_blocks
from tests.blocks import spy
from tests.support import assert_same_rows, collect_rows, table


def test_popular_song_neighbors_are_not_replicated_per_listener(spark):
    history = spark.range(2000).selectExpr(
        "id div 2 AS user_id", "id % 2 AS song_id", "2d weight"
    )
    edges = [(0, 1, 0.9), (0, 5, 0.5), (0, 6, 0.25), (8, 9, 1.0)]
    neighbors = table(spark, "song_id long, neighbor_id long, similarity double", edges)
    with spy(histories, "apply_in_blocks") as apply_spy:
        recs = best_in_blocks(history, 2000, neighbors, 3, 1)
    assert_same_rows(recs, [(user, 5, 1.0, 1) for user in range(1000)])
    block_history, block_neighbors = apply_spy.call_args.args[2:]
    blocks = collect_rows(block_history.select("block").distinct())
    assert_same_rows(
        block_neighbors.select("block", "song_id"), [(block, 0) for (block,) in blocks]
    )
