"""Tests that related rows are co-located, subject to per-task size limits."""

from pyspark.sql import functions as F

from segue.functions import lookups
from segue.operators import large_logs
from segue.operators.events import to_interactions
from segue.similarity import products, vectors
from segue.similarity.circles import cluster_items
from segue.similarity.songs import song_neighbors, song_vectors
from tests import brute_force
from tests.blocks import as_if_large, make_synthetic_events, spy
from tests.support import assert_same_rows, plays_table, collect_rows, table


def test_only_skewed_users_are_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(large_logs, "EVENTS_PER_PAIR", 200)
    events = make_synthetic_events(spark).withColumn(
        "song_id", F.xxhash64("received_at")
    )
    with as_if_large(), spy(large_logs, "apply_in_blocks") as apply_spy:
        to_interactions(events)
    blocks = apply_spy.call_args.args[2].select("user_id", "block").distinct()
    assert collect_rows(
        blocks.groupBy("user_id").count().filter("count > 1"), ["user_id"]
    ) == [(1,)]


def test_single_cluster_history_is_not_replicated_across_blocks(spark, monkeypatch):
    plays = {
        (user, user % 20 + 20 * position): 1 + user * position % 3
        for user in range(200)
        for position in range(9)
        if position != user % 9
    }
    monkeypatch.setattr(lookups, "FEW_ROWS", 0)
    monkeypatch.setattr(vectors, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(products, "PRODUCTS_PER_BLOCK", 700)
    monkeypatch.setattr(products, "_CIRCLES_PER_BLOCK", 1)
    with spy(products, "_parcels") as pack_spy:
        neighbors = song_neighbors(song_vectors(plays_table(spark, plays)), 3)
    assert_same_rows(neighbors, brute_force.expected_neighbors(plays, 3))
    assert (
        pack_spy.call_args.args[0].select("feature", "home").distinct().count() == 200
    )


def test_cluster_exceeding_task_limit_is_split(spark):
    cells = spark.range(2000).selectExpr("id % 200 AS item", "id div 200 AS feature")
    hot_items = table(spark, "item long, count double", [(5, 10.0)])
    sizes = collect_rows(
        cluster_items(cells, 2000, hot_items, 20_000).groupBy("circle").count(),
        ["count"],
    )
    assert sum(size for (size,) in sizes) == 199
    assert max(sizes) < (25,)
