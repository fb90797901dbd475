"""Tests for pair pruning when a hot item's dot products are split across tasks."""

from segue.similarity import products, vectors
from segue.similarity.songs import song_vectors
from tests.support import assert_same_rows, plays_table, table


def test_hot_item_keeps_only_top_k_and_requested_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(products, "PRODUCTS_PER_BLOCK", 100)
    monkeypatch.setattr(products, "CELLS_PER_SLICE", 20)
    plays = {(user, song): 1 for user in range(150) for song in (-1, user % 50)}
    requested_pairs = table(spark, "item long, other long", [(-1, 30), (-1, 777)])
    top_pairs = song_vectors(plays_table(spark, plays)).leading_pairs(
        2, requested_pairs
    )
    expected = [(0, 3.0), (1, 3.0), (30, 3.0)]
    assert_same_rows(top_pairs.filter("item = -1").select("other", "dot"), expected)
