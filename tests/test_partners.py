"""Tests that in-task pruning of dot products with a small item subset keeps the top-k pairs."""

import pytest

from segue.similarity import partners
from segue.similarity.search import top_k_pairs
from segue.similarity.songs import song_cells, song_norms
from segue.similarity.vectors import shared_dot_products
from segue.sources.scratch import materialize
from tests.blocks import as_if_large
from tests.support import assert_same_rows, plays_table, random_plays


@pytest.mark.parametrize("of_few", [False, True])
def test_pruning_reduces_rows_and_preserves_top_k_pairs(spark, monkeypatch, of_few):
    plays = plays_table(spark, random_plays(3, users=120, songs=60))
    norms = song_norms(plays).select("item", "sq_norm")
    cells = materialize(song_cells(plays).join(norms, "item"), "cells")
    subset = cells.filter("item % 4 = 3")
    monkeypatch.setattr(partners, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(partners, "CELLS_PER_ITEM", 20)
    with as_if_large(500):
        pruned_pairs = materialize(
            partners.top_dot_products(cells, subset, 2, of_few), "leading"
        )
    all_pairs = (
        shared_dot_products(subset, cells)
        if of_few
        else shared_dot_products(cells, subset)
    )
    assert_same_rows(top_k_pairs(pruned_pairs, 2), top_k_pairs(all_pairs, 2))
    assert pruned_pairs.count() < all_pairs.count() / 3
