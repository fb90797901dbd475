"""Tests that large folds reuse the dot products and norms computed during fitting."""

import pytest

from segue.evaluation import folds
from segue.functions import lookups
from segue.similarity import products, vectors
from tests.blocks import as_if_large, spy
from tests.support import assert_same_rows, plays_table, random_plays, collect_rows


@pytest.mark.parametrize("crowd_size", [6, 1000])
def test_dot_products_are_recomputed_only_for_heavy_users_and_huge_counts(
    spark, monkeypatch, crowd_size
):
    huge_counts = {(500, 90): 2**60, (500, 4): 3, (501, 90): 1}
    heavy_user_plays = {(600, song): 1 for song in range(12)} | {(600, 7): 9}
    plays = random_plays(2, users=60, heavy_users=0) | huge_counts | heavy_user_plays
    expected = folds.build_folds(plays_table(spark, plays), 2, crowd_size).train
    monkeypatch.setattr(lookups, "FEW_ROWS", 0)
    monkeypatch.setattr(vectors, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(products, "CELLS_PER_SLICE", 15)
    with as_if_large(60), spy(folds, "exact_dots") as exact_dots_spy:
        train = folds.build_folds(plays_table(spark, plays), 2, crowd_size).train
    assert_same_rows(train, expected, tolerance=0)
    co_listened = {song for user, song in plays if user != 600 and (user, 7) in plays}
    heavy_only_pairs = {
        (song, 7)
        for _, song in heavy_user_plays
        if song not in co_listened and crowd_size < 12
    }
    assert (
        set(collect_rows(exact_dots_spy.call_args.args[0]))
        == {(4, 90)} | heavy_only_pairs
    )
