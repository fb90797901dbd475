"""Tests that block-wise and row-wise community scoring produce the same results."""

import pytest
from pyspark.sql import functions as F

from segue.graph import communities
from segue.sources.scratch import materialize
from tests.blocks import as_if_large
from tests.support import assert_same_rows, plays_table, random_plays


@pytest.mark.parametrize("proposals", [2, None])
def test_block_wise_scoring_of_short_histories_matches_row_wise(
    spark, monkeypatch, proposals
):
    plays = plays_table(spark, random_plays(2, users=80))
    cells = materialize(
        plays.selectExpr("user_id", "song_id", "play_count / 8 weight"), "cells"
    )
    state = cells.groupBy("song_id").agg(F.sum("weight").alias("degree"))
    state = materialize(state.withColumn("community", F.col("song_id") % 6), "state")

    def split_and_score():
        splits = communities._split_by_history_length(cells, proposals)
        return splits, communities._score_assignments(splits, state, 64.0, proposals)

    _, expected = split_and_score()
    monkeypatch.setattr(communities, "FEW_CELLS", 0)
    monkeypatch.setattr(communities, "SHORT_HISTORY", 10)
    with as_if_large(50):
        splits, actual = split_and_score()
    assert splits.short is not None and splits.rest is not None
    assert_same_rows(actual, expected)
