"""Tests that dot products aggregated and pruned within tasks match brute-force results."""

from dataclasses import replace
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from segue.evaluation import fold_lists, folds
from segue.recommend import scoring
from segue.session import run_concurrently
from segue.similarity import products, vectors
from segue.similarity.songs import song_neighbors, song_vectors
from segue.sources.scratch import materialize
from tests import brute_force, test_similarity
from tests.support import (
    assert_same_rows,
    plays_table,
    random_plays,
    session_conf,
    table,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
EXTREME_ID_PLAYS = {
    (user, song): 1 + user for user in range(3) for song in (-(2**63), user, 2**63 - 1)
}


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(products, "PRODUCTS_PER_BLOCK", 60)
    monkeypatch.setattr(products, "CELLS_PER_SLICE", 8)
    monkeypatch.setattr(products, "CELLS_PER_CHUNK", 10)
    with session_conf(spark, SMALL_BATCH_CONF):
        yield


def test_neighbors_are_exact_with_heavy_users_hot_items_and_extreme_ids(
    spark, small_blocks
):
    def check(plays, crowd_size, k):
        prepared = song_vectors(plays_table(spark, plays), crowd_size)
        assert prepared.small is not None
        assert_same_rows(
            song_neighbors(prepared, k), brute_force.expected_neighbors(plays, k)
        )

    skewed_plays = random_plays(3, users=120, songs=60, heavy_users=4)
    cases = [
        (random_plays(1), 1000, 4),
        (skewed_plays, 6, 2),
        (EXTREME_ID_PLAYS, 1000, 3),
    ]
    run_concurrently(spark, *(partial(check, *case) for case in cases))


def test_block_wise_search_is_exact_on_random_catalogs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FEW_PRODUCTS", 0)
    monkeypatch.setattr(products, "PRODUCTS_PER_BLOCK", 5000)
    test_similarity.test_the_search_is_exact_on_hundreds_of_random_catalogs_at_once(
        spark
    )


def test_only_top_k_tied_pairs_are_emitted(spark):
    plays = spark.range(1500).selectExpr(
        "id % 3 user_id", "id div 3 song_id", "1L play_count"
    )
    top_pairs = song_vectors(materialize(plays, "plays")).leading_pairs(2)
    expected = [
        (a, b, 3.0) for a in range(500) for b in [b for b in range(3) if b != a][:2]
    ]
    assert_same_rows(top_pairs.select("item", "other", "dot"), expected)


def test_candidates_are_split_across_tasks_only_for_long_histories(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SONGS_PER_TASK", 10)
    sizes = {1: 10, 2: 100}
    history = plays_table(
        spark, {(user, song): 1 for user in sizes for song in range(sizes[user])}
    )
    edges = [(song, song + step, 0.5) for song in range(100) for step in (1, 200)]
    neighbors = table(spark, "song_id long, neighbor_id long, similarity double", edges)
    scored = scoring.score_candidates(
        history, neighbors, F.sum("similarity").alias("score")
    )
    scored = scored.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (u, song, 0.5) for u, n in sizes.items() for song in (n, *range(200, 200 + n))
    ]
    assert_same_rows([row[:3] for row in scored], expected)
    assert [len({r.task for r in scored if r.user_id == u}) > 1 for u in sizes] == [
        False,
        True,
    ]


@pytest.mark.parametrize("crowd_size", [6, 1000])
def test_fold_similarities_match_full_refit(spark, small_blocks, crowd_size):
    plays = random_plays(2) | {(50, 3): 2**60, (50, 4): 3}
    train = folds.build_folds(plays_table(spark, plays), 2, crowd_size).train.collect()
    assert len(train) == len(plays) - len({user for user, _ in plays})
    for user, held_out in {(row.user_id, row.held_out_song_id) for row in train}:
        cosines = brute_force.cosines(
            {p: n for p, n in plays.items() if p != (user, held_out)}
        )
        for row in (row for row in train if row.user_id == user):
            assert (row.fold_similarity or 0) == pytest.approx(
                cosines.get((row[1], held_out), 0)
            )


def test_in_task_ranking_matches_row_wise_ranking(spark, monkeypatch):
    plays = random_plays(5, users=150, songs=50) | {(900, 3): 1, (900, 77): 9}
    eval_folds = folds.build_folds(plays_table(spark, plays), 10)
    scorers = [
        folds.Scorer(*args) for args in [(0, False), (1, False), (4, True), (10, False)]
    ]
    expected = eval_folds.lists(scorers, 4)
    monkeypatch.setattr(folds, "FEW_INTERACTIONS", 0)
    monkeypatch.setattr(folds, "SONGS_PER_TASK", 20)
    monkeypatch.setattr(fold_lists, "EDGES_PER_CHUNK", 200)
    monkeypatch.setattr(folds, "ranked_lists", mock.Mock(wraps=fold_lists.ranked_lists))
    with session_conf(spark, SMALL_BATCH_CONF):
        assert_same_rows(eval_folds.lists(scorers, 4), expected)
    folds.ranked_lists.assert_called_once()


def test_pair_lookup_does_not_require_all_pairs_table(spark, small_blocks):
    plays = random_plays(2)
    prepared = replace(song_vectors(plays_table(spark, plays)), small_pairs=None)
    pairs = [(a, b) for a in range(-3, 30, 2) for b in range(0, 30, 4)]
    dots = [
        sum(
            n * plays.get((user, b), 0)
            for (user, song), n in plays.items()
            if song == a
        )
        for a, b in pairs
    ]
    result = prepared.with_dots(table(spark, "item long, other long", pairs))
    assert_same_rows(
        result, [(*pair, float(dot)) for pair, dot in zip(pairs, dots, strict=True)]
    )
