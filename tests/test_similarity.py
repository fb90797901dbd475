"""Test that bounded similarity searches match brute force for any ``crowd_size`` threshold."""

import random
from collections import ChainMap
from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segue.session import run_concurrently
from segue.similarity import blocks, search, shortlist, vectors
from segue.similarity.shortlist import QualityMetric, find_approximate_neighbors
from segue.similarity.songs import (
    co_listened_pairs,
    song_cells,
    song_neighbors,
    song_norms,
    song_vectors,
)
from segue.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, plays_table, random_plays, collect_rows

# Two users play the same songs, so many songs have identical vectors and tie on similarity.
DUPLICATE_SONG_PLAYS = {
    (user, song): 1 + song % 2 * user for user in (1, 2) for song in range(30)
} | {(3, 4): 1}
CASES = [
    (random_plays(1), 1000),
    (random_plays(2), 6),
    (random_plays(3, users=12, songs=40, heavy_users=8), 6),
    (random_plays(4), 0),
    (DUPLICATE_SONG_PLAYS, 6),
]


def expected_pairs(plays, threshold):
    cosines = brute_force.cosines(plays).items()
    return [
        (a, b, similarity)
        for (a, b), similarity in cosines
        if a < b and similarity >= threshold
    ]


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "TILE_SIZE", 3)
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 16)
    monkeypatch.setattr(blocks, "PROBES_PER_TASK", 12)


@pytest.fixture(scope="module")
def for_all_cases(spark):
    def prepare_case(plays, crowd_size):
        return plays, song_vectors(
            plays_table(spark, plays), crowd_size=crowd_size, reuse=True
        )

    prepared_cases = run_concurrently(
        spark, *(partial(prepare_case, *case) for case in CASES)
    )
    assert [case_vectors.crowded is None for _, case_vectors in prepared_cases] == [
        True,
        False,
        False,
        False,
        False,
    ]
    return lambda check: run_concurrently(
        spark, *(partial(check, *case) for case in prepared_cases)
    )


@pytest.mark.parametrize("count", [1, 4])
def test_nearest_neighbours_are_exact(for_all_cases, count):
    def check(plays, case_vectors):
        assert_same_rows(
            song_neighbors(case_vectors, count),
            brute_force.expected_neighbors(plays, count),
        )

    for_all_cases(check)


def test_the_search_is_exact_on_hundreds_of_random_catalogs_at_once(spark):
    rng, catalogs = random.Random(0), []
    for id_offset in range(0, 30_000, 100):
        songs, max_plays = range(id_offset, id_offset + rng.randint(2, 25)), rng.choice(
            [1, 2, 5, 200]
        )
        pairs = [
            (user, song)
            for user in range(id_offset, id_offset + rng.randint(1, 9))
            for song in rng.sample(songs, rng.randint(1, len(songs)))
        ]
        catalogs.append({pair: rng.randint(1, max_plays) for pair in pairs})
    plays = materialize(plays_table(spark, ChainMap(*catalogs)), "plays")

    def check(count, crowd_size):
        actual = search.find_nearest_neighbors(song_vectors(plays, crowd_size), count)
        rows = [
            row
            for catalog in catalogs
            for row in brute_force.expected_neighbors(catalog, count)
        ]
        expected = [
            (song, neighbor, similarity, rank)
            for song, rank, neighbor, similarity in rows
            if similarity > 0
        ]
        assert_same_rows(actual, expected)

    run_concurrently(
        spark, *(partial(check, *case) for case in [(1, 3), (3, 8), (12, 5), (2, 1000)])
    )


def test_pairs_above_a_threshold_are_exact(for_all_cases):
    def check(plays, case_vectors):
        assert_same_rows(
            search.find_pairs_above_threshold(case_vectors, 0.55),
            expected_pairs(plays, 0.55),
        )

    for_all_cases(check)


def test_tiles_cover_every_pair_once(spark):
    def check(plays, crowd_size):
        actual = co_listened_pairs(plays_table(spark, plays), crowd_size)
        assert_same_rows(
            actual.select("song_a", "song_b", "similarity"), expected_pairs(plays, 1e-9)
        )

    run_concurrently(spark, *(partial(check, *case) for case in CASES))


def test_heavy_user_history_is_not_self_joined(spark):
    # Self-joining this user's history would produce 450 million rows.
    songs = spark.range(30_000).toDF("song_id")
    heavy_user_plays = songs.withColumns({"user_id": F.lit(-1), "play_count": F.lit(1)})
    light_user_plays = songs.withColumns(
        {"user_id": F.floor(F.col("song_id") / 2), "play_count": F.lit(2)}
    )
    neighbors = song_neighbors(
        song_vectors(materialize(light_user_plays.union(heavy_user_plays), "plays")), 2
    )
    expected = [(song, 1, song ^ 1, 1.0) for song in range(30_000)]
    expected += [(song, 2, 0 if song > 1 else 2, 0.2) for song in range(30_000)]
    assert_same_rows(neighbors, expected)


def test_overlapping_heavy_users_yield_only_top_k_pairs_per_song(spark, monkeypatch):
    # Self-joining these histories would produce 250 million rows.
    monkeypatch.undo()
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 11, (10_000, 20)) * (rng.random((10_000, 20)) < 0.5)
    songs, users = np.nonzero(matrix)
    plays = pa.table(
        {"user_id": users, "song_id": songs, "play_count": matrix[songs, users]}
    )
    match_counts = []

    def spy_on_matches(*args):
        matches = materialize(blocks.crowd_matches(*args), "matches")
        match_counts.append(matches.count())
        return matches

    monkeypatch.setattr(search, "crowd_matches", spy_on_matches)
    actual = song_neighbors(
        song_vectors(materialize(spark.createDataFrame(plays), "plays")), 4
    )
    matrix, expected = matrix.astype(float), []
    squared_norms = (matrix**2).sum(axis=1)
    for song, vector in enumerate(matrix):
        cosines = matrix @ vector / np.sqrt(squared_norms * squared_norms[song])
        cosines[song] = -1
        candidates = np.flatnonzero(cosines >= np.partition(cosines, -4)[-4] - 1e-9)
        top_k = candidates[
            np.argsort(-cosines[candidates].round(12), kind="stable")[:4]
        ].tolist()
        expected += [
            (song, rank, neighbor, cosines[neighbor])
            for rank, neighbor in enumerate(top_k, 1)
        ]
    assert_same_rows(actual, expected)
    assert match_counts[0] <= 10_000 * 4 * np.ceil(10_000 / blocks.BLOCK_SIZE)


@pytest.mark.parametrize(("heavy_users", "widens"), [(0, False), (20, True)])
def test_failed_recall_check_widens_the_search(spark, heavy_users, widens):
    # In a dense, uniform matrix, no single user is a good predictor of song similarity.
    plays = random_plays(6, users=20, songs=60, heavy_users=heavy_users)
    interactions = plays_table(spark, plays)
    norms = song_norms(interactions)
    with mock.patch.object(
        shortlist, "heaviest_partners", wraps=search.heaviest_partners
    ) as spy:
        actual = find_approximate_neighbors(
            song_cells(interactions), norms, 2, QualityMetric.RECALL
        )
    assert (spy.call_count > 1) == widens
    rows = collect_rows(actual, ["item", "other", "similarity"])
    exact_cosines = brute_force.cosines(plays)
    assert all(
        similarity == pytest.approx(exact_cosines[song, neighbor])
        for song, neighbor, similarity in rows
    )
    exact_neighbors = [
        row for row in brute_force.expected_neighbors(plays, 2) if row[3] > 0
    ]
    cutoffs = {song: similarity for song, _, _, similarity in exact_neighbors}
    assert sum(
        similarity >= cutoffs[song] - 1e-12 for song, _, similarity in rows
    ) >= 0.9 * len(exact_neighbors)
