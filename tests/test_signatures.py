"""Tests for the signature prefilter used in approximate similarity threshold joins."""

from pyspark.sql import functions as F

from segue.similarity.search import find_pairs_above_threshold
from segue.similarity.signatures import build_signature_filter
from segue.similarity.song_estimates import estimate_similar_song_pairs
from segue.similarity.songs import co_listened_pairs, song_cells, song_norms
from segue.similarity.vectors import cosine, prepare
from tests.support import assert_same_rows, plays_table, random_plays, collect_rows


def signature_filtered_pairs(cells):
    norms = cells.groupBy("item").agg(F.sum(F.col("value") ** 2).alias("sq_norm"))
    return prepare(
        cells, norms, screen=build_signature_filter(cells, 0.5, 0.01, seed=1)
    ).small_pairs


def test_filter_keeps_similar_pairs_when_unshared_feature_dominates(spark):
    cells = spark.range(2000).selectExpr(
        "stack(3, 2 * id, id, 1d, 2 * id + 1, id, 3d, 2 * id + 1, -1 - id, 4d)"
    )
    pairs = signature_filtered_pairs(cells.toDF("item", "feature", "value"))
    assert pairs.filter(F.abs(cosine() - 0.6) < 1e-9).count() >= 1998


def test_filter_drops_dissimilar_pairs_before_shuffle(spark):
    cells = spark.range(500).selectExpr("stack(2, id, -1L, 1d, id, id, 9d)")
    pairs = signature_filtered_pairs(cells.toDF("item", "feature", "value"))
    assert pairs.count() < 0.02 * 500 * 499 / 2


def test_filtered_pairs_include_heavy_user_contributions(spark):
    plays = plays_table(spark, random_plays(1))
    cells = song_cells(plays)
    prefilter = build_signature_filter(cells, 0.41, 1e-6, seed=1)
    actual = find_pairs_above_threshold(
        prepare(cells, song_norms(plays), crowd_size=5, screen=prefilter), 0.41
    )
    expected = co_listened_pairs(plays).filter(F.col("similarity") >= 0.41)
    assert not expected.isEmpty()
    assert_same_rows(
        actual, collect_rows(expected.select("song_a", "song_b", "similarity"))
    )


def test_finds_similar_songs_with_large_listener_counts(spark):
    # Each song has 160,000 listeners, 100,000 of whom are shared with the other song.
    plays = spark.range(160_000).selectExpr("stack(2, id, 1L, 1L, id + 60000, 2L, 1L)")
    actual = estimate_similar_song_pairs(plays.toDF("user_id", "song_id", "play_count"))
    assert_same_rows(actual, [(1, 2, 0.625)], tolerance=0.05)
