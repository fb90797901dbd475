import pytest
from pyspark.sql import functions as F

from segue.operators import popularity, ranking
from segue.operators.popularity import get_top_songs, get_top_unheard_songs
from segue.operators.ranking import add_row_numbers, top_n_per_group
from segue.recommend.scoring import history_sizes
from tests.support import assert_same_rows, plays_table, session_conf, table


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000 - 100).alias("value"))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = add_row_numbers(df, [F.desc("value")], "n", start=1)
    assert_same_rows(numbered, [(4900 - n, n) for n in range(1, 5001)])


def test_group_spanning_partitions_is_numbered_consecutively(spark):
    df = spark.range(3000).withColumn(
        "group", F.signum(F.floor((F.col("id") - 10) / 2980))
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = add_row_numbers(df, ["id"], "n", within=["group"])
    expected = [*range(10), *range(2980), *range(10)]
    assert_same_rows(numbered.drop("group"), list(enumerate(expected)))


@pytest.mark.parametrize("count", [0, 3, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, count):
    df = spark.range(3000).withColumn("group", F.col("id") % 2)
    expected = [(2999 - i, (2999 - i) % 2, i // 2 + 1) for i in range(2 * count)]
    assert_same_rows(top_n_per_group(df, ["group"], [F.desc("id")], count), expected)


@pytest.mark.parametrize("length", [5, popularity.SHORT_HEAD + 1])
def test_top_songs_with_small_and_large_limits(spark, length):
    songs = spark.range(12_000).selectExpr(
        "id AS song_id", "9000 - id DIV 2 AS play_count"
    )
    expected = [(song, 9000 - song // 2, song + 1) for song in range(length)]
    assert_same_rows(get_top_songs(songs, length), expected)


def test_fallback_finds_unheard_songs_for_long_histories(spark, monkeypatch):
    monkeypatch.setattr(popularity, "SHORT_HEAD", 4)
    monkeypatch.setattr(ranking, "_STRETCH", 4)
    songs = table(spark, "song_id long, play_count long", enumerate(range(100, 70, -1)))
    songs_by_user = {1: set(range(30)) - {11, 28, 29}, 2: {1}, 3: set(range(29))}
    history = plays_table(
        spark,
        {(user, song): 1 for user in songs_by_user for song in songs_by_user[user]},
    )
    recs = get_top_unheard_songs(history_sizes(history), history, songs, 2)
    expected = [(1, 1, 11), (1, 2, 28), (2, 1, 0), (2, 2, 2), (3, 1, 29)]
    assert_same_rows(recs.select("user_id", "rank", "song_id"), expected)
