import csv
from collections import Counter
from datetime import datetime

import pytest
from segue.operators.synthetic import TASTE_GROUPS, clustered_events
from segue.plans.matrix_export import MatrixExport, write_matrix_sheets
from tests.demo import expanded_events
from tests.support import assert_same_rows, plays_table, collect_rows, table


def test_matrix_sheets_have_song_id_headers_and_all_cells(spark, tmp_path):
    plays = {(song % 5, song): song for song in range(1, 301)}
    write_matrix_sheets(plays_table(spark, plays), str(tmp_path), users_per_sheet=3)
    sheets = [path.read_text().splitlines() for path in tmp_path.rglob("part-*")]
    rows = [
        (int(row.pop("user_id")), row)
        for lines in sheets
        for row in csv.DictReader(lines)
    ]
    cells = {
        (user, int(song)): int(count)
        for user, row in rows
        for song, count in row.items()
    }
    assert len(sheets) == 4
    assert cells == {(user, song): 0 for user in range(5) for _, song in plays} | plays


def test_export_lookup_returns_status_and_play_count(spark, folder):
    MatrixExport(spark, folder).write(plays_table(spark, {(1, 10): 4, (2, 20): 1}))
    keys = [(1, 10), (1, 10), (1, 20), (1, 30), (3, 30), (None, 10)]
    result = MatrixExport(spark, folder).look_up(
        table(spark, "user_id long, song_id long", keys)
    )
    unknown = [(1, 30, "unknown_song", None), (3, 30, "unknown_user", None)]
    assert_same_rows(result, [(1, 10, "found", 4), (1, 20, "found", 0), *unknown])


def test_ten_synthetic_users_match_demo_songs_and_dates(spark):
    expected = expanded_events(spark).filter("data_origin = 'synthetic'")
    assert_same_rows(
        clustered_events(spark, 10).drop("play_count"), expected.drop("play_count")
    )


def test_synthetic_jitter_is_uniform_and_determined_by_seed_user_and_position(spark):
    rows = collect_rows(clustered_events(spark, 1500))
    jitter = Counter(
        count - 9 + TASTE_GROUPS[(user - 4) % 3].index(song)
        for user, song, count, day, _ in rows
        if day != datetime(2023, 10, 14)
    )
    assert set(jitter) == {-1, 0, 1}
    assert all(2800 < frequency < 3200 for frequency in jitter.values())
    assert set(collect_rows(clustered_events(spark, 20))) <= set(rows)
    assert not set(collect_rows(clustered_events(spark, 20, seed=7))) <= set(rows)
