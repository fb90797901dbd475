"""Tests for validating and loading event files. All dirty input files are synthetic."""

import hashlib
import os
from datetime import datetime

import pytest

from segue import InvalidEventsError, load_and_validate
from segue.operators.events import sum_plays
from segue.operators.fingerprints import dataset_sha256, fingerprint_files
from segue.plans.datasets import (
    build_datasets,
    quarantine,
    read_events,
    store_clean_events,
)
from segue.plans.file_loading import load_folder, validate_folder
from segue.sources import keyed_table
from segue.sources.uploads import file_contents, uploads_from_folder
from segue.sources.versions import VersionedFolder
from tests.support import (
    PLAYS_SCHEMA,
    DEFAULT_DATE,
    assert_same_rows,
    collect_rows,
    session_conf,
    stop_at,
    table,
)

HEADER = "user_id,song_id,play_count,last_played"
DIRTY_CSV = f"""{HEADER},a.note
1,10,2,2024-01-01,a
1,10,2,2024-01-01,a
1,10,2.7,2024-01-01,a
1,10,2,2024-01-01,b
2,11,1,2024-01-02,
2,11,1,2024-01-02,NA
"""


def write_files(folder, **texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def collect_by_file(df, *columns):
    rows = collect_rows(df, ["file_name", *columns])
    return {
        name.rsplit("/", 1)[1].removesuffix(".csv"): values for name, *values in rows
    }


def test_deduplicates_after_casting_and_includes_extra_columns(spark, tmp_path):
    clean_df, audit = load_and_validate(spark, write_files(tmp_path, events=DIRTY_CSV))
    assert audit == {
        "raw_rows": 6,
        "clean_rows": 3,
        "exact_duplicates_removed": 3,
        "rows_in_repeated_pairs": 2,
        "missing_values": 2,
    }
    assert clean_df.columns[-1] == "a.note"
    assert_same_rows(sum_plays(clean_df).drop("last_played"), [(1, 10, 4), (2, 11, 1)])


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("play_count,last_played\n,", "missing_column: .* lacks song_id, user_id"),
        (f"{HEADER}\nabc,1,0,never\nNA,1,1,2024-01-01", "missing_value"),
        (f"{HEADER}\nabc,1,0,2024-01-01\n1,1,1,not-a-date", "bad_date"),
        (f"{HEADER}\n1,1,-1,2024-01-01\n1,1,abc,2024-01-01", "bad_number"),
        (f"{HEADER}\n1,1,1,2024", "bad_date"),
        (f"{HEADER}\n1,1,1,2024-01-01 10:00", "bad_date"),
        (f"{HEADER}\n1,1,0.5,2024-01-01", "count_not_positive"),
    ],
)
def test_raises_for_first_failed_validation_rule(spark, tmp_path, text, message):
    with pytest.raises(InvalidEventsError, match=message):
        load_and_validate(spark, write_files(tmp_path, events=text))


def test_validates_dataframe_with_native_types_or_timestamp_format(spark):
    precise_timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    typed_df, _ = load_and_validate(
        spark, table(spark, PLAYS_SCHEMA, [(1, 2, 3, precise_timestamp)])
    )
    assert collect_rows(typed_df) == [(1, 2, 3, precise_timestamp)]
    schema = "user_id int, song_id string, play_count double, last_played string"
    raw_df = table(spark, schema, [(1, "2", 3.9, "10/03/2024 02:30")])
    parsed_df, _ = load_and_validate(spark, raw_df, "dd/MM/yyyy HH:mm")
    assert collect_rows(parsed_df) == [(1, 2, 3, datetime(2024, 3, 10, 2, 30))]


def test_validates_each_file_against_its_own_header(spark, tmp_path):
    path = write_files(
        tmp_path / "up loads",
        dirty=DIRTY_CSV,
        turned="\ufefflast_played,play_count,song_id,user_id\r\n\r\n2024-01-01,3,2,1\r\n",
        **{"bare[1]": HEADER},
        empty="",
        narrow="play_count,last_played\n1,2024-01-01\n",
        zero=f"{HEADER}\n1,2,0,2024-01-01\n",
    )
    assert collect_by_file(validate_folder(spark, path), "verdict", "clean_rows") == {
        "dirty": ["accepted", 3],
        "turned": ["accepted", 1],
        "bare%5B1%5D": ["accepted", 0],
        "empty": ["missing_column", None],
        "narrow": ["missing_column", None],
        "zero": ["count_not_positive", None],
    }
    with pytest.raises(
        InvalidEventsError, match="empty.csv lacks last_played, play_count, song"
    ):
        validate_folder(spark, path, strict=True)


def test_empty_folder_returns_no_validation_results(spark, folder):
    assert validate_folder(spark, folder, strict=True).isEmpty()


def test_row_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = "".join(f"{row_no},1,1,2024-01-01\n\n" for row_no in range(1, 1001))
    path = write_files(tmp_path, large="\n" * 3000 + f"{HEADER}\n{lines}")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = uploads_from_folder(spark, path).lines
    assert_same_rows(
        lines_df.select("row_no", "user_id"), [(n, str(n)) for n in range(1, 1001)]
    )


def test_loads_each_file_exactly_once_despite_failures_and_reruns(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    load_folder(
        spark,
        write_files(input_dir, first=DIRTY_CSV, bad=f"{HEADER}\n1,2,3,4\n"),
        output_dir,
    )
    write_files(input_dir, second=DIRTY_CSV)
    with stop_at(VersionedFolder, "publish"):
        load_folder(spark, str(input_dir), output_dir)
    load_folder(spark, str(input_dir), output_dir)
    store = load_folder(spark, str(input_dir), output_dir)
    assert sorted(collect_rows(store.events(), ["row_no"])) == [
        (1,),
        (1,),
        (4,),
        (4,),
        (5,),
        (5,),
    ]
    assert collect_by_file(store.rejected_files(), "verdict") == {"bad": ["bad_date"]}


def test_loads_are_compacted_despite_failed_publish(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_FOLDERS_PER_MERGE", 2)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    load_folder(
        spark, write_files(input_dir, first=f"{HEADER}\n1,2,3,2024-01-01"), output_dir
    )
    write_files(input_dir, second=f"{HEADER}\n4,5,6,2024-01-01", empty="")
    os.utime(input_dir / "second.csv", (10**9, 10**9))
    with stop_at(VersionedFolder, "publish"):
        load_folder(spark, str(input_dir), output_dir)
    store = load_folder(spark, str(input_dir), output_dir)
    assert len(VersionedFolder(spark, output_dir).latest().folders) == 1
    assert sorted(collect_rows(store.events(), ["user_id"])) == [(1,), (4,)]
    assert store.verdicts().count() == 3


@pytest.mark.parametrize("extra", ["problem", "_copies"])
def test_extra_columns_do_not_collide_with_internal_columns(spark, tmp_path, extra):
    text = f"{HEADER},{extra}\r\n1,2,3,2024-01-01,a\r\n1,2,3,2024-01-01,b\r\n"
    clean_df, audit = load_and_validate(spark, write_files(tmp_path, events=text))
    assert sorted(collect_rows(clean_df, [extra])) == [("a",), ("b",)]
    assert audit["exact_duplicates_removed"] == 0


def test_datasets_round_trip_and_real_users_get_no_synthetic_plays(spark, folder):
    precise_timestamp = datetime(2024, 3, 10, 2, 30, 0, 50)
    rows = [
        (5, 1, 2, precise_timestamp, 'two\r\n"lines", é '),
        (6, 1, 2, DEFAULT_DATE, "a\nb"),
    ]
    build_datasets(
        table(spark, f"{PLAYS_SCHEMA}, note string", rows), folder, synthetic_users=3
    )
    loaded_df = read_events(spark, f"{folder}/expanded.csv")
    assert_same_rows(loaded_df.filter("user_id <= 6").drop("data_origin"), rows)
    synthetic_users_df = (
        loaded_df.filter("data_origin = 'synthetic'").select("user_id").distinct()
    )
    assert_same_rows(synthetic_users_df, [(7,), (8,), (9,)])


def test_strict_quarantine_raises_and_clean_store_is_idempotent(spark, folder):
    rows = [
        (1, 2, 0, DEFAULT_DATE),
        (None, 2, 1, None),
        (1, 2, 3, DEFAULT_DATE),
        (1, 2, 3, DEFAULT_DATE),
    ]
    events_df = table(spark, PLAYS_SCHEMA, rows)
    with pytest.raises(InvalidEventsError, match="missing_value"):
        quarantine(events_df, folder, strict=True)
    with pytest.raises(InvalidEventsError, match="lacks song_id"):
        store_clean_events(events_df.drop("song_id"), folder)
    store_clean_events(events_df, folder)
    assert collect_rows(store_clean_events(events_df, folder)) == [
        (1, 2, 3, DEFAULT_DATE, 2)
    ]


def test_files_are_fingerprinted_by_byte_content(spark, tmp_path):
    contents = [b"a\r\n\xff\r\n", b"a\n\xff\n"]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    fingerprints_df = fingerprint_files(file_contents(spark, str(tmp_path)))
    expected = [(6, digests[0], digests[1]), (4, digests[1], digests[1])]
    assert_same_rows(
        fingerprints_df.select("size_bytes", "sha256", "sha256_lf"), expected
    )


def test_dataset_digest_depends_on_content_not_partitioning_or_column_order(spark):
    rows = [(1, 2, 3, DEFAULT_DATE), (4, None, 6, DEFAULT_DATE)]
    events_df = table(spark, PLAYS_SCHEMA, rows)
    digest = dataset_sha256(events_df)
    assert digest == dataset_sha256(
        events_df.repartition(3).select(events_df.columns[::-1])
    )
    assert digest != dataset_sha256(table(spark, PLAYS_SCHEMA, rows + rows[:1]))
    assert digest != dataset_sha256(events_df.fillna(0))
