import hmac
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from segue.plans.deliveries import InteractionStore
from segue.plans.erasure import ListeningHistoryStore
from segue.plans.publishing import RecommendationStore
from segue.plans.rebuild import PublicationStore
from segue.plans.release import export_pseudonymized_history
from segue.plans.retention import EventStore
from segue.sources.partitioned import PartitionedTables
from segue.sources.versions import VersionedFolder
from tests.support import (
    PLAYS_SCHEMA,
    DEFAULT_DATE,
    assert_same_rows,
    plays_table,
    stop_at,
    table,
)

EARLIER = datetime(2023, 1, 1)
EVENTS = [
    (1, 10, 2, DEFAULT_DATE),
    (1, None, 1, None),
    (2, 10, 3, DEFAULT_DATE),
    (None, 10, 1, DEFAULT_DATE),
]
EVENTS += [(1, 11, 4, DEFAULT_DATE), (3, 10, 5, DEFAULT_DATE)]


def users(spark, *user_ids):
    return table(spark, "user_id long", [(user_id,) for user_id in user_ids])


def stored_users(folder):
    tables = [pq.read_table(path) for path in Path(folder).rglob("*.parquet")]
    columns = [
        arrow_table["user_id"]
        for arrow_table in tables
        if "user_id" in arrow_table.column_names
    ]
    return {user_id for column in columns for user_id in column.to_pylist()}


def test_delivery_is_merged_exactly_once_despite_failures_and_retries(spark, folder):
    store = InteractionStore(spark, folder)
    store.create(plays_table(spark, {(1, 10): 2, (2, 10): 3}))
    rows = [
        (1, 10, 5, EARLIER),
        (1, 10, 5, EARLIER),
        (3, 10, 1, EARLIER),
        (3, 10, 0, EARLIER),
    ]
    with stop_at(VersionedFolder, "publish"):
        store.merge(table(spark, PLAYS_SCHEMA, rows))
    expected = [
        (1, 10, 7, DEFAULT_DATE, "updated"),
        (2, 10, 3, DEFAULT_DATE, "unchanged"),
        (3, 10, 1, EARLIER, "inserted"),
    ]
    assert_same_rows(store.merge(table(spark, PLAYS_SCHEMA, rows)), expected)
    assert_same_rows(store.merge(table(spark, PLAYS_SCHEMA, rows[::-1])), expected)
    assert spark.read.parquet(f"{folder}/deliveries/*/quarantine").count() == 1

    merged_df = store.merge(plays_table(spark, {(3, 10): 1})).select(
        "play_count", "merge_action"
    )
    assert_same_rows(merged_df, [(7, "unchanged"), (3, "unchanged"), (2, "updated")])


def test_applying_published_changes_is_idempotent(spark, folder):
    schema = "user_id long, rank long, song_id long, origin string"
    new_df = table(spark, schema, [(1, 1, 10, "b"), (1, 2, 12, "b"), (3, 1, 10, "a")])
    store = RecommendationStore(spark, folder)
    store.create(
        table(spark, schema, [(1, 1, 10, "a"), (1, 2, 11, "a"), (2, 1, 10, "a")])
    )
    changes_df = store.update(new_df)
    expected = [(1, 2, "update", 11, 12, "b"), (2, 1, "delete", 10, None, None)]
    assert_same_rows(changes_df, [*expected, (3, 1, "insert", None, 10, "a")])
    store.apply(changes_df)
    assert_same_rows(store.read(), new_df.drop("origin"))
    assert store.update(new_df).isEmpty()


# Points where a rewrite can fail, and whether it has already been published at each one.
FAILURE_POINTS = [
    (VersionedFolder, "publish", 1, False),
    (PartitionedTables, "_write_all", 2, True),
    (VersionedFolder, "publish", 2, True),
]


@pytest.mark.parametrize(("owner", "step", "call", "published"), FAILURE_POINTS)
def test_erasure_is_atomic_and_completes_after_restart(
    spark, folder, owner, step, call, published
):
    store = ListeningHistoryStore(spark, folder)
    remaining_events = [row for row in EVENTS if row[0] != 1]
    store.create(table(spark, PLAYS_SCHEMA, EVENTS))
    with stop_at(owner, step, call):
        store.erase(users(spark, 1, 1, None, 99))
    assert_same_rows(store.read("events"), remaining_events if published else EVENTS)
    assert store.read("interactions").filter("user_id = 1").isEmpty() == published
    report_df = ListeningHistoryStore(spark, folder).erase(users(spark, 1, 99))
    assert_same_rows(report_df, [(10, 1, 2, 2, 8), (11, 1, 4, 0, 0)])
    assert_same_rows(store.read("events"), remaining_events)
    assert stored_users(folder) == {2, 3, None}


def test_erasure_rewrites_only_affected_buckets_and_removes_staged_files(
    spark, tmp_path
):
    store = ListeningHistoryStore(spark, str(tmp_path))
    store.create(
        plays_table(spark, {(user_id, 10): 1 for user_id in range(40)}), buckets=4
    )
    original_files = set(tmp_path.glob("events/*/*.parquet"))
    store.erase(users(spark, 1))
    replaced_files = original_files - set(tmp_path.glob("events/*/*.parquet"))
    assert len({path.parent for path in replaced_files}) == 1
    assert not list(tmp_path.glob("staged/*"))


def test_new_erasure_first_recovers_interrupted_erasure_that_emptied_table(
    spark, folder
):
    store = ListeningHistoryStore(spark, folder)
    store.create(table(spark, PLAYS_SCHEMA, EVENTS), buckets=1)
    with stop_at(PartitionedTables, "_write_all", call=2):
        store.erase(users(spark, 1))
    empty_df = table(spark, f"{PLAYS_SCHEMA}, _part long", [])
    empty_df.write.parquet(f"{folder}/events", mode="overwrite", partitionBy="_part")
    assert_same_rows(store.erase(users(spark, 2)), [(10, 1, 3, 1, 5)])
    assert_same_rows(
        store.read("events"), [row for row in EVENTS if row[0] in (3, None)]
    )
    assert stored_users(folder) == {3, None}


@pytest.mark.parametrize(("owner", "step", "call", "published"), FAILURE_POINTS)
def test_expired_plays_are_archived_once_and_deleted(
    spark, folder, owner, step, call, published
):
    days = [datetime(2024, 1, 9), datetime(2024, 2, 14), datetime(2024, 2, 15)]
    rows = [(1, 10, 2**i, day, day) for i, day in enumerate(days)]
    store = EventStore(spark, folder)
    store.create(
        table(spark, f"{PLAYS_SCHEMA}, received_at timestamp_ntz", rows + rows)
    )
    totals_before = [(1, 10, 0, 3, 7, days[2])]
    totals_after = [(1, 10, 3, 1, 4, days[2])]
    with stop_at(owner, step, call):
        store.expire(date(2024, 2, 15))
    assert_same_rows(store.totals(), totals_after if published else totals_before)
    for cutoff in (date(2024, 2, 15), date(2024, 2, 1)):
        EventStore(spark, folder).expire(cutoff)
    assert_same_rows(store.totals(), totals_after)
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(folder).rglob("*.parquet")
    ]
    assert {row.get("received_at") for rows in rows_per_file for row in rows} == {
        days[2],
        None,
    }


def test_export_uses_hmac_tokens_and_overwrites_previous_export(spark, folder):
    plays_df = plays_table(
        spark, {(-1, 10): 1, (2, 10): 2, (3, 10): 3, (2, 11): 4, (3, 11): 5}
    )
    # Dummy keys for testing only.
    for key in ("é", "long " * 20):
        tokens = [
            hmac.new(key.encode(), user_id, "sha256").hexdigest()
            for user_id in (b"-1", b"2")
        ]
        expected = [
            (token, 10, count, date(2024, 1, 1))
            for count, token in enumerate(tokens, 1)
        ]
        assert_same_rows(
            export_pseudonymized_history(
                plays_df, users(spark, 3, None), folder, key, 2
            ),
            expected,
        )


def test_rebuild_counts_each_source_once_and_excludes_erased_users(spark, folder):
    events_df = table(spark, PLAYS_SCHEMA, EVENTS)
    csv_text = (
        "user_id,song_id,play_count,last_played\n2,10,3,2024-01-01\n2,12,1,2024-01-01\n"
    )
    csv_files = enumerate([csv_text, csv_text.replace("\n", "\r\n"), None])
    schema = (
        "file_id long, csv_text string, file_name string, received_at timestamp_ntz"
    )
    files_df = table(
        spark, schema, [(*csv_file, "a.csv", DEFAULT_DATE) for csv_file in csv_files]
    )
    schema = "song_id long, title string, artist string, is_available boolean"
    sources = (
        events_df,
        events_df,
        files_df,
        users(spark, 1),
        table(spark, schema, [(12, "T", "A", True)]),
    )
    store = PublicationStore(spark, folder)
    store.rebuild(*sources)
    with stop_at(VersionedFolder, "publish"):
        store.rebuild(*sources)
    plays_df = store.model().interactions.drop("last_played")
    assert_same_rows(plays_df, [(2, 10, 9), (2, 12, 1), (3, 10, 10)])
    assert_same_rows(
        store.lists(), [(3, 1, 12, 9 / 181**0.5, "personalizado", "T", "A")]
    )
    assert stored_users(folder) == {2, 3, None}
