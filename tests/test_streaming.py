"""Streaming jobs match batch results despite out-of-order input and mid-batch failures."""

import os
import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from segue.queries import streams_sql
from segue.queries.events_sql import QUARANTINE_INVALID_EVENTS
from segue.sources.tables import read_table, stream_table
from segue.sources.uploads import stream_folder
from segue.streaming.charts import HeavyHitterSongs
from segue.streaming.ingest import FileIngest, InteractionUpsert
from tests.awkward import HEADER, make_edge_case_tables
from tests.support import (
    DEFAULT_DATE,
    Stopped,
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stop_at,
)

TABLES = make_edge_case_tables(seed=2)
NUM_BATCHES = 3


def run_with_restart(job_factory, input_dir, tables):
    """Stream the tables in batches, failing the second after its writes but before its commit."""
    spark = job_factory().spark

    def catch_up(job):
        return job.catch_up(*(stream_table(spark, input_dir, name) for name in tables))

    def apply_and_fail(batch, change_id):
        job_factory().apply(batch, change_id)
        raise Stopped

    for batch_index in range(NUM_BATCHES):
        for name, rows in tables.items():
            add_file(
                input_dir,
                name,
                rows.take(list(range(batch_index, len(rows), NUM_BATCHES))),
            )
        if batch_index == 1:
            failing_job = job_factory()
            failing_job.apply = apply_and_fail
            with pytest.raises(StreamingQueryException, match="Stopped"):
                catch_up(failing_job)
        else:
            result_df = catch_up(job_factory())
    return result_df.toArrow()


def test_ingests_new_files_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = FileIngest(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{HEADER}\n1,2,3,2024-01-01\n")
    job.catch_up(stream_folder(spark, str(input_dir)))
    (input_dir / "b.csv").write_text(f"{HEADER}\n1,2,0,2024-01-01\n")
    os.utime(input_dir / "b.csv", (10**9, 10**9))
    report_df = job.catch_up(stream_folder(spark, str(input_dir))).drop("received_on")
    assert_same_rows(
        report_df, [("accepted", 1, 1, 3), ("count_not_positive", 1, 0, 0)]
    )


def test_backlog_runs_in_bounded_batches_and_resumes_from_checkpoint(spark, folder):
    # The newest rows arrive first, and each file duplicates some rows from the previous file.
    events = TABLES["play_events"].sort_by([("received_at", "descending")])
    chunk_size = len(events) // 3
    for chunk in (
        events[: chunk_size + 10],
        events[chunk_size : 2 * chunk_size + 10],
        events[2 * chunk_size :],
    ):
        add_file(folder, "play_events", chunk)
    job = InteractionUpsert(spark, f"{folder}/job")
    read_backlog = partial(
        stream_table, spark, folder, "play_events", files_per_batch=1
    )
    with stop_at(InteractionUpsert, "apply", call=2, raises=StreamingQueryException):
        job.catch_up(read_backlog())
    assert not job.result().isEmpty()
    restarted_query = job.start(read_backlog())
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        1,
        2,
    ]
    assert_matches_sql(job.result(), streams_sql.STREAM_INTERACTION_UPSERT, folder)


def test_heavy_hitter_error_bounds_hold_with_few_counters(spark, folder):
    rng, min_share = random.Random(3), 0.05
    songs = [int(rng.paretovariate(0.4)) % 10**6 for _ in range(3000)]
    base_row = {
        "user_id": 1,
        "play_count": 2,
        "last_played": DEFAULT_DATE,
        "received_at": DEFAULT_DATE,
    }
    rows = [base_row | {"song_id": song} for song in [*songs, None]]
    tables = {"play_events": pa.Table.from_pylist(rows, TABLES["play_events"].schema)}
    result = run_with_restart(
        partial(HeavyHitterSongs, spark, f"{folder}/job", min_share), folder, tables
    )

    exact_counts = Counter(songs + songs)
    total_plays = 2 * len(songs)
    estimates = dict(collect_rows(result, ["song_id", "estimated_plays"]))
    assert len(exact_counts) > 4 / min_share
    assert set(result["total_plays"].to_pylist()) == {total_plays}
    assert {
        song for song in exact_counts if exact_counts[song] >= min_share * total_plays
    } <= set(estimates)
    for song, estimate in estimates.items():
        assert exact_counts[song] >= min_share * total_plays / 2
        assert 0 < exact_counts[song] - estimate <= min_share * total_plays / 4
