"""Tests that block-wise and row-wise event aggregation produce the same interactions."""

import pytest
from pyspark.errors import PythonException

from segue.operators import large_logs
from segue.operators.events import clean_events, sum_plays, to_interactions
from segue.sources.scratch import materialize
from tests.blocks import as_if_large, assert_shuffles_less, make_synthetic_events
from tests.support import assert_same_rows


@pytest.mark.parametrize("busy_from", [25, 50_000])
def test_duplicate_and_null_handling_matches_row_wise_aggregation(
    spark, monkeypatch, busy_from
):
    events = make_synthetic_events(spark)
    monkeypatch.setattr(large_logs, "EVENTS_PER_PAIR", busy_from)
    assert large_logs.find_skewed_pairs(events).isEmpty() == (busy_from > 25)
    with as_if_large():
        assert_same_rows(to_interactions(events), sum_plays(clean_events(events)))


def test_block_aggregation_shuffles_less_than_row_wise(spark):
    events = make_synthetic_events(spark)
    baseline = sum_plays(clean_events(events))
    with as_if_large(3000):
        assert_shuffles_less(
            spark, lambda: baseline, lambda: to_interactions(events), 0.5
        )


def test_play_count_overflow_raises(spark):
    time_expr = "timestamp_ntz '2024-01-01' last_played"
    events = spark.range(2).selectExpr(
        "1L user_id", "1L song_id", f"{2**62} + id play_count", time_expr
    )
    with as_if_large(), pytest.raises(PythonException, match="out of bounds"):
        to_interactions(materialize(events, "log")).collect()
