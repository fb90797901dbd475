"""Block-based and row-based aggregation produce the same audit counts."""

import pytest

from segue.operators import large_logs, quality
from tests.blocks import as_if_large, make_synthetic_events, spy
from tests.support import assert_same_rows


@pytest.mark.parametrize("busy_from", [25, 50_000])
def test_block_aggregation_counts_duplicates_and_missing_values(
    spark, monkeypatch, busy_from
):
    events_df = make_synthetic_events(spark)
    expected_df = quality.aggregate_interactions_with_audit(events_df)
    monkeypatch.setattr(large_logs, "EVENTS_PER_PAIR", busy_from)
    with as_if_large(), spy(large_logs, "apply_in_blocks") as apply_in_blocks_spy:
        actual_df = quality.aggregate_interactions_with_audit(events_df)
    apply_in_blocks_spy.assert_called_once()
    assert_same_rows(actual_df, expected_df)
