"""Test that backtesting a large event log does not shuffle or materialize individual events."""

from datetime import date

from segue.evaluation.backtest import backtest
from segue.operators import large_logs
from tests.blocks import as_if_large, make_synthetic_events, spy
from tests.support import assert_same_rows


def test_training_events_are_aggregated_in_blocks(spark):
    events_df = make_synthetic_events(spark)
    cutoffs = [date(2024, 4, 1)]
    with as_if_large(), spy(large_logs, "apply_in_blocks") as apply_in_blocks_spy:
        result_df = backtest(events_df, cutoffs)
    apply_in_blocks_spy.assert_called_once()
    assert_same_rows(result_df, backtest(events_df.distinct(), cutoffs))
