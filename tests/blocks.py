"""Helpers for exercising large-table code paths with small test data."""

from contextlib import contextmanager
from unittest import mock

from segue.functions import parcels
from segue.operators import events
from segue.sources.scratch import materialize
from tests.support import assert_same_rows, session_conf


@contextmanager
def as_if_large(rows_per_block=700):
    """Force block-wise aggregation for event logs of any size, using small blocks."""
    size_overrides = {"ROWS_PER_BLOCK": rows_per_block, "BYTES_PER_CHUNK": 1}
    with mock.patch.multiple(parcels, **size_overrides), mock.patch.object(
        events, "FEW_EVENTS", 0
    ):
        yield


def make_synthetic_events(spark):
    """Materialize synthetic events with duplicates, nulls, a hot key and fractional seconds."""
    ids = spark.range(6000, numPartitions=3).selectExpr("id % 5000 AS n")
    start_time = "timestamp_ntz '2024-03-01'"
    event_log = ids.selectExpr(
        "if(n % 7 = 0, null, if(n % 5 = 0, '', 'original')) AS data_origin",
        "if(n % 9 = 0, 1L, nullif(pmod(xxhash64(n), 150) - 5, 0)) AS user_id",
        "if(n % 9 = 0, 1L, pmod(xxhash64(n, 1), 60) - 5) AS song_id",
        "n % 11 AS play_count",
        f"{start_time} + make_dt_interval(n % 90, 2, 30, if(n = 3001, 0.25, 0)) AS last_played",
        f"{start_time} + make_dt_interval(n % 97) AS received_at",
    )
    return materialize(event_log, "log")


def assert_shuffles_less(spark, build_baseline, build_optimized, max_ratio):
    """Assert that both queries return the same rows and that the optimized one shuffles less.

    Its final plan may shuffle at most ``max_ratio`` times as many bytes as the baseline's.
    """

    def run_query(build_df):
        df = build_df()
        rows = [tuple(row) for row in df.collect()]
        return rows, sum(
            _shuffled_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
        )

    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (expected, baseline_bytes), (actual, optimized_bytes) = run_query(
            build_baseline
        ), run_query(build_optimized)
    assert_same_rows(actual, expected)
    assert actual and 0 < optimized_bytes <= max_ratio * baseline_bytes, (
        optimized_bytes,
        baseline_bytes,
    )


def spy(module, name):
    """Record the calls that a module makes to one of its functions."""
    return mock.patch.object(module, name, wraps=getattr(module, name))


def _shuffled_bytes(node):
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield from node.mapStats().get().bytesByPartitionId()
    if node.nodeName().endswith("QueryStage"):
        yield from _shuffled_bytes(node.plan())
    for index in range(node.children().size()):
        yield from _shuffled_bytes(node.children().apply(index))
