"""Tests that a rebuild aggregates each large source block-wise before summing across sources."""

from segue.operators import large_logs
from segue.operators.events import to_interactions
from segue.plans.rebuild import PublicationStore
from segue.sources.tables import STREAM_SCHEMAS
from tests.blocks import as_if_large, make_synthetic_events, spy
from tests.support import assert_same_rows, table


def test_rebuild_sums_identical_plays_across_sources_and_excludes_erased_users(
    spark, folder
):
    events = make_synthetic_events(spark)
    files = table(spark, STREAM_SCHEMAS["event_files"], [])
    erasures = table(spark, "user_id long", [(3,)])
    catalog = table(
        spark, "song_id long, title string, artist string, is_available boolean", []
    )
    store = PublicationStore(spark, folder)
    with as_if_large(), spy(large_logs, "apply_in_blocks") as apply_spy:
        store.rebuild(events, events, files, erasures, catalog)
    assert apply_spy.call_count == 2
    single_source = to_interactions(events).filter("user_id != 3")
    expected = single_source.selectExpr(
        "user_id", "song_id", "2 * play_count AS play_count"
    )
    assert_same_rows(store.model().interactions.select(expected.columns), expected)
