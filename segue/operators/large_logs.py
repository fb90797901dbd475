"""Single-shuffle deduplication and play count aggregation for large event logs."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.lookups import find_hot_keys
from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.schema import USER_SONG_KEY

# Approximate skew threshold: user-song pairs with more events bypass block aggregation.
# This never affects results.
EVENTS_PER_PAIR = 50_000
_EVENT_COLUMN_TYPES = {
    "user_id": "bigint",
    "song_id": "bigint",
    "play_count": "bigint",
    "last_played": "timestamp_ntz",
}
# Types with the same equality semantics in Arrow and Spark.
_SUPPORTED_TYPES = {"bigint", "int", "boolean", "string", "date", "timestamp_ntz"}

# Pickle this module by value so that executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_supported_types(events: DataFrame) -> bool:
    """Check whether ``sum_distinct_plays`` supports the schema of ``events``."""
    column_types = dict(events.dtypes)
    return (
        _EVENT_COLUMN_TYPES.items() <= column_types.items()
        and _SUPPORTED_TYPES.issuperset(column_types.values())
    )


def find_skewed_pairs(events: DataFrame) -> DataFrame:
    """Find and materialize the user-song pairs too large for one block, estimated from a sample."""
    return find_hot_keys(events, USER_SONG_KEY, EVENTS_PER_PAIR).select(USER_SONG_KEY)


def sum_distinct_plays(
    events: DataFrame, rows: int, missing: Column | None = None
) -> DataFrame:
    """Deduplicate valid events and aggregate them into interactions.

    ``rows`` is the approximate event count. If ``missing`` (each event's number of missing values)
    is given, audit counts are added. Each user's output rows are colocated unless the user is a
    hot key, which reduces the shuffle in downstream per-user aggregations.
    """
    hot_users = find_hot_keys(events, ["user_id"], EVENTS_PER_PAIR)
    output_types = _EVENT_COLUMN_TYPES
    if missing is not None:
        events = events.select("*", missing.cast("long"))
        output_types = output_types | dict.fromkeys(
            ("raw_rows", "clean_rows", "missing_values"), "bigint"
        )
    column_names = [
        name if name in _EVENT_COLUMN_TYPES else f"extra_{index}"
        for index, name in enumerate(events.columns)
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    block_id = hash_block_id(
        rows, "user_id", F.when(F.col("count").isNotNull(), F.col("song_id"))
    )
    keyed_events = (
        events.toDF(*column_names)
        .join(F.broadcast(hot_users), "user_id", "left")
        .select(block_id, *column_names)
    )
    missing_count_column = None if missing is None else column_names[-1]
    return apply_in_blocks(
        lambda block: _sum_block(block, missing_count_column), schema, keyed_events
    )


def _sum_block(events: pa.Table, missing: str | None) -> pa.Table:
    deduplicated = events.group_by(events.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    # Sum as decimals so that an overflow fails in the cast back to int64 instead of wrapping around.
    counts = {"play_count": deduplicated["play_count"].cast(pa.decimal128(38))}
    if missing:
        counts["raw_rows"] = deduplicated["count_all"]
        counts["clean_rows"] = pa.repeat(1, len(deduplicated))
        counts["missing_values"] = pc.multiply(
            deduplicated["count_all"], deduplicated[missing]
        )
    event_metrics = pa.table(
        {name: deduplicated[name] for name in _EVENT_COLUMN_TYPES} | counts
    )
    aggregations = [("last_played", "max"), *((name, "sum") for name in counts)]
    aggregated = event_metrics.group_by(USER_SONG_KEY, use_threads=False).aggregate(
        aggregations
    )
    columns = {name: aggregated[name] for name in USER_SONG_KEY} | {
        "last_played": aggregated["last_played_max"]
    }
    columns |= {name: aggregated[f"{name}_sum"].cast(pa.int64()) for name in counts}
    interactions = pa.table(columns).select(event_metrics.column_names).combine_chunks()
    return interactions.sort_by([(name, "ascending") for name in USER_SONG_KEY])
