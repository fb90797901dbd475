"""Aggregate expressions that collect a group into an ordered array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(value_col: str, order_col: str) -> Column:
    """Collect the group's ``value_col`` into an array sorted by ``order_col``."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def concat_song_ids() -> Column:
    """Concatenate the group's ``song_id`` values in ``rank`` order, separated by commas."""
    return F.array_join(collect_in_order("song_id", "rank").cast("array<string>"), ",")
