"""Each user's best candidates, summed and ranked inside the task that holds the history."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import SCORE_DECIMALS
from segue.functions.runs import (
    quantize,
    positions_in_runs,
    top_k_lower_bounds,
    runs,
    stable_argsort,
)
from segue.recommend.histories import apply_to_histories
from segue.schema import USER_SONG_KEY
from segue.sources.scratch import materialize

# About how many neighbours a task ranks at once. It affects cost, never results.
EDGES_PER_CHUNK = 500_000
_TOP_K_SCHEMA = "user_id long, song_id long, score double, rank long"

# Tasks carry this module's code with them, so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_in_blocks(
    history: DataFrame, rows: int, neighbors: DataFrame, longest: int, k: int
) -> DataFrame:
    """The ``k`` best unheard songs by similarity times ``weight``, for histories of bounded length.

    Each of the history's ``rows`` travels once, and meets its song's list of at most ``longest``
    neighbours. No row is made for a candidate that doesn't win.
    """
    entries = F.collect_list(F.struct("neighbor_id", "similarity"))
    columns = [entries[name].alias(name) for name in ("neighbor_id", "similarity")]
    lists = materialize(neighbors.groupBy("song_id").agg(*columns), "neighbor-lists")
    history = history.select(*USER_SONG_KEY, "weight")
    chunk_size = EDGES_PER_CHUNK // longest + 1
    return apply_to_histories(
        lambda some: _best(some, k).to_batches(),
        _TOP_K_SCHEMA,
        history,
        rows,
        lists,
        longest,
        chunk_size,
    )


def _best(histories: pa.Table, k: int) -> pa.Table:
    users, heard, weights = (
        histories[name].to_numpy() for name in (*USER_SONG_KEY, "weight")
    )
    ids, values = (
        histories[name].combine_chunks() for name in ("neighbor_id", "similarity")
    )
    sources = np.asarray(ids.value_parent_indices())
    songs = np.asarray(ids.flatten())
    # A user and a song make one key that sorts like the two ids.
    catalog = pa.array(np.concatenate([songs, heard])).unique().sort()
    offsets = np.repeat(*runs(users)) * len(catalog)
    pairs = offsets[sources] + pc.index_in(songs, catalog).to_numpy()
    known = offsets + pc.index_in(heard, catalog).to_numpy()
    order = stable_argsort(pairs)
    order = order[
        np.append(known, -1)[np.searchsorted(known, pairs[order])] != pairs[order]
    ]
    firsts = runs(pairs[order])[0]
    scores = np.add.reduceat(
        (np.asarray(values.flatten()) * weights[sources])[order], firsts
    )
    owners = users[sources[order[firsts]]]
    songs = songs[order[firsts]]
    keys = quantize(scores, SCORE_DECIMALS)
    from_zero = np.where(keys > 0, keys, 0.0)
    close = np.flatnonzero(from_zero >= top_k_lower_bounds(owners, from_zero, k))
    close = close[np.lexsort((-keys[close], owners[close]))]
    ranks = positions_in_runs(owners[close]) + 1
    best = {"user_id": owners[close], "song_id": songs[close], "score": scores[close]}
    return pa.table(best | {"rank": ranks}).filter(ranks <= k)
