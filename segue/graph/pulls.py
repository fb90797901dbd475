"""Pre-aggregate users' contributions to song-to-community edge weights within each task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from segue.functions.numeric import SCORE_DECIMALS
from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.functions.runs import (
    quantize,
    positions_in_runs,
    ranges,
    runs,
    iter_key_aligned_chunks,
)

# Number of interactions paired with their users' communities at a time.
_INTERACTIONS_PER_CHUNK = 20_000
_SUM_COLUMNS = ["inside", "drawn"]
_EDGES_SCHEMA = "song_id long, target long, inside double, drawn double"

# Pickle this module by value so that executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def aggregate_edges_by_blocks(
    members: DataFrame, estimated_rows: int, max_candidates: int | None
) -> DataFrame:
    """Return partial sums of edge weights per song and ``target`` community.

    ``inside`` is the weight to the song's own community, and ``drawn`` the weight to another one.
    ``members`` holds about ``estimated_rows`` interactions from users with short histories, each
    with its song's ``community``.
    """
    interactions = members.select(
        hash_block_id(estimated_rows, "user_id"),
        "user_id",
        "community",
        "song_id",
        "weight",
    )
    return apply_in_blocks(
        lambda block: _aggregate_block(block, max_candidates),
        _EDGES_SCHEMA,
        interactions,
    )


def _aggregate_block(interactions: pa.Table, max_candidates: int | None) -> pa.Table:
    interactions = interactions.sort_by(
        [(name, "ascending") for name in ("user_id", "community", "song_id")]
    )
    chunks = iter_key_aligned_chunks(
        interactions.to_batches(_INTERACTIONS_PER_CHUNK), _INTERACTIONS_PER_CHUNK
    )
    return _merge_partial_sums(
        pa.concat_tables(_edges(chunk, max_candidates) for chunk in chunks)
    )


def _edges(interactions: pa.Table, max_candidates: int | None) -> pa.Table:
    users, communities, songs, weights = (
        column.to_numpy() for column in interactions.columns
    )
    group_starts = np.union1d(runs(users)[0], runs(communities)[0])
    group_weights = np.add.reduceat(weights, group_starts)
    group_users = users[group_starts]
    internal_weights = weights * (
        np.repeat(group_weights, np.diff(group_starts, append=len(users))) - weights
    )
    candidates = np.lexsort((-quantize(group_weights, SCORE_DECIMALS), group_users))
    if max_candidates is not None:
        candidates = candidates[
            positions_in_runs(group_users[candidates]) < max_candidates
        ]
    start, end = (
        np.searchsorted(group_users[candidates], users, side)
        for side in ("left", "right")
    )
    row_idx = np.repeat(np.arange(len(users)), end - start)
    candidate_idx = ranges(start, end - start)
    targets = communities[group_starts[candidates[candidate_idx]]]
    external_weights = weights[row_idx] * group_weights[candidates[candidate_idx]]
    internal_edges = pa.table(
        {"song_id": songs, "target": communities, "inside": internal_weights}
    )
    external_edges = pa.table(
        {"song_id": songs[row_idx], "target": targets, "drawn": external_weights}
    )
    external_edges = external_edges.filter(targets != communities[row_idx])
    return pa.concat_tables([internal_edges, external_edges], promote_options="default")


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    keys = ["song_id", "target"]
    sums = partial_sums.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in _SUM_COLUMNS]
    )
    sums = sums.rename_columns(
        {f"{name}_sum": name for name in _SUM_COLUMNS}
    ).combine_chunks()
    return sums.sort_by([(name, "ascending") for name in keys])
