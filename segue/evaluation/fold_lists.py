"""Per-fold recommendations for multiple scorers, ranked in the task holding each user's history."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lists import collect_in_order
from segue.functions.numeric import SCORE_DECIMALS, SIMILARITY_DECIMALS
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

# Approximate number of neighbour edges a task ranks at once. Affects performance, not results.
EDGES_PER_CHUNK = 500_000
_RECOMMENDATIONS_SCHEMA = (
    "scorer int, user_id long, rank long, song_id long, is_hit boolean"
)

# Pickle this module by value so that executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranked_lists(
    train: DataFrame,
    neighbors: DataFrame,
    scorers: Mapping[int, tuple[int, bool]],
    k: int,
) -> DataFrame:
    """Return personalised top-k recommendations for folds whose history fits in a single task.

    ``scorers`` is keyed by scorer id. ``neighbors`` must have one more entry per song than any
    scorer uses. Only the training rows and their songs' neighbour lists are shuffled, regardless
    of the number of scorers.
    """
    scorer_params = {scorer_id: tuple(scorer) for scorer_id, scorer in scorers.items()}
    edges_per_row = (
        max(num_neighbors for num_neighbors, _ in scorer_params.values()) + 2
    )
    chunk_size = EDGES_PER_CHUNK // edges_per_row + 1
    list_aggs = [
        collect_in_order(n, "neighbor_rank").alias(n)
        for n in ("neighbor_id", "similarity")
    ]
    neighbor_lists = materialize(neighbors.groupBy("song_id").agg(*list_aggs), "fitted")
    weight = F.log1p("play_count").alias("weight")
    rows = train.select(*USER_SONG_KEY, "held_out_song_id", "fold_similarity", weight)
    return apply_to_histories(
        lambda chunk: _lists(chunk, scorer_params, k),
        _RECOMMENDATIONS_SCHEMA,
        rows,
        train.count(),
        neighbor_lists,
        edges_per_row,
        chunk_size,
    )


def _edges(histories: pa.Table) -> list[np.ndarray]:
    """Re-rank the held-out song; return each edge's source row, id, similarity and position."""
    held_out_ids, fold_sims = (
        histories[name].to_numpy() for name in ("held_out_song_id", "fold_similarity")
    )
    id_lists, sim_lists = (
        histories[name].combine_chunks() for name in ("neighbor_id", "similarity")
    )
    fitted_edges = list(
        map(
            np.asarray,
            (id_lists.value_parent_indices(), id_lists.flatten(), sim_lists.flatten()),
        )
    )
    keep_mask = fitted_edges[1] != held_out_ids[fitted_edges[0]]
    source_rows, neighbor_ids, similarities = (arr[keep_mask] for arr in fitted_edges)
    neighbor_key, held_out_key = (
        quantize(arr, SIMILARITY_DECIMALS)
        for arr in (similarities, fold_sims[source_rows])
    )
    # A held-out song missing from the fold's catalog has NaN similarity and outranks no neighbour.
    is_outranked = (held_out_key > neighbor_key) | (held_out_key == neighbor_key) & (
        held_out_ids[source_rows] < neighbor_ids
    )
    held_out_positions = np.bincount(
        source_rows[~is_outranked], minlength=len(held_out_ids)
    )
    valid_rows = np.flatnonzero(~np.isnan(fold_sims))
    retained_edges = (
        source_rows,
        neighbor_ids,
        similarities,
        positions_in_runs(source_rows) + is_outranked,
    )
    held_out_edges = (
        valid_rows,
        held_out_ids[valid_rows],
        fold_sims[valid_rows],
        held_out_positions[valid_rows],
    )
    return [
        np.concatenate(arrays)
        for arrays in zip(retained_edges, held_out_edges, strict=True)
    ]


def _lists(
    histories: pa.Table, scorers: Mapping[int, tuple[int, bool]], k: int
) -> Iterator[pa.RecordBatch]:
    columns = ("user_id", "song_id", "held_out_song_id", "weight")
    user_ids, played_ids, held_out_ids, weights = (
        histories[name].to_numpy() for name in columns
    )
    source_rows, neighbor_ids, similarities, positions = _edges(histories)
    # Encode (user, song) as a single composite key that preserves the sort order of the two ids.
    catalog = pa.array(np.concatenate([neighbor_ids, played_ids])).unique().sort()
    offsets = np.repeat(*runs(user_ids)) * len(catalog)
    edge_keys = offsets[source_rows] + pc.index_in(neighbor_ids, catalog).to_numpy()
    played_keys = offsets + pc.index_in(played_ids, catalog).to_numpy()
    order = stable_argsort(edge_keys)
    order = order[
        np.append(played_keys, -1)[np.searchsorted(played_keys, edge_keys[order])]
        != edge_keys[order]
    ]
    for scorer_id, (num_neighbors, weighted) in scorers.items():
        edge_idx = order[positions[order] < num_neighbors]
        group_starts = runs(edge_keys[edge_idx])[0]
        contributions = (
            similarities[edge_idx] * weights[source_rows[edge_idx]]
            if weighted
            else similarities[edge_idx]
        )
        scores = quantize(np.add.reduceat(contributions, group_starts), SCORE_DECIMALS)
        rows = source_rows[edge_idx[group_starts]]
        candidates = neighbor_ids[edge_idx[group_starts]]
        user_keys = offsets[rows]
        shortlist_idx = np.flatnonzero(
            scores >= top_k_lower_bounds(user_keys, scores, k)
        )
        shortlist_idx = shortlist_idx[
            np.lexsort((-scores[shortlist_idx], user_keys[shortlist_idx]))
        ]
        ranks = positions_in_runs(user_keys[shortlist_idx]) + 1
        top_k_idx = shortlist_idx[ranks <= k]
        yield pa.record_batch(
            {
                "scorer": np.full(len(top_k_idx), scorer_id, np.int32),
                "user_id": user_ids[rows[top_k_idx]],
                "rank": ranks[ranks <= k],
                "song_id": candidates[top_k_idx],
                "is_hit": candidates[top_k_idx] == held_out_ids[rows[top_k_idx]],
            }
        )
