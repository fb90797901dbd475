"""Dot products against a few candidates per feature, with task-local top-k pruning."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import SIMILARITY_DECIMALS
from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.functions.runs import (
    quantize,
    positions_in_runs,
    top_k_lower_bounds,
    runs,
    stable_argsort,
)
from segue.similarity.vectors import FEW_PRODUCTS, PAIR_COLUMNS, shared_dot_products
from segue.sources.scratch import materialize_concurrently

# Items with more entries have their products shuffled as rows. Affects performance, not results.
CELLS_PER_ITEM = 5000
# Two candidates use about as much memory as one narrow row.
_PARTNERS_PER_ROW = 2
_ENTRY_FIELDS = ["item", "sq_norm", "value"]
_DOT_PRODUCTS_SCHEMA = (
    "item long, other long, item_sq double, other_sq double, dot double"
)

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_dot_products(
    entries: DataFrame, candidates: DataFrame, k: int, of_few: bool = False
) -> DataFrame:
    """Compute ``shared_dot_products`` of materialized entries with a few candidates per feature.

    The result may be pruned, but always includes the top ``k`` pairs by cosine for each ``item``.
    ``item`` comes from ``entries``, or from ``candidates`` if ``of_few`` is set.
    """

    def compute_with_join(df: DataFrame) -> DataFrame:
        return (
            shared_dot_products(candidates, df)
            if of_few
            else shared_dot_products(df, candidates)
        )

    if [dtype for _, dtype in entries.select(_ENTRY_FIELDS).dtypes] != [
        "bigint",
        "double",
        "double",
    ]:
        return compute_with_join(entries)
    is_invalid = F.isnull("item") | F.isnull("value") | ~(F.col("value") > 0)
    feature_stats = entries.groupBy("feature").agg(
        F.count("*").alias("size"), F.max(is_invalid).alias("odd")
    )
    feature_stats = feature_stats.join(candidates.groupBy("feature").count(), "feature")
    num_products, has_invalid = feature_stats.agg(
        F.sum(F.col("size") * F.col("count")), F.max("odd")
    ).first()
    if has_invalid or (num_products or 0) <= FEW_PRODUCTS:
        return compute_with_join(entries)
    entry_list = F.collect_list(F.struct(_ENTRY_FIELDS))
    candidate_lists, hot_items = materialize_concurrently(
        partners=candidates.groupBy("feature").agg(
            *(entry_list[n].alias(f"{n}s") for n in _ENTRY_FIELDS)
        ),
        long=entries.groupBy("item").count().filter(F.col("count") > CELLS_PER_ITEM),
    )
    regular_entries, hot_entries = (
        entries.join(F.broadcast(hot_items), "item", how)
        for how in ("left_anti", "left_semi")
    )
    block_id = hash_block_id(entries.count() + num_products / _PARTNERS_PER_ROW, "item")
    joined = regular_entries.join(candidate_lists, "feature").select(
        block_id, *_ENTRY_FIELDS, *candidate_lists.columns[1:]
    )
    top_pairs = apply_in_blocks(
        lambda table: _best(table, k, of_few), _DOT_PRODUCTS_SCHEMA, joined
    )
    return (
        top_pairs
        if hot_items.isEmpty()
        else top_pairs.unionByName(compute_with_join(hot_entries))
    )


def _best(entries: pa.Table, k: int, of_few: bool) -> pa.Table:
    parent_idx = np.asarray(pc.list_parent_indices(entries["items"]))
    entry_cols = [entries[name].to_numpy()[parent_idx] for name in _ENTRY_FIELDS]
    candidate_cols = [
        np.asarray(pc.list_flatten(entries[f"{name}s"])) for name in _ENTRY_FIELDS
    ]
    left, right = (
        (candidate_cols, entry_cols) if of_few else (entry_cols, candidate_cols)
    )
    encoded = [pa.array(side[0]).dictionary_encode() for side in (left, right)]
    item_codes, other_codes = (
        arr.indices.to_numpy().astype(np.int64) for arr in encoded
    )
    pair_keys = item_codes * len(encoded[1].dictionary) + other_codes
    order = stable_argsort(pair_keys)
    order = order[left[0][order] != right[0][order]]
    pair_starts = runs(pair_keys[order])[0]
    dots = np.add.reduceat((left[2] * right[2])[order], pair_starts)
    pair_cols = [side[i][order[pair_starts]] for i in (0, 1) for side in (left, right)]
    items, others, item_sq, other_sq = pair_cols
    scores = quantize(dots / np.sqrt(item_sq * other_sq), SIMILARITY_DECIMALS)
    indices = np.flatnonzero(scores >= top_k_lower_bounds(items, scores, max(k, 1)))
    indices = indices[np.lexsort((others[indices], -scores[indices], items[indices]))]
    top_idx = indices[positions_in_runs(items[indices]) < k]
    return pa.table([*pair_cols, dots], names=[*PAIR_COLUMNS, "dot"]).take(top_idx)
