"""Cosine similarity over high-frequency features, using task-local block matrix multiplication."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import SIMILARITY_DECIMALS
from segue.operators.ranking import add_row_numbers
from segue.session import estimate_task_count
from segue.similarity.vectors import squared_weight
from segue.sources.scratch import materialize

BLOCK_SIZE = 2048
PROBES_PER_TASK = 4096
# Maximum number of probes, and of features, per matrix multiplication.
_TILE_SIZE = 512
_MATCHES_SCHEMA = "item long, other long, item_sq double, other_sq double, dot double"

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def crowd_matches(
    high_freq_entries: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    k: int | None = None,
) -> DataFrame:
    """Return pairs whose cosine over high-frequency features is at least the probe's ``floor``.

    The output ``dot`` covers only those features. ``probes`` and ``targets`` are vector entries
    with a ``tail`` column. Targets are grouped into blocks in descending order of their weight in
    high-frequency features. A probe is sent to a block only if, for some feature, the product of
    the tails meets its ``floor``. If ``k`` is set, only the top ``k`` pairs per probe and block
    are returned.

    The shuffle carries one vector per probe and block, plus the resulting pairs. If the bounds
    prune nothing, compute is still quadratic in the number of items.
    """
    entries = F.collect_list(F.struct("feature", "value")).alias("cells")
    vectors = high_freq_entries.groupBy("item", "sq_norm").agg(
        entries, F.sum(squared_weight()).alias("mass")
    )
    vectors = materialize(vectors, "crowd-vectors")
    target_vectors = materialize(vectors.join(targets, "item", "left_semi"), "targets")
    blocks = add_row_numbers(
        target_vectors, [F.desc("mass"), "item"], "position"
    ).select(
        "item",
        "sq_norm",
        "cells",
        F.floor(F.col("position") / BLOCK_SIZE).alias("block"),
    )
    max_tails = targets.join(blocks.select("item", "block"), "item").groupBy(
        "feature", "block"
    )
    max_tails = materialize(
        max_tails.agg(F.max("tail").alias("longest")), "block-tails"
    )
    meets_threshold = F.col("tail") * F.col("longest") >= F.col("floor")
    probe_blocks = probes.join(max_tails, "feature").filter(meets_threshold)
    probe_blocks = materialize(
        probe_blocks.select("item", "floor", "block").distinct(), "visits"
    )

    task_counts = probe_blocks.groupBy("block").agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("tasks")
    )
    task_counts = materialize(task_counts, "tasks")
    probe_vectors = probe_blocks.join(vectors, "item").join(task_counts, "block")
    probe_vectors = probe_vectors.withColumn(
        "task", F.pmod(F.xxhash64("item"), "tasks")
    )
    task_ids = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    replicated_targets = blocks.join(task_counts, "block").withColumn("task", task_ids)
    return (
        probe_vectors.unionByName(replicated_targets, allowMissingColumns=True)
        .drop("mass", "tasks")
        .repartition(estimate_task_count(probe_vectors), "block", "task")
        .groupBy("block", "task")
        .applyInArrow(lambda rows: _multiply_block(rows, k), _MATCHES_SCHEMA)
    )


def _multiply_block(rows: pa.Table, k: int | None) -> pa.Table:
    is_target = pc.is_null(rows["floor"])
    targets = rows.filter(is_target).sort_by("item")
    probes = rows.filter(pc.invert(is_target))
    matches = []
    for start in range(0, len(probes), _TILE_SIZE):
        tile = probes.slice(start, _TILE_SIZE)
        dots = _pairwise_dot_products(tile["cells"], targets["cells"])
        cosines = dots / np.sqrt(np.outer(tile["sq_norm"], targets["sq_norm"]))
        mask = (cosines >= tile["floor"].to_numpy()[:, None]) & (dots > 0)
        mask &= tile["item"].to_numpy()[:, None] != targets["item"].to_numpy()
        if k is not None and k < len(targets):
            sort_keys = np.floor(cosines * 10.0**SIMILARITY_DECIMALS + 0.5)
            mask &= _top_k_mask(np.where(mask, sort_keys, -1), k)
        probe_idx, target_idx = np.nonzero(mask)
        tile_matches = {
            "item": tile["item"].take(probe_idx).cast(pa.int64()),
            "other": targets["item"].take(target_idx).cast(pa.int64()),
            "item_sq": tile["sq_norm"].take(probe_idx),
            "other_sq": targets["sq_norm"].take(target_idx),
            "dot": dots[probe_idx, target_idx],
        }
        matches.append(pa.table(tile_matches))
    return pa.concat_tables(matches)


def _top_k_mask(keys: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` largest keys, breaking ties by lowest column index."""
    kth_largest = np.partition(keys, -k, axis=1)[:, [-k]]
    above = keys > kth_largest
    tied = keys == kth_largest
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _pairwise_dot_products(*sides: pa.ChunkedArray) -> np.ndarray:
    """Compute all dot products between two lists of sparse vectors, over their shared features."""
    entries = []
    for side in sides:
        features, values = (
            np.asarray(field) for field in pc.list_flatten(side).flatten()
        )
        entries.append((np.asarray(pc.list_parent_indices(side)), features, values))
    shared_features = np.intersect1d(entries[0][1], entries[1][1])
    dots = np.zeros([len(side) for side in sides])
    for start in range(0, len(shared_features), _TILE_SIZE):
        columns = shared_features[start : start + _TILE_SIZE]
        dense = [np.zeros((len(side), len(columns))) for side in sides]
        for matrix, (rows, features, values) in zip(dense, entries, strict=True):
            in_tile = np.isin(features, columns)
            matrix[rows[in_tile], np.searchsorted(columns, features[in_tile])] = values[
                in_tile
            ]
        dots += dense[0] @ dense[1].T
    return dots
