"""Find near-duplicate embeddings with an exact range join over pivot cells; see ``pivots``.

Identical vectors are deduplicated before the join and weighted by their count. Links within a
cell's core are counted without comparisons, so a dense cluster of any size takes linear work. All
other vectors are compared in tiles, which return link counts and one edge per vector instead of
materializing pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.graph.clusters import connected_components
from segue.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_row_indices,
    to_lists,
)
from segue.llm.batches import append_computed_columns
from segue.llm.joins import compare_in_tiles, find_component_min_ids
from segue.llm.pivots import Pivots, rescale_vectors
from segue.sources.scratch import materialize

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "cell"]
_MATCHES_SCHEMA = (
    "fingerprint struct<a: long, b: long>, node long, links long, lowest long"
)
# Vectors per side of a matrix product. Bounds a task's temporary arrays regardless of tile size.
_CHUNK_ROWS = 1024
# A block holds ``block_size`` vectors of up to this dimension, and fewer at higher dimensions.
_BLOCK_DIMENSIONS = 128


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 512,
    max_pivots: int = 2048,
    sample_size: int = 8192,
    block_size: int = 16_384,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding``, in
    double precision, is at least ``threshold``. ``component_id`` is the minimum id in the row's
    connected component, and the vector with that id is kept.

    Each label gets one pivot per ``cell_size`` vectors, up to ``max_pivots``, chosen from a sample
    of ``sample_size`` vectors. These settings and ``block_size`` affect only performance.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    contains a null or non-finite value. A row with a null id is kept with a null component. Vectors
    of different dimensions are not compared. Duplicate rows count as separate vectors, and rows
    that share an id share a component. Other columns are ignored, and empty input gives an empty
    result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    vectors_df = vectors_df.withColumn(
        "fingerprint", F.when(_is_valid_embedding(), _fingerprint())
    )
    distinct_df = materialize(_classes(vectors_df), "vector-classes")
    assigned_df = _assign_cells(
        distinct_df, threshold, cell_size, max_pivots, sample_size
    )
    assigned_df = materialize(assigned_df, "placed-vectors")

    weight = F.ceil(F.col("dimensions") / _BLOCK_DIMENSIONS)
    exploded_df = assigned_df.withColumn("cell", F.explode("cells")).withColumn(
        "weight", weight
    )
    compare = partial(_join_tile, threshold=threshold)
    matches_df = compare_in_tiles(
        exploded_df, _CELL_KEYS, block_size, compare, _MATCHES_SCHEMA
    ).union(_find_core_edges(assigned_df))
    matches_df = materialize(matches_df, "vector-links")
    edges_df = matches_df.filter(F.col("lowest") < F.col("node")).select(
        "lowest", "node"
    )

    members_df = vectors_df.join(
        distinct_df.select("fingerprint", "node", "copies"), "fingerprint", "left"
    )
    members_df = materialize(
        members_df.select("vec_id", "fingerprint", "node", "copies"), "members"
    )
    edges_df = edges_df.union(
        members_df.filter(F.col("node") < F.col("vec_id")).select("node", "vec_id")
    )
    components_df = connected_components(edges_df.toDF("low", "high").distinct()).toDF(
        "vec_id", "root"
    )
    degrees_df = matches_df.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    component_id = F.coalesce("root", "vec_id")
    return (
        members_df.join(materialize(degrees_df, "degrees"), "fingerprint", "left")
        .join(components_df, "vec_id", "left")
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_id_and_label & is_finite & F.exists("embedding", lambda x: x != 0)


def _fingerprint() -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )


def _classes(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate by label and embedding, keeping the minimum id as ``node``."""
    distinct_df = (
        vectors_df.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    return distinct_df.withColumn("dimensions", F.size("embedding"))


def _assign_cells(
    distinct_df: DataFrame,
    threshold: float,
    cell_size: int,
    max_pivots: int,
    sample_size: int,
) -> DataFrame:
    """Add each vector's ``cells``, and ``settled``: whether it is in the core of its only cell."""
    pivot_count = F.least(F.ceil(F.count("*") / cell_size), F.lit(max_pivots)).alias(
        "usable"
    )
    pivot_counts_df = materialize(
        distinct_df.groupBy(_GROUP_KEYS).agg(pivot_count), "labels"
    )
    max_pivot_count = pivot_counts_df.agg(F.max("usable")).first()[0]
    sample = (
        distinct_df.orderBy("fingerprint")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    pivots_by_dimension = {
        matrix.shape[1]: Pivots.choose(matrix, max_pivot_count, threshold)
        for _, matrix in _group_by_dimension(sample["embedding"])
    }

    def assign_batch(embeddings: pa.Array, pivot_counts: pa.Array):
        # Vectors whose dimension is missing from the sample fall back to a single cell.
        membership = np.zeros((len(embeddings), max_pivot_count), bool)
        in_core = np.zeros(len(embeddings), bool)
        membership[:, 0] = True
        for rows, matrix in _group_by_dimension(embeddings):
            if pivots := pivots_by_dimension.get(matrix.shape[1]):
                cell_mask, in_core[rows] = pivots.place(
                    matrix, pivot_counts.to_numpy()[rows]
                )
                membership[rows, : len(pivots.points)] = cell_mask
        return (
            to_lists(
                np.nonzero(membership)[1], sizes_to_offsets(membership.sum(axis=1))
            ),
            in_core,
        )

    input_columns = ("embedding", "usable")
    added_schema = "cells array<int>, settled boolean"
    return append_computed_columns(
        distinct_df.join(pivot_counts_df, _GROUP_KEYS),
        assign_batch,
        added_schema,
        input_columns,
        1 << 17,
    ).drop("usable")


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and the matrix of vectors for each distinct dimension."""
    values, offsets = from_lists(embeddings)
    lengths = np.diff(offsets)
    rows_by_length = {
        length: np.flatnonzero(lengths == length) for length in np.unique(lengths)
    }
    return [
        (rows, values[offsets[rows, None] + np.arange(n)])
        for n, rows in rows_by_length.items()
    ]


def _find_core_edges(assigned_df: DataFrame) -> DataFrame:
    core_df = assigned_df.filter("settled").withColumn("cell", F.col("cells")[0])
    totals_df = core_df.groupBy(_CELL_KEYS).agg(
        F.sum("copies").alias("total"), F.min("node").alias("lowest")
    )
    joined_df = core_df.join(materialize(totals_df, "cores"), _CELL_KEYS)
    link_count = F.col("total") - F.col("copies")
    return joined_df.filter(link_count > 0).select(
        "fingerprint", "node", link_count, "lowest"
    )


def _join_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    vectors = rescale_vectors(from_lists(tile["embedding"])[0].reshape(len(tile), -1))
    cell_lists = tile["cells"].combine_chunks()
    current_cell = tile["cell"][0].as_py()
    copies = tile["copies"].to_numpy()
    min_ids = tile["node"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    for rows, columns, adjacency in _iter_adjacency_chunks(
        vectors, left, right, threshold
    ):
        # A pair may share several cells, so count it only in the lowest-numbered one.
        earlier_cells = _earlier_cell_membership(
            cell_lists.take(np.concatenate([rows, columns])), current_cell
        )
        adjacency &= earlier_cells[: len(rows)] @ earlier_cells[len(rows) :].T == 0
        link_counts[rows] += adjacency @ copies[columns]
        link_counts[columns] += copies[rows] @ adjacency
        src, dst = np.nonzero(adjacency & (min_ids[rows, None] != min_ids[columns]))
        if len(src):
            min_ids = find_component_min_ids(min_ids, rows[src], columns[dst])
    matches = tile.select(["fingerprint", "node"]).append_column("links", [link_counts])
    return matches.append_column("lowest", [min_ids]).filter(link_counts > 0)


def _iter_adjacency_chunks(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each side's candidate row indices and their adjacency matrix, per pair of chunks."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    chunks = [
        np.split(side, range(_CHUNK_ROWS, len(side), _CHUNK_ROWS))
        for side in (left, right)
    ]
    chunk_pairs = (
        combinations_with_replacement(chunks[0], 2)
        if left is right
        else product(*chunks)
    )
    # A float32 prefilter discards most rows cheaply. The margin covers its rounding error.
    normalized_f32 = (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    prefilter_threshold = threshold - (vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for rows, columns in chunk_pairs:
        candidates = (
            normalized_f32[rows] @ normalized_f32[columns].T >= prefilter_threshold
        )
        if rows is columns:
            candidates = np.triu(candidates, 1)
        if candidates.any():
            masks = candidates.any(axis=1), candidates.any(axis=0)
            rows = rows[masks[0]]
            columns = columns[masks[1]]
            candidates = candidates[masks[0]][:, masks[1]]
            cosines = vectors[rows] @ vectors[columns].T
            cosines /= np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
            yield rows, columns, candidates & (cosines >= threshold)


def _earlier_cell_membership(cell_lists: pa.Array, current_cell: int) -> np.ndarray:
    """Return the 0/1 incidence matrix of vectors and the cells numbered below ``current_cell``."""
    cells, offsets = from_lists(cell_lists)
    is_earlier = cells < current_cell
    unique_cells, column_indices = np.unique(cells[is_earlier], return_inverse=True)
    incidence = np.zeros((len(cell_lists), len(unique_cells)), np.float32)
    incidence[offsets_to_row_indices(offsets)[is_earlier], column_indices] = 1
    return incidence
