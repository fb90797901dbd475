"""Alternating least squares for implicit feedback, with skewed users and songs split across tasks.

One side's factors x solve (Y'Y + sum c y y' + lambda n I) x = sum (1 + c) y, where the sums run
over the id's n ratings, with confidence c and the other side's factors y. Both sums are additive.
Most ids are aggregated and solved in a single task. Ids with very many ratings are salted across
several tasks, and their partial sums are merged and solved in a second stage.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import uniform
from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.schema import USER_SONG_KEY
from segue.session import spread
from segue.sources.scratch import materialize, materialize_concurrently

# Ids with more ratings than this are split across tasks. Affects performance only, not results.
RATINGS_PER_TASK = 500_000
_RATINGS_PER_BATCH = 2000
# Number of factors that take roughly as much memory as one narrow row.
_FACTORS_PER_ROW = 12
# ``values`` holds an id's factors, or one task's partial sums if ``is_partial`` is true.
_SOLUTION_SCHEMA = "id long, values array<double>, is_partial boolean"

# Pickle this module by value so that executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_als(
    ratings: DataFrame, rank: int, iterations: int, regularization: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the materialized user and song ``factors``.

    ``ratings`` should be materialized user-song pairs with a ``confidence`` column.
    """
    size = ratings.count() * rank / _FACTORS_PER_ROW
    by_user, by_song = materialize_concurrently(
        by_user=_partition_ratings(ratings, size, *USER_SONG_KEY),
        by_song=_partition_ratings(ratings, size, *USER_SONG_KEY[::-1]),
    )
    user_routes, song_routes = materialize_concurrently(
        to_users=_build_routing_table(by_user), to_songs=_build_routing_table(by_song)
    )
    initial_factors = [
        (uniform(seed, "id", F.lit(dim)) - 0.5) * (12 / rank) ** 0.5
        for dim in range(rank)
    ]
    user_factors = (
        by_user.select("id").distinct().withColumn("factors", F.array(initial_factors))
    )
    user_factors = materialize(user_factors, "factors")
    for _ in range(max(iterations, 1)):
        song_factors = _solve_factors(
            by_song, song_routes, user_factors, rank, regularization
        )
        user_factors = _solve_factors(
            by_user, user_routes, song_factors, rank, regularization
        )
    return user_factors.toDF("user_id", "factors"), song_factors.toDF(
        "song_id", "factors"
    )


def _partition_ratings(
    ratings: DataFrame, size: float, key: str, other: str
) -> DataFrame:
    slice_counts = ratings.groupBy(key).agg(
        F.ceil(F.count("*") / RATINGS_PER_TASK).alias("slices")
    )
    with_slice_counts = ratings.join(materialize(slice_counts, "slices"), key)
    block = hash_block_id(size, key, F.pmod(F.xxhash64(other), "slices"))
    rows = with_slice_counts.select(
        block, key, other, "confidence", F.col("slices") > 1
    )
    rows = rows.toDF("block", "id", "other", "confidence", "is_partial")
    rows = rows.withColumn("other", F.col("other").cast("long"))
    return spread(rows, "block").sortWithinPartitions("block", "id", "other")


def _build_routing_table(ratings: DataFrame) -> DataFrame:
    """Map each id on the other side to the ``blocks`` that need its factors."""
    return ratings.groupBy("other").agg(F.collect_set("block").alias("blocks"))


def _solve_factors(
    ratings: DataFrame,
    routes: DataFrame,
    fixed_factors: DataFrame,
    rank: int,
    regularization: float,
) -> DataFrame:
    """Solve for one side's factors, shuffling ``fixed_factors`` once per block, not per rating."""
    gram, (rows, columns) = _gram_matrix(fixed_factors, rank), np.triu_indices(rank)

    def compute_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each rating's id and normal-equation terms: upper triangle, then right side."""
        factors = _to_matrix(batch["factors"])
        confidence = batch["confidence"].to_numpy()[:, None]
        upper_triangle = (confidence * factors)[:, rows] * factors[:, columns]
        upper_triangle[:, rows == columns] += regularization
        return batch["id"].to_numpy(), np.hstack(
            [upper_triangle, (1 + confidence) * factors]
        )

    def solve(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        matrices = np.empty((len(ids), rank, rank))
        matrices[:, rows, columns] = matrices[:, columns, rows] = sums[:, :-rank]
        solved = np.linalg.solve(matrices + gram, sums[:, -rank:, None])
        return _to_record_batch(ids, solved[:, :, 0], is_partial=False)

    def solve_block(block_ratings: pa.Table, block_factors: pa.Table) -> pa.Table:
        factor_idx = pc.index_in(
            block_ratings["other"], block_factors["other"].combine_chunks()
        )
        block_ratings = block_ratings.append_column("place", factor_idx).filter(
            factor_idx.is_valid()
        )
        block_ratings = block_ratings.sort_by(
            [("id", "ascending"), ("other", "ascending")]
        )
        salted_ids = (
            block_ratings["id"].filter(block_ratings["is_partial"]).unique().to_numpy()
        )
        factors = block_factors["factors"].combine_chunks()
        batches = filter(len, block_ratings.to_batches(_RATINGS_PER_BATCH))
        term_batches = (
            compute_terms(b.append_column("factors", factors.take(b["place"])))
            for b in batches
        )
        results = []
        for ids, sums in _sum_by_sorted_id(term_batches):
            is_salted = np.isin(ids, salted_ids)
            results.append(solve(ids[~is_salted], sums[~is_salted]))
            results.append(
                _to_record_batch(ids[is_salted], sums[is_salted], is_partial=True)
            )
        return (
            pa.Table.from_batches(results).combine_chunks() if results else pa.table({})
        )

    def merge_and_solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_by_sorted_id(
            (b["id"].to_numpy(), _to_matrix(b["values"])) for b in batches
        ):
            yield solve(ids, sums)

    routed_factors = routes.join(fixed_factors.toDF("other", "factors"), "other")
    routed_factors = routed_factors.select(
        F.explode("blocks").alias("block"), "other", "factors"
    )
    solved = materialize(
        apply_in_blocks(solve_block, _SOLUTION_SCHEMA, ratings, routed_factors),
        "factors",
    )
    partial_sums = solved.filter("is_partial")
    if not partial_sums.isEmpty():
        skewed_factors = (
            spread(partial_sums, "id")
            .sortWithinPartitions("id")
            .mapInArrow(merge_and_solve, _SOLUTION_SCHEMA)
        )
        solved = solved.union(materialize(skewed_factors, "factors"))
    return solved.filter(~F.col("is_partial")).select(
        "id", F.col("values").alias("factors")
    )


def _gram_matrix(side: DataFrame, rank: int) -> np.ndarray:
    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for factors in (_to_matrix(batch["factors"]) for batch in batches):
            partial_gram = (factors.T @ factors).ravel()
            yield pa.record_batch({"cell": np.arange(rank**2), "part": partial_gram})

    gram = np.zeros(rank**2)
    partial_grams = side.mapInArrow(compute_partial_grams, "cell long, part double")
    for index, value in partial_grams.groupBy("cell").agg(F.sum("part")).collect():
        gram[index] = value
    return gram.reshape(rank, rank)


def _sum_by_sorted_id(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum rows by id in a sorted stream, including ids that span several batches."""
    pending = None
    for ids, values in batches:
        ids, starts = np.unique(ids, return_index=True)
        sums = np.add.reduceat(values, starts)
        if pending is not None:
            spans_batches = pending[0] == ids[0]
            sums[0] += pending[1][spans_batches].sum(axis=0)
            yield pending[0][~spans_batches], pending[1][~spans_batches]
        pending = ids, sums
    if pending is not None:
        yield pending


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_record_batch(
    ids: np.ndarray, matrix: np.ndarray, is_partial: bool
) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * matrix.shape[1]
    list_array = pa.ListArray.from_arrays(offsets, matrix.ravel())
    partial_flags = np.full(len(ids), is_partial)
    return pa.record_batch(
        {"id": ids.astype(np.int64), "values": list_array, "is_partial": partial_flags}
    )
