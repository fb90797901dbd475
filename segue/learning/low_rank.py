"""Truncated SVD of the user-by-song matrix, using randomized subspace iteration.

Both sides of the factorisation stay distributed. Only their small Gram matrices, whose size depends
only on the number of components, are decomposed with NumPy (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import uniform
from segue.schema import USER_SONG_KEY
from segue.session import run_concurrently
from segue.sources.scratch import materialize

# Extra dimensions beyond the requested components. More means wider vectors but fewer iterations.
OVERSAMPLING_DIMENSIONS = 22
# Eigenvalues below this fraction of the largest are floating-point noise beyond the matrix rank.
_EIGENVALUE_TOLERANCE = 1e-11


def compute_truncated_svd(
    interactions: DataFrame,
    components: int = 10,
    tolerance: float = 0.002,
    seed: int = 42,
) -> DataFrame:
    """Compute the leading right singular vectors of the ln(1 + plays) matrix.

    Returns ``song_id``, ``component`` (1-based), ``singular_value`` and ``loading``. Iterates
    until the relative change in every leading singular value is within ``tolerance``.
    """
    cells = materialize(
        interactions.select(*USER_SONG_KEY, F.log1p("play_count").alias("value")),
        "cells",
    )
    width = components + OVERSAMPLING_DIMENSIONS
    random_vector = F.array(
        [uniform(seed + index, "user_id") - 0.5 for index in range(width)]
    )
    basis = materialize(
        _sum_weighted_vectors(
            cells.withColumn("vector", random_vector), "song_id", width
        ),
        "basis",
    )
    singular_values = np.zeros(0)
    while True:
        user_vectors = _sum_weighted_vectors(
            cells.join(basis, "song_id"), "user_id", width
        )
        user_vectors = materialize(user_vectors, "user-side")
        previous = singular_values[:components]
        gram_jobs = [partial(_gram_matrix, df, width) for df in (basis, user_vectors)]
        singular_values, rotation = _ritz_pairs(
            *run_concurrently(cells.sparkSession, *gram_jobs)
        )
        leading = singular_values[:components]
        if len(leading) == len(previous) and np.allclose(
            leading, previous, tolerance, 0
        ):
            break
        # Shift the spectrum to centre the unwanted eigenvalues on 0, where they decay fastest.
        shift = float(singular_values[-1]) ** 2 / 2
        shift_terms = basis.withColumn("value", F.lit(-shift))
        terms = (
            cells.join(user_vectors, "user_id").drop("user_id").unionByName(shift_terms)
        )
        song_vectors = _sum_weighted_vectors(terms, "song_id", width)
        basis = materialize(
            _multiply_by_matrix(song_vectors, rotation / (singular_values**2 - shift)),
            "basis",
        )
        width = len(singular_values)

    top_singular_values = F.lit(singular_values[:components].tolist()).cast(
        "array<double>"
    )
    loadings = _multiply_by_matrix(basis, rotation[:, :components]).select(
        "song_id", F.posexplode("vector")
    )
    return loadings.select(
        "song_id",
        (F.col("pos") + 1).cast("long").alias("component"),
        F.get(top_singular_values, "pos").alias("singular_value"),
        F.col("col").alias("loading"),
    )


def _ritz_pairs(
    basis_gram: np.ndarray, image_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the singular values within a basis using the Rayleigh-Ritz method.

    Returns them in descending order, with the matrix that maps the basis to their unit vectors.
    """
    basis_eigenvalues, basis_eigenvectors = _significant_eigenpairs(basis_gram)
    whitening = basis_eigenvectors / np.sqrt(basis_eigenvalues)
    eigenvalues, eigenvectors = _significant_eigenpairs(
        whitening.T @ image_gram @ whitening
    )
    return np.sqrt(eigenvalues), whitening @ eigenvectors


def _significant_eigenpairs(
    symmetric_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    significant_idx = np.flatnonzero(
        eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvalues[significant_idx], eigenvectors[:, significant_idx]


def _sum_weighted_vectors(cells: DataFrame, key: str, width: int) -> DataFrame:
    """Compute a sparse-dense matrix product by summing ``value`` times ``vector`` per key."""
    sum_exprs = ", ".join(f"sum(value * vector[{index}])" for index in range(width))
    return cells.groupBy(key).agg(F.expr(f"array({sum_exprs})").alias("vector"))


def _gram_matrix(table: DataFrame, width: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(-1, width)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_grams = table.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    gram = np.zeros(width * width)
    for index, value in partial_grams.groupBy("cell").sum("part").collect():
        gram[index] = value
    return gram.reshape(width, width)


def _multiply_by_matrix(table: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch["vector"].flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]
            vectors = pa.ListArray.from_arrays(offsets, rows.ravel())
            yield pa.record_batch({"song_id": batch["song_id"], "vector": vectors})

    return table.mapInArrow(multiply_partition, "song_id long, vector array<double>")
