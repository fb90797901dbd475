import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segue.llm.embedding_dedup import find_embedding_duplicates
from segue.llm.pivots import Pivots, l2_normalize
from tests.llm.corpus import collect_by_id, connected_components
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def make_clustered_vectors(seed, dimensions):
    """Generate random vectors, exact duplicates and clusters of increasing spread.

    The clusters range from tight to wider than the similarity threshold.
    """
    rng = np.random.default_rng(seed)
    clusters = [rng.normal(size=(300, dimensions))]
    for spread in (0.03, 0.1, 0.15, 0.25):
        noise = rng.normal(size=(120, dimensions)) * spread / math.sqrt(dimensions)
        clusters.append(l2_normalize(rng.normal(size=(1, dimensions))) + noise)
    vectors = np.vstack(clusters) * rng.uniform(0.1, 9, (780, 1))
    return rng.permutation(np.vstack([vectors, vectors[::9], vectors[::27]]))


@pytest.mark.parametrize("dimensions", [3, 32])
def test_link_counts_and_components_match_brute_force(spark, dimensions):
    vectors = make_clustered_vectors(dimensions, dimensions)
    labels = np.arange(len(vectors)) % 5 // 3
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = {
        i: (adjacency[i].sum() - 1, root, root == i)
        for i, root in component_ids.items()
    }
    embeddings_df = make_embeddings_df(
        spark, zip(range(len(vectors)), labels.tolist(), vectors.tolist())
    )
    result_df = find_embedding_duplicates(
        embeddings_df, cell_size=20, sample_size=300, block_size=50
    )
    assert (
        collect_by_id(result_df, "n_links", "component_id", "kept", key="vec_id")
        == expected
    )


@pytest.mark.parametrize("block_size", [1500, 16_384])
def test_large_blocks_compared_in_chunks_count_each_link_once(spark, block_size):
    vectors = np.vstack([make_clustered_vectors(seed, 8) for seed in range(3)])
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    component_ids = connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = {i: (adjacency[i].sum() - 1, root) for i, root in component_ids.items()}
    embeddings_df = make_embeddings_df(
        spark, [(i, 0, vector) for i, vector in enumerate(vectors.tolist())]
    )
    result_df = find_embedding_duplicates(
        embeddings_df, max_pivots=1, block_size=block_size
    )
    assert collect_by_id(result_df, "n_links", "component_id", key="vec_id") == expected


def test_cosine_threshold_is_applied_in_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    rows = []
    for label in range(32):
        cosine, (x, y) = 0.98 + (-1) ** label * 1e-12, basis[2 * label : 2 * label + 2]
        pair = x, cosine * x + math.sqrt(1 - cosine**2) * y
        rows += [
            (2 * label + i, label, vector.tolist()) for i, vector in enumerate(pair)
        ]
    actual = collect_by_id(
        find_embedding_duplicates(make_embeddings_df(spark, rows)),
        "n_links",
        key="vec_id",
    )
    assert actual == {vec_id: 1 - label % 2 for vec_id, label, _ in rows}


@pytest.mark.parametrize("dimensions", [2, 3, 5])
def test_every_similar_pair_shares_a_cell_with_low_replication(dimensions):
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(3000, dimensions)))
    pivots = Pivots.choose(vectors[:500], 40, 0.98)
    cell_membership, is_core = pivots.place(vectors, np.full(len(vectors), 40))
    shares_cell = cell_membership.astype(float) @ cell_membership.T > 0
    adjacency = vectors @ vectors.T >= 0.98
    assert shares_cell[adjacency].all()
    assert adjacency[shares_cell & is_core & is_core[:, None]].all()
    assert cell_membership.sum(axis=1).mean() < 3


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        (vec_id, 1, vector) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singletons += [(20, None, [1.0, 1.0]), (21, None, [1.0, 1.0]), (22, 2, [1.0, 1.0])]
    singletons += [(23, 1, [1.0, 1.0, 0.0]), (24, 1, [-1.0, -1.0])]
    duplicates = [
        (1, 1, [1.0, 1.0]),
        (1, 1, [1.0, 1.0]),
        (2, 1, [1e300, 1e300]),
        (3, 1, [1e-310] * 2),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*singletons, *duplicates, (None, 1, [1.0, 1.0])]
    )
    conflicting_columns = dict.fromkeys(
        ["fingerprint", "node", "cell", "n_links", "kept"], F.lit("extra")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons] + [
        (None, 0, None, True)
    ]
    expected += [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in duplicates]
    assert_same_rows(
        find_embedding_duplicates(embeddings_df.withColumns(conflicting_columns)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark):
    # Comparing all pairs would take five billion comparisons.
    noise = [(F.xxhash64("id", F.lit(axis)) % 1000) / 50_000 for axis in range(3)]
    embeddings_df = spark.range(100_000).select(
        F.col("id").alias("vec_id"),
        F.lit(0).alias("label"),
        F.array(F.lit(1.0), *noise).alias("embedding"),
    )
    counts_df = (
        find_embedding_duplicates(embeddings_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_same_rows(counts_df, [(99_999, 0, 100_000)])
