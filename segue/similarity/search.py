"""Nearest-neighbor search and threshold joins that avoid self-joining high-frequency features.

A pair can reach a similarity lower bound (``floor``) in three ways, each with its own filter:

1. It shares a low-frequency feature. Its partial cosine is known, and high-frequency features add
   at most its ``headroom``.
2. It shares exactly one high-frequency feature and nothing else. Its cosine is the product of two
   weights, so only that feature's highest-weighted items can be nearest neighbors.
3. It shares several high-frequency features and nothing else. With features ordered by frequency,
   its cosine is at most the product of the two items' suffix norms (``tail``), taken from the
   least frequent shared feature onward (the L2 prefix filter of Anastasiu and Karypis, 2014).
   Suffix norms are smallest at the most frequent features, where a self-join would cost most. The
   remaining candidates are scored in ``blocks``, which returns only each item's top pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.numeric import SIMILARITY_DECIMALS, similarity_key
from segue.operators.ranking import top_n_per_group
from segue.session import run_concurrently
from segue.similarity.blocks import crowd_matches
from segue.similarity.partners import top_dot_products
from segue.similarity.vectors import (
    PAIR_COLUMNS,
    SparseVectors,
    add_dots,
    cosine,
    order_by_weight_desc,
    shared_dot_products,
    squared_weight,
)
from segue.sources.scratch import materialize

# Lower bounds are relaxed by this tolerance so that pairs tied with a bound are not pruned.
_TIE_MARGIN = 2 * 10.0**-SIMILARITY_DECIMALS


def find_nearest_neighbors(
    vectors: SparseVectors, count: int, leading_pairs: DataFrame | None = None
) -> DataFrame:
    """Return each item's exact top ``count`` neighbors among items that share a feature with it.

    The result has ``item``, ``other``, ``similarity`` and ``rank``; ties go to the lower id. Pass
    ``leading_pairs`` if they have already been computed for these vectors and this count.
    """
    if leading_pairs is None:
        leading_pairs = vectors.leading_pairs(count)
    pairs = (
        leading_pairs
        if vectors.crowded is None
        else _generate_candidates(vectors, count, leading_pairs)
    )
    return _best(_select_similarities(pairs), count)


def find_pairs_above_threshold(vectors: SparseVectors, threshold: float) -> DataFrame:
    """Return all pairs (``item`` < ``other``) whose ``similarity`` is at least ``threshold``."""
    pairs = vectors.small_pairs
    if vectors.crowded is not None:
        lower_bound = F.lit(threshold * (1 - _TIE_MARGIN))
        suffix_norms = materialize(_with_suffix_norms(vectors.crowded), "tails")
        matches = crowd_matches(
            vectors.crowded, suffix_norms.withColumn("floor", lower_bound), suffix_norms
        )
        matches = matches.filter(F.col("item") < F.col("other"))
        pairs = _score_candidates(
            vectors, pairs.withColumn("floor", lower_bound), matches
        )
    return _select_similarities(pairs).filter(F.col("similarity") >= threshold)


def top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` pairs by cosine, with ``similarity`` and ``rank`` added."""
    return _best(pairs.withColumn("similarity", cosine()), count)


def heaviest_partners(
    cells: DataFrame, count: int, best: int | None = None
) -> DataFrame:
    """Pair each item with the top ``count`` items by weight in each of its features.

    The resulting ``dot`` is partial. If ``best`` is set, pairs outside each item's top ``best``
    may be omitted.
    """
    top_cells = top_n_per_group(cells, ["feature"], order_by_weight_desc(), count)
    top_cells = materialize(top_cells.drop("rank"), "heaviest")
    return (
        shared_dot_products(cells, top_cells)
        if best is None
        else top_dot_products(cells, top_cells, best)
    )


def _generate_candidates(
    vectors: SparseVectors, count: int, leading_pairs: DataFrame
) -> DataFrame:
    """Return directed candidate pairs with full dot products, covering all nearest neighbors."""
    frequent_cells = vectors.crowded
    columns = [*PAIR_COLUMNS, "dot"]
    # In most pairs, one item has no high-frequency features, so the dot product is already
    # complete and needs no lookup.
    is_complete = (F.col("headroom") == 0).alias("is_whole")
    complete_pairs = leading_pairs.filter(is_complete).select(*columns, is_complete)
    partial_pairs = leading_pairs.filter(~is_complete)

    def find_initial_neighbors() -> DataFrame:
        frequent_pairs = top_k_pairs(
            heaviest_partners(frequent_cells, count + 1), count
        ).select(PAIR_COLUMNS)
        candidates = (
            top_k_pairs(partial_pairs, count)
            .select(PAIR_COLUMNS)
            .union(frequent_pairs)
            .distinct()
        )
        scored = vectors.with_dots(candidates, partial_pairs).withColumn(
            "is_whole", F.lit(False)
        )
        return materialize(
            top_k_pairs(scored.unionByName(complete_pairs), count), "found"
        )

    def compute_multi_feature_suffix_norms() -> DataFrame:
        suffix_norms = _with_suffix_norms(frequent_cells).filter(
            F.col("crowds_left") > 1
        )
        return materialize(
            suffix_norms.join(
                _prune_equivalent_items(frequent_cells, count + 1), "item", "left"
            ),
            "tails",
        )

    # The initial neighbors cover case 2, and the lowest-ranked one bounds cases 1 and 3 from below.
    initial_neighbors, suffix_norms = run_concurrently(
        frequent_cells.sparkSession,
        find_initial_neighbors,
        compute_multi_feature_suffix_norms,
    )
    lower_bound = (F.col("similarity") - _TIE_MARGIN).alias("floor")
    lower_bounds = initial_neighbors.filter(F.col("rank") == count).select(
        "item", lower_bound
    )
    bounded_pairs = partial_pairs.join(lower_bounds, "item")
    matches = crowd_matches(
        frequent_cells,
        suffix_norms.join(lower_bounds, "item"),
        suffix_norms.filter("is_first"),
        count,
    )
    candidates = _score_candidates(vectors, bounded_pairs, top_k_pairs(matches, count))
    candidates = candidates.unionByName(
        initial_neighbors.filter(~F.col("is_whole")).select(columns)
    )
    complete_neighbors = initial_neighbors.filter("is_whole").select(columns)
    return candidates.dropDuplicates(["item", "other"]).unionByName(complete_neighbors)


def _score_candidates(
    vectors: SparseVectors, small_pairs: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return full dot products for ``matches`` and the ``small_pairs`` that can reach ``floor``.

    A high-frequency match that also shares a low-frequency feature passes both filters; the larger
    of its two dot products is the complete one.
    """
    candidates = small_pairs.filter(cosine() + F.col("headroom") >= F.col("floor"))
    scored = add_dots(candidates.select(*PAIR_COLUMNS, "dot"), vectors.crowded)
    pairs = scored.union(matches.select(scored.columns))
    return pairs.groupBy(PAIR_COLUMNS).agg(F.max("dot").alias("dot"))


def _select_similarities(pairs: DataFrame) -> DataFrame:
    return pairs.select("item", "other", cosine().alias("similarity"))


def _best(pairs: DataFrame, count: int) -> DataFrame:
    order = [similarity_key(F.col("similarity")).desc(), "other"]
    return top_n_per_group(pairs, ["item"], order, count)


def _prune_equivalent_items(frequent_cells: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest ids among items with identical high-frequency feature weights.

    The other items can be pruned because ties always go to the lower id.
    """
    hashes = [F.xxhash64(F.lit(seed), "feature", squared_weight()) for seed in (0, 1)]
    signatures = frequent_cells.groupBy("item").agg(
        F.array(*map(F.bit_xor, hashes)).alias("signature")
    )
    representatives = top_n_per_group(signatures, ["signature"], ["item"], count)
    return representatives.select("item", F.lit(True).alias("is_first"))


def _with_suffix_norms(frequent_cells: DataFrame) -> DataFrame:
    """Add each cell's ``weight`` and suffix norm, including (``tail``) and excluding (``rest``) it."""
    # Features of equal frequency are aggregated into one row. N cells allow at most sqrt(2N)
    # distinct frequencies, which bounds the window even for an item that has every feature.
    suffix_window = Window.partitionBy("item").orderBy(F.desc("size"))
    suffix_sums = (
        frequent_cells.groupBy("item", "size")
        .agg(F.sum(squared_weight()).alias("mass"), F.count("*").alias("crowds"))
        .select(
            "item",
            "size",
            F.sum("mass").over(suffix_window).alias("tail_sq"),
            F.sum("crowds").over(suffix_window).alias("crowds_left"),
        )
    )
    remaining_sq_norm = F.col("tail_sq") * (1 + _TIE_MARGIN) - squared_weight()
    return frequent_cells.join(suffix_sums, ["item", "size"]).select(
        "item",
        "feature",
        "sq_norm",
        "crowds_left",
        F.sqrt(squared_weight()).alias("weight"),
        F.sqrt("tail_sq").alias("tail"),
        F.sqrt(remaining_sq_norm).alias("rest"),
    )
