"""Approximate song similarity that trades a documented error bound for lower cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import uniform
from segue.similarity.search import find_pairs_above_threshold
from segue.similarity.shortlist import QualityMetric, find_approximate_neighbors
from segue.similarity.signatures import build_signature_filter
from segue.similarity.songs import song_cells, song_norms
from segue.similarity.vectors import prepare, squared_weight
from segue.sources.scratch import materialize


def approximate_song_neighbors(
    interactions: DataFrame, count: int = 4, recall: float = 0.9
) -> DataFrame:
    """Return song neighbors with exact cosines and an overall recall of at least ``recall``."""
    cells = song_cells(interactions)
    norms = song_norms(interactions)
    neighbors = find_approximate_neighbors(
        cells, norms, count, QualityMetric.RECALL, recall
    )
    neighbors = neighbors.select("item", "other", "rank", "similarity")
    return neighbors.toDF("song_id", "neighbor_id", "neighbor_rank", "similarity")


def estimate_similar_song_pairs(
    interactions: DataFrame,
    threshold: float = 0.5,
    oversampling: float = 60,
    seed: int = 42,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return song pairs in materialized interactions whose estimated cosine reaches ``threshold``.

    Following DIMSUM (Zadeh and Carlsson, 2013), a cell with weight w in its song's unit vector is
    sampled with probability min(1, oversampling * w) and scaled by the inverse of that probability.
    Only songs with many listeners are downsampled. The estimate is unbiased, and its standard
    deviation is below sqrt(3) / oversampling: 0.03 by default.

    Most songs that share a listener are still dissimilar, so a signature filter drops those pairs
    before the shuffle. It also drops about ``miss_rate`` of the pairs exactly at the threshold and
    almost none that are 0.1 above it, regardless of listener count. Signatures are computed from
    the full vectors because sampling preserves dot products but not angles.
    """
    cells = song_cells(interactions)
    norms = materialize(song_norms(interactions), "norms")
    sample_probability = F.least(F.lit(1.0), oversampling * F.sqrt(squared_weight()))
    # Multiples of 1/256 sum without rounding error, so the estimate is independent of row order.
    scaled_value = F.rint(F.col("value") / sample_probability * 256) / 256
    sampled_cells = (
        cells.join(norms, "item")
        .filter(uniform(seed, "item", "feature") < sample_probability)
        .select("item", "feature", scaled_value.alias("value"))
    )
    sampled_cells = materialize(sampled_cells, "thinned")
    signature_filter = build_signature_filter(cells, threshold, miss_rate, seed)
    pairs = find_pairs_above_threshold(
        prepare(sampled_cells, norms, screen=signature_filter), threshold
    )
    return pairs.select("item", "other", F.least("similarity", F.lit(1.0))).toDF(
        "song_a", "song_b", "estimated_similarity"
    )
