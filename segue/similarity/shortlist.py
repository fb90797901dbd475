"""Approximate nearest-neighbor search over candidate shortlists, with a sampled quality audit.

Each feature contributes its highest-weighted items as candidates, and each item computes exact
similarities for the candidates with the highest partial scores. No feature is self-joined,
regardless of its frequency.

Result quality depends on the data, so an exact search is also run on a random sample of items. The
shortlist size is doubled until that sample meets the quality target.
"""

from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.functions.numeric import similarity_key
from segue.session import run_concurrently, spread
from segue.similarity.partners import top_dot_products
from segue.similarity.search import top_k_pairs, heaviest_partners
from segue.similarity.vectors import PAIR_COLUMNS, add_dots
from segue.sources.scratch import materialize

AUDIT_SAMPLE_SIZE = 200
# The audit must exceed the quality target by this many standard errors.
_AUDIT_Z_SCORE = 3


class QualityMetric(Enum):
    """Quality metric for approximate neighbor lists, as a fraction of the exact lists' score."""

    SIMILARITY = "the sum of their similarities"
    RECALL = "their entries that are at least as similar as the last exact one"

    def credit(self) -> Column:
        similarity = F.col("similarity")
        if self is QualityMetric.SIMILARITY:
            return similarity
        return (similarity_key(similarity) >= similarity_key(F.col("last_exact"))).cast(
            "double"
        )


def find_approximate_neighbors(
    cells: DataFrame,
    norms: DataFrame,
    count: int,
    metric: QualityMetric,
    at_least: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Return approximate neighbors, with exact similarities, that meet the quality target.

    The schema matches ``find_nearest_neighbors``. Initially, each feature contributes
    ``count`` + 2 candidates, and each item scores twice that many.
    """
    norms = materialize(norms.select("item", "sq_norm"), "norms")
    cells_with_norms = materialize(
        spread(cells.join(norms, "item"), "item", "feature"), "cells"
    )

    def search_approximate(candidates_per_feature: int) -> DataFrame:
        candidates = heaviest_partners(
            cells_with_norms, candidates_per_feature, best=2 * candidates_per_feature
        )
        shortlist = top_k_pairs(candidates, 2 * candidates_per_feature).select(
            PAIR_COLUMNS
        )
        scored = add_dots(shortlist.withColumn("dot", F.lit(0.0)), cells_with_norms)
        return materialize(top_k_pairs(scored, count), "found")

    def search_sample_exact() -> DataFrame:
        sample = norms.orderBy(F.xxhash64(F.lit(seed), "item"), "item").limit(
            AUDIT_SAMPLE_SIZE
        )
        sample_cells = materialize(
            cells_with_norms.join(F.broadcast(sample), "item", "left_semi"), "sample"
        )
        dots = top_dot_products(cells_with_norms, sample_cells, count, of_few=True)
        return materialize(top_k_pairs(dots, count), "exact")

    candidates_per_feature = count + 2
    approximate, exact = run_concurrently(
        cells.sparkSession,
        partial(search_approximate, candidates_per_feature),
        search_sample_exact,
    )
    while not _passes_audit(approximate, exact, metric, at_least):
        candidates_per_feature *= 2
        approximate = search_approximate(candidates_per_feature)
    return approximate.select("item", "other", "similarity", "rank")


def _passes_audit(
    approximate: DataFrame, exact: DataFrame, metric: QualityMetric, at_least: float
) -> bool:
    """Return whether the sample significantly exceeds the quality target or has a perfect score.

    The score is always perfect once the shortlists are large enough to avoid truncation.
    """
    exact = exact.withColumn(
        "last_exact", F.min("similarity").over(Window.partitionBy("item"))
    )
    audited = approximate.join(exact.select("item", "last_exact").distinct(), "item")
    scores = (
        audited.select("item", metric.credit().alias("got"), F.lit(0.0).alias("due"))
        .union(exact.select("item", F.lit(0.0), metric.credit()))
        .groupBy("item")
        .agg(F.sum("got").alias("got"), F.sum("due").alias("due"))
    )
    margin = F.col("got") - at_least * F.col("due")
    standard_error = F.stddev_pop(margin) / F.sqrt(F.count("*"))
    is_perfect = F.max(F.col("due") - F.col("got")) < 1e-9
    return (
        scores.agg(
            is_perfect | (F.avg(margin) >= _AUDIT_Z_SCORE * standard_error)
        ).first()[0]
        is not False
    )
